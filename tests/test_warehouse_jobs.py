import re
from pathlib import Path

import pyarrow as pa
import pytest

from shelfline import schemas
from shelfline.operators.quality import check_constraints
from shelfline.plans import backup, maintenance, reporting
from shelfline.sources.delimited import read_flat_tsv, write_delimited
from shelfline.sources.inputs import load_star
from tests.building import edit, get_records_read, write_tables
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def star_dir(tmp_path) -> str:
    foreign_keys = {"source_id": 1, "brand_id": 1}
    return write_tables(
        tmp_path / "star",
        sources=[{"id": 1, "source_name": "shop_a"}],
        categories=[
            {"id": 1, "category_name": "Môi"},
            {"id": 2, "category_name": "Tóc"},
        ],
        brands=[
            {"id": 1, "brand_name": "Lụa"},
            {"id": 5, "brand_name": " LUA "},
            {"id": 9, "brand_name": "Mây"},
        ],
        products=[
            foreign_keys
            | {"id": 1, "category_id": 1, "name": 'Son\t"đỏ"\n', "price": 50},
            foreign_keys
            | {
                "id": 2,
                "category_id": 2,
                "name": "Dầu",
                "brand_id": 5,
                "scraped_at": "2026-01-01",
            },
            foreign_keys | {"id": 3, "category_id": None, "brand_id": 77},
        ],
    )


def read_current_rows(spark, path: str, table: str, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(load_star(spark, path)[table], *columns)


def test_edits_apply_incrementally_and_rejected_edits_are_audited(
    spark, make, star_dir, out
):
    edits_df = make(
        schemas.ROW_EDIT,
        edit(1, "insert", name="Kem", brand_id=9) | {"source_id": 404},
        edit(2, "insert", brand_id=404),
        edit(3, "insert", name="x" * 501),
        edit(4, "update", 4, price=70),
        edit(5, "update", 4, colour="red", price=80),
        edit(6, "delete", 2),
        edit(7, "delete", table="brands", brand_id=5),
        edit(8, "delete", table="brands", brand_id=9),
    )
    source_files = {path: path.read_bytes() for path in Path(star_dir).iterdir()}
    assert maintenance.insert_products(spark, edits_df, out, star_dir).summary == {
        "inserted": 1,
        "refused": 2,
    }
    assert maintenance.update_products(spark, edits_df, out).summary == {
        "updated": 1,
        "refused": 1,
    }
    assert maintenance.delete_rows(spark, edits_df, out).summary == {
        "deleted": 2,
        "refused": 1,
        "not_found": 0,
    }

    assert read_current_rows(spark, out, "products", "id", "source_id", "price") == [
        (1, 1, 50),
        (3, 1, None),
        (4, None, 70),
    ]
    assert read_current_rows(spark, out, "brands", "id") == [(1,), (9,)]
    rejected_edits = collect_sorted_tuples(
        spark.read.parquet(f"{out}/audit/*/refused"), "edit_id", "refusal"
    )
    assert rejected_edits == [
        (2, "orphan_key: brand_id"),
        (3, "too_long: name"),
        (5, "unknown_column: colour"),
    ]
    assert {
        path: path.read_bytes() for path in Path(star_dir).iterdir()
    } == source_files


def test_delete_limits_scans_and_handles_null_keys_and_duplicates(
    at_scale, spark, tmp_path, out
):
    num_rows = 2000
    duplicate_products = [{"id": -1, "brand_id": 2}] * 2
    delete_cases = [
        (edit(1, "delete", table="brands", brand_id=2), "refused"),
        (edit(2, "delete", -1), "deleted"),
        (edit(3, "delete", -1), "not_found"),
        (edit(4, "delete", table="brands", brand_id=2), "deleted"),
        (edit(5, "delete", table="brands", brand_id=1), "refused"),
        (edit(6, "delete", None), "not_found"),
        (edit(7, "delete", table="categories", category_id=None), "not_found"),
        (edit(8, "delete", table="sources", source_id=9), "not_found"),
    ]
    input_dir = write_tables(
        tmp_path / "star",
        brands=[{"id": 1}, {"id": 2}],
        products=[{"id": key, "brand_id": 1, "source_id": 9} for key in range(num_rows)]
        + duplicate_products,
        row_edits=[edit(10 + key, "insert") for key in range(num_rows)]
        + [request for request, _ in delete_cases] * 2,
    )

    records_read_before = get_records_read(spark)
    outcomes_df = maintenance.delete_rows(
        spark, f"{input_dir}/row_edits.parquet", out, input_dir
    ).rows
    # Allow five scans: two of edits (edit IDs, delete requests) and three of products (rows to delete,
    # foreign key references to dimension rows, table rewrite).
    assert get_records_read(spark) - records_read_before < 5.5 * num_rows
    assert collect_sorted_tuples(outcomes_df, "edit_id", "outcome") == [
        (request["edit_id"], outcome) for request, outcome in delete_cases
    ]
    assert read_current_rows(spark, out, "products", "id") == [
        (key,) for key in range(num_rows)
    ]


def test_upsert_adds_dimension_rows_and_is_idempotent(spark, make, star_dir, out):
    newer_record = {
        "source": "shop_a",
        "name": "Dầu",
        "brand": "Gió",
        "category": "Môi",
        "scraped_at": "2026-02-01",
    }
    catalog_df = make(
        schemas.CATALOG, newer_record, newer_record | {"source": "shop_b"}
    )
    assert maintenance.upsert_catalog(spark, catalog_df, out, star_dir).summary == {
        "inserted": 1,
        "updated": 1,
        "kept": 2,
    }
    snapshot = {
        table: read_current_rows(spark, out, table) for table in schemas.STAR_SCHEMAS
    }
    assert snapshot["sources"] == [(1, "shop_a"), (2, "shop_b")] and snapshot["brands"][
        -1
    ] == (78, "Gió")
    assert [row[:4] for row in snapshot["products"]] == [
        (1, 1, 1, 1),
        (2, 1, 1, 78),
        (3, 1, None, 77),
        (4, 2, 1, 78),
    ]

    assert maintenance.upsert_catalog(spark, catalog_df, out).summary == {
        "inserted": 0,
        "updated": 0,
        "kept": 4,
    }
    assert {
        table: read_current_rows(spark, out, table) for table in schemas.STAR_SCHEMAS
    } == snapshot


def test_merged_brands_keep_all_their_products(spark, star_dir, out):
    maintenance.merge_brand_spellings(spark, out, star_dir)
    assert read_current_rows(spark, out, "brands") == [(1, "Lụa"), (9, "Mây")]
    assert read_current_rows(spark, out, "products", "id", "brand_id") == [
        (1, 1),
        (2, 1),
        (3, 77),
    ]


def test_versioned_warehouse_backup_is_self_contained(
    spark, make, star_dir, tmp_path, out
):
    maintenance.insert_products(
        spark, make(schemas.ROW_EDIT, edit(1, "insert", name="Kem")), out, star_dir
    )
    _, summary = backup.backup_warehouse(
        spark, {"warehouse": out}, f"{tmp_path}/backups"
    )
    backup_dir = f"{summary['folder']}/warehouse"
    for table, df in load_star(spark, backup_dir).items():
        assert collect_sorted_tuples(df) == read_current_rows(spark, out, table) != []
        assert all(backup_dir in file for file in df.inputFiles())


def test_backup_to_hadoop_only_filesystem_is_byte_identical(spark, star_dir, tmp_path):
    def read_file_contents(directory: Path) -> dict[Path, bytes]:
        return {
            path.relative_to(directory): path.read_bytes()
            for path in directory.rglob("[!.]*")
            if path.is_file()
        }

    (notes_dir := Path(star_dir, "ghi chú")).mkdir()
    for name, content in {
        "lines.txt": b"a\r\nb\n",
        "raw.bin": b"\xef\xbb\xbf\x00\xc3\xff",
        "one": b"}",
    }.items():
        (notes_dir / name).write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cellar.link./safe", tmp_path.as_uri()
    )
    report_df, _ = backup.backup_warehouse(
        spark, {"star": star_dir}, "viewfs://cellar/safe/backups"
    )
    assert collect_sorted_tuples(report_df, "cause", "source_rows", "backup_rows") == [
        (None, 9 + 4, 9 + 4)
    ]
    assert read_file_contents(
        next(tmp_path.glob("backups/*/star"))
    ) == read_file_contents(Path(star_dir))


def test_backup_fails_when_a_file_is_not_copied(spark, star_dir, out, monkeypatch):
    monkeypatch.setattr(backup, "_copy_files", lambda batches, source, target: iter(()))
    _, summary = backup.backup_warehouse(spark, {"star": star_dir}, out)
    assert (
        not summary["succeeded"] and "has no whole copy" in summary["failures"]["star"]
    )


def test_copy_files_detects_single_byte_corruption(tmp_path, monkeypatch):
    def corrupt_copy_and_return_row_count(filesystem, path: str) -> int:
        # Simulate corruption by changing one byte of the copied file.
        (tmp_path / "copy/report.csv").write_text("a,2")
        return 1

    (tmp_path / "report.csv").write_text("a,1")
    monkeypatch.setattr(backup, "_rows", corrupt_copy_and_return_row_count)
    file_names_batch = pa.record_batch({"name": ["/report.csv"]})
    (result_batch,) = backup._copy_files(
        [file_names_batch], tmp_path.as_uri(), (tmp_path / "copy").as_uri()
    )
    assert result_batch["same_content"].to_pylist() == [False]


def test_edits_propagate_to_report_and_apply_exactly_once(
    spark, make, star_dir, tmp_path, out
):
    def run_pipeline(*edits):
        return reporting.edits_to_reports(
            spark, make(schemas.ROW_EDIT, *edits), f"{tmp_path}/stored", out, star_dir
        )

    initial_edits = [
        edit(1, "delete", 2),
        edit(2, "update", 4, price=70),
        edit(3, "insert", source_id=1, category_id=1, brand_id=1, price=10),
        edit(4, "insert", brand_id=404),
        edit(5, "delete", 5),
    ]
    report_columns = ("category_name", "total_products", "min_price", "max_price")
    report_df, counts = run_pipeline(*initial_edits)
    assert collect_sorted_tuples(report_df, *report_columns) == [("Môi", 2, 50, 70)]
    assert (
        counts.items()
        > {
            "before": 3,
            "inserted": 1,
            "deleted": 1,
            "after": 3,
            "published": 3,
            "refused": 1,
        }.items()
    )

    report_df, counts = run_pipeline(
        *initial_edits,
        edit(6, "insert", source_id=1, category_id=2, brand_id=1, price=5),
    )
    assert collect_sorted_tuples(report_df, *report_columns) == [
        ("Môi", 2, 50, 70),
        ("Tóc", 1, 5, 5),
    ]
    assert [counts[name] for name in ("inserted", "updated", "deleted", "refused")] == [
        1,
        0,
        0,
        0,
    ]
    assert all(
        "category_id=" in file
        for file in load_star(spark, f"{tmp_path}/stored")["products"].inputFiles()
    )


def test_dimension_edits_reject_unknown_ids_and_duplicate_or_overlong_names(
    spark, make, star_dir, out
):
    cases = [
        (("brands", "update", 1, "Tơ"), ("renamed", 1, "Lụa")),
        (("brands", "insert", None, "Lụa"), ("duplicate", None, None)),
        (("brands", "update", 9, "Tơ"), ("duplicate", None, None)),
        (("brands", "update", 1, "Lụa"), ("renamed", 1, "Lụa")),
        (("brands", "insert", 1, "Gió"), ("inserted", 10, "Gió")),
        (("brands", "insert", None, "Gió"), ("duplicate", None, None)),
        (("brands", "update", 10, "x" * 101), ("not_found", None, None)),
        (("brands", "insert", None, None), ("inserted", 11, None)),
        (("brands", "update", 5, None), ("renamed", 5, None)),
        (("sources", "insert", None, "x" * 51), ("too_long", None, None)),
        (("categories", "insert", None, "Gió"), ("inserted", 3, "Gió")),
    ]
    edits_df = make(
        schemas.DIMENSION_EDIT,
        *((edit_id, *request) for edit_id, (request, _) in enumerate(cases)),
    )
    outcomes_df, _ = maintenance.edit_dimensions(
        spark, edits_df.union(edits_df), out, star_dir
    )
    expected = [(edit_id, *outcome) for edit_id, (_, outcome) in enumerate(cases)]
    assert (
        collect_sorted_tuples(outcomes_df, "edit_id", "outcome", "id", "stored_name")
        == expected
    )
    assert maintenance.edit_dimensions(spark, edits_df, out).rows.isEmpty()
    assert read_current_rows(spark, out, "brands") == [
        (1, "Lụa"),
        (5, None),
        (9, "Mây"),
        (10, "Gió"),
        (11, None),
    ]
    assert spark.read.parquet(f"{out}/audit/*/refused_names").count() == 5
