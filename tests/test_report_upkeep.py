from pathlib import Path

import duckdb
import pytest

from shelfline import schemas
from shelfline.operators.report_totals import TOTALS_REPORT_BUILDERS
from shelfline.plans import maintenance
from shelfline.plans.report_upkeep import maintain_reports, show_maintained_report
from shelfline.queries import reports_sql, warehouse, warehouse_sql
from shelfline.sources import versions
from shelfline.sources.layouts import Unpartitioned
from shelfline.sources.parquet import read_star, table_path
from shelfline.sources.warehouse import (
    CORE_REPORTS,
    open_warehouse,
    get_product_folders,
)
from tests.building import edit, write_tables
from tests.comparing import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def stored(spark, tmp_path, out) -> str:
    """Create a warehouse with three categories of three products, priced 10, 20, ... 90, and return its path."""
    foreign_keys = {"source_id": 1, "brand_id": 1}
    products = [
        foreign_keys
        | {
            "id": product_id,
            "category_id": (product_id - 1) // 3,
            "price": 10 * product_id,
        }
        for product_id in range(1, 10)
    ]
    products[4]["name"] = "Son"
    star_dir = write_tables(
        tmp_path / "star",
        sources=[{"id": 1, "source_name": "shop_a"}],
        categories=[
            {"id": category_id, "category_name": name}
            for category_id, name in enumerate("ABC")
        ],
        brands=[{"id": 1, "brand_name": "Lụa"}, {"id": 2, "brand_name": "Mây"}],
        products=products,
    )
    open_warehouse(spark, out).commit(replace=read_star(spark, star_dir))
    return out


def folders(spark, path: str) -> dict[int | str | None, list[str]]:
    tables = open_warehouse(spark, path)
    return get_product_folders(tables).by_category | {
        dimension.table: tables.folders(dimension.table)
        for dimension in schemas.DIMENSIONS
    }


def get_changed_keys(before: dict, after: dict) -> set:
    return {key for key in before | after if before.get(key) != after.get(key)}


def compute_full_refresh_metrics(data_dir: str) -> list[tuple]:
    """Apply the edits in SQL week by week, recomputing every report from the full flat table after each week."""
    conn, metrics = duckdb.connect(), []
    conn.sql("SET TimeZone = 'UTC'")
    for table in schemas.STAR_SCHEMAS:
        conn.read_parquet(table_path(data_dir, table)).create(table)
    conn.read_parquet(table_path(data_dir, "row_edits")).create("all_edits")
    week_expr = "date_trunc('week', edited_at)::DATE"
    for (week_start,) in conn.sql(
        f"SELECT DISTINCT {week_expr} FROM all_edits ORDER BY 1"
    ).fetchall():
        conn.sql(
            f"CREATE OR REPLACE TABLE row_edits AS FROM all_edits WHERE {week_expr} = '{week_start}'"
        )
        for table in schemas.STAR_SCHEMAS:
            conn.sql(
                f"CREATE OR REPLACE TABLE next_{table} AS {warehouse_sql.with_edits_applied(f'FROM {table}')}"
            )
        for table in schemas.STAR_SCHEMAS:
            conn.sql(f"CREATE OR REPLACE TABLE {table} AS FROM next_{table}")
        conn.sql(
            f"CREATE OR REPLACE TABLE flat_products AS {warehouse_sql.PUBLISH_WAREHOUSE_FILES}"
        )
        for report_name in TOTALS_REPORT_BUILDERS:
            report = conn.sql(getattr(reports_sql, report_name.upper()))
            for row in (
                dict(zip(report.columns, values)) for values in report.fetchall()
            ):
                keys = (
                    week_start,
                    report_name,
                    row.pop("source_name", None),
                    row.pop(next(iter(row))),
                )
                row.pop("alert", None)
                metrics += [
                    (*keys, metric, None if value is None else float(value))
                    for metric, value in row.items()
                ]
    return metrics


def test_incremental_reports_match_full_refresh_after_each_week(spark, data_dir):
    expected = compute_full_refresh_metrics(data_dir)
    assert {row[1] for row in expected} == set(TOTALS_REPORT_BUILDERS)
    assert_same_rows(
        collect_sorted_tuples(warehouse.maintain_reports(spark, data_dir)), expected
    )


def test_edits_only_write_affected_partitions_and_dimensions(
    spark, make, stored, monkeypatch
):
    def apply_and_get_changed_keys(job, *edits) -> set:
        folders_before = folders(spark, stored)
        job(spark, make(schemas.ROW_EDIT, *edits), stored)
        return get_changed_keys(folders_before, folders(spark, stored))

    initial_folders = folders(spark, stored)
    assert (
        apply_and_get_changed_keys(
            maintenance.update_products, edit(1, "update", 404, price=1)
        )
        == set()
    )
    assert apply_and_get_changed_keys(
        maintenance.update_products, edit(2, "update", 1, category_id=1)
    ) == {0, 1}
    assert folders(spark, stored)[1][:-1] == initial_folders[1]
    deletes = edit(3, "delete", 9), edit(4, "delete", table="brands", brand_id=2)
    assert apply_and_get_changed_keys(maintenance.delete_rows, *deletes) == {
        2,
        "brands",
    }

    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    assert apply_and_get_changed_keys(
        maintenance.insert_products, edit(5, "insert", category_id=1)
    ) == {1}
    assert len(folders(spark, stored)[1]) == 1
    products_df = open_warehouse(spark, stored).read("products")["products"]
    assert collect_sorted_tuples(products_df, "id", "category_id") == list(
        enumerate([1, 0, 0, 1, 1, 1, 2, 2, 1], 1)
    )


def test_upsert_rewrites_one_partition_and_merges_spelling_variants(
    spark, make, stored
):
    initial_folders = folders(spark, stored)
    offer = {
        "source": "SHOP_A",
        "name": "Son",
        "brand": "lua",
        "category": "B",
        "price": 5,
        "scraped_at": "2026-02-01",
    }
    products_df, _ = maintenance.upsert_catalog(
        spark, make(schemas.CATALOG, offer), stored, merge_spellings=True
    )
    assert collect_sorted_tuples(
        products_df.filter("outcome != 'kept'"), "id", "brand_id", "price"
    ) == [(5, 1, 5)]
    assert get_changed_keys(initial_folders, folders(spark, stored)) & {0, 1, 2} == {1}


def test_reports_update_atomically_per_batch_and_retain_version_history(
    spark, make, stored, monkeypatch
):
    def read_price_ranges(version: int | None = None) -> list[tuple]:
        return [
            row[1:]
            for row in collect_sorted_tuples(
                show_maintained_report(spark, "price_range", stored, version).rows
            )
        ]

    def fail_on_report_write(layout, df, folder):
        if folder.endswith(CORE_REPORTS):
            raise InterruptedError
        return original_write(layout, df, folder)

    original_write = Unpartitioned.write
    initial_folders = folders(spark, stored)
    first_summary = maintain_reports(spark, make(schemas.ROW_EDIT), stored).summary
    initial_ranges = [("A", 10, 30, 20), ("B", 40, 60, 50), ("C", 70, 90, 80)]
    deletes = (edit(product_id, "delete", product_id) for product_id in (1, 4, 5, 6))
    batch_df = make(
        schemas.ROW_EDIT,
        *deletes,
        edit(7, "update", 3, price=21),
        edit(8, "insert", brand_id=404),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Unpartitioned, "write", fail_on_report_write)
        maintain_reports(spark, batch_df, stored)
    assert (
        first_summary["rebuilt"]
        and read_price_ranges() == initial_ranges
        and folders(spark, stored) == initial_folders
    )

    # Overwrite the prices in the unaffected category so that recomputing it would change the report.
    (unaffected_folder,) = initial_folders[2]
    tampered_df = make(
        schemas.FACT,
        *(
            {"id": product_id, "source_id": 1, "brand_id": 1, "price": 1}
            for product_id in (7, 8, 9)
        ),
    )
    tampered_df.drop("category_id").write.parquet(
        str(Path(stored, unaffected_folder)), "overwrite"
    )
    second_summary = maintain_reports(spark, batch_df, stored).summary
    assert (
        second_summary.items()
        > {"rebuilt": False, "deleted": 4, "updated": 1, "refused": 1}.items()
    )
    assert (
        read_price_ranges() == [("A", 20, 21, 21), initial_ranges[2]]
        and read_price_ranges(first_summary["version"]) == initial_ranges
    )
    assert get_changed_keys(initial_folders, folders(spark, stored)) == {0, 1}
    assert (
        maintain_reports(spark, batch_df, stored).summary["version"]
        == second_summary["version"]
    )

    open_warehouse(spark, stored).commit(
        replace={"categories": make(schemas.STAR_SCHEMAS["categories"], (0, "Z"))}
    )
    with pytest.raises(ValueError, match="not made by maintain_reports"):
        read_price_ranges()
    assert maintain_reports(spark, batch_df, stored).summary[
        "rebuilt"
    ] and read_price_ranges() == [("Z", 20, 21, 21)]
