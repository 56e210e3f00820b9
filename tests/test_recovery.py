"""Tests for incremental backup and restore. All file corruption is simulated."""

import os
from pathlib import Path

import pytest

from shelfline import schemas
from shelfline.plans import maintenance, recovery
from shelfline.sources.inputs import load_star
from shelfline.sources.parquet import read_star
from shelfline.sources.warehouse import (
    HANDLED_EDITS,
    open_warehouse,
    get_product_folders,
)
from tests.building import (
    list_data_files,
    edit,
    read_file_contents,
    get_records_read,
    write_tables,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def star(spark, tmp_path) -> dict:
    products = [
        {
            "id": product_id,
            "category_id": [None, 1, 2][product_id % 3],
            "price": product_id,
        }
        for product_id in range(9)
    ]
    return read_star(
        spark,
        write_tables(
            tmp_path / "star",
            brands=[{"id": 1, "brand_name": "Lụa"}],
            products=products,
        ),
    )


def corrupt_byte(path: Path, keep_checksum: bool) -> None:
    """Flip one bit in a file. Without the checksum file, the filesystem cannot detect the corruption."""
    original_stat = path.stat()
    content = bytearray(path.read_bytes())
    content[30] ^= 1
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    if not keep_checksum:
        path.with_name(f".{path.name}.crc").unlink()


def test_backup_is_incremental_and_restore_uses_latest_intact_run(
    spark, make, star, tmp_path, out
):
    def run_backup() -> tuple[str, list[tuple]]:
        partitions_df, summary = recovery.back_up_changes(
            spark, warehouse_dir, str(backup_dir)
        )
        return summary["run"], collect_sorted_tuples(
            partitions_df.filter("copied"), "table_name", "category_id"
        )

    warehouse_dir = f"{tmp_path}/live"
    backup_dir = tmp_path / "sao lưu"
    open_warehouse(spark, warehouse_dir).commit(replace=star)
    first_run, copied = run_backup()
    assert copied == [
        ("brands", None),
        ("products", None),
        ("products", 1),
        ("products", 2),
    ]
    first_run_files = read_file_contents(backup_dir / first_run)

    edits_df = make(
        schemas.ROW_EDIT,
        edit(1, "update", 0, price=None, market_price=0),
        edit(2, "update", 1, price=1),
    )
    maintenance.update_products(spark, edits_df, warehouse_dir)
    second_run, copied = run_backup()
    assert (
        copied == [(HANDLED_EDITS, None), ("products", None)]
        and read_file_contents(backup_dir / first_run) == first_run_files
    )

    (file_without_crc,), (file_with_crc, *_) = (
        list_data_files(backup_dir / second_run / table)
        for table in ("products", HANDLED_EDITS)
    )
    corrupt_byte(file_without_crc, keep_checksum=False)
    corrupt_byte(file_with_crc, keep_checksum=True)
    partitions_df, summary = recovery.verify_backups(spark, str(backup_dir))
    corrupt_partitions = collect_sorted_tuples(
        partitions_df.filter("NOT intact"), "run", "table_name", "category_id"
    )
    assert corrupt_partitions == [(second_run, *key) for key in copied]
    altered_files = {
        str(path.relative_to(backup_dir)): "altered"
        for path in (file_with_crc, file_without_crc)
    }
    assert summary == {
        "succeeded": False,
        "intact_runs": [first_run],
        "damaged_files": altered_files,
    }

    assert recovery.restore_warehouse(spark, str(backup_dir), out).summary[
        "passed_over"
    ] == [second_run]
    assert all(
        collect_sorted_tuples(df) == collect_sorted_tuples(star[table])
        for table, df in load_star(spark, out).items()
    )
    assert set(get_product_folders(open_warehouse(spark, out)).by_category) == {
        None,
        1,
        2,
    }

    (shared_file,) = list_data_files(
        backup_dir / first_run / "products" / "category_id=2"
    )
    shared_file.rename(shared_file.with_name("stray.parquet"))
    with pytest.raises(
        ValueError, match=f"{shared_file.name}': 'missing.*stray.parquet': 'unlisted"
    ):
        recovery.restore_warehouse(spark, str(backup_dir), f"{tmp_path}/nothing")
    assert not (tmp_path / "nothing").exists()


def test_backup_and_restore_support_hadoop_filesystems(spark, star, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.vault.link./safe", tmp_path.as_uri()
    )
    backup_dir = "viewfs://vault/safe/backups"
    target_dir = "viewfs://vault/safe/restored"
    summaries = [
        recovery.back_up_changes(spark, star, backup_dir, full=True).summary
        for _ in range(2)
    ]
    assert [summary["copied"] for summary in summaries] == [4, 4]

    (tmp_path / "backups" / summaries[1]["run"] / "run.json").write_text("[{")
    with pytest.raises(ValueError, match="run.json': 'altered"):
        recovery.restore_warehouse(
            spark, backup_dir, target_dir, run=summaries[1]["run"]
        )
    recovery.restore_warehouse(spark, backup_dir, target_dir, run=summaries[0]["run"])
    assert collect_sorted_tuples(
        load_star(spark, target_dir)["products"]
    ) == collect_sorted_tuples(star["products"])


def test_change_detection_does_not_scan_append_only_partitions(
    spark, make, tmp_path, out
):
    rows = [{"id": i // 4, "category_id": [None, 1][i % 2]} for i in range(2000)]
    appended_rows = [rows[0], rows[0], rows[1], {"id": None, "category_id": 2}]
    warehouse_dir = f"{tmp_path}/live"
    backup_dir = f"{tmp_path}/backups"
    open_warehouse(spark, warehouse_dir).commit(
        replace={"products": make(schemas.FACT, *rows)}
    )
    recovery.back_up_changes(spark, warehouse_dir, backup_dir)
    empty_df = make(schemas.STAR_SCHEMAS["brands"])
    open_warehouse(spark, warehouse_dir).commit(
        append={"products": make(schemas.FACT, *appended_rows), "brands": empty_df}
    )

    records_read_before = get_records_read(spark)
    partitions_df = recovery.back_up_changes(spark, warehouse_dir, backup_dir).rows
    assert get_records_read(spark) - records_read_before < 2.1 * len(rows)
    assert collect_sorted_tuples(
        partitions_df.filter("copied"), "category_id", "num_rows"
    ) == [(None, 1002), (1, 1001), (2, 1)]
    recovery.restore_warehouse(spark, backup_dir, out)
    assert collect_sorted_tuples(
        load_star(spark, out)["products"]
    ) == collect_sorted_tuples(make(schemas.FACT, *rows, *appended_rows))
