"""Tests for the jobs that turn a raw export into stored reports."""

from pathlib import Path

import pytest

from shelfline import schemas
from shelfline.plans import cleaning, reporting
from shelfline.queries import cleaning_sql, reports_sql
from shelfline.sources.delimited import write_flat_tsv
from shelfline.sources.parquet import read_table, table_path
from tests.building import (
    CATEGORY_RULES,
    read_csv_records,
    csv_records,
    read_file_contents,
    read_json_lines,
)
from tests.comparing import assert_matches_sql, run_sql, collect_sorted_tuples


def test_clean_catalog_writes_sorted_csv_and_reconciles_row_counts(
    spark, at_scale, odd_dir, out
):
    catalog_df, summary = cleaning.clean_catalog(
        spark,
        table_path(odd_dir, "raw_catalog"),
        table_path(odd_dir, "category_rules"),
        out,
    )
    rows = csv_records(f"{out}/csv")
    sort_keys = [(row["source"], row["category"], row["name"]) for row in rows]
    assert list(
        rows[0]
    ) == schemas.CATALOG.names and sort_keys == collect_sorted_tuples(
        catalog_df, "source", "category", "name"
    )

    audit = summary["audit"]
    validation = summary["validation"]
    assert audit == dict(run_sql(odd_dir, cleaning_sql.CLEANING_AUDIT)[1]) and all(
        audit.values()
    )
    dropped_count = sum(
        total for metric, total in audit.items() if metric.startswith("dropped_")
    )
    assert (
        audit["input_rows"]
        == audit["output_rows"] + audit["duplicate_rows_removed"] + dropped_count
    )
    assert (
        validation["rows"] == len(rows)
        and validation["duplicate_keys_remaining"]
        == validation["service_spa_remaining"]
        == 0
    )
    category_counts = [
        record["total"]
        for record in read_json_lines(f"{out}/validation")
        if record["metric"] == "category_count"
    ]
    assert category_counts == sorted(category_counts, reverse=True) and sum(
        category_counts
    ) == len(rows)


def test_each_report_uses_its_configured_format_and_sort_order(
    spark, at_scale, make, out
):
    sales = [
        ("shop_b", "Môi", 10),
        ("shop_a", "Da, Mặt", 2_000_000),
        ("shop_a", "Môi", 200_000),
    ]
    common_fields = {
        "market_price": 3_000_000,
        "sold_count": 1,
        "discount_percent": 5.0,
        "brand_name": "Lụa",
    }
    rows = (
        common_fields | dict(zip(("source_name", "category_name", "price"), sale), id=n)
        for n, sale in enumerate(sales)
    )
    report_names = ["price_band_demand", "price_gap", "category_winner", "bcg_matrix"]
    counts_df, _ = reporting.refresh_reports(
        spark, make(schemas.FLAT, *rows), out, report_names
    )

    assert (
        dict(collect_sorted_tuples(counts_df)) == dict(zip(report_names, (3, 3, 2, 3)))
        and len(list(Path(out).iterdir())) == 4
    )
    assert [row["price_bucket"] for row in csv_records(f"{out}/price_band_demand")] == [
        "<100k",
        "100k-300k",
        ">1M",
    ]
    expected_gaps = [
        ["shop_a", "Môi", "2800000"],
        ["shop_a", "Da, Mặt", "1000000"],
        ["shop_b", "Môi", "2999990"],
    ]
    assert read_csv_records(f"{out}/price_gap") == expected_gaps
    assert sorted(read_csv_records(f"{out}/category_winner", "\t")) == [
        ["Da, Mặt", "Lụa", "1"],
        ["Môi", "Lụa", "2"],
    ]
    assert len(read_csv_records(f"{out}/bcg_matrix/bcg_group=star", "\t")) == 3
    assert set(
        collect_sorted_tuples(reporting.dashboard_charts(spark, out).rows, "chart")
    ) == {("price_band_demand",)}


def test_run_report_accepts_tsv_input(spark, odd_dir, tmp_path, out):
    write_flat_tsv(read_table(spark, odd_dir, "flat_products"), f"{tmp_path}/flat")
    for _ in range(2):
        report_df, _ = reporting.run_report(spark, "price_gap", f"{tmp_path}/flat", out)
    assert_matches_sql(report_df, odd_dir, reports_sql.PRICE_GAP)


def test_unknown_report_raises_before_writing_output(spark, make, out):
    with pytest.raises(ValueError, match="price_gaps"):
        reporting.refresh_reports(
            spark, make(schemas.FLAT), out, ["oos_rate", "price_gaps"]
        )
    assert not Path(out).exists()


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, odd_dir, out, monkeypatch
):
    def run_pipeline():
        raw_path = table_path(odd_dir, "raw_catalog")
        rules_path = table_path(odd_dir, "category_rules")
        return reporting.raw_catalog_to_reports(spark, raw_path, rules_path, out)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reporting, "denormalize", raise_interrupted)
        run_pipeline()
    completed_files = read_file_contents(out)

    report_df, counts = run_pipeline()
    assert completed_files and completed_files.items() < read_file_contents(out).items()
    assert (
        counts["raw_rows"]
        > counts["clean_rows"]
        >= counts["fact_rows"]
        == counts["flat_rows"]
    )
    assert_matches_sql(report_df, odd_dir, cleaning_sql.RAW_CATALOG_TO_REPORTS)


def test_changed_input_raises_instead_of_returning_stale_report(
    spark, make, tmp_path, out
):
    def run_pipeline():
        return reporting.raw_catalog_to_reports(
            spark, str(export_path), make(schemas.CATEGORY_RULE, *CATEGORY_RULES), out
        )

    export_path = tmp_path / "raw.csv"
    export_path.write_text("source,name,price\nshop_a,Son,50\n")
    assert (
        collect_sorted_tuples(run_pipeline().rows)
        == collect_sorted_tuples(run_pipeline().rows)
        != []
    )
    export_path.write_text("source,name,price\nshop_a,Son,500\n")
    with pytest.raises(ValueError, match="other input"):
        run_pipeline()
