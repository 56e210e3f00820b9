"""Tests for physical plan properties (pruning, pushdown, shuffles) that results on small tables cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfline import schemas
from shelfline.operators import (
    capture,
    categories,
    cleaning,
    dedupe,
    discovery,
    enrichment,
    history,
    listings,
    product_pages,
    reports,
    summaries,
)
from shelfline.plans import ingest
from shelfline.sources.parquet import read_table
from shelfline.sources.stored_reports import REPORTS
from tests.building import get_physical_plan, settings


@pytest.fixture
def table(spark, sample_dir):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        yield lambda name: read_table(spark, sample_dir, name)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def find_file_scans(plans: list[str], folder: str) -> list[str]:
    return [
        scan
        for plan in plans
        for scan in re.findall(r"FileScan .*", plan)
        if folder in scan
    ]


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize("name", REPORTS)
def test_report_prunes_columns_and_has_no_joins(table, name):
    plan = get_physical_plan(REPORTS[name].compute(table("flat_products")))
    assert len(get_scanned_columns(plan)) <= 6 < len(schemas.FLAT)
    assert not re.search("Join|CartesianProduct|Python", plan)


def test_report_filters_are_pushed_down(table):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*",
        get_physical_plan(reports.price_range(table("flat_products"))),
    )
    assert (
        "GreaterThan(price,0)" in pushed_filters and "In(source_name" in pushed_filters
    )


def test_clean_catalog_partially_aggregates_before_single_shuffle(table):
    catalog_df = cleaning.clean_catalog(table("raw_catalog"), table("category_rules"))
    _, before_shuffle = get_physical_plan(catalog_df).split(" Exchange")
    assert "partial_min_by" in before_shuffle


def test_map_categories_uses_single_lookup_join_and_allows_predicate_pushdown(table):
    plan = get_physical_plan(
        categories.map_categories(table("raw_catalog"), table("category_rules")).filter(
            "row_no = 5"
        )
    )
    assert (
        "EqualTo(row_no,5)" in plan
        and plan.count("Join") == 1
        and "java_method" not in plan
    )


@pytest.mark.parametrize(
    "operator", [listings.crawl_completeness, discovery.extract_sitemap_links]
)
def test_body_is_not_shuffled_when_only_ids_or_links_are_needed(table, operator):
    after_first_shuffle, _ = get_physical_plan(operator(table("payloads"))).rsplit(
        "Exchange", 1
    )
    assert "body" not in after_first_shuffle


def test_price_history_computes_changes_once(table):
    plan = get_physical_plan(history.price_history(table("sightings")))
    assert plan.count("FileScan") == 2 and plan.count(" Exchange") == 3


def test_deep_ingest_rerun_scans_only_key_columns_of_existing_output(
    spark, table, written_plans, out
):
    options = {"with_detail": False, "with_reviews": False, "max_pages": 1}
    ingest.ingest_deep_products(spark, table("payloads"), out, **options)
    written_plans.clear()
    ingest.ingest_deep_products(spark, table("payloads"), out, **options)
    *new_record_plans, final_write_plan = written_plans
    assert get_scanned_columns("\n".join(find_file_scans(new_record_plans, out))) == {
        "source",
        "product_id",
    }
    assert "Exchange" not in final_write_plan


def test_catalog_summary_prunes_nested_columns(table):
    plan = get_physical_plan(
        summaries.compute_brand_stats(
            dedupe.consolidate_by_priority(table("sightings"))
        )
    )
    assert get_scanned_columns(plan) == {
        "seq",
        "dataset",
        "source",
        "product_id",
        "brand",
        "price",
    }


@pytest.mark.parametrize(
    ("operator", "source"),
    [
        (enrichment.latest_reviews, "payloads"),
        (product_pages.extract_embedded_json, "payloads"),
        (capture.profile_json, "capture_log"),
    ],
)
def test_json_body_is_parsed_once_without_python_udfs(table, operator, source):
    plan = get_physical_plan(operator(table(source)))
    assert (
        plan.count("parseJson") == 1
        and plan.count("Exchange") == 1
        and "Python" not in plan
    )
