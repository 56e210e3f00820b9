"""Tests for edits to a category partition that spans many files, and for incremental report updates after them."""

import shutil
from pathlib import Path

import pytest

from shelfline import schemas
from shelfline.operators import report_totals
from shelfline.plans import maintenance
from shelfline.plans.report_upkeep import maintain_reports
from shelfline.sources import versions
from shelfline.sources.warehouse import (
    HANDLED_EDITS,
    open_warehouse,
    get_product_folders,
)
from tests.building import edit, settings
from tests.comparing import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def stored(spark, make, out) -> str:
    """Write a warehouse with ids 1 to 6,000 in category 0 (six files) and the next 1,000 in category 1.

    Each price is ten times the id. Product 1,500 uses an alternate spelling of the brand, and product 2,500
    references a brand that doesn't exist yet.
    """
    brand_expr = (
        "bigint(case id when 1500 then 2 when 2500 then 3 else 1 end) as brand_id"
    )
    columns = (
        "id",
        "1L as source_id",
        "bigint(id > 6000) as category_id",
        brand_expr,
        "10 * id as price",
    )
    star_tables = {
        "sources": make(schemas.STAR_SCHEMAS["sources"], (1, "shop_a")),
        "categories": make(schemas.STAR_SCHEMAS["categories"], (0, "A"), (1, "B")),
        "brands": make(schemas.STAR_SCHEMAS["brands"], (1, "Lụa"), (2, "LUA")),
        "products": spark.range(1, 7001).selectExpr(*columns).to(schemas.FACT),
    }
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        open_warehouse(spark, f"{out}/data/a star").commit(replace=star_tables)
    return f"{out}/data/a star"


def products(spark, path: str, version: int | None = None):
    return open_warehouse(spark, path, version=version).read("products")["products"]


def assert_totals_match_full_recompute(spark, path: str) -> None:
    tables = open_warehouse(spark, path)
    for name, expected_df in report_totals.compute_totals(
        tables.read(*schemas.STAR_SCHEMAS)
    ).items():
        assert collect_sorted_tuples(
            tables.read(name)[name], *expected_df.columns
        ) == collect_sorted_tuples(expected_df)


def test_edits_rewrite_only_affected_files(spark, make, stored):
    initial_files = set(products(spark, stored).inputFiles())
    maintenance.update_products(
        spark, make(schemas.ROW_EDIT, edit(1, "update", 2001, category_id=1)), stored
    )
    assert len(initial_files - set(products(spark, stored).inputFiles())) == 1
    maintenance.delete_rows(
        spark,
        make(schemas.ROW_EDIT, edit(2, "delete", 2002), edit(3, "delete", 6000)),
        stored,
    )
    assert len(initial_files - set(products(spark, stored).inputFiles())) == 2

    expected = [
        (key, int(key > 6000 or key == 2001))
        for key in range(1, 7001)
        if key not in (2002, 6000)
    ]
    assert (
        collect_sorted_tuples(products(spark, stored), "id", "category_id") == expected
    )
    assert products(spark, stored, version=1).count() == 7000


def test_small_parts_are_compacted_without_rewriting_large_part(
    spark, make, stored, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    initial_files = set(products(spark, stored).inputFiles())
    inserts = [edit(key, "insert", category_id=0) for key in range(3)]
    for count in (1, 2, 3):
        maintenance.insert_products(
            spark, make(schemas.ROW_EDIT, *inserts[:count]), stored
        )
    tables = open_warehouse(spark, stored)
    assert (
        len(get_product_folders(tables).by_category[0]) == 2
        and tables.parts(HANDLED_EDITS) <= 2
    )
    assert initial_files < set(products(spark, stored).inputFiles())
    assert collect_sorted_tuples(products(spark, stored), "id") == [
        (key,) for key in range(1, 7004)
    ]
    assert collect_sorted_tuples(
        tables.read(HANDLED_EDITS)[HANDLED_EDITS], "edit_id"
    ) == [(0,), (1,), (2,)]


def test_min_price_is_recomputed_from_untouched_files_after_delete(spark, make, stored):
    maintain_reports(
        spark,
        make(schemas.ROW_EDIT, *(edit(key, "delete", key) for key in range(1, 1001))),
        stored,
    )
    totals = open_warehouse(spark, stored).read("category_totals")["category_totals"]
    assert min(collect_sorted_tuples(totals, "min_price")) == (10_010,)
    assert_totals_match_full_recompute(spark, stored)


def test_reports_update_incrementally_from_files_and_dimensions_changed_by_other_jobs(
    spark, make, stored
):
    assert maintain_reports(spark, make(schemas.ROW_EDIT), stored).summary["rebuilt"]
    initial_files = set(products(spark, stored).inputFiles())
    maintenance.merge_brand_spellings(spark, stored)
    assert len(initial_files - set(products(spark, stored).inputFiles())) == 1
    maintenance.update_products(
        spark, make(schemas.ROW_EDIT, edit(1, "update", 1, price=25)), stored
    )
    open_warehouse(spark, stored).commit(
        append={"brands": make(schemas.STAR_SCHEMAS["brands"], (3, "Mây"))}
    )

    metrics, summary = maintain_reports(spark, make(schemas.ROW_EDIT), stored)
    assert not summary["rebuilt"]
    assert ("price_range", "shop_a", "A", "min_price", 20) in collect_sorted_tuples(
        metrics
    )
    assert_totals_match_full_recompute(spark, stored)


def test_reports_are_rebuilt_when_their_version_has_expired(spark, make, stored):
    maintain_reports(spark, make(schemas.ROW_EDIT), stored)
    tables = open_warehouse(spark, stored)
    (old_brands_dir,) = tables.folders("brands")
    tables.commit(replace={"brands": make(schemas.STAR_SCHEMAS["brands"], (2, "LUA"))})
    shutil.rmtree(Path(stored, old_brands_dir))
    assert maintain_reports(spark, make(schemas.ROW_EDIT), stored).summary["rebuilt"]
