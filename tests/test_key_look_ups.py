import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.plans import maintenance
from shelfline.scaling import pruning
from shelfline.sources import warehouse
from shelfline.sources.parquet import read_max_from_footers, table_path
from tests.building import (
    make_arrow_table,
    edit,
    get_physical_plan,
    settings,
    write_tables,
)
from tests.comparing import collect_sorted_tuples

NUM_PRODUCTS = 200_000
LOWEST, HIGHEST = -(2**63), 2**63 - 1

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a warehouse from unsorted products whose ids interleave across four categories, one of them null."""
    key_exprs = "nullif(id % 4, 3) as category_id", "2 * (id % 50) as brand_id"
    products = (
        spark.range(1, NUM_PRODUCTS + 1)
        .selectExpr("id", *key_exprs)
        .orderBy(F.hash("id"))
        .to(schemas.FACT)
    )
    handled_edits = spark.range(NUM_PRODUCTS).selectExpr(
        "'products' as target_table", "id as edit_id"
    )
    tables = warehouse.open_warehouse(spark, str(tmp_path_factory.mktemp("large")))
    tables.commit(
        replace={"products": products, warehouse.HANDLED_EDITS: handled_edits}
    )
    return tables


def count_scanned_rows(df: DataFrame) -> int:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.toArrow()
        leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def test_covering_ranges_include_all_keys_with_minimal_total_width():
    rng = random.Random(1)
    assert pruning.compute_covering_ranges([], 3) == []
    for _ in range(200):
        keys, limit = sorted(
            set(rng.choices(range(-20, 20), k=rng.randint(1, 9)))
        ), rng.randint(1, 4)
        ranges = pruning.compute_covering_ranges(keys + keys[::-1], limit)
        assert len(ranges) <= limit and all(
            any(low <= key <= high for low, high in ranges) for key in keys
        )
        gaps = [
            next_key - prev_key - 1 for prev_key, next_key in itertools.pairwise(keys)
        ]
        max_excluded = max(
            map(sum, itertools.combinations(gaps, min(limit - 1, len(gaps))))
        )
        assert (
            sum(high - low + 1 for low, high in ranges)
            == keys[-1] - keys[0] + 1 - max_excluded
        )


@pytest.mark.parametrize("bounds", [{}, {"MAX_RANGES": 2}, {"MAX_LISTED_KEYS": 2}])
def test_pruning_keeps_all_matches_regardless_of_key_count(make, monkeypatch, bounds):
    for name, bound in bounds.items():
        monkeypatch.setattr(pruning, name, bound)
    df = make("id long", *((key,) for key in (None, LOWEST, *range(-5, 30), HIGHEST)))
    keys = [(LOWEST,), (-3,), (7,), (8,), (20,), (HIGHEST,)]
    assert set(keys) <= set(
        collect_sorted_tuples(
            pruning.prune_by_keys(df, id=make("id long", *keys, *keys, (None,)))
        )
    )
    assert pruning.prune_by_keys(df, id=make("id long", (None,))).isEmpty()


def test_sparse_id_lookup_scans_few_parquet_pages(make, large):
    ids = [
        (key,)
        for start in (1, 90_001, NUM_PRODUCTS - 5)
        for key in range(start, start + 6)
    ]
    matched_df = warehouse.read_products_by_id(
        large, make("id long", *ids, (None,), (HIGHEST,))
    )
    assert collect_sorted_tuples(matched_df, "id") == ids
    assert 0 < count_scanned_rows(matched_df) <= 3 * 4 * 2000
    assert (
        count_scanned_rows(
            warehouse.read_products_by_id(large, make("id long", (90_001,)))
        )
        == 2000
    )


def test_late_arriving_edit_does_not_trigger_full_history_scan(make, large):
    edits = make(
        schemas.ROW_EDIT,
        edit(5, "delete"),
        edit(5, "delete", table="brands"),
        edit(NUM_PRODUCTS, "delete"),
    )
    unhandled_edits = warehouse.get_unhandled_edits(edits, large)
    assert collect_sorted_tuples(unhandled_edits, "edit_id", "target_table") == [
        (5, "brands"),
        (NUM_PRODUCTS, "products"),
    ]
    assert 0 < count_scanned_rows(unhandled_edits) <= NUM_PRODUCTS / 10


def test_dimension_delete_prunes_product_scan_by_foreign_key(make, large):
    def count_scanned_for_delete(table: str, **key: int) -> int:
        edits = make(schemas.ROW_EDIT, edit(1, "delete", table=table, **key))
        return count_scanned_rows(
            warehouse.prune_products_by_dimension_edits(large.read()["products"], edits)
        )

    assert (
        count_scanned_for_delete("categories", category_id=1, brand_id=2)
        == NUM_PRODUCTS / 4
    )
    assert count_scanned_for_delete("brands", brand_id=7) == 0


def test_max_id_is_read_from_parquet_footers(spark, large, out):
    assert (
        large.highest_key("products", "id") == NUM_PRODUCTS
        and large.highest_key("brands", "id") == 0
    )
    spark.range(-9, -2).write.parquet(f"{out}/negative")
    spark.range(0).write.parquet(f"{out}/empty")
    max_id_df = read_max_from_footers(spark, [f"{out}/negative", f"{out}/empty"], "id")
    assert max_id_df.collect() == [
        (-3,)
    ] and "PushedAggregation: [MAX(id)]" in get_physical_plan(max_id_df)
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_new_ids_continue_after_imported_files_without_statistics_and_prior_inserts(
    spark, make, tmp_path, out
):
    star_dir = write_tables(tmp_path / "star")
    pq.write_table(
        make_arrow_table(schemas.FACT, [{"id": 40}]),
        table_path(star_dir, "products"),
        write_statistics=False,
    )
    for edit_id in (1, 2):
        result = maintenance.insert_products(
            spark,
            make(schemas.ROW_EDIT, edit(edit_id, "insert", price=5)),
            out,
            star_dir,
        )
    assert collect_sorted_tuples(result.rows, "id") == [(40,), (41,), (42,)]
