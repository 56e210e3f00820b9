import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from shelfline.scaling import graph, joins, ordering, workspace
from tests.building import get_physical_plan
from tests.comparing import collect_sorted_tuples
from tests.plain_python import components


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "case when id % 3 = 0 then 0 when id % 6 > 1 then id % 997 end as key"
    return spark.range(0, 12_000, numPartitions=16).selectExpr(
        "id", key_expr, "nullif(id % 5, 0) as value"
    )


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(collect_sorted_tuples(df.select(spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, at_scale, skewed, how):
    lookup_df = spark.range(0, 1200, 2).selectExpr(
        "int(id % 900) as key", "id as label"
    )
    assert collect_sorted_tuples(
        joins.skew_safe_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, ["key"], how))


def test_salted_join_distributes_identical_rows_across_partitions(
    spark, at_scale, skewed
):
    keys_df = skewed.select("key")
    lookup_df = spark.range(1000).toDF("key")
    assert get_max_partition_share(keys_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_share(joins.skew_safe_join(keys_df, lookup_df, ["key"])) < 0.2
    )


def test_small_lookup_is_broadcast(spark, skewed):
    plan = get_physical_plan(
        joins.skew_safe_join(skewed, spark.range(1000).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full join"):
        joins.skew_safe_join(skewed, skewed, ["key"], "full")


def test_null_safe_anti_join_treats_null_keys_as_equal(make, at_scale):
    df = make(
        "a string, b string",
        ("x", None),
        ("x", None),
        (None, "x"),
        ("y", None),
        ("y", None),
    )
    existing_df = make("a string, b string", ("x", None), ("x", None))
    assert collect_sorted_tuples(
        joins.null_safe_anti_join(df, existing_df, ["a", "b"])
    ) == [(None, "x"), ("y", None), ("y", None)]


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    _, pre_shuffle_plan = get_physical_plan(
        ordering.first_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_row_numbers_follow_global_order_across_partitions(at_scale, skewed):
    order_by = [desc_nulls_last("key"), "id"]
    expected_df = skewed.withColumn(
        "place", row_number().over(Window.orderBy(*order_by))
    )
    assert collect_sorted_tuples(
        ordering.add_row_numbers(skewed, "place", order_by)
    ) == collect_sorted_tuples(expected_df)


def test_duplicate_rows_get_consecutive_row_numbers(skewed):
    sparse_df = skewed.filter("id < 10 or id > 9000").select("value")
    assert collect_sorted_tuples(ordering.add_row_numbers(sparse_df, "n"), "n") == [
        (n,) for n in range(1, sparse_df.count() + 1)
    ]


def test_running_aggregates_across_blocks_match_per_key_window(at_scale, skewed):
    partitioned_df = ordering.range_partition(skewed, ["key", "id"])
    assert partitioned_df.filter("key = 0").select("_block").distinct().count() > 2

    predicate = "id % 7 > 0 and id not between 2000 and 9000"
    window = Window.partitionBy("key").orderBy("id")
    preceding_sum = zeroifnull(
        F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    expected_df = skewed.filter(predicate).withColumns(
        {"total": preceding_sum, "last": lag("value").over(window)}
    )
    result_df = ordering.add_running_aggregates(
        partitioned_df.filter(predicate),
        ["key"],
        {"total": col("value")},
        {"last": col("value")},
    )
    assert collect_sorted_tuples(
        result_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_connected_components_handles_chains_hubs_and_cycles(make):
    shuffled_nodes = random.Random(2).sample(range(100, 200), 100)
    edges = [
        *pairwise(range(70)),
        *pairwise(shuffled_nodes),
        *((999, n) for n in range(300, 400)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (500, 500)]
    expected = sorted(
        (node, min(component))
        for node, component in components(edges).items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            graph.connected_components(make("node long, other long", *edges))
        )
        == expected
    )


def test_shortest_paths_handles_long_chains_shortcuts_and_cycles(make):
    edges = [*pairwise(range(40)), (3, 9), (30, 20), (7, 7), (50, 5), (0, 1)]
    expected = []
    for start in {src for src, _ in edges}:
        distances, frontier = {start: 0}, [start]
        for node in frontier:
            unvisited_neighbors = {dst for src, dst in edges if src == node} - set(
                distances
            )
            distances |= dict.fromkeys(unvisited_neighbors, distances[node] + 1)
            frontier.extend(unvisited_neighbors)
        expected += [
            (start, end, distance)
            for end, distance in distances.items()
            if end != start
        ]
    assert collect_sorted_tuples(
        graph.shortest_paths(make("start int, end int", *edges, (None, 1)))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("rows", "is_shuffled"), [(10, False), (100_000, True), (10**12, False)]
)
def test_spread_repartitions_only_medium_sized_input(spark, rows, is_shuffled):
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange" in get_physical_plan(workspace.spread(spark.range(rows), "id"))
    ) == (is_shuffled and has_multiple_cores)


def test_materialize_uses_checkpoint_dir_and_staging_is_cleaned_up(spark, skewed):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in workspace.materialize(skewed).inputFiles()
    )
    with pytest.raises(InterruptedError), workspace.staging_folder(
        spark
    ) as staging_dir:
        assert workspace.materialize(skewed, staging_dir).count() == 12_000
        raise InterruptedError
    assert staging_dir.startswith(checkpoint_dir) and not Path(staging_dir).exists()


def test_staged_by_preserves_partition_count_and_cleans_up(spark, skewed):
    conf_keys = (
        "spark.sql.files.openCostInBytes",
        "spark.sql.maxConcurrentOutputFileWriters",
    )
    original_conf = [*map(spark.conf.get, conf_keys)]
    df = skewed.selectExpr("id", "cast(value as string) as kind")
    with workspace.staged_by(df, "kind", ["1", "2", "absent"]) as staged_df:
        assert collect_sorted_tuples(staged_df) == collect_sorted_tuples(
            df.filter("kind in ('1', '2')")
        )
        assert (
            staged_df.filter("kind = '1'").rdd.getNumPartitions()
            == df.rdd.getNumPartitions()
        )
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert staged_file.exists()
    assert (
        not staged_file.exists() and [*map(spark.conf.get, conf_keys)] == original_conf
    )


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://localhost:7077"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(stub_session)
