"""Joins from a large, possibly skewed table to a lookup table of any size."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from shelfline.scaling.workspace import estimate_size_bytes

# Only keys with more than this fraction of the rows are salted, so fewer than 1,000 hot keys are collected.
MIN_HOT_KEY_FRACTION = 0.001
# Salt buckets are hashed to partitions. Keeping them smaller than a partition evens out hash collisions.
_SALT_BUCKETS_PER_PARTITION = 4


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key in `df` to one task.

    If `lookup_df` is within the broadcast threshold, Spark is left to broadcast it. Otherwise the rows of `df` are
    counted per join key, unless the caller passes precomputed `counts` (the key columns and `count`). Each hot key is
    salted into buckets in proportion to its row count, and only the lookup rows of hot keys are replicated.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    if (
        can_broadcast(lookup_df)
        or (num_buckets := _salt_buckets_per_key(df, keys, counts)) is None
    ):
        return df.join(lookup_df, list(keys), how)

    # Hashing the partition id spreads even identical rows and, unlike a random salt, is stable across task retries.
    long_columns = [
        field.name for field in df.schema if isinstance(field.dataType, LongType)
    ]
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *long_columns), num_buckets)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_buckets_per_key(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None
) -> Column | None:
    """Return an expression for the number of salt buckets for each row's key, or None if there are no hot keys."""
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType.simpleString()) for key in keys)
    )
    total_buckets = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALT_BUCKETS_PER_PARTITION
    )
    key = key_hash.alias("key")
    counts = df.groupBy(key).count() if counts is None else counts.select(key, "count")
    shares_df = counts.select(
        "key", (col("count") / counts.agg(F.sum("count")).scalar()).alias("share")
    )
    hot_keys = dict(
        shares_df.filter(
            col("share") > max(MIN_HOT_KEY_FRACTION, 1 / total_buckets)
        ).collect()
    )
    if not hot_keys:
        return None
    buckets_by_key = map_from_arrays(
        lit(list(hot_keys)),
        lit([math.ceil(share * total_buckets) for share in hot_keys.values()]),
    )
    return when(key_hash.isin(*hot_keys), buckets_by_key[key_hash]).otherwise(1)


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows of `df` whose keys are not in `existing_df`, treating nulls as equal.

    Set `unique` to skip hot key detection when the keys of `df` are unique.
    """
    join_key = struct(*keys).alias("_key")
    keyed_df = df.select("*", join_key)
    existing_keys_df = existing_df.select(*keys).distinct().select(join_key)
    unmatched_df = (
        keyed_df.join(existing_keys_df, "_key", "anti")
        if unique
        else skew_safe_join(keyed_df, existing_keys_df, ["_key"], "anti")
    )
    return unmatched_df.drop("_key")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
