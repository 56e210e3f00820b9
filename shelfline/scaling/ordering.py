"""Ranking, row numbering and running totals that never shuffle a whole table or group into a single task."""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelfline.scaling.workspace import materialize

SortOrder = Sequence[Column | str]

BLOCK_COL = "_block"
POSITION_COL = "_position"
# `monotonically_increasing_id` stores the zero-based row index within a partition in its lower 33 bits.
_POSITIONS_PER_BLOCK = 1 << 33


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `place`.

    Spark applies the limit to each input partition before the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles at most `n` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in sort order. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order, 1).drop("place")


def top(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows overall, with their 1-based rank in a leading `place` column.

    The limit is applied first, so the unpartitioned window processes at most `n` rows.
    """
    return (
        df.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def range_partition(
    df: DataFrame, order: SortOrder = (), staging: str | None = None
) -> DataFrame:
    """Range-partition the rows into similarly sized blocks, adding `BLOCK_COL` and an increasing `POSITION_COL`.

    Block boundaries can fall anywhere in the sort order, so a hot key spans multiple blocks. The result is
    materialized because range bounds are sampled and could change on recomputation. Without `order`, the existing
    partitions are used as blocks.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = df.withColumns(
        {BLOCK_COL: spark_partition_id(), POSITION_COL: monotonically_increasing_id()}
    )
    return materialize(indexed_df, staging)


def add_row_numbers(
    df: DataFrame, output_col: str, order: SortOrder = (), staging: str | None = None
) -> DataFrame:
    """Add consecutive row numbers starting at 1. The rows are not shuffled unless `order` is given."""
    partitioned_df = range_partition(df, order, staging)
    # Collect one count per Spark partition, as `zipWithIndex` does.
    block_sizes = dict(partitioned_df.groupBy(BLOCK_COL).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=1,
    )
    block_offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), BLOCK_COL
    )
    return partitioned_df.withColumn(
        output_col, block_offset + col(POSITION_COL) % _POSITIONS_PER_BLOCK
    ).drop(BLOCK_COL, POSITION_COL)


def add_running_aggregates(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    lags: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running `sums` and `maxima` per key, excluding the current row, and `lags` from the key's previous row.

    `partitioned_df` must come from `range_partition` with a sort order that starts with `keys`, and may have been
    filtered since. Windows are evaluated within each block, then combined with the key's carryover from earlier blocks.
    """
    lags, maxima = lags or {}, maxima or {}
    df = partitioned_df.withColumns(
        {"_slice": struct(BLOCK_COL, *keys), **sums, **lags, **maxima}
    )
    block_window = Window.partitionBy("_slice").orderBy(POSITION_COL)
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first_in_block = F.row_number().over(block_window) == 1
    carryover = col("_carried")
    sum_cols = {
        name: zeroifnull(F.sum(name).over(preceding_rows)) + zeroifnull(carryover[name])
        for name in sums
    }
    lag_cols = {
        name: when(is_first_in_block, carryover[name]).otherwise(
            lag(name).over(block_window)
        )
        for name in lags
    }
    max_cols = {
        name: greatest(F.max(name).over(preceding_rows), carryover[name])
        for name in maxima
    }
    # Only a block's first key can continue from an earlier block, so there is at most one carryover row per block.
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    carryover_df = broadcast(_compute_block_carryover(df, keys, agg_funcs, list(lags)))
    return (
        df.join(carryover_df, "_slice", "left")
        .withColumns(sum_cols | lag_cols | max_cols)
        .drop("_slice", "_carried")
    )


def _compute_block_carryover(
    df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    lag_names: Sequence[str],
) -> DataFrame:
    block_aggs_df = df.groupBy(BLOCK_COL, *keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        *(max_by(name, POSITION_COL).alias(name) for name in lag_names),
    )
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_COL)
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = struct(
        *(
            agg_func(name).over(preceding_blocks).alias(name)
            for name, agg_func in agg_funcs.items()
        ),
        *(lag(name).over(key_window).alias(name) for name in lag_names),
    )
    carryover = when(F.row_number().over(key_window) > 1, preceding_aggs)
    return block_aggs_df.select(
        struct(BLOCK_COL, *keys).alias("_slice"), carryover.alias("_carried")
    ).dropna(subset="_carried")
