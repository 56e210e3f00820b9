"""Predicate pushdown for looking up a few integer keys in a large Parquet table without a full scan.

Spark does not push joins down into a scan, but it does push down literal range predicates, which let it skip
partitions, row groups and pages. The keys are therefore covered by a few ranges first, and the join only has to
discard the false positives within those ranges.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shelfline.scaling.joins import can_broadcast

# Maximum number of keys to collect to the driver. Larger key sets fall back to a single min/max range.
MAX_LISTED_KEYS = 100_000
MAX_RANGES = 128


def prune_by_keys(rows: DataFrame, **keys: DataFrame) -> DataFrame:
    """Filter to rows where any named column matches a value in its key DataFrame, possibly with false positives.

    Nulls never match. A table within the broadcast threshold is cheaper to scan than to prune, so it is returned as is.
    """
    if can_broadcast(rows):
        return rows
    predicate = lit(False)
    for column, keys_df in keys.items():
        predicate |= _build_range_predicate(keys_df.select(column).dropna(), column)
    return rows.filter(predicate)


def compute_covering_ranges(keys: Iterable[int], limit: int) -> list[tuple[int, int]]:
    """Return at most `limit` sorted, inclusive ranges that cover all keys and as few other values as possible."""
    sorted_keys = sorted(set(keys))
    if not sorted_keys:
        return []
    gaps = {i: sorted_keys[i] - sorted_keys[i - 1] for i in range(1, len(sorted_keys))}
    largest_gap_indices = sorted(
        (i for i, gap in gaps.items() if gap > 1), key=gaps.get, reverse=True
    )[: limit - 1]
    split_indices = sorted(largest_gap_indices)
    return [
        (sorted_keys[start], sorted_keys[end - 1])
        for start, end in zip([0, *split_indices], [*split_indices, len(sorted_keys)])
    ]


def _build_range_predicate(keys: DataFrame, column: str) -> Column:
    collected_keys = [key for (key,) in keys.distinct().take(MAX_LISTED_KEYS + 1)]
    if len(collected_keys) > MAX_LISTED_KEYS:
        ranges = keys.agg(F.min(column), F.max(column)).collect()
    else:
        ranges = compute_covering_ranges(collected_keys, MAX_RANGES)
    # Equality predicates also enable row group dictionary filtering. Using SQL text keeps the parsed OR tree shallow.
    quoted_col = f"`{column}`"
    predicates = (
        (
            f"{quoted_col} = {low}L"
            if low == high
            else f"({quoted_col} >= {low}L AND {quoted_col} <= {high}L)"
        )
        for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")
