"""Distributed suffix array over sequences of line ids, stored as a DataFrame with one row per suffix.

No task holds more than a slice of the array. Ranks are assigned to distinct pairs and joined back with hot keys salted,
and partition boundaries can fall anywhere, including among suffixes that start with the same very common line.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    element_at,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    zeroifnull,
    zip_with,
)

from shelfline.scaling.executors import ship_library
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.ordering import (
    POSITION_COL,
    range_partition,
    add_running_aggregates,
)
from shelfline.scaling.workspace import materialize

_END_SENTINEL = -(1 << 63)
_UNKNOWN_LCP = np.iinfo(np.int64).max
_SUFFIX_COLUMNS = ("sequence", "offset", "remaining", "before", "ranks")
_ENTRY_SCHEMA = "place long, sequence long, offset long, line long, common long"


def build_suffix_array(sequences: DataFrame, staging: str) -> DataFrame:
    """Build a suffix array (place, sequence, offset, line, common) from rows of (sequence, lines).

    `place` increases with suffix sort order, `line` is the first line id, and `common` is the length in lines of the
    longest common prefix (LCP) with the preceding suffix.
    """
    symbols = sequences.select(
        "sequence",
        size("lines").alias("size"),
        posexplode("lines").alias("offset", "line"),
    )
    sorted_suffixes = range_partition(
        _rank_by_prefix_doubling(symbols, staging), ["ranks", "sequence"], staging
    )
    adjacent_pairs = materialize(
        add_running_aggregates(
            sorted_suffixes, [], {}, {"previous": struct(*_SUFFIX_COLUMNS)}
        ),
        staging,
    )

    # If adjacent suffixes are preceded by the same line, their LCP is one less than that of the suffixes starting at
    # that line, so it can be derived without a comparison.
    follows_same_line = coalesce(col("before") == col("previous.before"), lit(False))
    irreducible_lcps = _compute_lcp(adjacent_pairs.filter(~follows_same_line), symbols)
    match_end = F.max(col("offset") + zeroifnull("common")).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    return adjacent_pairs.join(irreducible_lcps, POSITION_COL, "left").select(
        col(POSITION_COL).alias("place"),
        "sequence",
        col("offset").cast("long"),
        col("ranks")[0].alias("line"),
        (match_end - col("offset")).cast("long").alias("common"),
    )


def _rank_by_prefix_doubling(symbols: DataFrame, staging: str) -> DataFrame:
    """Compute each suffix's sort key: the `ranks` of its first 1, 2, 4, ... lines (Manber and Myers, 1993).

    A sequence is excluded from further iterations once none of its suffixes is tied with a non-identical suffix.
    """
    sequence_window = Window.partitionBy("sequence")
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    remaining = col("size") - col("offset")
    previous_line = lag("line").over(offset_window)
    initial_cols = {
        "remaining": remaining,
        "before": previous_line,
        "ranks": array("line"),
        "tied": lit(True),
    }
    suffixes, finished, prefix_length = symbols.withColumns(initial_cols), [], 1
    while True:
        rank = element_at("ranks", -1)
        next_rank = lead(rank, prefix_length, _END_SENTINEL).over(offset_window)
        pair_cols = (
            rank.alias("rank"),
            next_rank.alias("following"),
            F.max("tied").over(sequence_window).alias("unfinished"),
        )
        paired = materialize(suffixes.select(*_SUFFIX_COLUMNS, *pair_cols), staging)
        finished.append(paired.filter(~col("unfinished")))
        unfinished = paired.filter("unfinished")

        is_tied = (count("*") > 1) & (F.max("remaining") > 2 * prefix_length)
        distinct_pairs = unfinished.groupBy("rank", "following").agg(
            count("*").alias("count"), is_tied.alias("tied")
        )
        ranks = range_partition(distinct_pairs, ["rank", "following"], staging)
        suffixes = skew_safe_join(
            unfinished, ranks, ["rank", "following"], "inner", ranks
        )
        suffixes = suffixes.withColumn(
            "ranks", array_append("ranks", col(POSITION_COL))
        )
        if ranks.filter("tied").isEmpty():
            return union_all(
                df.select(*_SUFFIX_COLUMNS) for df in (*finished, suffixes)
            )
        prefix_length *= 2


def _compute_lcp(adjacent_pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the LCP length of adjacent suffixes.

    If k ranks match, the length lies between 2^(k-1) and 2^k, so only the lines in that range are compared.
    """
    num_equal_ranks = size(
        F.filter(
            zip_with("ranks", "previous.ranks", Column.eqNullSafe),
            lambda is_equal: is_equal,
        )
    )
    shorter_length = least("remaining", "previous.remaining")
    lower_bound = least(F.pow(2, num_equal_ranks - 1).cast("long"), shorter_length)
    upper_bound = least(F.pow(2, num_equal_ranks).cast("long") - 1, shorter_length)
    same_first_line = adjacent_pairs.filter(col("ranks")[0] == col("previous.ranks")[0])
    steps = same_first_line.withColumn(
        "step", explode(sequence(lower_bound, upper_bound))
    )

    def get_line_position(col_prefix: str) -> Column:
        return struct(
            f"{col_prefix}sequence",
            (col(f"{col_prefix}offset") + col("step")).alias("offset"),
        )

    positions = steps.select(
        POSITION_COL,
        "step",
        inline(array(get_line_position(""), get_line_position("previous."))),
    )
    is_mismatch = (count("line") < 2) | (F.min("line") < F.max("line"))
    comparisons = (
        positions.join(symbols, ["sequence", "offset"], "left")
        .groupBy(POSITION_COL, "step")
        .agg(is_mismatch.alias("differ"))
    )
    return (
        comparisons.filter("differ")
        .groupBy(POSITION_COL)
        .agg(F.min("step").alias("common"))
    )


def find_longest_previous_factors(
    suffixes: DataFrame, staging: str, slice_bits: int = 18
) -> DataFrame:
    """Return the `length` of the longest run of lines at each (sequence, offset) that also starts at an earlier position.

    `suffixes` is the output of `build_suffix_array`. Each slice of 2 ** `slice_bits` entries resolves the LCP intervals
    it fully contains. For an interval that crosses a slice boundary, only the earliest suffix is left unresolved.
    A second pass resolves those few entries, grouped by first line.
    """
    ship_library(suffixes.sparkSession)

    def resolve_by_group(
        df: DataFrame, group_key: Column, trailing_lcp: int
    ) -> DataFrame:
        return df.groupBy(group_key).applyInArrow(
            lambda table: _resolve_lcp_intervals(table, trailing_lcp),
            f"{_ENTRY_SCHEMA}, settled boolean",
        )

    within_slices = materialize(
        resolve_by_group(suffixes, shiftright("place", slice_bits), _UNKNOWN_LCP),
        staging,
    )
    across_slices = resolve_by_group(
        within_slices.filter(~col("settled")).drop("settled"), col("line"), 0
    )
    factors = (
        within_slices.filter("settled").union(across_slices).filter(col("common") > 0)
    )
    return factors.select("sequence", "offset", col("common").alias("length"))


def _resolve_lcp_intervals(entries: pa.Table, trailing_lcp: int) -> pa.Table:
    """Resolve LCP intervals, innermost first, setting `common` to the longest previous factor for `settled` entries.

    An entry is resolved when the neighbour with the longer LCP starts earlier in the input, and that LCP is its result.
    The entry can then be removed, because the neighbour is at least as good a match for every other suffix.
    """
    entries = entries.sort_by("place")
    input_rank = np.argsort(
        np.lexsort((entries["offset"].to_numpy(), entries["sequence"].to_numpy()))
    )
    lengths = entries["common"].to_numpy().copy()
    is_resolved = np.zeros(len(entries), bool)
    pending = np.arange(len(entries))
    lcps = np.append(lengths, trailing_lcp)
    while len(pending):
        left_lcp, right_lcp = lcps[:-1], lcps[1:]
        is_ascending = np.diff(input_rank[pending]) > 0
        is_done = (np.append(False, is_ascending) & (left_lcp >= right_lcp)) | (
            np.append(~is_ascending, False) & (right_lcp >= left_lcp)
        )
        is_done |= (left_lcp == 0) & (right_lcp == 0)
        lengths[pending], is_resolved[pending] = (
            np.where(is_done, np.maximum(left_lcp, right_lcp), left_lcp),
            is_done,
        )
        if not is_done.any():
            break
        pending = pending[~is_done]
        lcps = np.minimum.reduceat(lcps, np.append(0, np.flatnonzero(~is_done) + 1))
    return (
        entries.drop_columns("common")
        .append_column("common", [lengths])
        .append_column("settled", [is_resolved])
    )
