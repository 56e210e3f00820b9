"""Mix sources to target weights using full copies, plus Pareto order sampling (Rosén, 1997) for the remainder.

Planning uses only document sizes. Each source is ranked across consecutive range partitions, so a dominant source is
spread over many tasks. The table of sources is never collected to the driver.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.llm import tasks
from shelfline.llm.documents import select_documents_by_key, row_key
from shelfline.llm.texts import NON_SPACE_BYTES, Texts
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.ordering import (
    range_partition,
    add_running_aggregates,
    add_row_numbers,
)
from shelfline.scaling.workspace import materialize, staging_folder

# Adds a `weight` column to a DataFrame of (source, source_size) with one row per source.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 52


def fixed_weights(weights: dict[str | None, float]) -> Weighting:
    """Return a weighting that assigns the given weight to each listed source and 0 to all others."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))

    return add_weights


def round_robin_weights(*weights: float) -> Weighting:
    """Return a weighting that cycles through `weights`, with sources sorted by code point and nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(sources, "place", [col("source").asc_nulls_last()])
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), weight_index)
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document, splitting `share` of the total word count among sources by weight.

    Each source's target is capped at `max_copies` times its size, and any shortfall is redistributed to the other
    sources by weight. Every document gets as many full copies as its source's target allows. The remainder is sampled:
    a document's inclusion odds are the odds of the remaining fraction, scaled by its `priority` (size by default)
    relative to the source mean. Documents are ranked by random odds divided by inclusion odds. The sample size is fixed
    in words, with the cutoff at the rank that brings the source closest to its target, so the error is at most half a
    document. Results are deterministic for a given `seed`.

    Returns one row per input row: doc_id, source, size, source_size, target, copies, taken, and the `row` key required
    by `apply_mix`. A null source is treated as its own source. Null or negative weights count as 0, and null or
    negative priorities rank last. A text with no words has size 0 and is never selected. Duplicate rows and rows with
    null ids are treated like any other row.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    word_count = tasks.make_chunked_udf(docs.sparkSession, _count_words, "size long")(
        "text"
    )["size"]
    doc_sizes = docs.select(
        row_key("source"),
        "doc_id",
        "source",
        struct("source").alias("stratum"),
        word_count.alias("size"),
        lit(priority).cast("double").alias("priority"),
    ).withColumn(
        "priority", greatest("size" if priority is None else "priority", lit(0.0))
    )

    with staging_folder(docs.sparkSession) as staging:
        doc_sizes = materialize(doc_sizes, staging)
        targets = materialize(
            _compute_source_targets(doc_sizes, weighting, share, max_copies, staging),
            staging,
        )
        ranked = _with_pareto_rank(
            skew_safe_join(doc_sizes, targets, ["stratum"], "inner"), seed
        )
        partitioned = range_partition(
            ranked, ["stratum", col("rank").asc_nulls_last(), "row"], staging
        )
        running_totals = add_running_aggregates(
            partitioned, ["stratum"], {"words_before": col("size")}
        )

        is_sampled = col("words_before") + col("size") / 2 < col("target") - col(
            "whole"
        ) * col("source_size")
        copies = when(
            col("size") > 0, col("whole") + is_sampled.cast("long")
        ).otherwise(0)
        metadata_cols = ("doc_id", "source", "size", "source_size", "target")
        selected_words = (copies * col("size")).alias("taken")
        return materialize(
            running_totals.select(
                *metadata_cols, copies.alias("copies"), selected_words, "row"
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document as planned, adding a 1-based `copy` column.

    Rows with the same id, source and text are treated as one document, which gets the sum of their planned copies.
    """
    copy_counts = (
        plan.filter(col("copies") > 0).groupBy("row").agg(F.sum("copies").alias("copy"))
    )
    return select_documents_by_key(docs, row_key("source"), copy_counts).withColumn(
        "copy", explode(sequence(lit(1), "copy"))
    )


def _count_words(texts: pa.Array) -> tasks.Columns:
    return {"size": Texts.of(texts).words(NON_SPACE_BYTES).counts}


def _compute_source_targets(
    doc_sizes: DataFrame,
    weighting: Weighting,
    share: float,
    max_copies: int,
    staging: str,
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The number of words per unit of weight is increased until uncapped sources cover the shortfall of capped ones.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), avg("priority").alias("mean_priority")
    )
    sources = weighting(materialize(totals, staging))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_copies
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped
    target = least(weight * words_per_weight, cap.cast("double")).alias("target")
    return sources.select(
        struct("source").alias("stratum"), "source_size", "mean_priority", target
    )


def _with_pareto_rank(docs: DataFrame, seed: int) -> DataFrame:
    """Add `whole`, the number of guaranteed copies, and the Pareto `rank` used to sample one extra copy."""
    rate = zeroifnull(try_divide("target", "source_size"))
    fraction = rate - floor(rate)
    inclusion_odds = fraction / (1 - fraction) * try_divide("priority", "mean_priority")
    uniform = (
        shiftrightunsigned(xxhash64("row", lit(seed)), 64 - _RANDOM_BITS) + 0.5
    ) / (1 << _RANDOM_BITS)
    return docs.withColumns(
        {
            "whole": floor(rate),
            "rank": try_divide(uniform / (1 - uniform), inclusion_odds),
        }
    )
