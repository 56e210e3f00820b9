"""Deduplicate repeated runs of lines within and across documents, keeping the first occurrence.

A line that is unique in the corpus cannot be part of a repeat, so documents are split into segments of duplicate lines.
The distinct segments are indexed in one distributed suffix array, whose common-prefix intervals give the maximal runs
that also start earlier. Lines are identified by a 64-bit hash, and only those hashes are shuffled to find the runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_size,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    explode,
    flatten,
    inline,
    lag,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.llm.documents import (
    row_key,
    split_by_membership,
    join_sparse_results,
    remove_lines,
)
from shelfline.llm.line_suffixes import (
    find_longest_previous_factors,
    build_suffix_array,
)
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.ordering import POSITION_COL, first_per_key, range_partition
from shelfline.scaling.workspace import (
    dropping_shuffle_files,
    materialize,
    staging_folder,
)

_WHITESPACE_CHARS = " \t\r\v\f"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200, max_copies: int = 5
) -> DataFrame:
    """Remove every run of lines that also starts earlier and has at least `min_lines` lines or `min_chars` characters.

    A shorter run may repeat by chance, so only its frequent lines are removed: those that occur more than `max_copies`
    times in the corpus.

    Earlier means in a document with a lower `doc_id`, or further up in the same one, so the first occurrence is kept.
    Lines are compared after trimming whitespace. Blank lines are not counted or removed, and don't break a run. Adds:

    - `repeated_runs`: the zero-based `first_line` and `last_line` of each maximal such run. A frequent line removed
      outside these runs is reported as its own run.
    - `n_removed_lines`, `clean_text`: the number of lines these runs cover, and the text without them.

    A null text stays null. Null IDs sort last, and different texts with the same ID are ordered by text hash.
    Duplicate rows are treated as one document, so they are not deduplicated against each other.
    """
    with staging_folder(docs.sparkSession) as staging, dropping_shuffle_files(
        docs.sparkSession
    ):
        segments = materialize(_find_duplicate_line_segments(docs, staging), staging)
        line_counts = (
            segments.select(explode("lines.line").alias("line")).groupBy("line").count()
        )
        frequent_lines = materialize(
            line_counts.filter(col("count") > max_copies), staging
        )
        deletions = materialize(
            _select_lines_to_remove(
                _find_repeated_runs(segments, staging),
                frequent_lines,
                min_lines,
                min_chars,
            )
        )

    def build_output_columns(deletion: Column) -> dict[str, Column]:
        return {
            "repeated_runs": coalesce(deletion["runs"], array()),
            "n_removed_lines": zeroifnull(array_size(deletion["numbers"])).cast("long"),
            "clean_text": remove_lines(deletion["numbers"]),
        }

    return join_sparse_results(docs, row_key(), deletions, build_output_columns)


def _select_lines_to_remove(
    runs: DataFrame, frequent_lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return, per row, the `runs` that meet a length threshold or are one frequent line, and their line `numbers`."""

    def make_line_range(first: Column, last: Column) -> Column:
        return struct(first.alias("first_line"), last.alias("last_line"))

    total_chars = aggregate(
        "lines.chars", lit(0).cast("long"), lambda total, count: total + count
    )
    sliced = runs.select(
        "row", F.slice("lines", col("offset") + 1, col("length")).alias("lines")
    )
    flagged = sliced.withColumn(
        "long_enough", (size("lines") >= min_lines) | (total_chars >= min_chars)
    )

    long_enough = col("long_enough")
    line_numbers = col("lines.number")
    line_groups = when(long_enough, array("lines")).otherwise(
        transform("lines", lambda line: array(line))
    )
    candidates = flagged.withColumn("lines", explode(line_groups)).withColumn(
        "line", col("lines")[0]["line"]
    )
    to_remove = skew_safe_join(
        candidates, frequent_lines, ["line"], "left", frequent_lines
    ).filter(long_enough | col("count").isNotNull())
    per_row = to_remove.groupBy("row").agg(
        collect_list(
            when(
                long_enough,
                make_line_range(array_min(line_numbers), array_max(line_numbers)),
            )
        ).alias("runs"),
        flatten(collect_list(when(long_enough, line_numbers))).alias("covered"),
        array_distinct(flatten(collect_list(line_numbers))).alias("numbers"),
    )
    single_line_runs = transform(
        array_except("numbers", "covered"),
        lambda number: make_line_range(number, number),
    )
    return per_row.select(
        "row", array_sort(concat("runs", single_line_runs)).alias("runs"), "numbers"
    )


def _find_duplicate_line_segments(docs: DataFrame, staging: str) -> DataFrame:
    """Return the maximal segments of non-unique lines, as `row`, `age` (lower is earlier), `lines` and `content`."""

    def make_line_struct(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"),
            xxhash64(line).alias("line"),
            length(line).alias("chars"),
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    non_blank = F.filter(
        transform(trimmed, make_line_struct), lambda line: line["chars"] > 0
    )
    hashed = materialize(
        docs.select(row_key(), "doc_id", non_blank.alias("lines")), staging
    )
    lines = hashed.select("row", "doc_id", posexplode("lines")).select(
        "row", "doc_id", "pos", "col.*"
    )
    duplicate_hashes = materialize(
        lines.groupBy("line").count().filter(col("count") > 1), staging
    )

    segment_id = col("pos") - dense_rank().over(
        Window.partitionBy("row").orderBy("pos")
    )
    candidates, _ = split_by_membership(lines, duplicate_hashes, "line")
    duplicate_lines = skew_safe_join(
        candidates, duplicate_hashes, ["line"], "semi", duplicate_hashes
    ).withColumn("stretch", segment_id)
    segment_lines = array_sort(collect_set(struct("number", "line", "chars"))).alias(
        "lines"
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "row.content", "stretch"
    ).alias("age")
    segments = duplicate_lines.groupBy("row", "doc_id", "stretch").agg(segment_lines)
    return segments.select(
        "row", sort_key, "lines", xxhash64("lines.line").alias("content")
    )


def _find_repeated_runs(segments: DataFrame, staging: str) -> DataFrame:
    """Return one row per segment and maximal run (offset, length) within it that also starts earlier."""
    first_occurrences = first_per_key(
        segments.select("content", "age", col("lines.line").alias("lines")),
        ["content"],
        ["age"],
    )
    sequences = range_partition(first_occurrences, ["age"], staging).withColumnRenamed(
        POSITION_COL, "sequence"
    )
    longest_factors = find_longest_previous_factors(
        build_suffix_array(sequences, staging), staging
    )

    end = col("offset") + col("length")
    is_maximal = end > lag(end, 1, 0).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    maximal_runs = longest_factors.withColumn("maximal", is_maximal).filter("maximal")
    runs = maximal_runs.groupBy("sequence").agg(
        collect_list(struct("offset", "length")).alias("runs")
    )
    first_occurrence_runs = sequences.join(runs, "sequence", "left").select(
        "content", col("age").alias("first_age"), "runs"
    )

    full_segment_run = array(
        struct(lit(0).alias("offset"), size("lines").alias("length"))
    )
    occurrences = skew_safe_join(
        segments, materialize(first_occurrence_runs, staging), ["content"], "inner"
    )
    segment_runs = when(col("age") == col("first_age"), col("runs")).otherwise(
        full_segment_run
    )
    return occurrences.select("row", "lines", inline(segment_runs))
