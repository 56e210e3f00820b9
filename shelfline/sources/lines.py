"""Parallel reading of arbitrarily large text files with multiline records.

Spark splits files only at line boundaries, and a line's meaning can depend on every preceding line. The files are
therefore scanned once into a table of numbered lines, each with a few small metrics. Running aggregates over those
metrics alone identify the lines that form one record, and only those lines are concatenated.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    sort_array,
    struct,
    url_decode,
    xxhash64,
)

from shelfline.functions.numbers import integer_divide
from shelfline.scaling.ordering import BLOCK_COL, POSITION_COL, add_running_aggregates
from shelfline.scaling.workspace import materialize

# Source location of a line, or of the record that starts on it. A block is the file split read by one task.
ORIGIN_COLUMNS = ("file", BLOCK_COL, "line_no")
# Bin size for matching lines to spans. Binning turns the range join into an equi-join.
_LINES_PER_BIN = 64


class NumberedLines(NamedTuple):
    """Numbered lines (`rows`) and their `blocks`, each block with the `ORIGIN_COLUMNS` of its last line."""

    rows: DataFrame
    blocks: DataFrame


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line's `text`, file `uri` and `BLOCK_COL`. The lines of a block are contiguous and in file order.

    Lines are split on line feeds, so carriage returns are preserved. A leading byte order mark is stripped.
    """
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias(BLOCK_COL),
        col("value").alias("text"),
    )


def decode_file_uri() -> Column:
    """Percent-decode the `uri` column."""
    return url_decode(replace("uri", lit("+"), lit("%2B")))


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    staging: str,
    block_aggs: Sequence[Column] = (),
    **line_metrics: Column
) -> NumberedLines:
    """Read lines as in `scan_lines`, with `ORIGIN_COLUMNS` (1-based `line_no`) and `line_metrics` derived from `text`.

    The `block_aggs` aggregates are added to the blocks in the same pass that counts their lines.
    """
    scanned_df = scan_lines(spark, paths).withColumn(
        POSITION_COL, monotonically_increasing_id()
    )
    lines_df = materialize(scanned_df.withColumns(line_metrics), staging)
    blocks_df = lines_df.groupBy("uri", BLOCK_COL).agg(
        count("*").alias("lines"), F.max(POSITION_COL).alias("last"), *block_aggs
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("uri").orderBy(BLOCK_COL))
    blocks_df = materialize(
        blocks_df.withColumns({"file": decode_file_uri(), "line_no": last_line_no}),
        staging,
    )
    offsets_df = blocks_df.select(
        "uri", BLOCK_COL, "file", (col("line_no") - col("last")).alias("shift")
    )
    numbered_df = lines_df.join(offsets_df, ["uri", BLOCK_COL]).withColumn(
        "line_no", col(POSITION_COL) + col("shift")
    )
    return NumberedLines(
        numbered_df.select(*ORIGIN_COLUMNS, "text", *line_metrics), blocks_df
    )


def get_eof_positions(blocks_df: DataFrame) -> DataFrame:
    """Return the `ORIGIN_COLUMNS` of the position just past each file's last line."""
    return blocks_df.groupBy("file").agg(
        F.max(BLOCK_COL).alias(BLOCK_COL), (F.max("line_no") + 1).alias("line_no")
    )


def add_running_aggregates_per_file(
    df: DataFrame,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each file. No window partition is larger than a block."""
    with_position_df = df.withColumn(POSITION_COL, col("line_no"))
    return add_running_aggregates(
        with_position_df, ["file"], sums or {}, maxima=maxima
    ).drop(POSITION_COL)


def join_spans(lines_df: DataFrame, spans_df: DataFrame, staging: str) -> DataFrame:
    """Left join each line to the span (file, first_line, last_line, ...) that contains it."""
    line_no = col("line_no")
    first_line = col("first_line")
    last_line = col("last_line")
    bins = sequence(
        integer_divide(first_line, _LINES_PER_BIN),
        integer_divide(last_line, _LINES_PER_BIN),
    )
    binned_df = (
        spans_df.withColumn("bin", explode(bins))
        .withColumn("file_hash", xxhash64("file"))
        .drop("file")
    )
    same_bin = (xxhash64("file") == col("file_hash")) & (
        integer_divide(line_no, _LINES_PER_BIN) == col("bin")
    )
    # Materialize the bins so that Spark knows their size when deciding whether to broadcast them.
    joined_df = lines_df.join(
        materialize(binned_df, staging),
        same_bin & line_no.between(first_line, last_line),
        "left",
    )
    return joined_df.drop("file_hash", "bin")


def concat_lines(lines_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Concatenate lines grouped by file and `keys` into one `text`, keeping the first line's `ORIGIN_COLUMNS`."""
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    origin_aggs = (F.min(name).alias(name) for name in (BLOCK_COL, "line_no"))
    return lines_df.groupBy("file", *keys).agg(
        *origin_aggs, array_join(sorted_lines["text"], "\n").alias("text")
    )
