"""Parallel parsing of delimited text whose quoted fields may contain line breaks.

A line starts either outside or inside a quoted field. Parsing it under both assumptions shows whether it preserves the
quote state, toggles it, or resets it (ends in the same state either way). A line's actual state then follows from the
most recent reset and the number of toggles since.

A line that is not a valid continuation of the open field starts a new record instead. An unclosed quote therefore
consumes text only up to the next quoted field, and the rest of the file is parsed normally.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
    zeroifnull,
)

from shelfline.functions.numbers import integer_divide
from shelfline.scaling.joins import union_all
from shelfline.scaling.ordering import BLOCK_COL, POSITION_COL
from shelfline.scaling.workspace import with_pushdown_barrier, materialize
from shelfline.sources.lines import (
    ORIGIN_COLUMNS,
    get_eof_positions,
    concat_lines,
    add_running_aggregates_per_file,
    read_lines,
    join_spans,
)

QUOTE, BACKSLASH = '"', "\\"
# An unclosed quote can consume an unbounded amount of text, so that text is emitted in chunks of this many lines.
SWALLOWED_LINES_PER_ROW = 10_000

# Regex for the contents of a quoted field, keyed by escape character.
_QUOTED_TEXT = {QUOTE: '(?:[^"]++|"")*+', BACKSLASH: r'(?:[^"\\]++|\\.?)*+'}
# Parser state at the end of a line: record complete, inside a quoted field, or malformed.
_CLOSED, _OPEN, _BROKEN = range(3)


@dataclass(frozen=True)
class Dialect:
    """Delimited text format options. With `loose_quotes`, a quote inside an unquoted field is a literal character."""

    delimiter: str = ","
    escape: str = QUOTE
    loose_quotes: bool = True

    def __post_init__(self) -> None:
        if self.escape not in _QUOTED_TEXT:
            raise ValueError(
                f"the escape character must be one of {list(_QUOTED_TEXT)}"
            )

    def value_of(self, field: Column) -> Column:
        """Unquote and unescape a field. An empty field becomes null, and a quoted empty field an empty string."""
        unquoted = substr(field, lit(2), length(field) - 2)
        escape_pattern = '"(")' if self.escape == QUOTE else r'\\(["\\])'
        return when(
            field.startswith(QUOTE), regexp_replace(unquoted, escape_pattern, "$1")
        ).when(field != "", field)

    def fields_of(self, record: Column) -> Column:
        """Split a complete record into raw fields, preserving quotes and escapes."""
        delimiter = re.escape(self.delimiter)
        extracted_fields = regexp_extract_all(
            concat(lit(self.delimiter), record), lit(f"(?s){delimiter}({self._field})")
        )
        return when(record.contains(QUOTE), extracted_fields).otherwise(
            split(record, delimiter)
        )

    def ending_of(self, line: Column) -> Column:
        """Return the parser state at the end of a line, assuming the line starts a record."""
        prefix_pattern = rf"(?s)\A(?:{self._field}{re.escape(self.delimiter)})*+"
        is_closed = line.rlike(rf"{prefix_pattern}{self._field}\r?\z")
        is_open = line.rlike(rf'{prefix_pattern}"{_QUOTED_TEXT[self.escape]}\z')
        return when(is_closed, _CLOSED).when(is_open, _OPEN).otherwise(_BROKEN)

    @property
    def _field(self) -> str:
        excluded_chars = re.escape(self.delimiter) + (
            "" if self.loose_quotes else QUOTE
        )
        return f'(?:"{_QUOTED_TEXT[self.escape]}"|(?!")[^{excluded_chars}]*+)'


def read_records(
    spark: SparkSession, paths: list[str], dialect: Dialect, staging: str
) -> DataFrame:
    """Read each record's `ORIGIN_COLUMNS`, `text` and `fields`. `fields` is null if the quoting is malformed.

    Records end in LF or CRLF. Blank lines between records are skipped, and all other text appears in exactly one row.
    The result is backed by tables in `staging`.

    A file's header is its first record flagged as `leading`. If every file starts with a single-line record, only those
    records are flagged, so filtering on the flag avoids concatenating and splitting any other lines.
    """
    text = col("text")
    opens_quote = col("from_outside") == _OPEN
    in_first_block = col(BLOCK_COL) == 0
    line_variants = {"from_outside": text, "from_inside": concat(lit(QUOTE), text)}
    end_states = {
        name: when(text.contains(QUOTE), dialect.ending_of(line))
        for name, line in line_variants.items()
    }
    is_blank = text.isin("", "\r")
    block_aggs = bool_or(opens_quote).alias("any_open"), min_by(
        opens_quote | col("blank"), POSITION_COL
    ).alias("odd_start")
    lines, blocks = read_lines(
        spark, paths, staging, block_aggs, blank=is_blank, **end_states
    )
    has_open_quote, has_irregular_start = blocks.agg(
        bool_or("any_open"), bool_or(in_first_block & col("odd_start"))
    ).first()

    is_unclosed = col("from_outside").eqNullSafe(_BROKEN)
    single_line_cols = {
        "unclosed": is_unclosed,
        "leading": in_first_block & (col("line_no") == 1),
    }
    if not has_open_quote:
        records_df = lines.withColumns(single_line_cols)
    else:
        with_spans_df = join_spans(
            lines, _find_multiline_spans(lines, blocks, staging), staging
        )
        chunk_index = integer_divide(
            col("line_no") - col("first_line"), SWALLOWED_LINES_PER_ROW
        )
        group_keys = (
            "first_line",
            "unclosed",
            when(col("unclosed"), chunk_index).alias("portion"),
        )
        single_line_df = with_spans_df.filter(isnull("first_line")).withColumns(
            single_line_cols
        )
        multiline_df = concat_lines(
            with_spans_df.filter(isnotnull("first_line")), *group_keys
        ).withColumn("leading", lit(False))
        records_df = union_all([single_line_df, multiline_df])
    if has_irregular_start:
        records_df = records_df.withColumn("leading", in_first_block)

    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    records_df = records_df.filter(~is_blank).withColumn("text", text_without_cr)
    fields = when(~col("unclosed"), dialect.fields_of(text))
    return with_pushdown_barrier(records_df, fields=fields).select(
        *ORIGIN_COLUMNS, "text", "fields", "leading"
    )


def _find_multiline_spans(
    lines: DataFrame, blocks: DataFrame, staging: str
) -> DataFrame:
    """Return the line span and `unclosed` flag of each record whose first line ends inside a quoted field."""
    eof_df = get_eof_positions(blocks).withColumns(
        {"from_outside": lit(_CLOSED), "from_inside": lit(_BROKEN)}
    )
    line_no = col("line_no")
    toggle_count = col("flips")
    restarts_record = col("from_inside") == _BROKEN
    opens_quote = col("from_outside") == _OPEN
    stays_open = (col("from_inside") == _OPEN) | (restarts_record & opens_quote)
    transitions_df = (
        lines.drop("text", "blank")
        .unionByName(eof_df)
        .filter(opens_quote | ~stays_open)
    )

    with_toggles_df = materialize(
        add_running_aggregates_per_file(
            transitions_df, sums={"flips": (opens_quote & ~stays_open).cast("int")}
        ),
        staging,
    )
    # An anchor marks a state reset and increases with the line number, so the running max is the latest one.
    # Its lowest bit is the state after the reset, XORed with the parity of the preceding toggles.
    anchor = when(
        opens_quote == stays_open,
        2 * line_no + (opens_quote.cast("int") + toggle_count) % 2,
    )
    with_anchor_df = materialize(
        add_running_aggregates_per_file(with_toggles_df, maxima={"anchor": anchor}),
        staging,
    )
    starts_in_quote = (zeroifnull("anchor") + toggle_count) % 2 == 1

    with_first_line_df = add_running_aggregates_per_file(
        with_anchor_df,
        maxima={
            "first_line": when(
                opens_quote & (~starts_in_quote | restarts_record), line_no
            )
        },
    )
    spans_df = with_first_line_df.filter(
        starts_in_quote & (col("from_inside") != _OPEN)
    )
    last_line = (line_no - restarts_record.cast("int")).alias("last_line")
    return spans_df.select(
        "file", "first_line", last_line, restarts_record.alias("unclosed")
    )
