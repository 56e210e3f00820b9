"""Quality filtering: remove per-host boilerplate lines and reject documents with too little content.

Only line hashes are shuffled for counting. Counts are partially aggregated before every shuffle, and the joins back to
the lines salt skewed hosts and lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_size,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.llm import tasks
from shelfline.llm.arrays import (
    to_list_array,
    to_struct_array,
    factorize,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)
from shelfline.llm.documents import (
    row_key,
    with_struct_fields,
    join_sparse_results,
    remove_lines,
)
from shelfline.llm.texts import (
    LOWER_CASE_TABLE,
    NON_SPACE_BYTES,
    Texts,
    Words,
    byte_class,
    mix64,
    span_hashes,
)
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.workspace import materialize, staging_folder

_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_LINES_SCHEMA = "lines array<struct<number: int, line: long, words: int>>"
_WORD_CHAR_START_BYTES = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL_BYTES = byte_class(rb"[#*$%&|<>]")
_NORMALIZE_CASE_AND_DIGITS_TABLE = LOWER_CASE_TABLE.translate(
    bytes.maketrans(b"123456789", b"000000000")
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A line is boilerplate for a host if it appears in more than `max_line_documents` of that host's documents,
    regardless of host size. As a result, an article with enough near-duplicates would be removed from every copy. If
    `original_percent` is set, a document keeps the frequent lines for which it has the lowest `doc_id`, provided that
    they account for at least that percentage of its words.

    A document fails the base checks if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    them are in repeated phrases. It is marked `depleted` if less than `min_left_percent` of its words remain after
    boilerplate removal.
    """

    max_line_documents: int = 5
    min_words: int = 50
    max_repeat_percent: float = 50
    min_left_percent: float = 50
    original_percent: float | None = None


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules. Adds the `with_text_statistics` columns, computed on the original text, and:

    - `n_removed_lines`, `n_removed_words`, `clean_text`: boilerplate counts, and the text with boilerplate removed.
    - `base_failed`, `depleted`, `kept`: the two rejection flags, and whether neither is set.

    Lines are compared after lower-casing A-Z, normalizing digits and collapsing whitespace. Blank lines are always
    kept. Identical texts within a host count once, so exact duplicates don't turn a good text into boilerplate.
    A null host is treated as a regular host. A null text has no words, fails the base checks, and stays null. Null ids
    need no special handling, and duplicate rows all get the same result.
    """
    with staging_folder(docs.sparkSession) as staging:
        boilerplate = materialize(_find_boilerplate_lines(docs, host, rules, staging))

    def build_cleaned_columns(matched_lines: Column) -> dict[str, Column]:
        return {
            "n_removed_lines": zeroifnull(array_size(matched_lines["numbers"])).cast(
                "long"
            ),
            "n_removed_words": zeroifnull(matched_lines["words"]),
            "clean_text": remove_lines(matched_lines["numbers"]),
        }

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (
        100 * (n_words - col("n_removed_words")) < rules.min_left_percent * n_words
    )
    stats_df = with_text_statistics(
        join_sparse_results(docs, row_key(host), boilerplate, build_cleaned_columns)
    )
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics. Words are split on ASCII whitespace, and a null text has none.

    - `n_words`, `word_chars`: number of words, and of code points in those words.
    - `n_symbols`: number of characters in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line of the text.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once in the text.
    """
    return with_struct_fields(
        docs,
        tasks.make_chunked_udf(
            docs.sparkSession, _compute_statistics, _STATISTICS_SCHEMA
        )("text"),
    )


def _find_boilerplate_lines(
    docs: DataFrame, host: str, rules: QualityRules, staging: str
) -> DataFrame:
    """Return the boilerplate line `numbers` and their word count (`words`) for each `row` that has any."""
    line_hashes = tasks.make_chunked_udf(docs.sparkSession, _hash_lines, _LINES_SCHEMA)(
        "text"
    )["lines"]
    pages = docs.select(
        row_key(host),
        "doc_id",
        xxhash64(host).alias("host"),
        line_hashes.alias("lines"),
    )
    pages = materialize(pages, staging).withColumn(
        "page_words", _sum_line_words(col("lines"))
    )
    lines = pages.select("row", "doc_id", "page_words", "host", inline("lines"))

    line_aggs = count_distinct("row.content").alias("texts"), F.min("doc_id").alias(
        "first_holder"
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(*line_aggs)
        .filter(col("texts") > rules.max_line_documents)
    )
    line = struct("number", "words")
    lookup_cols = ["host", "line"]
    removed_lines = collect_set(line)
    if rules.original_percent is not None:
        original_lines = collect_set(when(col("doc_id") == col("first_holder"), line))
        lookup_cols = [*lookup_cols, "first_holder"]
        is_original = 100 * _sum_line_words(
            original_lines
        ) >= rules.original_percent * F.max("page_words")
        removed_lines = when(
            is_original, array_except(removed_lines, original_lines)
        ).otherwise(removed_lines)

    matched_lines = skew_safe_join(
        lines,
        materialize(frequent_lines.select(lookup_cols), staging),
        ["host", "line"],
        "inner",
    )
    per_row = matched_lines.groupBy("row").agg(removed_lines.alias("lines"))
    return per_row.select(
        "row",
        col("lines.number").alias("numbers"),
        _sum_line_words(col("lines")).alias("words"),
    )


def _sum_line_words(lines: Column) -> Column:
    return aggregate(
        lines["words"], lit(0).cast("long"), lambda total, count: total + count
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of all texts and the line count of each text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), pc.list_value_length(lines).to_numpy()


def _hash_lines(texts: pa.Array) -> tasks.Columns:
    lines, line_counts = _split_lines(texts)
    words = (
        Texts.of(lines)
        .translated(_NORMALIZE_CASE_AND_DIGITS_TABLE)
        .words(NON_SPACE_BYTES)
    )
    hashes = row_sums(
        mix64(words.hashes() + concat_ranges(0, words.counts).view(np.uint64)),
        words.offsets,
        np.uint64,
    )
    non_blank = words.counts > 0
    line_structs = to_struct_array(
        number=concat_ranges(0, line_counts),
        line=hashes.view(np.int64),
        words=words.counts,
    )
    return {
        "lines": to_list_array(
            lengths_to_row_indices(line_counts)[non_blank],
            len(texts),
            line_structs.filter(non_blank),
        )
    }


def _compute_statistics(column: pa.Array) -> tasks.Columns:
    texts = Texts.of(column)
    words = texts.words(NON_SPACE_BYTES)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(texts.matches(_WORD_CHAR_START_BYTES), texts.offsets),
        "n_symbols": row_sums(texts.matches(_SYMBOL_BYTES), texts.offsets),
        "n_dup_lines": _count_duplicate_lines(column),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, line_counts = _split_lines(texts)
    is_duplicate = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False, writable=True
    )
    _, first_seen = np.unique(
        lengths_to_row_indices(line_counts) * len(lines) + factorize(lines)[0],
        return_index=True,
    )
    is_duplicate[first_seen] = False
    return row_sums(is_duplicate, lengths_to_offsets(line_counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    rows, starts, lengths = words.windows(_REPEAT_WINDOW)
    ngram_ids, _ = factorize(
        span_hashes(words.hashes(), starts, starts + lengths) + rows.view(np.uint64)
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.starts), bool)
    covered[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return row_sums(covered, words.offsets)
