"""Join results back to documents, whatever their other columns and even if their ids are null or duplicated.

The join strategy depends on the result count. Up to `MAX_FILTER_KEYS` keys go into a broadcast Bloom filter, and only
the documents that pass it are shuffled. Larger results are routed to the documents' source files, so no text is
shuffled at all. Documents that are not read directly from Parquet files fall back to a regular join in that case. All
three strategies return the same rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bit_or,
    broadcast,
    call_function,
    col,
    crc32,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from shelfline.llm.side_files import has_places, join_without_shuffle
from shelfline.scaling.workspace import make_unique_name

ROW_KEY = "row struct<origin: long, content: long>"
SPANS = "spans array<struct<start: long, end: long>>"

# Bloom filter size in 64-bit words, which is also the maximum number of rows broadcast.
_FILTER_WORDS = 1 << 20
# With this many keys, the filter's false positive rate is about 4%.
MAX_FILTER_KEYS = 8 * _FILTER_WORDS

ResultColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def row_key(*extra_columns: str) -> Column:
    """Build a join key from a document's id, text and any `extra_columns`. Only duplicate rows share a key."""
    return F.struct(
        xxhash64("doc_id", *extra_columns).alias("origin"),
        xxhash64("text").alias("content"),
    ).alias("row")


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    struct_col = make_unique_name("fields")
    rows = rows.withColumn(struct_col, struct)
    return rows.withColumns(
        {
            field: col(struct_col)[field]
            for field in rows.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_sparse_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: ResultColumnsBuilder,
) -> DataFrame:
    """Left join `results` on `row` = `key` and add the columns that `build_columns` derives from the match.

    `results` must be materialized, with one row per key. `build_columns` receives null for unmatched documents.
    """
    key_col = make_unique_name("row")
    result_col = make_unique_name("found")
    packed = results.select(
        col("row").alias(key_col),
        F.struct(*results.drop("row").columns).alias(result_col),
    )
    keyed = docs.withColumn(key_col, key)
    if results.count() <= MAX_FILTER_KEYS:
        candidates, unmatched = _split_by_bloom_filter(keyed, packed, key_col)
        null_result = lit(None).cast(packed.schema[result_col].dataType.toNullable())
        joined = (
            hash_join_narrow(candidates, packed, key_col, "left")
            .drop(key_col)
            .union(unmatched.drop(key_col).withColumn(result_col, null_result))
        )
    elif has_places(keyed):
        joined = join_without_shuffle(keyed, packed, key_col).drop(key_col)
    else:
        joined = keyed.join(packed, key_col, "left").drop(key_col)
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(result_col)


def join_dense_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Add the non-key columns of a materialized table that has one `row` for every document's `key`.

    Every document matches, so a Bloom filter cannot reduce the shuffle. Documents with known file positions are joined
    at their source files instead.
    """
    key_col = make_unique_name("row")
    result_col = make_unique_name("found")
    value_cols = results.drop("row").columns
    packed = results.select(
        col("row").alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    keyed = docs.withColumn(key_col, key)
    joined = (
        join_without_shuffle(keyed, packed, key_col)
        if has_places(keyed)
        else keyed.join(packed, key_col, "left")
    )
    return joined.withColumns(
        {name: col(result_col)[name] for name in value_cols}
    ).drop(key_col, result_col)


def select_documents_by_key(
    docs: DataFrame, key: Column, chosen: DataFrame
) -> DataFrame:
    """Return one document for each `row` key in `chosen`, with the other columns of `chosen` added."""
    key_col = make_unique_name("row")
    keyed = docs.withColumn(key_col, key).drop(*chosen.drop("row").columns)
    return (
        hash_join_narrow(
            keyed, chosen.withColumnRenamed("row", key_col), key_col, "inner"
        )
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def split_by_membership(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose key may be in `wanted` and those whose key definitely isn't.

    `wanted` must be materialized. If it is too large for a Bloom filter and the rows have no file positions, all rows
    are returned as possible matches.
    """
    if wanted.count() <= MAX_FILTER_KEYS:
        return _split_by_bloom_filter(rows, wanted, key)
    if not has_places(rows):
        return rows, rows.limit(0)
    flag_col = make_unique_name("wanted")
    flagged = join_without_shuffle(
        rows, wanted.select(key).distinct().withColumn(flag_col, lit(True)), key
    )
    return flagged.filter(isnotnull(flag_col)).drop(flag_col), flagged.filter(
        isnull(flag_col)
    ).drop(flag_col)


def _split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    word_col = make_unique_name("word")
    bits_col = make_unique_name("bits")
    key_hash = xxhash64(key)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bitmask = lit(0)
    for shift in (40, 48, 56):
        bit_index = shiftrightunsigned(key_hash, shift).cast("int") % 64
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = wanted.groupBy(word_index.alias(word_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_contain = col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_contain).drop(word_col, bits_col), probed.filter(
        ~might_contain
    ).drop(word_col, bits_col)


def hash_join_narrow(
    texts: DataFrame, narrow_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Shuffle hash join texts to a narrow table. The narrow table is the build side, so the texts are never sorted."""
    return texts.join(narrow_df.hint("shuffle_hash"), key, how)


def remove_lines(line_numbers: Column) -> Column:
    """Return the `text` column without the given zero-based lines. A null `line_numbers` removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    # Binding the lines to a lambda argument splits the text once rather than once per line.
    filtered_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return when(line_numbers.isNull(), col("text")).otherwise(filtered_text)


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a row to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
