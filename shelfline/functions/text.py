"""Column expressions for normalizing text and building accent-insensitive keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    java_method,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substring,
    transform,
    trim,
    when,
)

from shelfline.functions.arrays import evaluate_once, concat_non_null

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def tidy(text: Column | str) -> Column:
    """Normalize whitespace, returning null if the result is empty."""
    return empty_to_null(squeeze(text))


def truncate_text(text: Column | str, max_chars: int) -> Column:
    """Normalize whitespace and truncate to `max_chars`, appending an ellipsis if truncated; null if empty."""

    def truncate(normalized: Column) -> Column:
        truncated = concat(rtrim(substring(normalized, 1, max_chars)), lit("…"))
        return when(length(normalized) > max_chars, truncated).otherwise(
            empty_to_null(normalized)
        )

    return evaluate_once(squeeze(text), truncate)


def fold(text: Column | str) -> Column:
    """Lowercase the text, strip accents and replace 'đ' with 'd'. Null is treated as an empty string.

    Spark has no built-in for canonical decomposition (NFD), so this calls its bundled ICU library. Spark treats the
    call as non-deterministic, so select the result as a column before using it as a grouping or join key.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        lower(null_to_empty(text)),
        lit(False),
    )
    return replace(regexp_replace(decomposed, r"\p{Mn}+", ""), lit("đ"), lit("d"))


def words(folded_text: Column | str) -> Column:
    """Tokenize the output of `fold` into runs of a-z and 0-9, preserving order."""
    return regexp_extract_all(folded_text, lit("[a-z0-9]+"), 0)


def slug(folded_text: Column | str) -> Column:
    """Build a hyphen-separated slug from the output of `fold`."""
    return array_join(words(folded_text), "-")


def category_path(names: Column) -> Column:
    """Join the non-empty names as 'A / B / C', or return null if there are none."""
    return concat_non_null(transform(names, empty_to_null), " / ")
