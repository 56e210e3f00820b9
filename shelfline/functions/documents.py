"""Parse loosely typed JSON using Spark's variant type.

Casting a variant to a schema nulls only the fields with a type mismatch, at any nesting depth, and a field declared
as `variant` preserves the distinction between numbers and strings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from shelfline.functions.arrays import evaluate_once
from shelfline.functions.text import empty_to_null

_END_SENTINEL = "end-of-document-7f3a9c"


def parse_json_strict(text: Column | str) -> Column:
    """Parse a string as a variant, returning null unless the entire string is valid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the string is wrapped in
    an array followed by a sentinel, and is accepted only if the sentinel is parsed as the second element.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    return evaluate_once(
        wrapped,
        lambda arr: when(
            member(arr, "$[1]", "string") == _END_SENTINEL,
            member(arr, "$[0]", "variant"),
        ),
    )


def member(variant: Column | str, path: str, data_type: str) -> Column:
    """Extract the value at a JSON path such as '$.a.b[0]' as `data_type`; null if it is missing or the cast fails."""
    return try_variant_get(variant, path, data_type)


def variant_to_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", member(value, "$", "string"))


def amount(value: Column) -> Column:
    """Parse a shop's raw price or count: round numbers half-even, strip non-digits from strings, else return null."""
    value_type = schema_of_variant(value)
    digits = empty_to_null(regexp_replace(member(value, "$", "string"), "[^0-9]", ""))
    rounded = bround(member(value, "$", "decimal(38,19)"))
    return when(value_type == "STRING", digits.try_cast("long")).when(
        value_type != "BOOLEAN", rounded.try_cast("long")
    )
