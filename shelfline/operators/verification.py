"""Validate unified records against expected field values: numbers, strings, booleans, arrays or star rating counts."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    format_string,
    from_json,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    sort_array,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

from shelfline.functions.arrays import evaluate_once, find_last
from shelfline.functions.numbers import to_wide_decimal
from shelfline.operators.records import to_json_with_nulls
from shelfline.scaling.joins import skew_safe_join
from shelfline.schemas import PRODUCT_KEY, PRODUCT_RECORD, struct

VERIFIABLE_FIELDS = tuple(
    name for name in PRODUCT_RECORD.names if name not in PRODUCT_KEY
)


def build_expectations(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build an exact-match expectation for every non-null field of each record, retaining `passthrough_cols`."""
    field_structs = (
        F.struct(lit(name).alias("field"), _value_to_json(col(name)).alias("expected"))
        for name in VERIFIABLE_FIELDS
    )
    values = array(*field_structs)
    no_tolerance = lit(None).cast("double").alias("tolerance")
    return records.select(
        *passthrough_cols, *PRODUCT_KEY, inline(values), no_tolerance
    ).dropna(subset="expected")


def verify_fields(records: DataFrame, expectations: DataFrame) -> DataFrame:
    """Check expectations (source, product_id, field, expected as JSON, tolerance) against one record per product.

    Adds the record's `catalog_seq`, its `actual` value as JSON, and an `outcome` of 'ok', 'wrong' or 'not_found'. Null
    values, unknown fields and expected values of the wrong type are 'wrong'. The optional tolerance applies to numeric
    fields. Arrays are compared in order, except `star_breakdown`, which is compared as a map and may also be given as
    a JSON object such as {"5": 12}.
    """
    return _evaluate_expectations(_join_actual_record(expectations, records))


def verify_against_records(
    records: DataFrame, expected_records: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Like `verify_fields` on `build_expectations(expected_records)`, but joins once per record instead of per field."""
    return _evaluate_expectations(
        build_expectations(
            _join_actual_record(expected_records, records), *passthrough_cols, "record"
        )
    )


def _join_actual_record(df: DataFrame, records: DataFrame) -> DataFrame:
    return skew_safe_join(
        df,
        records.select(
            *PRODUCT_KEY, F.struct("seq", *VERIFIABLE_FIELDS).alias("record")
        ),
        PRODUCT_KEY,
    )


def _evaluate_expectations(expectations: DataFrame) -> DataFrame:
    fields_by_type = defaultdict(list)
    for name in VERIFIABLE_FIELDS:
        fields_by_type[PRODUCT_RECORD[name].dataType].append(name)

    actual_values, match_conditions = [], []
    for data_type, names in fields_by_type.items():
        value = coalesce(
            *(when(col("field") == name, col(f"record.{name}")) for name in names)
        )
        actual_values.append(_value_to_json(value))
        match_conditions.append(
            when(col("field").isin(names), _matches_expected(value, data_type))
        )
    outcome = (
        when(isnull("record"), "not_found")
        .when(coalesce(*match_conditions), "ok")
        .otherwise("wrong")
    )
    result_cols = {
        "catalog_seq": col("record.seq"),
        "actual": coalesce(*actual_values),
        "outcome": outcome,
    }
    return expectations.withColumns(result_cols).drop("record")


def _value_to_json(value: Column) -> Column:
    """Serialize a value to JSON. Spark only serializes complex types, so wrap it in an array and strip the brackets."""
    unwrapped = evaluate_once(
        to_json_with_nulls(array(value)),
        lambda text: substr(text, lit(2), length(text) - 2),
    )
    return when(isnotnull(value), unwrapped)


def _matches_expected(value: Column, data_type: DataType) -> Column:
    expected = from_json(
        format_string('{"value": %s}', "expected"), struct(value=data_type)
    )["value"]
    if data_type == PRODUCT_RECORD["star_breakdown"].dataType:
        expected_from_map = map_entries(
            from_json("expected", "map<string, bigint>")
        ).try_cast(data_type)
        return _star_counts_to_map(value) == _star_counts_to_map(
            coalesce(expected, expected_from_map)
        )
    if isinstance(data_type, NumericType):
        difference = (
            to_wide_decimal(value) if isinstance(data_type, IntegralType) else value
        ) - expected
        return (value == expected) | (F.abs(difference) <= col("tolerance"))
    return value == expected


def _star_counts_to_map(entries: Column) -> Column:
    """Return the last entry for each star rating, sorted by rating."""

    def canonicalize(star_counts: Column) -> Column:
        stars = sort_array(array_distinct(array_compact(star_counts["star"])))
        return transform(
            stars,
            lambda star: find_last(star_counts, lambda entry: entry["star"] == star),
        )

    return evaluate_once(entries, canonicalize)
