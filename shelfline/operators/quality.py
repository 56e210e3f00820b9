"""Data quality checks for crawl output, the cleaned catalog and the warehouse. Each returns a DataFrame of results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions.numbers import integer_divide, to_wide_decimal
from shelfline.operators.categories import flag_services
from shelfline.operators.dedupe import get_earliest_records
from shelfline.operators.records import REQUIRED_FIELDS, is_present
from shelfline.operators.star import StarSchema, with_orphan_keys
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.schemas import CATALOG_KEY, DIMENSIONS, FACT_MAX_LENGTHS, PRODUCT_KEY

# Maximum absolute difference allowed for each verified field. Sold counts can drift between crawls.
TOLERANCES = {"price": 0, "market_price": 0, "sold_count": 5}


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one (table_name, total_rows) row per table for load reconciliation."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("total_rows"))
        for name, df in tables.items()
    )


def field_coverage(
    observations: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the count and percentage (rounded down) of records in which each field is populated, per dataset."""
    dataset_counts = observations.groupBy("dataset").agg(
        count("*").alias("total_rows"),
        count_distinct(struct("product_id")).alias("distinct_products"),
        *(count_if(is_present(field)).alias(field) for field in fields),
    )
    total_columns = ["total_rows", "distinct_products"]
    present_percent = integer_divide(col("present_rows") * 100, col("total_rows")).cast(
        "int"
    )
    per_field = dataset_counts.unpivot(
        ["dataset", *total_columns], list(fields), "field", "present_rows"
    )
    return per_field.select(
        "dataset",
        "field",
        *total_columns,
        "present_rows",
        present_percent.alias("present_percent"),
    )


def check_expected_values(
    observations: DataFrame,
    reference: DataFrame,
    tolerances: Mapping[str, int] = TOLERANCES,
) -> DataFrame:
    """Compare each product's earliest observation with the digit-only values in a reference export.

    The `outcome` is 'ok', 'wrong' or 'not_found'.
    """
    earliest = get_earliest_records(observations).select(
        *PRODUCT_KEY, struct(*tolerances).alias("sighting")
    )
    valid_reference = reference.filter(
        (col("source") != "") & (col("product_id") != "")
    )
    joined = skew_safe_join(
        valid_reference.select("row_no", *PRODUCT_KEY, *tolerances),
        earliest,
        PRODUCT_KEY,
    )

    def build_comparison(field: str, tolerance: int) -> Column:
        raw_value = col(field)
        return struct(
            lit(field).alias("field"),
            when(raw_value.rlike(r"^[0-9]{1,18}\z"), raw_value.cast("long")).alias(
                "expected"
            ),
            col(f"sighting.{field}").alias("actual"),
            lit(tolerance).alias("tolerance"),
        )

    compared = joined.select(
        "*", inline(array(*(build_comparison(*entry) for entry in tolerances.items())))
    )
    within_tolerance = F.abs(to_wide_decimal(col("expected")) - col("actual")) <= col(
        "tolerance"
    )
    outcome = (
        when(isnull("sighting"), "not_found")
        .when(within_tolerance, "ok")
        .otherwise("wrong")
        .alias("outcome")
    )
    return compared.dropna(subset="expected").select(
        "row_no", "field", *PRODUCT_KEY, "expected", "actual", outcome
    )


def validate_catalog(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the invalid rows remaining after cleaning and the rows per category, as (metric, category, total)."""
    price = col("price")
    stock = col("stock_quantity")
    summary = flag_services(catalog, rules).agg(
        count("*").alias("rows"),
        count_if(stock < 0).alias("negative_stock_remaining"),
        count_if(zeroifnull(price) <= 1).alias("missing_or_invalid_price_remaining"),
        count_if("is_service").alias("service_spa_remaining"),
        count_if(price > col("market_price")).alias("price_above_market_remaining"),
        zeroifnull(F.max(stock)).alias("max_stock_quantity"),
        zeroifnull(F.max("sold_count")).alias("max_sold_count"),
    )
    row_count = count("*").alias("total")
    metrics = [
        summary.unpivot([], None, "metric", "total"),
        _find_duplicate_keys(catalog, *CATALOG_KEY).agg(
            lit("duplicate_keys_remaining").alias("metric"), row_count
        ),
        catalog.groupBy("category").agg(
            lit("category_count").alias("metric"), row_count
        ),
    ]
    return union_all(metrics).select("metric", "category", "total")


def check_constraints(tables: StarSchema) -> DataFrame:
    """Return all star schema constraint violations as (table_name, id, violation, column_name).

    Tables other than the four star schema tables are only checked for duplicate ids.
    """
    duplicate_id_check = _flag_violation("duplicate_id", "id", lit(True))
    violations = [
        _collect_violations(table, _find_duplicate_keys(df, "id"), duplicate_id_check)
        for table, df in tables.items()
    ]
    for dim in DIMENSIONS:
        with_counts = skew_safe_join(
            tables[dim.table],
            _find_duplicate_keys(tables[dim.table], dim.name),
            [dim.name],
        )
        duplicate_name_check = _flag_violation(
            "duplicate_name", dim.name, isnotnull("count")
        )
        violations.append(
            _collect_violations(
                dim.table,
                with_counts,
                duplicate_name_check,
                _check_max_length(dim.name, dim.max_length),
            )
        )
    orphan_checks = (
        _flag_violation("orphan_key", dim.key, array_contains("orphan_keys", dim.key))
        for dim in DIMENSIONS
    )
    length_checks = (
        _check_max_length(column, max_length)
        for column, max_length in FACT_MAX_LENGTHS.items()
    )
    violations.append(
        _collect_violations(
            "products",
            with_orphan_keys(tables["products"], tables),
            *orphan_checks,
            *length_checks,
        )
    )
    return union_all(violations)


def _flag_violation(violation: str, column: str, condition: Column) -> Column:
    return when(
        condition,
        struct(lit(violation).alias("violation"), lit(column).alias("column_name")),
    )


def _check_max_length(column: str, max_length: int) -> Column:
    return _flag_violation("too_long", column, length(column) > max_length)


def _collect_violations(table: str, df: DataFrame, *checks: Column) -> DataFrame:
    """Evaluate all checks in a single pass and return one row per violation."""
    return df.select(
        lit(table).alias("table_name"), "id", inline(array(*checks))
    ).dropna(subset="violation")


def _find_duplicate_keys(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).count().filter(col("count") > 1)
