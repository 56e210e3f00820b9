"""Clean a raw export into one valid row per shop and product name.

An initial pass over a narrow projection finds the distinct category labels. After that, `build_cleaning_summary` is
the only shuffle of the rows: a single aggregation selects each product's best row and computes the data quality
counts, which feed `catalog_from_summary` and `audit_from_summary`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from shelfline.functions.arrays import count_of
from shelfline.functions.numbers import parse_amount, percent, to_wide_decimal
from shelfline.functions.text import null_to_empty, squeeze
from shelfline.functions.times import parse_instant
from shelfline.operators.categories import flag_services, map_categories
from shelfline.scaling.ordering import first_per_key
from shelfline.scaling.workspace import with_pushdown_barrier
from shelfline.schemas import CATALOG, CATALOG_KEY

TEXT_COLUMNS = ("source", "name", "brand", "scraped_at")
AMOUNT_COLUMNS = ("price", "market_price", "stock_quantity", "sold_count", "num_images")
# Non-key columns needed to rank a row and convert it to a catalog row.
CANDIDATE_COLUMNS = (
    "brand",
    "category",
    *AMOUNT_COLUMNS,
    "scraped_at",
    "instant",
    "row_no",
)

# Brand values treated as missing, their replacement, and the sentinel that shops use for untracked stock.
BLANK_BRANDS = ("", "Unknown")
UNKNOWN_BRAND = "Không rõ"
UNTRACKED_STOCK_SENTINEL = 99_999_999

SERVICE_DROP_REASON = "dropped_service_spa"


def normalize_text(rows: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Normalize whitespace in text columns and replace nulls with empty strings."""
    return rows.withColumns({name: squeeze(null_to_empty(name)) for name in columns})


def parse_amounts(
    rows: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Parse price and count strings as integers. Unparseable values become null."""
    return rows.withColumns({name: parse_amount(name) for name in columns})


def parse_event_times(rows: DataFrame, column: str = "scraped_at") -> DataFrame:
    """Parse an ISO timestamp column into `instant` and add a `status` of 'ok', 'blank' or 'invalid'."""
    status = (
        when(isnotnull("instant"), "ok")
        .when(col("_time") != "", "invalid")
        .otherwise("blank")
    )
    parsed_df = with_pushdown_barrier(
        rows.withColumn("_time", squeeze(column)), instant=parse_instant(col("_time"))
    )
    return parsed_df.withColumn("status", status).drop("_time")


def parse_export(raw_df: DataFrame) -> DataFrame:
    """Convert an all-string export to the typed input for cleaning."""
    return parse_amounts(normalize_text(raw_df)).withColumn(
        "instant", parse_instant(col("scraped_at"))
    )


def parse_records(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert unified records to the typed input for cleaning. `order_by` replaces an export's row order."""
    derived_columns = {
        "num_images": count_of("images").cast("long"),
        "row_no": struct(*order_by),
        "instant": parse_instant(col("scraped_at")),
    }
    return normalize_text(records).withColumns(derived_columns)


def filter_invalid_prices(rows: DataFrame) -> DataFrame:
    """Drop rows with an invalid price and impute missing list prices from the price."""
    flagged_df = with_pushdown_barrier(
        rows, noise=_first_failure_reason(_invalid_price_checks())
    )
    return _impute_list_price(flagged_df.filter(isnull("noise")).drop("noise"))


def drop_service_rows(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop rows that map to a service category."""
    return flag_services(rows, rules).filter(~col("is_service")).drop("is_service")


def normalize_stock(stock: Column) -> Column:
    """Return the stock quantity, or 0 if it is null, negative or a sentinel value."""
    return when(stock.between(0, UNTRACKED_STOCK_SENTINEL - 1), stock).otherwise(0)


def repair_values(rows: DataFrame) -> DataFrame:
    """Replace blank brands and null, negative or sentinel counts with defaults."""
    return rows.withColumns(
        {
            "brand": when(~col("brand").isin(*BLANK_BRANDS), col("brand")).otherwise(
                UNKNOWN_BRAND
            ),
            "stock_quantity": normalize_stock(col("stock_quantity")),
            "sold_count": greatest("sold_count", lit(0)),
            "num_images": zeroifnull("num_images"),
        }
    )


def derive_discounts(rows: DataFrame) -> DataFrame:
    """Compute the discount from the price and list price, ignoring the advertised one. It is 0 if either is null."""
    list_price = col("market_price")
    discount = greatest(to_wide_decimal(list_price) - col("price"), lit(0))
    return rows.withColumns(
        {
            "discount_amount": discount.try_cast("long"),
            "discount_percent": zeroifnull(percent(discount, list_price, 2)),
            "has_discount": (discount > 0).cast("int"),
        }
    )


def dedupe_latest(rows: DataFrame, *also_per: str) -> DataFrame:
    """Keep the latest row per shop and name. Ties go to the lowest price, most stock, most sales, then first row."""
    return first_per_key(rows, [*CATALOG_KEY, *also_per], [_dedupe_sort_key()])


def candidates(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the filtered and repaired rows, before deduplication."""
    valid_df = filter_invalid_prices(map_categories(parsed_df, rules)).filter(
        ~col("is_service")
    )
    return repair_values(valid_df).select(*CATALOG_KEY, *CANDIDATE_COLUMNS)


def add_category_and_drop_reason(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `category` and `drop_reason`, which is the first check the row fails, or null if it is valid."""
    drop_reason = _first_failure_reason(
        _invalid_price_checks() | {SERVICE_DROP_REASON: col("is_service")}
    )
    return map_categories(parsed_df, rules).withColumn("drop_reason", drop_reason)


def build_cleaning_summary(parsed_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate by shop and name into the `best` valid row, if any, and counts of dropped and repaired rows."""
    drop_reason = col("drop_reason")
    stock = col("stock_quantity")
    is_valid = isnull(drop_reason)
    has_valid_price = is_valid | (drop_reason == SERVICE_DROP_REASON)
    metric_flags = {
        "kept_rows": is_valid,
        **{
            name: drop_reason == name
            for name in (*_invalid_price_checks(), SERVICE_DROP_REASON)
        },
        "market_price_imputed_from_price": has_valid_price & isnull("market_price"),
        "brand_unknown_to_khong_ro": is_valid & col("brand").isin(*BLANK_BRANDS),
        "stock_negative_to_zero": is_valid & (stock < 0),
        "stock_sentinel_to_zero": is_valid & (stock >= UNTRACKED_STOCK_SENTINEL),
        "sold_count_negative_to_zero": is_valid & (col("sold_count") < 0),
    }
    repaired_df = repair_values(
        _impute_list_price(
            add_category_and_drop_reason(parsed_df, rules).withColumns(metric_flags)
        )
    )
    ranked_df = repaired_df.withColumns(
        {
            "candidate": struct(*CANDIDATE_COLUMNS),
            "rank": when(is_valid, _dedupe_sort_key()),
        }
    )
    return ranked_df.groupBy(*CATALOG_KEY).agg(
        min_by("candidate", "rank").alias("best"),
        count("*").alias("input_rows"),
        *(count_if(name).alias(name) for name in metric_flags),
    )


def catalog_from_summary(summary_df: DataFrame) -> DataFrame:
    """Extract the clean catalog from the output of `build_cleaning_summary`."""
    return to_catalog_rows(
        summary_df.dropna(subset="best").select(*CATALOG_KEY, "best.*")
    )


def to_catalog_rows(deduped_df: DataFrame) -> DataFrame:
    """Add discounts to deduplicated candidates and select the catalog columns."""
    return derive_discounts(deduped_df).select(*CATALOG.names)


def audit_from_summary(summary_df: DataFrame) -> DataFrame:
    """Aggregate a cleaning summary into (metric, total) rows.

    The totals reconcile: input rows = output rows + removed duplicates + dropped rows.
    """
    valid_count = col("kept_rows")
    metric_columns = summary_df.drop(*CATALOG_KEY, "best", "kept_rows").columns
    totals_df = summary_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_columns),
        count_if(valid_count > 1).alias("duplicate_keys_resolved"),
        zeroifnull(F.sum(greatest(valid_count - 1, lit(0)))).alias(
            "duplicate_rows_removed"
        ),
        count_if(valid_count > 0).alias("output_rows"),
    )
    return totals_df.unpivot([], None, "metric", "total")


def clean_catalog(raw_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the full cleaning pipeline as a single lazy plan."""
    return catalog_from_summary(build_cleaning_summary(parse_export(raw_df), rules))


def _invalid_price_checks() -> dict[str, Column]:
    """Map each price drop reason to its condition, in order of precedence. Shops use 0 and 1 as placeholders."""
    price = col("price")
    return {
        "dropped_missing_price": isnull(price),
        "dropped_price_zero": price == 0,
        "dropped_price_one": price == 1,
        "dropped_price_above_market": price > col("market_price"),
    }


def _first_failure_reason(checks: dict[str, Column]) -> Column:
    return coalesce(*(when(condition, reason) for reason, condition in checks.items()))


def _impute_list_price(rows: DataFrame) -> DataFrame:
    return rows.withColumn("market_price", coalesce("market_price", "price"))


def _dedupe_sort_key() -> Column:
    """Build a sort key that puts the best row first. Bitwise NOT reverses order without negation's overflow risk."""
    return struct(
        isnull("instant"),
        bitwise_not(unix_micros("instant")),
        "price",
        bitwise_not("stock_quantity"),
        bitwise_not("sold_count"),
        "row_no",
    )
