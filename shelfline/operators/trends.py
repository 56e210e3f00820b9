"""Catalog trends over time: snapshot diffs, sales velocity and a weekly price index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    date_diff,
    desc,
    equal_null,
    exp,
    isnotnull,
    isnull,
    lag,
    log,
    size,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from shelfline.functions.numbers import to_wide_decimal
from shelfline.functions.times import MICROS_PER_DAY, utc_week_start
from shelfline.operators.cleaning import (
    dedupe_latest,
    parse_event_times,
    normalize_stock,
)
from shelfline.scaling.ordering import first_per_key
from shelfline.schemas import CATALOG_KEY, PRODUCT_KEY

COMPARED_FIELDS = (
    "category_name",
    "brand_name",
    "num_images",
    "price",
    "market_price",
    "sold_count",
    "stock_quantity",
)
# A week-over-week price change beyond this factor is treated as a data error in one of the two prices.
MAX_PRICE_FACTOR = 10

_PRODUCT_NAME_KEY = ["source_name", "name"]


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two flat tables, marking products 'added', 'removed', 'changed' (with the changed fields) or 'unchanged'.

    Ids are reassigned on every load, so the join key is shop and name. Duplicates are resolved with the same ranking
    as the cleaning step.
    """

    def dedupe_snapshot(flat: DataFrame, side: str) -> DataFrame:
        order_by = [
            desc("instant"),
            asc_nulls_last("price"),
            desc("stock_quantity"),
            desc("sold_count"),
            "id",
        ]
        deduped = first_per_key(
            parse_event_times(flat.dropna(subset=_PRODUCT_NAME_KEY)),
            _PRODUCT_NAME_KEY,
            order_by,
        )
        return deduped.select(
            *_PRODUCT_NAME_KEY, struct("id", *COMPARED_FIELDS).alias(side)
        )

    in_both = isnotnull("old") & isnotnull("new")
    field_diffs = (
        when(in_both & ~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in COMPARED_FIELDS
    )
    changed_fields = array_compact(array(*field_diffs))
    status = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(size(changed_fields) > 0, "changed")
    )
    joined = dedupe_snapshot(old, "old").join(
        dedupe_snapshot(new, "new"), _PRODUCT_NAME_KEY, "full"
    )
    return joined.select(
        *_PRODUCT_NAME_KEY,
        status.otherwise("unchanged").alias("status"),
        changed_fields.alias("changed_fields"),
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("id", "price")
            for side in ("old", "new")
        ),
    )


def sales_velocity(observations: DataFrame) -> DataFrame:
    """Compute units sold per day between each product's first and last observation, and its remaining days of stock."""
    valid_observations = parse_event_times(
        observations.filter(isnotnull("product_id") & (col("sold_count") >= 0))
    )
    observation = struct("instant", "seq", "sold_count", "stock_quantity")
    by_product = valid_observations.dropna(subset="instant").groupBy(*PRODUCT_KEY)
    first_and_last = by_product.agg(
        F.min(observation).alias("first"), F.max(observation).alias("last")
    )

    units = col("last.sold_count") - col("first.sold_count")
    stock = normalize_stock(col("last.stock_quantity"))
    units_per_day = try_divide(
        units,
        (unix_micros("last.instant") - unix_micros("first.instant")) / MICROS_PER_DAY,
    )
    return first_and_last.select(
        *PRODUCT_KEY,
        col("first.instant").alias("first_seen"),
        col("last.instant").alias("last_seen"),
        units.alias("units_sold"),
        units_per_day.alias("units_per_day"),
        stock.alias("stock_quantity"),
        when(units_per_day > 0, stock / units_per_day).alias("days_of_stock"),
    )


def weekly_price_index(candidates: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) per shop, category and UTC week from the cleaning step's `candidates`.

    Each weekly link is the geometric mean of the price ratios of products that were also priced the previous week,
    so added and removed products don't affect the index.
    """
    priced = candidates.filter(
        isnotnull("instant") & (col("name") != "") & (col("price") > 0)
    )
    weekly_prices = dedupe_latest(
        priced.withColumn("week_start", utc_week_start("instant")), "week_start"
    )

    # After deduplication each product has one row per week, so the number of weeks bounds the window partition size.
    product_window = Window.partitionBy(*CATALOG_KEY).orderBy("week_start")
    is_consecutive_week = (
        date_diff("week_start", lag("week_start").over(product_window)) == 7
    )
    price = col("price")
    prev_price = when(is_consecutive_week, lag("price").over(product_window))
    is_plausible = (price <= to_wide_decimal(prev_price) * MAX_PRICE_FACTOR) & (
        prev_price <= to_wide_decimal(price) * MAX_PRICE_FACTOR
    )
    weekly_stats = (
        weekly_prices.withColumn("earlier", when(is_plausible, prev_price))
        .groupBy("source", "category", "week_start")
        .agg(
            count("*").alias("num_products"),
            count("earlier").alias("matched_products"),
            count_if(price > col("earlier")).alias("price_rises"),
            count_if(price < col("earlier")).alias("price_cuts"),
            avg(log(price / col("earlier"))).alias("link"),
        )
    )
    log_index = zeroifnull(
        F.sum("link").over(
            Window.partitionBy("source", "category").orderBy("week_start")
        )
    )
    return weekly_stats.withColumns(
        {"weekly_ratio": exp("link"), "price_index": 100 * exp(log_index)}
    ).drop("link")
