"""Price, demand and stock reports over the flat table.

Each report is a single aggregation with partial aggregation before the shuffle, so a skewed category or brand adds
no cost. Means and shares are computed from exact sums, so they don't depend on how the rows are partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    least,
    lower,
    nullifzero,
    pmod,
    struct,
    try_avg,
    when,
)

from shelfline.functions.numbers import (
    is_finite,
    mean_half_even,
    mean_half_up,
    percent,
    integer_divide,
    to_wide_decimal,
)
from shelfline.functions.pricing import DISCOUNT_BANDS, PRICE_BANDS, Bands
from shelfline.functions.text import strip
from shelfline.scaling.ordering import first_per_key, top
from shelfline.shops import COMPARED_SHOPS

# Lowercase placeholder values that mean the product has no brand.
PLACEHOLDER_BRANDS = ("", "no brand")
OOS_ALERT_PERCENT = 20

_DISPLAY_NAMES = {
    "category_name": "category",
    "brand_name": "brand",
    "name": "product_name",
}


def oos_rate(flat: DataFrame, alert_above: float = OOS_ALERT_PERCENT) -> DataFrame:
    """Compute the out-of-stock percentage per category and flag rates greater than `alert_above`."""
    counts = (
        flat.filter(isnotnull("stock_quantity") & (strip("category_name") != ""))
        .groupBy("category_name")
        .agg(F.count("*").alias("total_products"), _count_out_of_stock())
    )
    rates = counts.withColumn(
        "oos_rate_percent", percent(col("total_oos"), col("total_products"), 2)
    )
    return rates.withColumn("alert", col("oos_rate_percent") > alert_above)


def price_band_demand(flat: DataFrame, bands: Bands = PRICE_BANDS) -> DataFrame:
    """Sum units sold per price band."""
    return (
        _filter_not_null(flat, "price", "sold_count")
        .groupBy(bands.number(col("price")).alias("band_no"))
        .agg(F.sum("sold_count").alias("total_sold_volume"))
        .select(bands.label("band_no").alias("price_bucket"), "*")
    )


def category_count(flat: DataFrame) -> DataFrame:
    """Return each category's product count and share of the catalog."""
    return add_share_percent(
        _group_by_trimmed_category(flat).agg(F.count("*").alias("total_products"))
    )


def add_share_percent(counts: DataFrame) -> DataFrame:
    """Add `share_percent`: each row's `total_products` as a percentage of the grand total."""
    grand_total = counts.agg(F.sum("total_products")).scalar()
    share = percent(col("total_products"), col("everything"), 1)
    return counts.withColumn("everything", grand_total).select(
        *counts.columns, share.alias("share_percent")
    )


def category_price(flat: DataFrame) -> DataFrame:
    """Compute the mean selling and list price per category, using only products that have both."""
    return _group_by_trimmed_category(
        _filter_not_null(flat, "price", "market_price")
    ).agg(
        mean_half_even(col("price")).alias("avg_price"),
        mean_half_even(col("market_price")).alias("avg_market_price"),
    )


def brand_price_compare(
    flat: DataFrame,
    shops: Sequence[str] = COMPARED_SHOPS,
    non_brands: Sequence[str] = PLACEHOLDER_BRANDS,
) -> DataFrame:
    """Compute the mean price per shop and the total units sold for each brand sold by all the given shops."""
    source = col("source_name")
    normalized = flat.withColumns(
        {"source_name": lower(strip(source)), "brand_name": strip("brand_name")}
    )
    avg_prices = (
        mean_half_even(when(source == shop, col("price"))).alias(f"avg_price_{shop}")
        for shop in shops
    )
    return (
        normalized.dropna(subset=["price", "sold_count"])
        .filter(source.isin(*shops) & ~lower("brand_name").isin(*non_brands))
        .groupBy("brand_name")
        .agg(*avg_prices, F.sum("sold_count").alias("total_sold"))
        .dropna()
    )


def top_compared_brands(brand_comparison: DataFrame, count: int = 15) -> DataFrame:
    """Return the best-selling brands from a `brand_price_compare` report."""
    return top(brand_comparison, [desc("total_sold"), "brand_name"], count)


def price_gap(flat: DataFrame, shops: Sequence[str] = COMPARED_SHOPS) -> DataFrame:
    """Compute the mean markdown (list price minus selling price) per shop and category."""
    return _group_by_shop(flat, shops).agg(_mean_price_gap())


def discount_bucket(
    flat: DataFrame,
    shops: Sequence[str] = COMPARED_SHOPS,
    bands: Bands = DISCOUNT_BANDS,
) -> DataFrame:
    """Compute mean units sold per shop and discount bucket. Unknown discounts get a separate bucket."""
    bucket = bands.label(bands.number(col("discount_percent"))).alias("discount_bucket")
    return _group_by_shop(flat, shops, bucket).agg(
        mean_half_up(col("sold_count")).alias("avg_sold_count"),
        F.count("*").alias("num_products"),
    )


def category_scale(flat: DataFrame, shops: Sequence[str] = COMPARED_SHOPS) -> DataFrame:
    """Return the product count and units sold per shop and category."""
    return _group_by_shop(flat, shops).agg(*_volume_aggs())


def price_range(flat: DataFrame, shops: Sequence[str] = COMPARED_SHOPS) -> DataFrame:
    """Compute the minimum, maximum and mean of positive prices per shop and category."""
    price = col("price")
    return _group_by_shop(flat.filter(price > 0), shops).agg(*_price_range_aggs(price))


def shop_comparison(
    flat: DataFrame, shops: Sequence[str] = COMPARED_SHOPS
) -> DataFrame:
    """Compute volume, out-of-stock count, price gap and price range per shop and category."""
    positive_price = when(col("price") > 0, col("price"))
    return _group_by_shop(flat, shops).agg(
        *_volume_aggs(),
        _count_out_of_stock(),
        _mean_price_gap(),
        *_price_range_aggs(positive_price),
    )


def category_winner(flat: DataFrame) -> DataFrame:
    """Return the best-selling brand in each category, breaking ties by brand name."""
    sales = (
        _filter_not_null(flat, "category_name", "brand_name", "sold_count")
        .groupBy(
            col("category_name").alias("category"),
            col("brand_name").alias("winning_brand"),
        )
        .agg(F.sum("sold_count").alias("max_sold"))
    )
    return first_per_key(sales, ["category"], [desc("max_sold"), "winning_brand"])


def image_impact(flat: DataFrame, bands: Bands = PRICE_BANDS) -> DataFrame:
    """Compute mean units sold per price tier and image count."""
    return (
        _filter_not_null(flat, "price", "num_images", "sold_count")
        .groupBy(
            bands.label(bands.number(col("price"))).alias("price_tier"), "num_images"
        )
        .agg(
            F.count("*").alias("num_products"),
            mean_half_even(col("sold_count")).alias("avg_sold_count"),
        )
    )


def bcg_matrix(
    flat: DataFrame, sold_cut: int | None = None, discount_cut: float | None = None
) -> DataFrame:
    """Assign each product a BCG quadrant. Sales and discount are high at or above their cutoff (default: the mean)."""
    sold = col("sold_count")
    discount = col("discount_percent")
    products = flat.filter(isnotnull(sold) & is_finite(discount)).withColumnsRenamed(
        _DISPLAY_NAMES
    )
    means = products.agg(
        struct(
            _mean_ceiling(sold).alias("sold"), _decimal_mean(discount).alias("discount")
        )
    ).scalar()
    has_high_sales = sold >= (means["sold"] if sold_cut is None else sold_cut)
    has_high_discount = discount >= (
        means["discount"] if discount_cut is None else discount_cut
    )
    quadrant = (
        when(has_high_sales & has_high_discount, "star")
        .when(has_high_sales, "cash_cow")
        .when(has_high_discount, "question_mark")
        .otherwise("dog")
    )
    return products.select(
        "id", quadrant.alias("bcg_group"), "brand", "product_name", sold, discount
    )


def top_out_of_stock(flat: DataFrame, count: int = 10) -> DataFrame:
    """Return the best-selling products that are out of stock."""
    sold_out = flat.filter(
        (col("stock_quantity") == 0) & isnotnull("sold_count")
    ).withColumnsRenamed(_DISPLAY_NAMES)
    products = sold_out.select(
        "id", "category", "brand", "product_name", "sold_count"
    ).distinct()
    return top(products, [desc("sold_count"), "id"], count)


def inventory_capital(flat: DataFrame) -> DataFrame:
    """Compute total stock and inventory value per category and brand."""
    return (
        _filter_not_null(flat, "price", "stock_quantity")
        .withColumnsRenamed(_DISPLAY_NAMES)
        .groupBy("category", "brand")
        .agg(
            F.sum("stock_quantity").alias("total_stock"),
            _total_value("stock_quantity").alias("total_capital"),
        )
    )


def brand_revenue(flat: DataFrame) -> DataFrame:
    """Compute each brand's revenue at current prices and its mean discount."""
    return (
        _filter_not_null(flat, "price", "sold_count")
        .groupBy(col("brand_name").alias("brand"))
        .agg(
            _total_value("sold_count").alias("total_revenue"),
            avg("discount_percent").alias("avg_discount_percent"),
        )
    )


def _filter_not_null(flat: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike `dropna`, this filter is pushed down to the scan."""
    return flat.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _group_by_trimmed_category(flat: DataFrame) -> GroupedData:
    trimmed = flat.withColumn("category_name", strip("category_name"))
    return trimmed.filter(col("category_name") != "").groupBy("category_name")


def _group_by_shop(
    flat: DataFrame, shops: Sequence[str], group_col: Column | str = "category_name"
) -> GroupedData:
    return flat.filter(col("source_name").isin(*shops)).groupBy(
        "source_name", group_col
    )


def _count_out_of_stock() -> Column:
    return count_if(col("stock_quantity") == 0).alias("total_oos")


def _mean_price_gap() -> Column:
    return mean_half_up(to_wide_decimal(col("market_price")) - col("price")).alias(
        "avg_price_gap"
    )


def _volume_aggs() -> list[Column]:
    return [
        F.count("*").alias("total_products"),
        F.sum("sold_count").alias("total_sold"),
    ]


def _price_range_aggs(price: Column) -> list[Column]:
    return [
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        mean_half_up(price).alias("avg_price"),
    ]


def _total_value(quantity_col: str) -> Column:
    return F.sum(to_wide_decimal(col("price")) * col(quantity_col))


def _mean_ceiling(column: Column) -> Column:
    """Return an aggregate expression for the ceiling of the exact mean."""
    total = F.sum(to_wide_decimal(column))
    count = nullifzero(F.count(column))
    return integer_divide(total + pmod(-total, count), count)


def _decimal_mean(column: Column) -> Column:
    """Average doubles in decimal arithmetic, so rounding error never puts a value equal to the mean below it."""
    decimal_value = column.try_cast("decimal(28,15)")
    mean = when(
        F.count(decimal_value) == F.count(column), try_avg(decimal_value).cast("double")
    )
    return least(coalesce(mean, avg(column)), F.max(column))
