"""Summary statistics for the consolidated catalog, and approximations for exports too large to count or sort exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_last,
    avg,
    col,
    desc,
    desc_nulls_last,
    get,
    grouping,
    percentile_approx,
    when,
    xxhash64,
)

from shelfline.scaling.ordering import add_row_numbers, top
from shelfline.schemas import PRODUCT_KEY


def source_summary(catalog: DataFrame) -> DataFrame:
    """Compute each shop's product count, mean price, discount and rating, and total stock and sales."""
    return catalog.groupBy("source").agg(
        F.count("*").alias("num_products"),
        avg("price").alias("avg_price"),
        avg("discount_percent").alias("avg_discount_percent"),
        avg("rating_average").alias("avg_rating"),
        F.sum("stock_quantity").alias("total_stock"),
        F.sum("sold_count").alias("total_sold"),
    )


def compute_brand_stats(catalog: DataFrame) -> DataFrame:
    """Compute the product count and mean price per brand, including the null brand."""
    return catalog.groupBy("brand").agg(
        F.count("*").alias("num_products"), avg("price").alias("avg_price")
    )


def top_brands(catalog: DataFrame, count: int = 5) -> DataFrame:
    """Return the brands with the most products, excluding null and empty brand names."""
    brand_counts = (
        compute_brand_stats(catalog).filter(col("brand") != "").drop("avg_price")
    )
    return top(brand_counts, [desc("num_products"), "brand"], count)


def top_sellers(catalog: DataFrame, source: str, count: int = 3) -> DataFrame:
    """Return the given shop's best-selling products."""
    products = catalog.filter(col("source") == source).select(
        "product_id", "name", "sold_count"
    )
    return top(
        products, [desc_nulls_last("sold_count"), asc_nulls_last("product_id")], count
    )


def deep_discounts(catalog: DataFrame, min_discount: int = 50) -> DataFrame:
    """Return products discounted by at least `min_discount` percent, with their sales rank as `place`."""
    display_cols = ("name", "price", "discount_percent", "sold_count")
    products = catalog.filter(col("discount_percent") >= min_discount).select(
        *PRODUCT_KEY, *display_cols
    )
    order_by = [desc_nulls_last("sold_count"), *map(asc_nulls_last, PRODUCT_KEY)]
    return add_row_numbers(products, "place", order_by).select(
        *PRODUCT_KEY, "place", *display_cols
    )


def approx_distinct_products(raw: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Count rows and estimate distinct products per shop and brand, per shop, and overall, using fixed-size sketches."""
    scope = (
        when(grouping("source") == 1, "all")
        .when(grouping("brand") == 1, "source")
        .otherwise("brand")
    )
    return (
        raw.filter((col("source") != "") & (col("product_id") != ""))
        .withColumn("product", xxhash64(*PRODUCT_KEY))
        .rollup("source", "brand")
        .agg(
            scope.alias("scope"),
            F.count("*").alias("total_rows"),
            approx_count_distinct("product", relative_error).alias("approx_products"),
        )
        .select("scope", "source", "brand", "total_rows", "approx_products")
    )


def approx_price_quantiles(
    flat: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of positive prices per shop and category, with relative rank error at most `rank_error`."""
    estimates = percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    columns = (
        get(estimates, index).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    priced = flat.filter(col("price") > 0)
    return priced.groupBy("source_name", "category_name").agg(
        F.count("*").alias("num_products"), *columns
    )
