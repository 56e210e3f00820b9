"""Match products and deduplicate brands by normalized name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions.text import fold, null_to_empty, slug, squeeze
from shelfline.scaling.joins import skew_safe_join
from shelfline.shops import COMPARED_SHOPS


def add_match_keys(df: DataFrame, column: str = "name") -> DataFrame:
    """Add the non-null match keys `tidy_<column>`, `folded_<column>` (accents removed) and `slug`."""
    return (
        df.withColumn(f"tidy_{column}", squeeze(null_to_empty(column)))
        .withColumn(f"folded_{column}", fold(f"tidy_{column}"))
        .withColumn("slug", slug(f"folded_{column}"))
    )


def cross_shop_prices(
    flat_products: DataFrame, shops: tuple[str, str] = COMPARED_SHOPS
) -> DataFrame:
    """Return the listing counts, minimum prices and cheaper shop for each name slug sold by both shops.

    A single conditional aggregation computes both shops' metrics, which avoids a self-join on listings.
    """
    price_a, price_b = (
        when(col("source_name") == shop, col("price")) for shop in shops
    )
    priced = flat_products.filter(col("source_name").isin(*shops) & (col("price") > 1))
    listings = priced.select(
        "id", "source_name", "price", slug(fold("name")).alias("slug")
    ).distinct()
    prices_by_slug = (
        listings.filter(col("slug") != "")
        .groupBy("slug")
        .agg(
            count(price_a).alias("listings_a"),
            count(price_b).alias("listings_b"),
            F.min(price_a).alias("price_a"),
            F.min(price_b).alias("price_b"),
        )
    )
    price_gap = col("price_a") - col("price_b")
    cheaper_shop = (
        when(price_gap < 0, shops[0]).when(price_gap > 0, shops[1]).otherwise("same")
    )
    return prices_by_slug.dropna().withColumns(
        {"price_gap": price_gap, "cheaper": cheaper_shop}
    )


def group_brand_spellings(brands: DataFrame, products: DataFrame) -> DataFrame:
    """Map each brand to the canonical brand among those whose names differ only in case, accents or whitespace.

    The brand with the lowest id is canonical. Brands with a null or blank name are never merged.
    """
    product_counts = products.groupBy("brand_id").agg(count("*").alias("own_products"))
    match_key = when(isnotnull("brand_name"), fold(squeeze("brand_name")))
    unnamed_brand_id = when(null_to_empty("match_key") == "", col("brand_id"))
    keyed_brands = (
        brands.select(
            col("id").alias("brand_id"), "brand_name", match_key.alias("match_key")
        )
        .join(product_counts, "brand_id", "left")
        .withColumns(
            {
                "own_products": zeroifnull("own_products"),
                "family": struct("match_key", unnamed_brand_id),
            }
        )
    )
    canonical_brands = keyed_brands.groupBy("family").agg(
        F.min("brand_id").alias("merged_id"),
        min_by("brand_name", "brand_id").alias("merged_name"),
        F.sum("own_products").alias("merged_products"),
    )
    mapping = skew_safe_join(keyed_brands, canonical_brands, ["family"], "inner")
    return mapping.select(
        "brand_id",
        "match_key",
        "merged_id",
        "merged_name",
        "own_products",
        "merged_products",
    )


def merge_brands(products: DataFrame, brand_mapping: DataFrame) -> dict[str, DataFrame]:
    """Apply the mapping from `group_brand_spellings` and return the updated 'brands' and 'products' tables."""
    is_canonical = col("brand_id") == col("merged_id")
    joined = skew_safe_join(
        products,
        brand_mapping.filter(~is_canonical).select("brand_id", "merged_id"),
        ["brand_id"],
    )
    return {
        "brands": brand_mapping.filter(is_canonical)
        .select("merged_id", "merged_name")
        .toDF("id", "brand_name"),
        "products": joined.withColumn(
            "brand_id", coalesce("merged_id", "brand_id")
        ).select(*products.columns),
    }
