"""Roll up the first shop's metrics through its category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from shelfline.functions.documents import amount
from shelfline.functions.numbers import to_wide_decimal
from shelfline.operators.discovery import find_category_ancestors
from shelfline.operators.listings import parse_listing_pages
from shelfline.operators.responses import explode_page_items
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.workspace import materialize


def category_rollup(payloads: DataFrame) -> DataFrame:
    """Return each category's direct product count and its subtree totals for products, sales, revenue and stock-outs.

    Each product is counted once per category using its latest listing, even if it is reachable through multiple
    pages, parents or cycles. Categories in the hierarchy with no products get zeros.
    """
    ancestors = find_category_ancestors(payloads).select("category_key", "ancestor_key")
    category_listings = _get_product_category_listings(payloads)
    products = category_listings.groupBy("product_id").agg(
        F.max("listing").alias("listing")
    )

    direct = category_listings.filter(col("category_key") != "").select(
        "product_id", "category_key"
    )
    with_ancestors = skew_safe_join(direct, ancestors, ["category_key"], "inner")
    inherited = with_ancestors.select("product_id", "ancestor_key", lit(False))
    all_memberships = direct.withColumn("is_own", lit(True)).union(inherited)
    memberships = all_memberships.groupBy("product_id", "category_key").agg(
        F.max("is_own").alias("is_own")
    )

    hierarchy = ancestors.select(
        explode(array("category_key", "ancestor_key")).alias("category_key")
    )
    combined = union_all([memberships.join(products, "product_id"), hierarchy])
    return combined.groupBy("category_key").agg(
        count_if("is_own").alias("own_products"),
        count("product_id").alias("total_products"),
        zeroifnull(F.sum("listing.sold")).alias("total_sold"),
        zeroifnull(
            F.sum(to_wide_decimal(col("listing.price")) * col("listing.sold"))
        ).alias("total_revenue"),
        count_if(col("listing.stock") == 0).alias("total_oos"),
    )


def _get_product_category_listings(payloads: DataFrame) -> DataFrame:
    """Return the latest `listing` for every (product, category) pair seen in the listing pages."""
    listing = struct(
        "fetched_at",
        "payload_id",
        "pos",
        amount(col("item.price")).alias("price"),
        col("item.bought_count").alias("sold"),
        amount(col("item.quantity")).alias("stock"),
    )
    items = explode_page_items(parse_listing_pages(payloads, keep_copies=True)).filter(
        isnotnull("item.id")
    )
    grouped = items.groupBy(col("item.id").alias("product_id"), "category_key")
    return materialize(grouped.agg(F.max(listing).alias("listing")))
