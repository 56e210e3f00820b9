"""Parse the second shop's collection pages, deriving each product's price and stock from its variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullifzero,
    nvl2,
    posexplode,
    split,
    struct,
    transform,
    try_add,
)

from shelfline import shops
from shelfline.functions import pricing
from shelfline.functions.arrays import evaluate_once, find_first, null_to_empty_array
from shelfline.functions.documents import amount, variant_to_string, member
from shelfline.functions.text import category_path, empty_to_null, strip, tidy
from shelfline.functions.urls import absolute_url, to_absolute_urls
from shelfline.operators.records import conform_to_record_schema, crawl_context_columns
from shelfline.operators.responses import (
    CRAWL_ORDER,
    distinct_of_kind,
    of_kind,
    explode_page_items,
    parse_content,
)

PAYLOAD_KIND = "collection_products"

_PRODUCTS_SCHEMA = """array<struct<
    id: string, title: string, handle: string, vendor: string, product_type: string, tags: variant,
    body_html: string, available: boolean, image: struct<src: string>, images: array<variant>,
    sole_quantity: variant,
    variants: array<struct<
        id: bigint, sku: string, barcode: string, title: string, option1: string, option2: string, option3: string,
        price: variant, compare_at_price: variant, inventory_quantity: variant, available: boolean, grams: double>>>>"""


def parse_collection_pages(payloads: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Parse the products of each collection payload into `content`, which is null for malformed responses."""
    filter_by_kind = of_kind if keep_copies else distinct_of_kind
    return parse_content(
        filter_by_kind(payloads, PAYLOAD_KIND), "$.products", _PRODUCTS_SCHEMA
    )


def unify_variant_products(
    items: DataFrame, source: str = shops.SHOP_B, shop_url: str = ""
) -> DataFrame:
    """Map each collection page item to the unified record schema. Product URLs are prefixed with `shop_url`."""
    image_urls = transform(
        "item.images",
        lambda image: coalesce(
            member(image, "$.src", "string"), variant_to_string(image)
        ),
    )
    mapped_df = items.select(
        *crawl_context_columns(source),
        col("item.id").alias("product_id"),
        tidy("item.title").alias("name"),
        "item.handle",
        concat(lit(f"{shop_url}/products/"), empty_to_null("item.handle")).alias("url"),
        tidy("item.vendor").alias("brand"),
        tidy("item.product_type").alias("product_type"),
        _parse_tags(col("item.tags")).alias("tags"),
        col("item.body_html").alias("description_html"),
        "item.available",
        absolute_url("item.image.src").alias("image"),
        to_absolute_urls(image_urls).alias("images"),
        amount(col("item.sole_quantity")).alias("sold_count"),
        null_to_empty_array(transform("item.variants", _parse_variant)).alias(
            "variants"
        ),
    )
    derived_columns = {
        "image": coalesce("image", get("images", 0)),
        "category_path": category_path(array("crawl_category_name", "product_type")),
    }
    return conform_to_record_schema(
        rollup_variants(mapped_df.withColumns(derived_columns))
    )


def rollup_variants(products: DataFrame) -> DataFrame:
    """Sum variant stock and take prices from the cheapest variant with a nonzero price, falling back to the first."""
    nonzero_prices = F.filter("variants.price", lambda price: price != 0)
    total_stock = aggregate(
        null_to_empty_array(array_compact("variants.inventory_quantity")),
        lit(0).cast("long"),
        try_add,
    )
    rollup_df = products.withColumns(
        {
            "price_min": array_min(nonzero_prices),
            "price_max": array_max(nonzero_prices),
            "stock_quantity": total_stock,
        }
    )
    cheapest_variant = find_first(
        "variants", lambda variant: variant["price"] == col("price_min")
    )
    price_columns = {
        "price": col("shown.price"),
        "market_price": col("shown.compare_at_price"),
        "discount_percent": col("shown.discount_percent"),
        "has_voucher": col("shown.has_voucher"),
    }
    return (
        rollup_df.withColumn("shown", coalesce(cheapest_variant, get("variants", 0)))
        .withColumns(price_columns)
        .drop("shown")
    )


def list_variants(pages: DataFrame) -> DataFrame:
    """Explode the output of `parse_collection_pages` into one row per product variant."""
    variants = posexplode(transform("item.variants", _parse_variant)).alias(
        "variant_pos", "variant"
    )
    return (
        explode_page_items(pages)
        .select(*CRAWL_ORDER, variants)
        .select(*CRAWL_ORDER, "variant_pos", "variant.*")
    )


def _parse_tags(tags: Column) -> Column:
    """Parse tags, which the shop sends as either an array or a comma-separated string."""
    split_tags = array_remove(transform(split(variant_to_string(tags), ","), strip), "")
    return null_to_empty_array(coalesce(member(tags, "$", "array<string>"), split_tags))


def _parse_variant(sent: Column) -> Column:
    def build_struct(prices: Column) -> Column:
        price = get(prices, 0)
        list_price = nullifzero(get(prices, 1))
        return struct(
            sent["id"].alias("variant_id"),
            sent["sku"].alias("sku"),
            sent["barcode"].alias("barcode"),
            tidy(sent["title"]).alias("title"),
            *(
                empty_to_null(sent[option]).alias(option)
                for option in ("option1", "option2", "option3")
            ),
            price.alias("price"),
            list_price.alias("compare_at_price"),
            nvl2(list_price, pricing.whole_discount(list_price, price), lit(0)).alias(
                "discount_percent"
            ),
            pricing.has_voucher(list_price, price).alias("has_voucher"),
            amount(sent["inventory_quantity"]).alias("inventory_quantity"),
            sent["available"].alias("available"),
            sent["grams"].alias("weight_grams"),
        )

    return evaluate_once(
        transform(array(sent["price"], sent["compare_at_price"]), amount), build_struct
    )
