"""Parse shop A's listing pages into product records and report crawl completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode_outer,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfline import shops
from shelfline.functions.documents import amount
from shelfline.functions.numbers import integer_divide
from shelfline.functions.text import tidy
from shelfline.functions.urls import absolute_url
from shelfline.operators.dedupe import filter_new_products
from shelfline.operators.records import (
    conform_to_record_schema,
    crawl_context_columns,
    derive_vouchers,
)
from shelfline.operators.responses import (
    CRAWL_ORDER,
    distinct_of_kind,
    of_kind,
    explode_page_items,
    parse_content,
)
from shelfline.scaling.ordering import first_per_key, top_n_per_key

PAYLOAD_KIND = "listing"
PAGE_SIZE = 40
# A Spark row is limited to 2 GB, and each page number takes 33 bits.
MAX_PAGES_PER_ROW = 2**31 * 8 // 33

_PRODUCTS_SCHEMA = """array<struct<
    id: string, sku: string, name: string, english_name: string, product_url: string,
    brand: struct<id: string, name: string>, image: string,
    price: variant, market_price: variant, discount_percent: int, promotion_text: string,
    rating: struct<average: double, total: bigint>, bought_count: bigint, order_count_30: bigint,
    category_name_level: string, quantity: variant, deal: string>>"""
_PRODUCT_IDS_SCHEMA = "array<struct<id: string>>"
_PAGE_SUMMARY_SCHEMA = f"struct<meta_data: struct<products_total: bigint>, products: {_PRODUCT_IDS_SCHEMA}>"
# Non-null values the shop returns for a product with no deal.
_EMPTY_DEAL_VALUES = ("", "[]", "{}", "false")


def parse_listing_pages(payloads: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Return listing payloads with their products parsed into `content`, which is null for malformed responses."""
    filter_payloads = of_kind if keep_copies else distinct_of_kind
    return parse_content(
        filter_payloads(payloads, PAYLOAD_KIND), "$.data.products", _PRODUCTS_SCHEMA
    )


def unify_listings(items: DataFrame, source: str = shops.SHOP_A) -> DataFrame:
    """Map each item from `parse_listing_pages` to a unified record, with a single variant derived from the product."""
    mapped = items.select(
        *crawl_context_columns(source),
        col("item.id").alias("product_id"),
        "item.sku",
        tidy("item.name").alias("name"),
        tidy("item.english_name").alias("english_name"),
        col("item.product_url").alias("url"),
        tidy("item.brand.name").alias("brand"),
        col("item.brand.id").alias("brand_id"),
        absolute_url("item.image").alias("image"),
        amount(col("item.price")).alias("price"),
        amount(col("item.market_price")).alias("market_price"),
        "item.discount_percent",
        tidy("item.promotion_text").alias("promotion_text"),
        col("item.rating.average").alias("rating_average"),
        col("item.rating.total").alias("review_count"),
        col("item.bought_count").alias("sold_count"),
        col("item.order_count_30").alias("sold_count_30d"),
        tidy("item.category_name_level").alias("category_path"),
        amount(col("item.quantity")).alias("stock_quantity"),
        when(~col("item.deal").isin(*_EMPTY_DEAL_VALUES), col("item.deal")).alias(
            "deal"
        ),
    )
    null_string = lit(None).cast("string")
    variant = struct(
        col("product_id").try_cast("long").alias("variant_id"),
        "sku",
        null_string.alias("barcode"),
        col("name").alias("title"),
        *(null_string.alias(option) for option in ("option1", "option2", "option3")),
        "price",
        col("market_price").alias("compare_at_price"),
        "discount_percent",
        "has_voucher",
        col("stock_quantity").alias("inventory_quantity"),
        lit(None).cast("boolean").alias("available"),
        lit(None).cast("double").alias("weight_grams"),
    )
    derived_columns = {
        "images": array_compact(array("image")),
        "price_min": col("price"),
        "price_max": col("market_price"),
        "variants": array(variant),
    }
    return conform_to_record_schema(
        derive_vouchers(mapped).withColumns(derived_columns)
    )


def crawl_completeness(payloads: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each category's expected page count, from its latest valid response, and the pages with no valid response.

    `missing_pages` is never truncated. It is null only if the page count overflows an int (`expected_pages` is then
    null too) or the array would exceed the row size limit. Use `missing_page_ranges` for those categories.
    """
    expected_pages = col("expected_pages").try_cast("int")
    missing_count = aggregate(
        "gaps",
        lit(0).cast("long"),
        lambda acc, gap: acc + (gap["last_page"] - gap["first_page"] + 1),
    )
    gap_pages = transform(
        "gaps",
        lambda gap: sequence(
            gap["first_page"].cast("int"), gap["last_page"].cast("int")
        ),
    )
    return _compute_page_coverage(payloads, page_size).select(
        "category_key",
        "products_total",
        expected_pages.alias("expected_pages"),
        when(
            expected_pages.isNotNull() & (missing_count <= MAX_PAGES_PER_ROW),
            flatten(gap_pages),
        ).alias("missing_pages"),
        "failed_payloads",
        "distinct_products",
    )


def missing_page_ranges(payloads: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per category and contiguous range of expected pages with no valid response, of any length."""
    return _compute_page_coverage(payloads, page_size).select(
        "category_key", inline("gaps")
    )


def _compute_page_coverage(payloads: DataFrame, page_size: int) -> DataFrame:
    is_valid = isnotnull("content.products")
    reported_total = struct(
        "fetched_at", "payload_id", "content.meta_data.products_total"
    )
    summaries = parse_content(
        of_kind(payloads, PAYLOAD_KIND), "$.data", _PAGE_SUMMARY_SCHEMA
    ).dropDuplicates(["payload_id"])
    page_products = summaries.select(
        "category_key",
        (~is_valid).alias("failed"),
        when(is_valid, col("page")).alias("page"),
        when(is_valid, reported_total).alias("announced"),
        explode_outer("content.products.id").alias("product_id"),
    )
    categories = page_products.groupBy("category_key").agg(
        zeroifnull(F.max("announced")["products_total"]).alias("products_total"),
        collect_set("page").alias("fetched_pages"),
        count_if("failed").alias("failed_payloads"),
        count_distinct("product_id").alias("distinct_products"),
    )
    expected_pages = (
        integer_divide(greatest("products_total", lit(1)) - 1, page_size) + 1
    )
    fetched_pages = array_sort(
        F.filter("fetched_pages", lambda page: page.between(1, expected_pages))
    ).cast("array<bigint>")
    gap_starts = array_prepend(
        transform(fetched_pages, lambda page: page + 1), 1
    ).alias("first_page")
    gap_ends = array_append(
        transform(fetched_pages, lambda page: page - 1), expected_pages
    ).alias("last_page")
    gaps = F.filter(
        arrays_zip(gap_starts, gap_ends),
        lambda gap: gap["first_page"] <= gap["last_page"],
    )
    return categories.withColumns({"expected_pages": expected_pages, "gaps": gaps})


def cap_per_category(
    payloads: DataFrame, existing: DataFrame, max_pages: int, max_products: int
) -> DataFrame:
    """Return the first `max_products` products not in `existing` from each category's first `max_pages` pages."""
    first_pages = of_kind(
        payloads.filter(col("page").between(1, max_pages)), PAYLOAD_KIND
    )
    id_lists = parse_content(
        first_pages, "$.data.products", _PRODUCT_IDS_SCHEMA
    ).dropDuplicates(["payload_id"])
    candidates = explode_page_items(id_lists).select(
        "category_key",
        "page",
        "payload_id",
        "pos",
        "source",
        col("item.id").alias("product_id"),
    )
    selected = top_n_per_key(
        filter_new_products(candidates, existing),
        ["category_key"],
        ["page", "payload_id", "pos"],
        max_products,
    )
    return selected.select(
        "category_key", "place", "page", "payload_id", "pos", "product_id"
    )


def select_new_items(
    pages: DataFrame,
    source: str,
    existing: DataFrame | None = None,
    max_pages: int | None = None,
    max_products: int | None = None,
) -> DataFrame:
    """Return the first item in crawl order for each product not in `existing`. Accepts pages from either shop.

    Limits apply per category: only the first `max_products` new products on the first `max_pages` pages are kept.
    """
    items = explode_page_items(
        pages if max_pages is None else pages.filter(col("page").between(1, max_pages))
    )
    items = items.withColumns({"source": lit(source), "product_id": col("item.id")})
    dedupe_keys = (
        ["product_id"] if max_products is None else ["product_id", "category_key"]
    )
    items = first_per_key(items, dedupe_keys, CRAWL_ORDER)
    if existing is not None:
        items = filter_new_products(items, existing, unique=True)
    if max_products is None:
        return items
    selected = top_n_per_key(
        items, ["category_key"], ["page", *CRAWL_ORDER], max_products
    ).drop("place")
    return first_per_key(selected, ["product_id"], CRAWL_ORDER)
