"""Queries over `payloads`, the stored HTTP responses from both shops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, flatten, transform

from shelfline import shops
from shelfline.functions.arrays import count_of, concat_non_null
from shelfline.functions.times import parse_instant
from shelfline.operators import (
    collection_pages,
    discovery,
    enrichment,
    feedback,
    listings,
    product_pages,
    rollup,
)
from shelfline.plans import cleaning, crawl, ingest
from shelfline.scaling.workspace import new_temp_path
from shelfline.sources.inputs import load_payloads
from shelfline.sources.parquet import read_table


def discover_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories to crawl for shop A."""
    return discovery.discover_categories(_read_payloads(spark, data_dir))


def discover_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collections to crawl for shop B."""
    return discovery.discover_collections(_read_payloads(spark, data_dir))


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each category with each of its ancestors, for hierarchical rollups."""
    return discovery.find_category_ancestors(_read_payloads(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shop A's product count, units sold and revenue per category, including its descendants."""
    return rollup.category_rollup(_read_payloads(spark, data_dir))


def run_crawl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and export all products in both shops' discovered categories and return their main columns."""
    return crawl.run_crawl_job(
        spark, _read_payloads(spark, data_dir), new_temp_path(spark, "crawl")
    ).rows.select(
        "source",
        "product_id",
        "crawl_category_key",
        "crawl_category_name",
        "name",
        "brand",
        "category_path",
        count_of("images").alias("num_images"),
        "price",
        "market_price",
        "discount_percent",
        "rating_average",
        count_of("reviews").alias("num_reviews"),
        count_of("comments").alias("num_comments"),
        "sold_count",
        "stock_quantity",
        _parse_scraped_at(),
    )


def collect_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all reviews and comments in the payloads, deduplicated and untruncated."""
    return crawl.collect_feedback(
        spark, _read_payloads(spark, data_dir), new_temp_path(spark, "feedback")
    ).rows


def review_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, average star rating and unanswered complaints per product and month."""
    return feedback.review_trends(
        feedback.build_feedback_archive(
            feedback.parse_feedback_responses(_read_payloads(spark, data_dir))
        )
    )


def extract_sitemap_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct links, product handles and collection handles from the stored sitemaps."""
    return discovery.extract_sitemap_links(_read_payloads(spark, data_dir))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's missing listing pages, to be fetched by the next crawl pass."""
    return listings.crawl_completeness(_read_payloads(spark, data_dir))


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing listing pages as ranges, with no limit on a category's reported page count."""
    return listings.missing_page_ranges(_read_payloads(spark, data_dir))


def cap_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 products not yet stored by the full crawl from each category's first two pages."""
    existing_df = read_table(spark, data_dir, "sightings").filter(
        col("dataset") == shops.SHOP_A + shops.FULL_CRAWL_SUFFIX
    )
    return listings.cap_per_category(
        _read_payloads(spark, data_dir), existing_df, max_pages=2, max_products=25
    )


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop A's listed products and return their main columns."""
    products_df = ingest.ingest_listings(
        spark, _read_payloads(spark, data_dir), new_temp_path(spark, "listings")
    ).rows
    return products_df.select(
        "payload_id",
        "pos",
        "product_id",
        "name",
        "brand",
        "category_path",
        "image",
        "price",
        "market_price",
        "discount_percent",
        "has_voucher",
        "rating_average",
        "review_count",
        "sold_count",
        "stock_quantity",
        _parse_scraped_at(),
    )


def ingest_deep_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log shop A's products, deduplicated and enriched from per-product responses, and return the logged records."""
    products_df = ingest.ingest_deep_products(
        spark, _read_payloads(spark, data_dir), new_temp_path(spark, "deep")
    ).rows
    return products_df.select(
        "product_id",
        "name",
        "brand",
        "category_path",
        "image",
        count_of("images").alias("num_images"),
        "price",
        "market_price",
        "discount_percent",
        "voucher_text",
        "rating_average",
        "review_count",
        "comment_count",
        "comment_with_image_count",
        _format_star_breakdown(),
        count_of("reviews").alias("num_reviews"),
        count_of("comments").alias("num_comments"),
        "sold_count",
        "stock_quantity",
        _parse_scraped_at(),
    )


def ingest_collection_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export shop B's products, with price and stock aggregated from variants, and return their main columns."""
    output_dir = new_temp_path(spark, "collections")
    return ingest.ingest_collection_products(
        spark, _read_payloads(spark, data_dir), output_dir
    ).rows.select(
        "payload_id",
        "pos",
        "product_id",
        "name",
        "brand",
        "product_type",
        "category_path",
        "tags",
        "image",
        count_of("images").alias("num_images"),
        "price",
        "market_price",
        "discount_percent",
        "has_voucher",
        "price_min",
        "price_max",
        "sold_count",
        "stock_quantity",
    )


def list_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every variant on shop B's collection pages with its prices, discount and stock."""
    variants_df = collection_pages.list_variants(
        collection_pages.parse_collection_pages(_read_payloads(spark, data_dir))
    )
    return variants_df.drop("barcode", "title", "option1", "option2", "option3")


def enrich_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrichment columns from each product's latest detail response."""
    return enrichment.get_latest_details(_read_payloads(spark, data_dir)).drop(
        "category_breadcrumb"
    )


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's star distribution, review counts and first reviews."""
    return enrichment.latest_reviews(_read_payloads(spark, data_dir)).select(
        "product_id",
        "payload_id",
        "review_total",
        "filter_all_count",
        "comment_with_image_count",
        _format_star_breakdown(),
        col("reviews.star").alias("review_stars"),
        col("reviews.content").alias("review_texts"),
        col("reviews.reply").alias("review_replies"),
    )


def enrich_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's comment count and first comments with their replies."""
    return enrichment.get_latest_comments(_read_payloads(spark, data_dir)).select(
        "product_id",
        "payload_id",
        "comment_count",
        col("comments.content").alias("comment_texts"),
        col("comments.user").alias("comment_users"),
        transform("comments.replies", count_of).alias("reply_counts"),
        flatten("comments.replies").alias("replies"),
    )


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product JSON embedded in a script tag on each stored product page."""
    return product_pages.extract_embedded_json(_read_payloads(spark, data_dir))


def scan_page_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each stored product page for rating feature markers and displayed sold counts."""
    return product_pages.scan_page_markers(_read_payloads(spark, data_dir))


def payloads_to_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean catalog from both shops' payloads in a single job."""
    rules_df = read_table(spark, data_dir, "category_rules")
    output_dir = new_temp_path(spark, "catalog")
    catalog_df = cleaning.payloads_to_clean_catalog(
        spark, _read_payloads(spark, data_dir), rules_df, output_dir
    ).rows
    return catalog_df.withColumn("scraped_at", _parse_scraped_at())


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_payloads(spark, read_table(spark, data_dir, "payloads"))


def _parse_scraped_at() -> Column:
    return parse_instant(col("scraped_at")).alias("scraped_at")


def _format_star_breakdown() -> Column:
    entries = transform(
        "star_breakdown", lambda entry: concat_ws(":", entry["star"], entry["count"])
    )
    return concat_non_null(entries, ",").alias("star_breakdown")
