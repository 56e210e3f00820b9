"""Queries over `sightings`, the crawl logs of unified product records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit

from shelfline import shops
from shelfline.functions.arrays import count_of
from shelfline.operators import (
    collection_pages,
    dedupe,
    history,
    quality,
    records,
    summaries,
    trends,
    verification,
)
from shelfline.plans import ingest
from shelfline.scaling.joins import union_all
from shelfline.scaling.workspace import new_temp_path, make_unique_name
from shelfline.schemas import PRODUCT_KEY
from shelfline.sources import json_files
from shelfline.sources.parquet import read_table


def finalize_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the most complete record per product and crawl log, and return it with the categories it was seen in."""
    deduped_df = ingest.finalize_job_logs(
        spark, _read_sightings(spark, data_dir), new_temp_path(spark, "jobs")
    ).rows
    return deduped_df.select(
        "dataset",
        *PRODUCT_KEY,
        "num_sightings",
        "seen_in_categories",
        "seq",
        "name",
        "price",
    )


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first record per product, and return it with the categories it was seen in."""
    deduped_df = ingest.dedupe_first_seen(
        spark, _read_sightings(spark, data_dir), new_temp_path(spark, "unique")
    ).rows
    output_cols = (
        "seq",
        "name",
        "brand",
        "price",
        "scraped_at",
        "num_sightings",
        "seen_in_categories",
    )
    return deduped_df.select(*PRODUCT_KEY, *output_cols)


def consolidate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shops' main crawl logs into one catalog, export it, and return the catalog table."""
    sightings_df = _read_sightings(spark, data_dir)
    logs_by_dataset = {
        dataset: sightings_df.filter(col("dataset") == dataset)
        for dataset in shops.LOG_PRIORITY
    }
    return ingest.consolidate_catalog(
        spark,
        logs_by_dataset,
        new_temp_path(spark, "catalog"),
        make_unique_name("catalog"),
    ).rows.select(
        *PRODUCT_KEY,
        "dataset",
        "seq",
        "name",
        "brand",
        "category_path",
        "product_type",
        "tags",
        "num_images",
        "num_variants",
        "price",
        "market_price",
        "has_voucher",
        "available",
        "sold_count",
        "stock_quantity",
        "scraped_at",
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sighting as a flat spreadsheet row, and return the columns derived from its nested fields."""
    return ingest.export_flat_products(
        spark, _read_sightings(spark, data_dir), new_temp_path(spark, "flat")
    ).rows.select(
        "seq",
        *PRODUCT_KEY,
        "num_images",
        "num_variants",
        "num_comments_sampled",
        "num_reviews_sampled",
        "tags",
        "star_breakdown",
        "missing_fields",
    )


def read_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every crawl log as JSON arrays, and read back each shop's latest export, ordered by name."""
    export_dir = new_temp_path(spark, "exports")
    json_files.write_json_arrays(_read_sightings(spark, data_dir), export_dir)
    return union_all(
        json_files.read_latest_export(spark, export_dir, site).select(
            "seq",
            lit(site).alias("site"),
            "dataset",
            "product_id",
            "name",
            "price",
            "images",
            count_of("variants").alias("num_variants"),
        )
        for site in shops.COMPARED_SHOPS
    )


def skip_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sightings of products that do not appear in any full crawl."""
    sightings_df = _read_sightings(spark, data_dir)
    is_full_crawl = col("dataset").endswith(shops.FULL_CRAWL_SUFFIX)
    incoming_df = sightings_df.filter(~is_full_crawl).select(
        "seq", "dataset", *PRODUCT_KEY, "name", "price"
    )
    return dedupe.filter_new_products(incoming_df, sightings_df.filter(is_full_crawl))


def flag_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which required fields are present in each sighting."""
    return records.flag_availability(_read_sightings(spark, data_dir)).select(
        "seq", "data_availability.*"
    )


def derive_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sighting's voucher flag from its prices, and fill in the discount where it is missing."""
    return records.derive_vouchers(_read_sightings(spark, data_dir)).select(
        "seq", "discount_percent", "has_voucher"
    )


def rollup_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sighting's variants into product-level prices and stock."""
    rollup_df = collection_pages.rollup_variants(_read_sightings(spark, data_dir))
    return rollup_df.select(
        "seq", "price", "market_price", "price_min", "price_max", "stock_quantity"
    )


def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct category URLs in the sightings' breadcrumbs, with their category keys and IDs."""
    urls_df = _read_sightings(spark, data_dir).select(
        explode("category_breadcrumb.url").alias("url")
    )
    return records.normalize_urls(urls_df, "url").distinct()


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each required field is populated in each crawl log."""
    return quality.field_coverage(_read_sightings(spark, data_dir))


def check_expected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each product's first sighting against the prices and sales in the raw export."""
    return quality.check_expected_values(
        _read_sightings(spark, data_dir), read_table(spark, data_dir, "raw_catalog")
    )


def verify_catalog_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the consolidated catalog, field by field, with the sightings in all other crawl logs."""
    reference_df = _read_sightings(spark, data_dir).filter(
        ~col("dataset").isin(*shops.LOG_PRIORITY) & isnotnull("product_id")
    )
    results_df = verification.verify_against_records(
        _build_catalog(spark, data_dir), reference_df, "seq"
    )
    return results_df.select(
        "seq", "field", *PRODUCT_KEY, "catalog_seq", "expected", "actual", "outcome"
    )


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units sold per day and days of stock remaining."""
    return trends.sales_velocity(_read_sightings(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, averages and totals per shop in the consolidated catalog."""
    return summaries.source_summary(_build_catalog(spark, data_dir))


def brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and average price per brand in the consolidated catalog."""
    return summaries.compute_brand_stats(_build_catalog(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands by product count in the consolidated catalog."""
    return summaries.top_brands(_build_catalog(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop A's three best-selling products."""
    return summaries.top_sellers(_build_catalog(spark, data_dir), shops.SHOP_A)


def deep_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products discounted by at least 50 percent, best sellers first."""
    return summaries.deep_discounts(_build_catalog(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as intervals of constant price."""
    return history.price_history(_read_sightings(spark, data_dir))


def audit_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advertised discount with the product's lowest price in the preceding 30 days."""
    return history.audit_discounts(_read_sightings(spark, data_dir))


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product ID to a cluster of IDs linked by renames and relistings."""
    return history.cluster_product_identities(_read_sightings(spark, data_dir))


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sightings")


def _build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.consolidate_by_priority(_read_sightings(spark, data_dir))
