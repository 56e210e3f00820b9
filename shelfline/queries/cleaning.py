"""Queries over `raw_catalog`, the cleaning pipeline's input, and `staging_products`, a cleaned catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfline.operators import categories, cleaning, matching, summaries, trends
from shelfline.plans import cleaning as jobs
from shelfline.plans import reporting
from shelfline.scaling.workspace import new_temp_path
from shelfline.sources import delimited
from shelfline.sources.inputs import load_raw_export
from shelfline.sources.parquet import read_table, table_path


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline and return one row per shop and product name."""
    return jobs.clean_catalog(
        spark,
        _load_raw_catalog(spark, data_dir),
        _read_category_rules(spark, data_dir),
        new_temp_path(spark, "clean"),
    ).rows


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped, repaired or deduplicated during cleaning, by reason."""
    return jobs.audit_cleaning(
        spark,
        _load_raw_catalog(spark, data_dir),
        _read_category_rules(spark, data_dir),
        new_temp_path(spark, "audit"),
    ).rows


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging catalog's data quality violation counts and row counts per category."""
    catalog_df = _read_staging_products(spark, data_dir)
    return jobs.validate_catalog(
        spark,
        catalog_df,
        _read_category_rules(spark, data_dir),
        new_temp_path(spark, "validation"),
    ).rows


def raw_catalog_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load and flatten the raw export, then return a per-category comparison of the two shops."""
    raw_path = table_path(data_dir, "raw_catalog")
    rules_path = table_path(data_dir, "category_rules")
    return reporting.raw_catalog_to_reports(
        spark, raw_path, rules_path, new_temp_path(spark, "reports")
    ).rows


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per shop and category from products matched across consecutive weeks."""
    parsed_df = cleaning.parse_export(_load_raw_catalog(spark, data_dir))
    return trends.weekly_price_index(
        cleaning.candidates(parsed_df, _read_category_rules(spark, data_dir))
    )


def map_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's canonical category and the rule that matched."""
    mapped_df = categories.map_categories(
        _load_raw_catalog(spark, data_dir), _read_category_rules(spark, data_dir)
    )
    return mapped_df.select("row_no", "root", "rule_id", "category")


def add_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's name in whitespace-normalized, accent-folded and slug form."""
    return matching.add_match_keys(_load_raw_catalog(spark, data_dir)).select(
        "row_no", "tidy_name", "folded_name", "slug"
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's prices and counts as integers."""
    return cleaning.parse_amounts(_load_raw_catalog(spark, data_dir)).select(
        "row_no", *cleaning.AMOUNT_COLUMNS
    )


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's crawl time as a timestamp and report the parse status."""
    return cleaning.parse_event_times(_load_raw_catalog(spark, data_dir)).select(
        "row_no", "instant", "status"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in each raw row's shop, name, brand and crawl time."""
    return cleaning.normalize_text(_load_raw_catalog(spark, data_dir)).select(
        "row_no", *cleaning.TEXT_COLUMNS
    )


def classify_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product type with its row count and matching rule, to help find unmapped types."""
    raw_df = read_table(spark, data_dir, "raw_catalog")
    product_types_df = raw_df.groupBy("product_type").agg(
        count("*").alias("total_rows")
    )
    return categories.classify_product_type(
        product_types_df, _read_category_rules(spark, data_dir)
    )


def filter_price_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and market price of each raw row that has a valid price."""
    valid_df = cleaning.filter_invalid_prices(
        cleaning.parse_amounts(_load_raw_catalog(spark, data_dir))
    )
    return valid_df.select("row_no", "price", "market_price")


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row that deduplication keeps for each shop and name, for tracing catalog row lineage."""
    parsed_df = cleaning.parse_export(_load_raw_catalog(spark, data_dir))
    rules_df = _read_category_rules(spark, data_dir)
    return cleaning.dedupe_latest(cleaning.candidates(parsed_df, rules_df)).select(
        "source", "name", "row_no", "instant"
    )


def drop_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows in service categories from the staging catalog."""
    return cleaning.drop_service_rows(
        _read_staging_products(spark, data_dir), _read_category_rules(spark, data_dir)
    )


def repair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank brands and invalid counts in the staging catalog with defaults."""
    return cleaning.repair_values(_read_staging_products(spark, data_dir))


def derive_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the staging catalog's discounts from its prices."""
    return cleaning.derive_discounts(_read_staging_products(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct product counts for the raw export per brand, per shop and overall."""
    return summaries.approx_distinct_products(
        read_table(spark, data_dir, "raw_catalog")
    )


def read_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging catalog as CSV files and read it back with typed columns."""
    export_dir = new_temp_path(spark, "handover")
    delimited.write_delimited(_read_staging_products(spark, data_dir), export_dir)
    return delimited.read_catalog_csv(spark, export_dir)


def _load_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_export(spark, read_table(spark, data_dir, "raw_catalog"))


def _read_staging_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_products")


def _read_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_rules")
