"""Queries over `capture_log`, the HTTP requests and responses captured in browsers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, timestamp_micros, try_multiply

from shelfline.operators import capture
from shelfline.scaling.workspace import new_temp_path
from shelfline.session import allow_duplicate_json_keys
from shelfline.sources import json_files
from shelfline.sources.parquet import read_table

TRACKING_HOSTS = ("tracker.example", "ads.example")

LISTING_ENDPOINT = "/main/products"
LISTING_PATHS = {
    "products_total": ("data.meta_data.products_total", "bigint"),
    "first_id": ("data.products[0].id", "string"),
    "first_name": ("data.products[0].name", "string"),
    "first_brand": ("data.products[0].brand.name", "string"),
}


def filter_capture_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tracking requests, replace binary response bodies with a placeholder and truncate oversized bodies."""
    filtered_df = capture.filter_capture_log(
        _read_capture_log(spark, data_dir), TRACKING_HOSTS
    )
    return filtered_df.select(
        "record_id", "method", "url", "request_body", "response_body"
    )


def endpoint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call count and response metadata for each endpoint called by shop pages."""
    return capture.endpoint_profile(_read_capture_log(spark, data_dir))


def extract_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total product count and the first product from each captured listing response."""
    return capture.extract_json_paths(
        _read_capture_log(spark, data_dir), LISTING_ENDPOINT, LISTING_PATHS
    )


def profile_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema of the captured JSON responses, up to five levels deep."""
    return capture.profile_json(_read_capture_log(spark, data_dir))


def read_capture_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as capture files and read them back as one row per HTTP exchange."""
    export_dir = new_temp_path(spark, "captures")
    json_files.write_capture_exports(_read_capture_log(spark, data_dir), export_dir)
    return json_files.read_capture_exports(spark, export_dir).select(
        "export_name",
        "pos",
        "total",
        "call_type",
        "method",
        "url",
        "status",
        "content_type",
        "page_url",
        length("request_body").cast("long").alias("request_chars"),
        length("response_body").cast("long").alias("response_chars"),
        timestamp_micros(try_multiply("ts", lit(1000))).alias("captured_at"),
    )


def _read_capture_log(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return read_table(spark, data_dir, "capture_log")
