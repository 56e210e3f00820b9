"""Registered report queries over `flat_products`. Each report is written to text files and then read back."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import reports
from shelfline.operators.charts import CHARTS
from shelfline.plans import reporting
from shelfline.scaling.workspace import new_temp_path
from shelfline.sources.delimited import write_flat_tsv
from shelfline.sources.parquet import read_table
from shelfline.sources.stored_reports import write_reports


def oos_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-stock rate per category, flagging rates above 20 percent."""
    return _materialize_report(spark, data_dir, "oos_rate")


def price_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold in each of five price bands."""
    return _materialize_report(spark, data_dir, "price_band_demand")


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of products per category."""
    return _materialize_report(spark, data_dir, "category_count")


def category_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average selling price and list price per category."""
    return _materialize_report(spark, data_dir, "category_price")


def brand_price_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's average price for every brand sold by both shops."""
    return _materialize_report(spark, data_dir, "brand_price_compare")


def price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average markdown from list price per shop and category."""
    return _materialize_report(spark, data_dir, "price_gap")


def discount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average units sold per shop and discount bucket."""
    return _materialize_report(spark, data_dir, "discount_bucket")


def category_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and units sold per shop and category."""
    return _materialize_report(spark, data_dir, "category_scale")


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and average price per shop and category."""
    return _materialize_report(spark, data_dir, "price_range")


def category_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling brand in each category."""
    return _materialize_report(spark, data_dir, "category_winner")


def image_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average units sold per price tier and image count."""
    return _materialize_report(spark, data_dir, "image_impact")


def bcg_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a BCG matrix quadrant based on its sales and discount."""
    return _materialize_report(spark, data_dir, "bcg_matrix")


def top_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten out-of-stock products by units sold."""
    return _materialize_report(spark, data_dir, "top_out_of_stock")


def inventory_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory value per category and brand."""
    return _materialize_report(spark, data_dir, "inventory_capital")


def brand_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue and average discount per brand."""
    return _materialize_report(spark, data_dir, "brand_revenue")


def top_compared_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 best-selling brands sold by both shops, with their average prices."""
    return reports.top_compared_brands(
        reports.brand_price_compare(_read_flat_products(spark, data_dir))
    )


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flat table as TSV, rebuild every report from the export, and return each report's row count."""
    temp_dir = new_temp_path(spark, "reports")
    write_flat_tsv(_read_flat_products(spark, data_dir), f"{temp_dir}/input")
    return reporting.refresh_reports(
        spark, f"{temp_dir}/input", f"{temp_dir}/output"
    ).rows


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dashboard reports and read them back as chart series."""
    temp_dir = new_temp_path(spark, "reports")
    write_reports(_read_flat_products(spark, data_dir), CHARTS, temp_dir)
    return reporting.dashboard_charts(spark, temp_dir).rows


def _read_flat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_products")


def _materialize_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return reporting.run_report(
        spark,
        name,
        _read_flat_products(spark, data_dir),
        new_temp_path(spark, "reports"),
    ).rows
