"""Product matching, approximate statistics and modelling queries over `flat_products`."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.models import elasticity
from shelfline.operators import matching, similarity, summaries
from shelfline.plans import modelling
from shelfline.scaling.workspace import new_temp_path
from shelfline.sources.parquet import read_table


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products across the two shops by normalized name and report which shop is cheaper."""
    return matching.cross_shop_prices(_read_flat_products(spark, data_dir))


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-shop listing pairs whose name tokens have a Jaccard similarity of at least 0.8."""
    return similarity.find_similar_listings(_read_flat_products(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles and the 95th percentile per shop and category."""
    return summaries.approx_price_quantiles(_read_flat_products(spark, data_dir))


def fit_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units sold for each category."""
    return elasticity.fit_price_elasticity(_read_flat_products(spark, data_dir))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each unlabelled or held-out product from its name."""
    return modelling.predict_category(
        spark,
        _read_flat_products(spark, data_dir),
        new_temp_path(spark, "category_model"),
    ).rows


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four segments by price, discount and sales."""
    return modelling.segment_products(
        spark, _read_flat_products(spark, data_dir), new_temp_path(spark, "segments")
    ).rows


def _read_flat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_products")
