"""Convert reports into ordered chart series for a dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from shelfline.operators.reports import top_compared_brands
from shelfline.scaling.joins import union_all
from shelfline.scaling.ordering import range_partition, add_running_aggregates
from shelfline.shops import COMPARED_SHOPS

# Maps each charted report to its label column and series columns.
CHARTS = {
    "oos_rate": ("category_name", ("oos_rate_percent",)),
    "price_band_demand": ("price_bucket", ("total_sold_volume",)),
    "category_count": ("category_name", ("total_products",)),
    "category_price": ("category_name", ("avg_price", "avg_market_price")),
    "brand_price_compare": (
        "brand_name",
        tuple(f"avg_price_{shop}" for shop in COMPARED_SHOPS),
    ),
}


def build_chart_series(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per chart, label and series. Bands rank by price, top brands by sales and categories by name."""
    ranked_reports = {
        "price_band_demand": reports["price_band_demand"].withColumnRenamed(
            "band_no", "place"
        ),
        "brand_price_compare": top_compared_brands(reports["brand_price_compare"]),
    }

    def select_points(chart: str) -> DataFrame:
        label_column, series_columns = CHARTS[chart]
        report = (
            ranked_reports[chart]
            if chart in ranked_reports
            else reports[chart].withColumn("place", lit(0))
        )
        series_values = map_from_arrays(
            lit(list(series_columns)), array(*series_columns).cast("array<double>")
        )
        return report.select(lit(chart), "place", label_column, series_values).toDF(
            "chart", "place", "label", "figures"
        )

    partitioned = range_partition(
        union_all(map(select_points, CHARTS)), ["chart", "place", "label"]
    )
    indexed = add_running_aggregates(partitioned, ["chart"], {"labels_before": lit(1)})
    exploded = indexed.select("*", explode("figures").alias("series", "figure"))
    return exploded.select(
        "chart",
        "label",
        "series",
        (col("labels_before") + 1).cast("int").alias("place"),
        "figure",
    )
