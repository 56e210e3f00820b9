"""Report registry. A single entry defines how a report is computed, written and read, keeping the three consistent."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from shelfline import filesystem
from shelfline.operators import reports
from shelfline.scaling.workspace import run_concurrently
from shelfline.schemas import DOUBLE, BOOLEAN, INT, LONG, STRING, WIDE_INTEGER, struct
from shelfline.sources.delimited import read_delimited, write_delimited


class Report(NamedTuple):
    """A report definition and its output format. In `order`, a leading '-' sorts that column descending."""

    compute: Callable[[DataFrame], DataFrame]
    schema: StructType
    delimiter: str
    order: tuple[str, ...] = ()
    header: bool = False
    subfolders: tuple[str, ...] = ()


REPORTS = {
    "oos_rate": Report(
        reports.oos_rate,
        struct(
            category_name=STRING,
            total_products=LONG,
            total_oos=LONG,
            oos_rate_percent=DOUBLE,
            alert=BOOLEAN,
        ),
        delimiter=",",
        order=("category_name",),
        header=True,
    ),
    "price_band_demand": Report(
        reports.price_band_demand,
        struct(price_bucket=STRING, band_no=INT, total_sold_volume=LONG),
        delimiter=",",
        order=("band_no",),
        header=True,
    ),
    "category_count": Report(
        reports.category_count,
        struct(category_name=STRING, total_products=LONG, share_percent=DOUBLE),
        delimiter=",",
        order=("category_name",),
    ),
    "category_price": Report(
        reports.category_price,
        struct(category_name=STRING, avg_price=DOUBLE, avg_market_price=DOUBLE),
        delimiter=",",
        order=("category_name",),
    ),
    "brand_price_compare": Report(
        reports.brand_price_compare,
        struct(
            brand_name=STRING,
            avg_price_shop_a=DOUBLE,
            avg_price_shop_b=DOUBLE,
            total_sold=LONG,
        ),
        delimiter=",",
        order=("brand_name",),
    ),
    "price_gap": Report(
        reports.price_gap,
        struct(source_name=STRING, category_name=STRING, avg_price_gap=LONG),
        delimiter=",",
        order=("source_name", "-avg_price_gap", "category_name"),
    ),
    "discount_bucket": Report(
        reports.discount_bucket,
        struct(
            source_name=STRING,
            discount_bucket=STRING,
            avg_sold_count=LONG,
            num_products=LONG,
        ),
        delimiter=",",
        order=("source_name", "discount_bucket"),
    ),
    "category_scale": Report(
        reports.category_scale,
        struct(
            source_name=STRING,
            category_name=STRING,
            total_products=LONG,
            total_sold=LONG,
        ),
        delimiter=",",
        order=("source_name", "-total_sold", "category_name"),
    ),
    "price_range": Report(
        reports.price_range,
        struct(
            source_name=STRING,
            category_name=STRING,
            min_price=LONG,
            max_price=LONG,
            avg_price=LONG,
        ),
        delimiter=",",
        order=("source_name", "-max_price", "category_name"),
    ),
    "category_winner": Report(
        reports.category_winner,
        struct(category=STRING, winning_brand=STRING, max_sold=LONG),
        delimiter="\t",
    ),
    "image_impact": Report(
        reports.image_impact,
        struct(
            price_tier=STRING, num_images=LONG, num_products=LONG, avg_sold_count=DOUBLE
        ),
        delimiter="\t",
    ),
    "bcg_matrix": Report(
        reports.bcg_matrix,
        struct(
            id=LONG,
            bcg_group=STRING,
            brand=STRING,
            product_name=STRING,
            sold_count=LONG,
            discount_percent=DOUBLE,
        ),
        delimiter="\t",
        subfolders=("bcg_group",),
    ),
    "top_out_of_stock": Report(
        reports.top_out_of_stock,
        struct(
            place=INT,
            id=LONG,
            category=STRING,
            brand=STRING,
            product_name=STRING,
            sold_count=LONG,
        ),
        delimiter="\t",
    ),
    "inventory_capital": Report(
        reports.inventory_capital,
        struct(
            category=STRING, brand=STRING, total_stock=LONG, total_capital=WIDE_INTEGER
        ),
        delimiter="\t",
    ),
    "brand_revenue": Report(
        reports.brand_revenue,
        struct(brand=STRING, total_revenue=WIDE_INTEGER, avg_discount_percent=DOUBLE),
        delimiter="\t",
    ),
}


def write_report(flat: DataFrame, name: str, folder: str) -> None:
    """Compute a report and overwrite its subfolder under `folder`."""
    report = REPORTS[name]
    report_df = report.compute(flat).select(*report.schema.names)
    if report.order:
        report_df = report_df.orderBy(
            *(desc(key[1:]) if key.startswith("-") else key for key in report.order)
        )
    write_delimited(
        report_df,
        f"{folder}/{name}",
        report.delimiter,
        report.header,
        report.subfolders,
    )


def write_reports(flat: DataFrame, names: Iterable[str], folder: str) -> None:
    """Write multiple reports concurrently."""
    run_concurrently(
        flat.sparkSession,
        {name: partial(write_report, flat, name, folder) for name in names},
    )


def read_report(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Read a stored report with its registered schema, or return an empty DataFrame if it was never written."""
    report, path = REPORTS[name], f"{folder}/{name}"
    if not filesystem.exists(spark, path):
        return spark.read.csv([], report.schema)
    return read_delimited(spark, path, report.schema, report.delimiter, report.header)
