"""Build the nine core reports from two small aggregate tables that are updated incrementally from changed products.

Counts and sums are updated with signed deltas. Minimum and maximum prices cannot be retracted that way, so they are
recomputed for any group that may have lost one. Totals are keyed by dimension ids and, like the flat table, include
only products whose three foreign keys all resolve.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    lower,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from shelfline.functions.numbers import (
    percent,
    ratio_half_even,
    ratio_half_up,
    to_wide_decimal,
)
from shelfline.functions.pricing import DISCOUNT_BANDS, PRICE_BANDS
from shelfline.functions.text import strip
from shelfline.operators.reports import (
    PLACEHOLDER_BRANDS,
    OOS_ALERT_PERCENT,
    add_share_percent,
)
from shelfline.operators.star import StarSchema, join_dimension_names
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.workspace import materialize
from shelfline.schemas import (
    BRANDS,
    CATEGORIES,
    INT,
    LONG,
    SOURCES,
    STRING,
    WIDE_INTEGER,
    struct,
)
from shelfline.shops import COMPARED_SHOPS

Totals = Mapping[str, DataFrame]

_CATEGORY_GROUP_KEYS = {
    "source_id": LONG,
    "category_id": LONG,
    "price_band": INT,
    "discount_band": INT,
}
# Each `with_*` column counts the products that have a value; the sums listed after it cover only those products.
_CATEGORY_SUM_COLUMNS = (
    "products",
    "with_stock",
    "sold_out",
    "with_sales",
    "sales",
    "with_both_prices",
    "selling_prices",
    "list_prices",
    "with_positive_price",
    "positive_prices",
)
_MIN_MAX_FUNCTIONS = {"min_price": F.min, "max_price": F.max}
_BRAND_GROUP_KEYS = {"source_id": LONG, "brand_id": LONG}
# An offer is a product with both a price and a sold count.
_BRAND_SUM_COLUMNS = ("offers", "offer_prices", "offer_sales")

TOTALS_SCHEMAS = {
    "category_totals": struct(
        **_CATEGORY_GROUP_KEYS,
        **dict.fromkeys(_CATEGORY_SUM_COLUMNS, WIDE_INTEGER),
        min_price=LONG,
        max_price=LONG,
    ),
    "brand_totals": struct(
        **_BRAND_GROUP_KEYS, **dict.fromkeys(_BRAND_SUM_COLUMNS, WIDE_INTEGER)
    ),
}


def compute_totals(star: StarSchema) -> dict[str, DataFrame]:
    """Compute the aggregate tables in `TOTALS_SCHEMAS` from all products."""
    contributions = _signed_contributions(
        star["products"].withColumn("sign", lit(1)), star
    )
    return {
        "category_totals": _aggregate_by_category(contributions),
        "brand_totals": _aggregate_by_brand(contributions),
    }


def update_totals(
    totals: Totals,
    star: StarSchema,
    removed: DataFrame,
    added: DataFrame,
    staging: str,
    previous_star: StarSchema | None = None,
) -> dict[str, DataFrame]:
    """Incrementally apply the `removed` and `added` products to `totals`. An updated product appears in both.

    `star` is the state after the change. Its products are read only for categories whose minimum or maximum price may
    be stale. If the dimensions also changed, `previous_star` holds those used to aggregate the removed products.
    """
    deletes = removed.withColumn("sign", lit(-1))
    inserts = added.withColumn("sign", lit(1))
    changesets = (
        [(union_all([deletes, inserts]), star)]
        if previous_star is None
        else [(deletes, previous_star), (inserts, star)]
    )
    deltas = materialize(
        union_all(_signed_contributions(*changeset) for changeset in changesets),
        staging,
    )
    is_stale = (F.min("lost_price") <= F.min("min_price")) | (
        F.max("lost_price") >= F.max("max_price")
    )
    merged = _aggregate_by_category(
        union_all([totals["category_totals"], deltas]), is_stale.alias("stale")
    )
    merged = materialize(
        merged.withColumn("group", F.struct(*_CATEGORY_GROUP_KEYS)), staging
    )

    stale_category_ids = [
        key
        for (key,) in merged.filter("stale").select("category_id").distinct().collect()
    ]
    candidates = star["products"].filter(
        col("category_id").isin(stale_category_ids) & (col("price") > 0)
    )
    contributions = _signed_contributions(candidates.withColumn("sign", lit(1)), star)
    keyed = contributions.withColumn("group", F.struct(*_CATEGORY_GROUP_KEYS))
    affected = skew_safe_join(
        keyed, merged.filter("stale").select("group"), ["group"], "semi"
    )
    recomputed = affected.groupBy("group").agg(F.struct(*_min_max_aggs()).alias("anew"))
    price_columns = {
        name: when(col("stale"), col("anew")[name]).otherwise(col(name))
        for name in _MIN_MAX_FUNCTIONS
    }
    return {
        "category_totals": merged.join(recomputed, "group", "left")
        .withColumns(price_columns)
        .drop("group", "stale", "anew"),
        "brand_totals": _aggregate_by_brand(
            union_all([totals["brand_totals"], deltas])
        ),
    }


def build_reports_from_totals(
    totals: Totals, star: StarSchema, staging: str
) -> DataFrame:
    """Union all `TOTALS_REPORT_BUILDERS` reports, with one struct column per report that is null in other reports' rows."""
    named_totals = union_all(
        join_dimension_names(totals[table], star, "inner", [SOURCES, dimension])
        for table, dimension in (
            ("category_totals", CATEGORIES),
            ("brand_totals", BRANDS),
        )
    )
    named_totals = materialize(named_totals, staging)
    return union_all(
        builder(named_totals).select(F.struct("*").alias(name))
        for name, builder in TOTALS_REPORT_BUILDERS.items()
    )


def unpivot_reports(reports: DataFrame) -> DataFrame:
    """Unpivot the output of `build_reports_from_totals` to (report, source_name, label, metric, figure) rows."""

    def build_metric_array(report: StructField) -> Column:
        row, schema = col(report.name), report.dataType
        source = (
            row["source_name"]
            if "source_name" in schema.names
            else lit(None).cast("string")
        )
        label_name = next(
            field.name
            for field in schema
            if field.dataType == STRING and field.name != "source_name"
        )
        keys = (
            lit(report.name).alias("report"),
            source.alias("source_name"),
            row[label_name].alias("label"),
        )
        metric_names = (
            field.name for field in schema if isinstance(field.dataType, NumericType)
        )
        metrics = (
            (lit(name).alias("metric"), row[name].cast("double").alias("figure"))
            for name in metric_names
        )
        return when(
            row.isNotNull(), array(*(F.struct(*keys, *metric) for metric in metrics))
        )

    return reports.select(inline(coalesce(*map(build_metric_array, reports.schema))))


def _signed_contributions(products: DataFrame, star: StarSchema) -> DataFrame:
    """Return each product's contribution to the totals, multiplied by its `sign`."""
    price, list_price, sold, stock = map(
        col, ("price", "market_price", "sold_count", "stock_quantity")
    )
    has_both_prices = price.isNotNull() & list_price.isNotNull()
    is_offer = price.isNotNull() & sold.isNotNull()
    positive_price = when(price > 0, price)
    sign = col("sign")
    measures = {
        "products": lit(1),
        "with_stock": stock.isNotNull(),
        "sold_out": stock == 0,
        "with_sales": sold.isNotNull(),
        "sales": sold,
        "with_both_prices": has_both_prices,
        "selling_prices": when(has_both_prices, price),
        "list_prices": when(has_both_prices, list_price),
        "with_positive_price": price > 0,
        "positive_prices": positive_price,
        "offers": is_offer,
        "offer_prices": when(is_offer, price),
        "offer_sales": when(is_offer, sold),
    }
    return join_dimension_names(products, star, "inner").select(
        "source_id",
        "category_id",
        "brand_id",
        PRICE_BANDS.number(price).alias("price_band"),
        DISCOUNT_BANDS.number(col("discount_percent")).alias("discount_band"),
        *(
            (to_wide_decimal(zeroifnull(measure.cast("long"))) * sign).alias(name)
            for name, measure in measures.items()
        ),
        *(when(sign > 0, positive_price).alias(name) for name in _MIN_MAX_FUNCTIONS),
        when(sign < 0, positive_price).alias("lost_price"),
    )


def _min_max_aggs() -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in _MIN_MAX_FUNCTIONS.items()]


def _aggregate_by_category(contributions: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _CATEGORY_SUM_COLUMNS)
    return (
        contributions.groupBy(*_CATEGORY_GROUP_KEYS)
        .agg(*sums, *_min_max_aggs(), *extra_aggs)
        .filter(col("products") > 0)
    )


def _aggregate_by_brand(contributions: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _BRAND_SUM_COLUMNS)
    return (
        contributions.groupBy(*_BRAND_GROUP_KEYS).agg(*sums).filter(col("offers") > 0)
    )


def _sum_as_long(column: str) -> Column:
    return F.sum(column).cast("long")


def _mean_from_totals(sum_column: Column | str, count_column: Column | str) -> Column:
    return ratio_half_even(F.sum(sum_column), F.sum(count_column), 2).cast("double")


def _group_by_trimmed_category(totals: DataFrame, count_column: str) -> GroupedData:
    trimmed = totals.withColumn("category_name", strip("category_name"))
    return trimmed.filter(
        (col(count_column) > 0) & (col("category_name") != "")
    ).groupBy("category_name")


def _group_by_shop(
    totals: DataFrame, count_column: str, group_key: Column | str = "category_name"
) -> GroupedData:
    return totals.filter(
        (col(count_column) > 0) & col("source_name").isin(*COMPARED_SHOPS)
    ).groupBy("source_name", group_key)


def _oos_rate(totals: DataFrame) -> DataFrame:
    by_category = totals.filter(
        (col("with_stock") > 0) & (strip("category_name") != "")
    ).groupBy("category_name")
    counts = by_category.agg(
        _sum_as_long("with_stock").alias("total_products"),
        _sum_as_long("sold_out").alias("total_oos"),
    )
    rate = percent(col("total_oos"), col("total_products"), 2)
    return counts.withColumns(
        {"oos_rate_percent": rate, "alert": rate > OOS_ALERT_PERCENT}
    )


def _price_band_demand(totals: DataFrame) -> DataFrame:
    bands = totals.filter((col("with_sales") > 0) & isnotnull("price_band"))
    keys = PRICE_BANDS.label("price_band").alias("price_bucket"), col(
        "price_band"
    ).alias("band_no")
    return bands.groupBy(*keys).agg(_sum_as_long("sales").alias("total_sold_volume"))


def _category_count(totals: DataFrame) -> DataFrame:
    return add_share_percent(
        _group_by_trimmed_category(totals, "products").agg(
            _sum_as_long("products").alias("total_products")
        )
    )


def _category_price(totals: DataFrame) -> DataFrame:
    return _group_by_trimmed_category(totals, "with_both_prices").agg(
        _mean_from_totals("selling_prices", "with_both_prices").alias("avg_price"),
        _mean_from_totals("list_prices", "with_both_prices").alias("avg_market_price"),
    )


def _brand_price_compare(totals: DataFrame) -> DataFrame:
    def avg_price_for_shop(shop: str) -> Column:
        shop_measures = (
            when(col("shop") == shop, col(name)) for name in ("offer_prices", "offers")
        )
        return _mean_from_totals(*shop_measures).alias(f"avg_price_{shop}")

    normalized = totals.withColumns(
        {"shop": lower(strip("source_name")), "brand_name": strip("brand_name")}
    )
    brands = normalized.filter(
        col("shop").isin(*COMPARED_SHOPS)
        & ~lower("brand_name").isin(*PLACEHOLDER_BRANDS)
    )
    total_sold = _sum_as_long("offer_sales").alias("total_sold")
    return (
        brands.groupBy("brand_name")
        .agg(*map(avg_price_for_shop, COMPARED_SHOPS), total_sold)
        .dropna()
    )


def _price_gap(totals: DataFrame) -> DataFrame:
    avg_gap = ratio_half_up(
        F.sum("list_prices") - F.sum("selling_prices"), F.sum("with_both_prices")
    )
    return _group_by_shop(totals, "products").agg(avg_gap.alias("avg_price_gap"))


def _discount_bucket(totals: DataFrame) -> DataFrame:
    return _group_by_shop(
        totals,
        "products",
        DISCOUNT_BANDS.label("discount_band").alias("discount_bucket"),
    ).agg(
        ratio_half_up(F.sum("sales"), F.sum("with_sales")).alias("avg_sold_count"),
        _sum_as_long("products").alias("num_products"),
    )


def _category_scale(totals: DataFrame) -> DataFrame:
    total_sold = when(F.sum("with_sales") > 0, _sum_as_long("sales"))
    return _group_by_shop(totals, "products").agg(
        _sum_as_long("products").alias("total_products"), total_sold.alias("total_sold")
    )


def _price_range(totals: DataFrame) -> DataFrame:
    avg_price = ratio_half_up(F.sum("positive_prices"), F.sum("with_positive_price"))
    return _group_by_shop(totals, "with_positive_price").agg(
        *_min_max_aggs(), avg_price.alias("avg_price")
    )


# Each builder takes the totals joined with dimension names and returns the same rows as the flat-table report of that name.
TOTALS_REPORT_BUILDERS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "oos_rate": _oos_rate,
    "price_band_demand": _price_band_demand,
    "category_count": _category_count,
    "category_price": _category_price,
    "brand_price_compare": _brand_price_compare,
    "price_gap": _price_gap,
    "discount_bucket": _discount_bucket,
    "category_scale": _category_scale,
    "price_range": _price_range,
}
