"""Price history, discount auditing and entity resolution based on repeated product observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from shelfline.functions.text import empty_to_null
from shelfline.functions.times import MICROS_PER_DAY
from shelfline.operators.cleaning import parse_event_times
from shelfline.scaling.graph import connected_components
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.ordering import range_partition, add_running_aggregates
from shelfline.scaling.workspace import materialize, staging_folder
from shelfline.schemas import CATALOG_KEY, PRODUCT_KEY


def price_history(
    observations: DataFrame, start_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per product and period of constant price, ordering late-arriving data by event time.

    Each price change closes the previous period. One sentinel row per product, which sorts last and has a null
    price, closes the final period. Each period also includes the `start_columns` of its first observation.
    """
    events = parse_event_times(
        observations.dropna(subset=["product_id", "price"])
    ).dropna(subset="instant")
    sentinels = observations.select(*PRODUCT_KEY).distinct()
    timeline = range_partition(
        union_all(
            [
                events.select(*PRODUCT_KEY, "instant", "seq", "price", *start_columns),
                sentinels,
            ]
        ),
        [*PRODUCT_KEY, asc_nulls_last("instant"), "seq"],
    )
    lagged = add_running_aggregates(
        timeline,
        PRODUCT_KEY,
        {"sightings_before": lit(1)},
        {"previous_price": col("price")},
    )
    changes = materialize(lagged.filter(~equal_null("price", "previous_price")))
    period_start = struct(
        "instant", "previous_price", "sightings_before", *start_columns
    )
    periods = add_running_aggregates(
        changes, PRODUCT_KEY, {"period_no": lit(1)}, {"opening": period_start}
    ).dropna(subset="opening")
    return periods.select(
        *PRODUCT_KEY,
        "period_no",
        col("previous_price").alias("price"),
        "opening.previous_price",
        col("opening.instant").alias("valid_from"),
        col("instant").alias("valid_to"),
        (col("sightings_before") - col("opening.sightings_before")).alias(
            "num_sightings"
        ),
        *(f"opening.{name}" for name in start_columns),
    )


def audit_discounts(observations: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Check each advertised discount against `prior_price`, the minimum price in the preceding `lookback_days`.

    Prices of 1 or less are placeholders and are ignored. The `verdict` is 'unknown' if there is no prior price,
    'no_saving' if the price is not below it, 'overstated' if the list price is above it, and 'genuine' otherwise.
    """
    price = col("price")
    list_price = col("market_price")
    prior_price = col("prior_price")
    periods = materialize(
        price_history(observations, ["market_price"]).filter(price > 1)
    )
    discounts = periods.filter(list_price > price).select(
        *PRODUCT_KEY, "period_no", "valid_from", price, list_price
    )
    verdict = (
        when(prior_price.isNull(), "unknown")
        .when(price >= prior_price, "no_saving")
        .when(list_price > prior_price, "overstated")
    )
    audit_columns = {
        "claimed_percent": 100 * (list_price - price).cast("double") / list_price,
        "real_percent": 100 * (prior_price - price).cast("double") / prior_price,
        "verdict": verdict.otherwise("genuine"),
    }
    return _with_prior_price(
        discounts, periods, lookback_days * MICROS_PER_DAY
    ).withColumns(audit_columns)


def _with_prior_price(
    discounts: DataFrame, periods: DataFrame, window_micros: int
) -> DataFrame:
    """Add the minimum price of the product's earlier periods that ended less than `window_micros` before the discount.

    Time is split into buckets of that length, so each lookback window covers a prefix of one bucket and a suffix of
    the previous one. Both are running minima, the second in reverse time order. This avoids a range join of periods
    and discounts, and spreads a product's rows across tasks no matter how often its price changes.
    """

    def explode_buckets(forward_time: Column, backward_time: Column) -> Column:
        scans = (
            ("forwards", forward_time, col("period_no")),
            ("backwards", backward_time, -backward_time),
        )
        buckets = (
            (
                lit(direction),
                time - pmod(time, lit(window_micros)),
                sort_key.alias("step"),
            )
            for direction, time, sort_key in scans
        )
        return inline(array(*(struct(*bucket) for bucket in buckets))).alias(
            "way", "frame", "step"
        )

    start = unix_micros("valid_from")
    end = unix_micros("valid_to")
    keys = [*PRODUCT_KEY, "way", "frame"]
    lookups = discounts.select(
        *PRODUCT_KEY,
        explode_buckets(start, start - window_micros),
        struct("*").alias("claim"),
    )
    closed_periods = periods.dropna(subset="valid_to").select(
        *PRODUCT_KEY, explode_buckets(end, end), "price"
    )
    timeline = range_partition(
        union_all([lookups, closed_periods]), [*keys, "step", isnull("claim")]
    )
    bucket_minima = add_running_aggregates(
        timeline, keys, {}, maxima={"negated": -col("price")}
    ).dropna(subset="claim")
    return (
        bucket_minima.groupBy("claim")
        .agg((-F.max("negated")).alias("prior_price"))
        .select("claim.*", "prior_price")
    )


def cluster_product_identities(observations: DataFrame) -> DataFrame:
    """Cluster product ids across renames and relistings, linking records that share an id or name within a shop."""
    with staging_folder(observations.sparkSession) as staging:
        members = materialize(_assign_components(observations, staging))
    clusters = members.groupBy("component").agg(
        F.min("seq").alias("cluster_seq"),
        count("product_id").alias("cluster_ids"),
        F.sum("sightings").alias("cluster_sightings"),
    )
    products = members.dropna(subset="product_id").select(*PRODUCT_KEY, "component")
    return skew_safe_join(products, clusters, ["component"], "inner").drop("component")


def _assign_components(observations: DataFrame, staging: str) -> DataFrame:
    """Return the first `seq`, `sightings` count and `component` of each id, and of each name observed without an id.

    Each graph node is a product id, identified by its minimum `seq`. An id is linked only to the first id of each of
    its names, so a name shared by many ids produces a star graph rather than a quadratic number of edges.
    """
    by_id_and_name = observations.groupBy(
        "source", *(empty_to_null(name).alias(name) for name in ("product_id", "name"))
    )
    pairs = materialize(
        by_id_and_name.agg(F.min("seq").alias("seq"), count("*").alias("sightings")),
        staging,
    )
    with_id = pairs.filter(isnotnull("product_id"))
    without_id = pairs.filter(isnull("product_id"))

    nodes = with_id.groupBy(*PRODUCT_KEY).agg(
        F.min("seq").alias("node"), F.sum("sightings").alias("sightings")
    )
    named_nodes = skew_safe_join(
        with_id.dropna(subset="name"), nodes.drop("sightings"), PRODUCT_KEY, "inner"
    )
    names = materialize(named_nodes.select(*CATALOG_KEY, "node"), staging)
    first_nodes = names.groupBy(*CATALOG_KEY).agg(F.min("node").alias("other"))
    components = connected_components(
        skew_safe_join(names, first_nodes, CATALOG_KEY, "inner"), staging
    )

    matched_by_name = without_id.join(
        first_nodes.withColumnRenamed("other", "node"), list(CATALOG_KEY)
    ).drop("name")
    members = skew_safe_join(
        union_all([nodes.withColumn("seq", col("node")), matched_by_name]),
        components,
        ["node"],
    )
    return members.withColumn("component", coalesce("component", "node"))
