"""Deduplicate crawled records to one per product. Whole records are selected; fields are never merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from shelfline import shops
from shelfline.functions.text import empty_to_null
from shelfline.operators.records import to_json_with_nulls
from shelfline.scaling.joins import null_safe_anti_join
from shelfline.scaling.ordering import first_per_key
from shelfline.schemas import PRODUCT_KEY, PRODUCT_RECORD


def get_earliest_records(records: DataFrame) -> DataFrame:
    """Return the earliest record for each product."""
    return first_per_key(records, PRODUCT_KEY, ["seq"])


def filter_new_products(
    incoming_df: DataFrame, existing_df: DataFrame, unique: bool = False
) -> DataFrame:
    """Return incoming rows for products not yet stored. Set `unique` only if there is one incoming row per product."""
    return null_safe_anti_join(incoming_df, existing_df, PRODUCT_KEY, unique)


def consolidate_by_priority(
    records: DataFrame, priority: Sequence[str] = shops.LOG_PRIORITY
) -> DataFrame:
    """Return each product's earliest record from its highest-priority log. Logs not in `priority` are ignored."""
    priority_rank = array_position(lit(list(priority)), col("dataset"))
    return first_per_key(
        records.filter(col("dataset").isin(*priority)),
        PRODUCT_KEY,
        [priority_rank, "seq"],
    )


def dedupe_first_seen(records: DataFrame) -> DataFrame:
    """Return the earliest record for each product, with `num_sightings` and `seen_in_categories`."""
    return _add_occurrence_stats(get_earliest_records(records), records, PRODUCT_KEY)


def dedupe_most_complete(records: DataFrame) -> DataFrame:
    """Return the most complete record per product and log, with `num_sightings` and `seen_in_categories`.

    Completeness is measured by serialized JSON length. Ties go to the latest record.
    """
    keys = ("dataset", *PRODUCT_KEY)
    json_length = length(to_json_with_nulls(struct(*PRODUCT_RECORD.names)))
    return _add_occurrence_stats(
        first_per_key(records, keys, [json_length.desc(), desc("seq")]), records, keys
    )


def _add_occurrence_stats(
    deduped_df: DataFrame, records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add occurrence counts and categories. Pre-aggregation limits each collected list to the distinct categories."""
    category = coalesce(
        empty_to_null("crawl_category_name"), empty_to_null("crawl_category_key")
    )
    category_counts_df = records.groupBy(*keys, category.alias("category")).agg(
        F.min("seq").alias("seq"), count("*").alias("sightings")
    )
    categories = collect_list(when(isnotnull("category"), struct("seq", "category")))
    stats_df = category_counts_df.groupBy(
        *(col(key).alias(f"seen_{key}") for key in keys)
    ).agg(
        F.sum("sightings").alias("num_sightings"),
        sort_array(categories)["category"].alias("seen_in_categories"),
    )
    join_condition = [equal_null(key, f"seen_{key}") for key in keys]
    return deduped_df.join(stats_df, join_condition).drop(
        *(f"seen_{key}" for key in keys)
    )
