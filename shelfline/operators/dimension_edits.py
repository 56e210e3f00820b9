"""Insert and rename sources, categories and brands, enforcing uniqueness and length constraints on their names.

A name is never released within a batch, so it belongs to the first row that had or requested it. That is a minimum
per name, so no request depends on the outcome of another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    struct,
    when,
)

from shelfline.operators.star import StarSchema
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.ordering import range_partition, add_running_aggregates
from shelfline.scaling.workspace import materialize
from shelfline.schemas import DIMENSIONS

ACCEPTED_OUTCOMES = ("inserted", "renamed")
REJECTED_OUTCOMES = ("not_found", "too_long", "duplicate")

_ROW_KEY = ["target_table", "record_id"]
_NAME_KEY = ["target_table", "name"]


def union_dimensions(star: StarSchema) -> DataFrame:
    """Union the three dimension tables as (target_table, record_id, name)."""
    dimension_dfs = (
        star[dim.table].select(lit(dim.table), "id", dim.name) for dim in DIMENSIONS
    )
    return union_all(df.toDF(*_ROW_KEY, "name") for df in dimension_dfs)


def select_dimension_edits(edits: DataFrame) -> DataFrame:
    """Return the deduplicated dimension inserts and updates. An update sets the `name` of row `record_id`."""
    tables = [dim.table for dim in DIMENSIONS]
    is_dimension_edit = col("target_table").isin(tables) & col("edit_kind").isin(
        "insert", "update"
    )
    return edits.filter(is_dimension_edit).dropDuplicates(["target_table", "edit_id"])


def resolve_dimension_edits(
    star: StarSchema, requests: DataFrame, staging: str | None = None
) -> DataFrame:
    """Return each request's `outcome` and, if it is accepted, the row's `id` and final `stored_name`.

    Rejection reasons are checked in the order 'not_found', 'too_long', 'duplicate'. Null names never conflict. New ids
    continue from the table's maximum id in edit order, and a row's last accepted rename wins.
    """
    existing_df = union_dimensions(star)
    validated_df = materialize(_add_outcomes(existing_df, requests, staging), staging)
    inserted_df, renamed_df = (
        validated_df.filter(col("outcome") == outcome) for outcome in ACCEPTED_OUTCOMES
    )

    max_ids = dict(existing_df.groupBy("target_table").max("record_id").collect())
    partitioned_df = range_partition(inserted_df, ["target_table", "edit_id"], staging)
    numbered_df = add_running_aggregates(
        partitioned_df, ["target_table"], {"before": lit(1)}
    )
    new_id = (
        _value_by_table({dim.table: max_ids.get(dim.table, 0) for dim in DIMENSIONS})
        + col("before")
        + 1
    )
    final_names_df = renamed_df.groupBy(*_ROW_KEY).agg(
        max_by("name", "edit_id").alias("stored_name")
    )
    outcome_dfs = [
        numbered_df.withColumns({"id": new_id, "stored_name": col("name")}),
        skew_safe_join(renamed_df, final_names_df, _ROW_KEY).withColumn(
            "id", col("record_id")
        ),
        validated_df.filter(col("outcome").isin(*REJECTED_OUTCOMES)),
    ]
    return union_all(outcome_dfs).select(
        "target_table", "edit_id", "name", "outcome", "id", "stored_name"
    )


def apply_dimension_edits(
    star: StarSchema, outcomes: DataFrame
) -> dict[str, DataFrame]:
    """Upsert the edits accepted by `resolve_dimension_edits` and return the three dimension tables."""
    changes_df = (
        outcomes.dropna(subset="id")
        .select("target_table", "id", "stored_name")
        .distinct()
    )
    updated_tables = {}
    for dim in DIMENSIONS:
        upserts_df = changes_df.filter(col("target_table") == dim.table).select(
            "id", col("stored_name").alias(dim.name)
        )
        updated_tables[dim.table] = (
            star[dim.table].join(upserts_df, "id", "anti").unionByName(upserts_df)
        )
    return updated_tables


def _value_by_table(values: dict[str, int]) -> Column:
    return coalesce(
        *(when(col("target_table") == table, value) for table, value in values.items())
    )


def _add_outcomes(
    existing_df: DataFrame, requests: DataFrame, staging: str | None
) -> DataFrame:
    is_insert = col("edit_kind") == "insert"
    is_too_long = length("name") > _value_by_table(
        {dim.table: dim.max_length for dim in DIMENSIONS}
    )
    rejection_reason = when(~is_insert & isnull("known"), "not_found").when(
        is_too_long, "too_long"
    )
    claimant_id = when(is_insert, col("edit_id")).otherwise(col("record_id"))
    claimant = struct(is_insert.alias("is_new"), claimant_id.alias("id"))
    joined_df = skew_safe_join(
        requests, existing_df.select(*_ROW_KEY, lit(True).alias("known")), _ROW_KEY
    )
    checked_df = materialize(
        joined_df.withColumns({"flaw": rejection_reason, "claimant": claimant}), staging
    )

    # Existing rows have a null edit_id, so their claims sort first. A name shared by existing rows has no owner.
    existing_claims_df = existing_df.select(
        *_NAME_KEY,
        struct(lit(False).alias("is_new"), col("record_id").alias("id")).alias(
            "claimant"
        )
    )
    claims_df = union_all(
        [
            existing_claims_df,
            checked_df.filter(isnull("flaw")).select(*_NAME_KEY, "claimant", "edit_id"),
        ]
    )
    owner = when(
        count_if(isnull("edit_id")) < 2,
        F.min(struct("edit_id", "claimant"))["claimant"],
    )
    owners_df = (
        claims_df.dropna(subset="name").groupBy(*_NAME_KEY).agg(owner.alias("owner"))
    )

    is_duplicate = isnotnull("name") & ~col("claimant").eqNullSafe(col("owner"))
    outcome = coalesce(
        "flaw",
        when(is_duplicate, "duplicate")
        .when(is_insert, "inserted")
        .otherwise("renamed"),
    )
    return skew_safe_join(checked_df, owners_df, _NAME_KEY).select(
        *_ROW_KEY, "edit_id", "name", outcome.alias("outcome")
    )
