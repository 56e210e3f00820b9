"""Apply batches of inserts, updates and deletes, checking the constraints that file-based tables don't enforce.

Edits take effect in `edit_id` order but are not replayed sequentially. Every outcome is derived from a minimum or
maximum per row, which Spark partially aggregates before the shuffle regardless of how many edits a product has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from shelfline.functions.arrays import count_of, null_to_empty_array
from shelfline.operators.star import StarSchema, with_orphan_keys
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.ordering import add_row_numbers
from shelfline.scaling.workspace import materialize
from shelfline.schemas import (
    DIMENSIONS,
    EDITABLE_FIELDS,
    FACT,
    FACT_MAX_LENGTHS,
    STAR_SCHEMAS,
)

_TARGET_KEY = ["target_table", "target_id"]


def select_product_edits(edits: DataFrame, *kinds: str) -> DataFrame:
    """Return the fact table edits of the given kinds, deduplicated by `edit_id`."""
    is_selected = (col("target_table") == "products") & col("edit_kind").isin(*kinds)
    return edits.filter(is_selected).dropDuplicates(["edit_id"])


def is_row_edit() -> Column:
    """Return a predicate matching product inserts and updates, and deletes from any star schema table."""
    table = col("target_table")
    kind = col("edit_kind")
    return ((table == "products") & kind.isin("insert", "update")) | (
        table.isin(*STAR_SCHEMAS) & (kind == "delete")
    )


def validate_edits(edits: DataFrame, star: StarSchema) -> DataFrame:
    """Null out fields not in `set_columns` and add `refusal`: the rejection reason, or null for a valid edit."""
    masked_df = edits.withColumns(
        {name: when(_is_column_set(name), col(name)) for name in EDITABLE_FIELDS}
    )
    unknown_columns = array_except(
        null_to_empty_array("set_columns"), lit(list(EDITABLE_FIELDS))
    )
    rejection_reason = coalesce(
        when(
            count_of(unknown_columns) > 0,
            concat(lit("unknown_column: "), array_join(unknown_columns, ", ", "null")),
        ),
        concat(lit("orphan_key: "), get("orphan_keys", 0)),
        *(
            when(length(name) > max_length, f"too_long: {name}")
            for name, max_length in FACT_MAX_LENGTHS.items()
        ),
    )
    return with_orphan_keys(masked_df, star).select(
        *edits.columns, rejection_reason.alias("refusal")
    )


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the edits that failed validation."""
    return validated_df.filter(isnotnull("refusal"))


def filter_accepted_edits(validated_df: DataFrame, kind: str) -> DataFrame:
    """Return the edits of the given kind that passed validation."""
    return validated_df.filter(isnull("refusal") & (col("edit_kind") == kind))


def build_inserted_rows(
    max_id: int, validated_df: DataFrame, staging: str | None = None
) -> DataFrame:
    """Build fact rows for accepted inserts, keeping their `edit_id`. Ids continue from `max_id` in edit order."""
    numbered_df = add_row_numbers(
        filter_accepted_edits(validated_df, "insert").select(
            *EDITABLE_FIELDS, "edit_id"
        ),
        "id",
        ["edit_id"],
        staging,
    )
    return numbered_df.withColumn("id", col("id") + max_id).select(
        *FACT.names, "edit_id"
    )


def get_column_changes(validated_df: DataFrame) -> DataFrame:
    """Return each accepted update's `record_id` and an (edit_id, value) struct per column, or null if it is unset."""
    updates_df = filter_accepted_edits(validated_df, "update").filter(
        isnotnull("record_id") & (count_of("set_columns") > 0)
    )
    change_columns = (
        when(_is_column_set(name), versioned_value(col("edit_id"), name)).alias(name)
        for name in EDITABLE_FIELDS
    )
    return updates_df.select("record_id", *change_columns)


def versioned_value(edit_id: Column, column: str) -> Column:
    """Pair a column's value with the id of the edit that set it. The maximum struct holds the current value."""
    return struct(edit_id.alias("edit_id"), col(column).alias("value"))


def update_rows(products: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Apply accepted updates to the products, using last-write-wins per column, and add `edits_applied`."""
    latest_changes_df = (
        get_column_changes(validated_df)
        .groupBy(col("record_id").alias("id"))
        .agg(
            struct(*(F.max(name).alias(name) for name in EDITABLE_FIELDS)).alias(
                "change"
            ),
            count("*").alias("edits"),
        )
    )
    updated_columns = (
        nvl2(f"change.{name}", f"change.{name}.value", name).alias(name)
        for name in EDITABLE_FIELDS
    )
    return products.join(latest_changes_df, "id", "left").select(
        "id", *updated_columns, zeroifnull("edits").alias("edits_applied")
    )


def resolve_deletes(
    star: StarSchema, edits: DataFrame, staging: str | None = None
) -> DataFrame:
    """Return each delete's `outcome`: 'deleted', 'not_found', or 'refused' if a product still references the row."""
    id_columns = {"products": "record_id"} | {dim.table: dim.key for dim in DIMENSIONS}
    table = col("target_table")
    target_id = coalesce(
        *(when(table == name, col(column)) for name, column in id_columns.items())
    )
    deletes_df = edits.filter(
        (col("edit_kind") == "delete") & table.isin(*STAR_SCHEMAS)
    )
    requests = deletes_df.select(
        "edit_id", "target_table", target_id.alias("target_id")
    ).distinct()

    is_referenced = col("hold.for_good") | (col("hold.until_edit") > col("edit_id"))
    rejection_reason = when(isnull("hold"), "not_found").when(is_referenced, "refused")
    validated_df = materialize(
        skew_safe_join(
            requests, _find_delete_blockers(star, requests), _TARGET_KEY
        ).select("edit_id", *_TARGET_KEY, rejection_reason.alias("verdict")),
        staging,
    )
    first_deletes_df = (
        validated_df.filter(isnull("verdict"))
        .groupBy(*_TARGET_KEY)
        .agg(F.min("edit_id").alias("deleted_by"))
    )
    outcome = coalesce(
        "verdict",
        when(col("edit_id") == col("deleted_by"), "deleted"),
        lit("not_found"),
    )
    return skew_safe_join(validated_df, first_deletes_df, _TARGET_KEY).select(
        "edit_id", *_TARGET_KEY, outcome.alias("outcome")
    )


def delete_rows(star: StarSchema, outcomes: DataFrame) -> dict[str, DataFrame]:
    """Return the four tables without the rows that `resolve_deletes` marked as deleted."""
    deleted_df = outcomes.filter(col("outcome") == "deleted").withColumnRenamed(
        "target_id", "id"
    )
    return {
        table: star[table].join(
            deleted_df.filter(col("target_table") == table), "id", "anti"
        )
        for table in STAR_SCHEMAS
    }


def _find_delete_blockers(star: StarSchema, requests: DataFrame) -> DataFrame:
    """Return each potential delete target with a `hold` struct, which is null if the row does not exist.

    `for_good` is true if a retained product references the row. `until_edit` is the last edit that deletes a
    referencing product.
    """
    product_deletes_df = (
        requests.filter(col("target_table") == "products")
        .groupBy(col("target_id").alias("id"))
        .agg(F.min("edit_id").alias("deleted_by"))
    )
    products = star["products"].join(product_deletes_df, "id", "left")
    # A single scan of the products emits their foreign keys, plus the product's own id if a delete targets it.
    key_columns = {"products": "id"} | {dim.table: dim.key for dim in DIMENSIONS}
    targets = array(
        *(
            struct(lit(table), col(key).alias("id"))
            for table, key in key_columns.items()
        )
    )
    is_product = col("target_table") == "products"
    is_retained = isnull("deleted_by")
    targets_df = products.select(
        inline(targets).alias(*_TARGET_KEY), "deleted_by"
    ).filter(~(is_product & is_retained))
    references_df = targets_df.withColumns(
        {
            "exists": is_product,
            "stays": is_retained,
            "deleted_by": when(~is_product, col("deleted_by")),
        }
    )

    dimension_tables = (dim.table for dim in DIMENSIONS)
    dimension_dfs = (
        star[name].select(lit(name), "id", lit(True)).toDF(*_TARGET_KEY, "exists")
        for name in dimension_tables
    )
    blockers = struct(
        bool_or("stays").alias("for_good"), F.max("deleted_by").alias("until_edit")
    )
    return (
        union_all([references_df, *dimension_dfs])
        .groupBy(*_TARGET_KEY)
        .agg(when(bool_or("exists"), blockers).alias("hold"))
    )


def _is_column_set(column: str) -> Column:
    return array_contains("set_columns", column)
