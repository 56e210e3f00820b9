"""Incrementally update the fact table from late, duplicate or out-of-order edits.

The store holds each product column's value with the id of the edit that set it, plus a tombstone once the product is
deleted. Merging is therefore a per-column maximum (last write wins), which is independent of arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from shelfline.operators import edits as editing
from shelfline.operators.star import get_max_id
from shelfline.plans.results import JobResult
from shelfline.scaling.joins import union_all
from shelfline.scaling.ordering import add_row_numbers
from shelfline.scaling.workspace import materialize, run_concurrently, staging_folder
from shelfline.schemas import (
    EDITABLE_FIELDS,
    BOOLEAN,
    LONG,
    ROW_EDIT,
    STRING,
    struct,
    get_field_types,
)
from shelfline.sources.inputs import StarInput, load_star
from shelfline.streaming.passes import (
    MergeOnReadTable,
    read_landing_stream,
    process_available_batches,
)

# Products from the initial snapshot are keyed by old_id, and inserted products by edit_id.
_MERGE_KEY = ("old_id", "edit_id")
_STATE_SCHEMA = struct(
    old_id=LONG,
    edit_id=LONG,
    id=LONG,
    deleted=BOOLEAN,
    **{
        name: struct(edit_id=LONG, value=data_type)
        for name, data_type in EDITABLE_FIELDS.items()
    },
)
_REFUSED_EDIT_SCHEMA = struct(**get_field_types(ROW_EDIT), refusal=STRING)


def stream_row_edits(
    spark: SparkSession,
    landing: str,
    star: StarInput,
    store: str,
    files_per_batch: int | None = None,
) -> JobResult:
    """Apply newly arrived edits to the products in `star`, which must be the same on every run."""
    tables = load_star(spark, star)
    products_table = _open_products_table(spark, store)
    rejected_table = _open_refused_edits_table(spark, store)
    if products_table.is_new:
        products_table.upsert(
            tables["products"].select(
                col("id").alias("old_id"), "id", *_initial_state_columns()
            )
        )
    max_initial_id = get_max_id(tables["products"])

    def process_batch(edits_df: DataFrame) -> None:
        inserts_and_updates_df = editing.select_product_edits(
            edits_df, "insert", "update"
        )
        with staging_folder(spark) as staging:
            validated_df = materialize(
                editing.validate_edits(inserts_and_updates_df, tables), staging
            )
            inserts_df = _assign_ids_to_new_inserts(
                validated_df, products_table.unmerged(), max_initial_id, staging
            )
            changes_df = _build_change_set(
                inserts_df,
                validated_df,
                editing.select_product_edits(edits_df, "delete"),
            )
            upsert_tasks = {
                "products": lambda: products_table.upsert(changes_df),
                "refusals": lambda: rejected_table.upsert(
                    editing.refused(validated_df)
                ),
            }
            run_concurrently(spark, upsert_tasks)

    process_available_batches(
        read_landing_stream(spark, landing, ROW_EDIT, files_per_batch),
        store,
        process_batch,
    )
    return JobResult(read_products(spark, store), {})


def read_products(spark: SparkSession, store: str) -> DataFrame:
    """Read the fact table as of the last committed batch. Edits to unknown products have no `id` and are excluded."""
    active_df = (
        _open_products_table(spark, store)
        .read()
        .filter(isnotnull("id") & isnull("deleted"))
    )
    return active_df.selectExpr(
        *_MERGE_KEY, "id", *(f"{name}.value as {name}" for name in EDITABLE_FIELDS)
    )


def read_refused_edits(spark: SparkSession, store: str) -> DataFrame:
    """Read all edits rejected so far, deduplicated, with the reason in `refusal`."""
    return _open_refused_edits_table(spark, store).read()


def _build_change_set(
    inserts_df: DataFrame, validated_df: DataFrame, deletes_df: DataFrame
) -> DataFrame:
    updates_df = editing.get_column_changes(validated_df).withColumnRenamed(
        "record_id", "old_id"
    )
    tombstones_df = deletes_df.dropna(subset="record_id").select(
        col("record_id").alias("old_id"), lit(True).alias("deleted")
    )
    return union_all([inserts_df, updates_df, tombstones_df])


def _assign_ids_to_new_inserts(
    validated_df: DataFrame, state_df: DataFrame, max_initial_id: int, staging: str
) -> DataFrame:
    """Return the accepted inserts that are not stored yet, with new ids above the current maximum."""
    stored_inserts_df = state_df.filter(isnotnull("edit_id")).select("edit_id", "id")
    new_df = add_row_numbers(
        editing.filter_accepted_edits(validated_df, "insert").join(
            stored_inserts_df, "edit_id", "anti"
        ),
        "id",
        staging=staging,
    )
    new_id = col("id") + max(max_initial_id, get_max_id(stored_inserts_df))
    return new_df.select("edit_id", new_id.alias("id"), *_initial_state_columns())


def _initial_state_columns() -> list[Column]:
    """Return the editable columns versioned with a null edit_id, which sorts first so that any edit overrides them."""
    return [
        editing.versioned_value(lit(None).cast("long"), name).alias(name)
        for name in EDITABLE_FIELDS
    ]


def _open_products_table(spark: SparkSession, store: str) -> MergeOnReadTable:
    def merge_states(states_df: DataFrame) -> DataFrame:
        latest_values = (
            F.max(name).alias(name)
            for name in _STATE_SCHEMA.names
            if name not in _MERGE_KEY
        )
        return states_df.to(_STATE_SCHEMA).groupBy(*_MERGE_KEY).agg(*latest_values)

    return MergeOnReadTable(spark, f"{store}/products", _STATE_SCHEMA, merge_states)


def _open_refused_edits_table(spark: SparkSession, store: str) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        f"{store}/refused",
        _REFUSED_EDIT_SCHEMA,
        lambda df: df.dropDuplicates(["edit_id"]),
    )
