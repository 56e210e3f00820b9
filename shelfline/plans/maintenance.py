"""Warehouse maintenance jobs. Each commits once, so a failed run leaves the previous version readable.

The ids of applied and rejected edits are committed together with the data changes, so later runs skip them.
Edits rewrite only the product files and dimensions in which they update or delete a row.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfline import schemas
from shelfline.operators import dimension_edits, matching
from shelfline.operators import edits as editing
from shelfline.operators import star as stars
from shelfline.plans.results import JobResult, count_rows, finish_job
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.pruning import prune_by_keys
from shelfline.scaling.workspace import materialize, run_concurrently, staging_folder
from shelfline.sources.inputs import TableInput, load, load_catalog
from shelfline.sources.parquet import write_parquet
from shelfline.sources.versions import VersionedTables
from shelfline.sources.warehouse import (
    HANDLED_EDITS,
    RewritePlan,
    get_audit_folder,
    plan_copy_on_write,
    open_warehouse,
    prune_products_by_dimension_edits,
    read_products_by_id,
    get_unhandled_edits,
)

EMPTY_EDIT_COUNTS = dict.fromkeys(
    ("inserted", "updated", "deleted", "deleted_names", "refused", "not_found"), 0
)

_EDIT_KEY = ["target_table", "edit_id"]
_DELETE_COLUMNS = [
    *_EDIT_KEY,
    "edit_kind",
    "record_id",
    *(dimension.key for dimension in schemas.DIMENSIONS),
]


class ChangeSet(NamedTuple):
    """The changes produced by a batch of edits. An updated product appears in both `removed` and `added`."""

    removed: DataFrame
    added: DataFrame
    rewrite: RewritePlan
    dimensions: dict[str, DataFrame]
    edits: DataFrame
    counts: dict[str, int]

    def products(self, tables: VersionedTables) -> DataFrame:
        """Return all products as they will be after the commit."""
        return _union_unchanged_products(self.rewrite.rows, tables, self.rewrite)

    def commit(
        self,
        tables: VersionedTables,
        extra_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Commit the changes as the next version, replacing any `extra_tables` in the same commit."""
        _commit(
            tables,
            self.rewrite,
            self.edits,
            {**self.dimensions, **(extra_tables or {})},
        )


def apply_edits(
    spark: SparkSession,
    edits: TableInput,
    warehouse: str,
    start_from: str | None = None,
) -> JobResult:
    """Apply a batch's inserts, updates and deletes, in that order, in one commit. Return all resulting products.

    This order lets updates and deletes target newly inserted ids. A batch without new edits creates no version.
    """
    tables = open_warehouse(spark, warehouse, start_from)
    audit_folder = get_audit_folder(warehouse, tables)
    with staging_folder(spark) as staging:
        if change_set := compute_change_set(
            tables, load(spark, edits, schemas.ROW_EDIT), audit_folder, staging
        ):
            change_set.commit(tables)
    products = tables.read("products")["products"]
    return (
        finish_job(products, audit_folder, **change_set.counts)
        if change_set
        else finish_job(products, None, **EMPTY_EDIT_COUNTS)
    )


def compute_change_set(
    tables: VersionedTables, edits: DataFrame, audit_folder: str, staging: str
) -> ChangeSet | None:
    """Compute the change set for any unhandled edits, writing rejected edits and outcomes to `audit_folder`."""
    spark = edits.sparkSession
    star = tables.read(*schemas.STAR_SCHEMAS)
    batch = materialize(
        get_unhandled_edits(edits.filter(editing.is_row_edit()), tables).dropDuplicates(
            _EDIT_KEY
        ),
        staging,
    )
    if batch.isEmpty():
        return None
    validated = materialize(
        editing.validate_edits(batch.filter(col("edit_kind") != "delete"), star),
        staging,
    )
    target_ids = _get_updated_ids(validated).union(_get_deleted_ids(batch))
    prepare_tasks = {
        "refused": lambda: write_parquet(
            editing.refused(validated), f"{audit_folder}/refused"
        ),
        "inserted": lambda: editing.build_inserted_rows(
            tables.highest_key("products", "id"), validated, staging
        ),
        "removed": lambda: materialize(
            read_products_by_id(tables, target_ids), staging
        ),
    }
    rejected, inserted, removed = run_concurrently(spark, prepare_tasks).values()
    updated = materialize(
        editing.update_rows(union_all([removed, inserted]), validated), staging
    )
    outcomes = _resolve_and_audit_deletes(star, updated, batch, audit_folder, staging)
    added = editing.delete_rows(star | {"products": updated}, outcomes)[
        "products"
    ].drop("edits_applied")

    dfs_to_count = {
        "inserted": inserted,
        "updated": updated.filter("edits_applied > 0"),
        "refused": rejected,
    }
    finalize_tasks = {
        "rewrite": lambda: plan_copy_on_write(tables, added, removed),
        "counts": lambda: count_rows(dfs_to_count),
        "deletes": lambda: outcomes.groupBy("target_table", "outcome")
        .count()
        .collect(),
        "dimensions": lambda: _apply_dimension_deletes(star, outcomes),
    }
    rewrite, counts, delete_counts, dimensions = run_concurrently(
        spark, finalize_tasks
    ).values()
    counts = EMPTY_EDIT_COUNTS | counts
    for table, outcome, count in delete_counts:
        counts[
            "deleted_names" if outcome == "deleted" and table != "products" else outcome
        ] += count
    return ChangeSet(removed, added, rewrite, dimensions, batch, counts)


def insert_products(
    spark: SparkSession,
    edits: TableInput,
    warehouse: str,
    start_from: str | None = None,
) -> JobResult:
    """Apply the inserts in a batch of edits. Return all products, with `edit_id` set on the new ones."""
    tables, star, audit_folder = _open_warehouse(spark, warehouse, start_from)
    batch = get_unhandled_edits(load(spark, edits, schemas.ROW_EDIT), tables)
    with staging_folder(spark) as staging:
        validated, rejected = _validate_and_quarantine(
            batch, "insert", star, audit_folder, staging
        )
        rewrite = plan_copy_on_write(
            tables,
            editing.build_inserted_rows(
                tables.highest_key("products", "id"), validated, staging
            ),
        )
        written = _commit(tables, rewrite, validated)
    counts = count_rows(
        {"inserted": written.filter(isnotnull("edit_id")), "refused": rejected}
    )
    return finish_job(
        _union_unchanged_products(written, tables, rewrite), audit_folder, **counts
    )


def update_products(
    spark: SparkSession,
    edits: TableInput,
    warehouse: str,
    start_from: str | None = None,
) -> JobResult:
    """Apply the partial updates in a batch of edits. Return all products with their `edits_applied` count."""
    tables, star, audit_folder = _open_warehouse(spark, warehouse, start_from)
    batch = get_unhandled_edits(load(spark, edits, schemas.ROW_EDIT), tables)
    with staging_folder(spark) as staging:
        validated, rejected = _validate_and_quarantine(
            batch, "update", star, audit_folder, staging
        )
        existing = materialize(
            read_products_by_id(tables, _get_updated_ids(validated)), staging
        )
        rewrite = plan_copy_on_write(
            tables, editing.update_rows(existing, validated), existing
        )
        written = _commit(tables, rewrite, validated)
    products = _union_unchanged_products(written, tables, rewrite).fillna(
        {"edits_applied": 0}
    )
    return finish_job(
        products,
        audit_folder,
        **count_rows(
            {"updated": written.filter("edits_applied > 0"), "refused": rejected}
        ),
    )


def delete_rows(
    spark: SparkSession,
    edits: TableInput,
    warehouse: str,
    start_from: str | None = None,
) -> JobResult:
    """Apply the deletes in a batch of edits to all four tables. Return each delete with its `outcome`."""
    tables, star, audit_folder = _open_warehouse(spark, warehouse, start_from)
    deletes = (
        load(spark, edits, schemas.ROW_EDIT)
        .filter(col("edit_kind") == "delete")
        .select(*_DELETE_COLUMNS)
    )
    with staging_folder(spark) as staging:
        batch = materialize(get_unhandled_edits(deletes, tables), staging)
        removed = materialize(
            read_products_by_id(tables, _get_deleted_ids(batch)), staging
        )
        outcomes = _resolve_and_audit_deletes(
            star, removed, batch, audit_folder, staging
        )
        _commit(
            tables,
            plan_copy_on_write(tables, removed=removed),
            outcomes,
            _apply_dimension_deletes(star, outcomes),
        )
    return finish_job(
        outcomes,
        audit_folder,
        **_count_outcomes(outcomes, "deleted", "refused", "not_found"),
    )


def edit_dimensions(
    spark: SparkSession,
    edits: TableInput,
    warehouse: str,
    start_from: str | None = None,
) -> JobResult:
    """Insert and rename sources, categories and brands. Return each request with its `outcome`.

    Edits have an edit_id, a target_table, an edit_kind of 'insert' or 'update', the record_id to rename, and a name.
    """
    tables, star, audit_folder = _open_warehouse(spark, warehouse, start_from)
    requests = dimension_edits.select_dimension_edits(
        get_unhandled_edits(load(spark, edits, schemas.DIMENSION_EDIT), tables)
    )
    with staging_folder(spark) as staging:
        outcomes = write_parquet(
            dimension_edits.resolve_dimension_edits(star, requests, staging),
            f"{audit_folder}/name_outcomes",
        )
    write_parquet(
        outcomes.filter(col("outcome").isin(*dimension_edits.REJECTED_OUTCOMES)),
        f"{audit_folder}/refused_names",
    )
    tables.commit(
        replace=dimension_edits.apply_dimension_edits(star, outcomes),
        append=_build_handled_edits(outcomes),
    )
    return finish_job(
        outcomes,
        audit_folder,
        **_count_outcomes(
            outcomes,
            *dimension_edits.ACCEPTED_OUTCOMES,
            *dimension_edits.REJECTED_OUTCOMES,
        ),
    )


def upsert_catalog(
    spark: SparkSession,
    catalog: TableInput,
    warehouse: str,
    start_from: str | None = None,
    merge_spellings: bool = False,
) -> JobResult:
    """Upsert a newer clean catalog, preserving existing ids. Return all products with `source_name` and `outcome`.

    With `merge_spellings`, a name that differs from a stored name only in case or accents is mapped to the stored one.
    """
    tables, star, audit_folder = _open_warehouse(spark, warehouse, start_from)
    with staging_folder(spark) as staging:
        catalog_df = stars.fill_load_defaults(load_catalog(spark, catalog, staging))
        if merge_spellings:
            catalog_df = stars.unify_spellings(catalog_df, star, staging)
        incoming = materialize(stars.get_latest_per_name(catalog_df), staging)
        new_dimension_rows = stars.build_dimensions(incoming, star, staging)
        extended_star = star | {
            table: star[table].unionByName(df)
            for table, df in new_dimension_rows.items()
        }
        changed = materialize(
            stars.upsert_products(extended_star, incoming, staging).filter(
                "outcome != 'kept'"
            ),
            staging,
        )
        rewrite = plan_copy_on_write(
            tables, changed, star["products"].join(changed, "id", "semi")
        )
        written = tables.commit(
            append=new_dimension_rows | {"products": rewrite.rows}, drop=rewrite.stale
        )["products"]
    products = _union_unchanged_products(written, tables, rewrite).fillna(
        {"outcome": "kept"}
    )
    with_source_names = stars.join_dimension_names(
        products, tables.read("sources"), dimensions=[schemas.SOURCES]
    )
    return finish_job(
        with_source_names,
        audit_folder,
        **_count_outcomes(products, "inserted", "updated", "kept"),
    )


def merge_brand_spellings(
    spark: SparkSession, warehouse: str, start_from: str | None = None
) -> JobResult:
    """Merge brands that differ only in case, accents or spacing. Return the mapping from each brand to its merged id."""
    tables, star, audit_folder = _open_warehouse(spark, warehouse, start_from)
    spellings = write_parquet(
        matching.group_brand_spellings(star["brands"], star["products"]),
        f"{audit_folder}/spellings",
    )
    duplicate_ids = spellings.filter(col("brand_id") != col("merged_id")).select(
        "brand_id"
    )
    with staging_folder(spark) as staging:
        affected_products = skew_safe_join(
            prune_by_keys(star["products"], brand_id=duplicate_ids),
            duplicate_ids,
            ["brand_id"],
            "semi",
        )
        existing = materialize(affected_products, staging)
        merged = matching.merge_brands(existing, spellings)
        rewrite = plan_copy_on_write(tables, merged["products"], existing)
        tables.commit(
            {"brands": merged["brands"]}, {"products": rewrite.rows}, rewrite.stale
        )
    return finish_job(
        spellings,
        audit_folder,
        **count_rows({"brands_before": spellings, **tables.read("brands", "products")}),
    )


def _open_warehouse(
    spark: SparkSession, warehouse: str, start_from: str | None
) -> tuple[VersionedTables, stars.StarSchema, str]:
    """Return the warehouse tables, the current star schema, and the audit folder for the next version."""
    tables = open_warehouse(spark, warehouse, start_from)
    return (
        tables,
        tables.read(*schemas.STAR_SCHEMAS),
        get_audit_folder(warehouse, tables),
    )


def _build_handled_edits(edits: DataFrame) -> dict[str, DataFrame]:
    return {HANDLED_EDITS: edits.select(*_EDIT_KEY)}


def _validate_and_quarantine(
    edits: DataFrame, kind: str, star: stars.StarSchema, audit_folder: str, staging: str
) -> tuple[DataFrame, DataFrame]:
    """Validate the edits of one kind and quarantine the rejected ones. Return all checked edits and the rejected ones."""
    validated = materialize(
        editing.validate_edits(editing.select_product_edits(edits, kind), star), staging
    )
    return validated, write_parquet(
        editing.refused(validated), f"{audit_folder}/refused"
    )


def _get_updated_ids(validated: DataFrame) -> DataFrame:
    return (
        editing.get_column_changes(validated)
        .select(col("record_id").alias("id"))
        .distinct()
    )


def _get_deleted_ids(edits: DataFrame) -> DataFrame:
    deletes = edits.filter(
        (col("target_table") == "products") & (col("edit_kind") == "delete")
    )
    return deletes.select(col("record_id").alias("id")).distinct()


def _resolve_and_audit_deletes(
    star: stars.StarSchema,
    edited_products: DataFrame,
    edits: DataFrame,
    audit_folder: str,
    staging: str,
) -> DataFrame:
    """Resolve the outcome of each delete and write it to the audit folder.

    `edited_products` holds the current state of every edited product. Dimension deletes also need the products that
    reference the dimension row.
    """
    dimension_deletes = edits.filter(
        (col("edit_kind") == "delete") & (col("target_table") != "products")
    )
    products = edited_products
    if not dimension_deletes.isEmpty():
        products = union_all(
            [
                prune_products_by_dimension_edits(
                    star["products"], dimension_deletes
                ).join(edited_products, "id", "anti"),
                edited_products,
            ]
        )
    return write_parquet(
        editing.resolve_deletes(star | {"products": products}, edits, staging),
        f"{audit_folder}/outcomes",
    )


def _apply_dimension_deletes(
    star: stars.StarSchema, outcomes: DataFrame
) -> dict[str, DataFrame]:
    affected_tables = (
        outcomes.filter(col("outcome") == "deleted")
        .select("target_table")
        .distinct()
        .collect()
    )
    remaining = editing.delete_rows(star, outcomes)
    return {
        table: remaining[table] for (table,) in affected_tables if table != "products"
    }


def _commit(
    tables: VersionedTables,
    rewrite: RewritePlan,
    edits: DataFrame,
    replace: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Commit the rewrite and the handled edit ids. Return the written products with their audit columns."""
    folders_to_compact = tables.due_for_merging(
        HANDLED_EDITS, tables.folders(HANDLED_EDITS)
    )
    handled = _build_handled_edits(edits)
    if folders_to_compact:
        previously_handled = tables.read_folders(HANDLED_EDITS, folders_to_compact)
        handled = _build_handled_edits(
            previously_handled.unionByName(handled[HANDLED_EDITS]).sortWithinPartitions(
                "edit_id"
            )
        )
    return tables.commit(
        replace,
        {"products": rewrite.rows, **handled},
        rewrite.stale + folders_to_compact,
    )["products"]


def _union_unchanged_products(
    written: DataFrame, tables: VersionedTables, rewrite: RewritePlan
) -> DataFrame:
    return union_all([tables.read_folders("products", rewrite.kept), written])


def _count_outcomes(df: DataFrame, *outcomes: str) -> dict[str, int]:
    return dict.fromkeys(outcomes, 0) | dict(df.groupBy("outcome").count().collect())
