"""Warehouse storage: the versioned star schema, the log of processed edits and the core reports.

Products are partitioned by category and updated copy-on-write: only files with a deleted or updated row are rewritten.
This keeps edits cheap even in a category that holds a third of all products. Files are sorted by id, so locating the
affected rows reads a few pages of that column instead of all of it.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, input_file_name, lit

from shelfline import schemas
from shelfline.operators.report_totals import TOTALS_REPORT_BUILDERS, TOTALS_SCHEMAS
from shelfline.scaling.joins import can_broadcast, union_all
from shelfline.scaling.pruning import prune_by_keys
from shelfline.schemas import FACT_PARTITION_COLUMN
from shelfline.sources import intents, versions
from shelfline.sources.layouts import Partitioned
from shelfline.sources.parquet import table_path
from shelfline.sources.stored_reports import REPORTS
from shelfline.sources.versions import VersionedTables

HANDLED_EDITS = "handled_edits"
# Each row of this table holds one report row, in the struct column named after that report.
CORE_REPORTS = "core_reports"
TABLES = {
    **schemas.STAR_SCHEMAS,
    HANDLED_EDITS: schemas.struct(target_table=schemas.STRING, edit_id=schemas.LONG),
    **TOTALS_SCHEMAS,
    CORE_REPORTS: schemas.struct(
        **{name: REPORTS[name].schema for name in TOTALS_REPORT_BUILDERS}
    ),
}
CATEGORY_LAYOUT = Partitioned(FACT_PARTITION_COLUMN, sorted_by="id")


class ProductFolders(NamedTuple):
    """Partition folders by category, plus the `mixed` folders of external tables that are not partitioned yet."""

    by_category: dict[int | None, list[str]]
    mixed: list[str]


class RewritePlan(NamedTuple):
    """A copy-on-write plan: the product `rows` replace the `stale` folders and files, and `kept` ones are unchanged."""

    rows: DataFrame
    stale: list[str]
    kept: list[str]


def open_warehouse(
    spark: SparkSession,
    warehouse_path: str,
    bootstrap_dir: str | None = None,
    version: int | None = None,
) -> VersionedTables:
    """Open a warehouse. A new one can be bootstrapped from a folder of the four star tables without copying them."""
    tables = VersionedTables(
        spark, warehouse_path, TABLES, {"products": CATEGORY_LAYOUT}, version
    )
    if bootstrap_dir and not tables.version:
        intents.require_no_unfinished_job(spark, bootstrap_dir)
        tables.adopt(
            {name: table_path(bootstrap_dir, name) for name in schemas.STAR_SCHEMAS}
        )
    return tables


def get_audit_folder(warehouse_path: str, tables: VersionedTables) -> str:
    """Return the audit output folder for the warehouse's next version."""
    return f"{warehouse_path}/audit/v{tables.version + 1}"


def get_product_folders(tables: VersionedTables) -> ProductFolders:
    """Group the product folders by category, using only the manifest."""
    by_category, unpartitioned = defaultdict(list), []
    for folder in tables.folders("products"):
        (
            by_category[CATEGORY_LAYOUT.value_of(folder)]
            if CATEGORY_LAYOUT.is_partition(folder)
            else unpartitioned
        ).append(folder)
    return ProductFolders(dict(by_category), unpartitioned)


def read_products_by_id(tables: VersionedTables, ids_df: DataFrame) -> DataFrame:
    """Read the products with the given ids. In other partitions, only nearby pages of the `id` column are read."""
    matched_df = prune_by_keys(tables.read("products")["products"], id=ids_df).join(
        ids_df, "id", "semi"
    )
    if not get_product_folders(tables).by_category:
        # Collecting the categories costs an extra scan, which only pays off if it enables partition pruning.
        return matched_df
    categories = {
        category
        for (category,) in matched_df.select(FACT_PARTITION_COLUMN).distinct().collect()
    }
    category_col = col(FACT_PARTITION_COLUMN)
    return matched_df.filter(
        category_col.isin(categories - {None})
        | (category_col.isNull() & lit(None in categories))
    )


def prune_products_by_dimension_edits(
    products_df: DataFrame, edits_df: DataFrame
) -> DataFrame:
    """Return a superset of the products that reference a dimension row targeted by the edits.

    Category edits use partition pruning. Brand and source edits skip row groups through dictionary filtering.
    """
    edits_by_key = {
        dim.key: edits_df.filter(col("target_table") == dim.table)
        for dim in schemas.DIMENSIONS
    }
    return prune_by_keys(products_df, **edits_by_key)


def get_unhandled_edits(edits_df: DataFrame, tables: VersionedTables) -> DataFrame:
    """Return the edits that no version has applied or rejected. Earlier batches with other id ranges are not read."""
    handled_df = prune_by_keys(
        tables.read(HANDLED_EDITS)[HANDLED_EDITS], edit_id=edits_df
    )
    return edits_df.join(handled_df, handled_df.columns, "anti").select(
        *edits_df.columns
    )


def plan_copy_on_write(
    tables: VersionedTables,
    added: DataFrame | None = None,
    removed: DataFrame | None = None,
) -> RewritePlan:
    """Plan the rewrite that deletes the `removed` products and inserts the `added` ones.

    Rows are written to a new folder for their category. Once a category has too many, its recent folders are compacted.
    """
    by_category, unpartitioned = get_product_folders(tables)
    changes = {
        is_delete: df
        for is_delete, df in ((False, added), (True, removed))
        if df is not None
    }
    flagged_df = union_all(
        df.select(FACT_PARTITION_COLUMN, lit(is_delete).alias("loses"))
        for is_delete, df in changes.items()
    )
    has_deletes_by_category = dict(
        flagged_df.groupBy(FACT_PARTITION_COLUMN).agg(bool_or("loses")).collect()
    )
    stale_paths = unpartitioned if any(has_deletes_by_category.values()) else []
    candidate_folders = []
    for category in has_deletes_by_category.keys() & by_category:
        folders_to_compact = tables.due_for_merging("products", by_category[category])
        stale_paths += folders_to_compact
        if has_deletes_by_category[category]:
            candidate_folders += sorted(
                {*by_category[category]} - {*folders_to_compact}
            )
    stale_paths += _find_files_containing(tables, candidate_folders, removed)
    retained_df = tables.read_folders("products", stale_paths)
    if removed is not None:
        retained_df = retained_df.join(removed, "id", "anti")
    unchanged_paths = tables.folders("products", without=stale_paths)
    return RewritePlan(
        retained_df if added is None else union_all([retained_df, added]),
        stale_paths,
        unchanged_paths,
    )


def _find_files_containing(
    tables: VersionedTables, folders: list[str], products_df: DataFrame
) -> list[str]:
    """Find the files in `folders` that contain any of the products. External and small folders are returned whole."""
    managed_folders = [folder for folder in folders if versions.is_own(folder)]
    if not managed_folders or can_broadcast(
        stored_df := tables.read_folders("products", managed_folders)
    ):
        return folders
    file_ids_df = prune_by_keys(stored_df, id=products_df).select(
        "id", input_file_name().alias("file")
    )
    files = (
        file_ids_df.join(products_df, "id", "semi").select("file").distinct().collect()
    )
    return sorted({*folders} - {*managed_folders}) + [
        versions.to_manifest_path(file) for (file,) in files
    ]
