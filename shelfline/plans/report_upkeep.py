"""Incremental maintenance of a warehouse's nine core reports, at a cost proportional to the data each batch affects.

The reports and their underlying totals are stored as warehouse tables. They are therefore updated in the same commit
as the products, and every version retains its own reports.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfline import schemas
from shelfline.operators import report_totals
from shelfline.operators.report_totals import (
    TOTALS_REPORT_BUILDERS,
    TOTALS_SCHEMAS,
    Totals,
)
from shelfline.operators.star import StarSchema
from shelfline.plans.maintenance import EMPTY_EDIT_COUNTS, compute_change_set
from shelfline.plans.results import JobResult, finish_job
from shelfline.scaling.joins import can_broadcast
from shelfline.scaling.pruning import prune_by_keys
from shelfline.scaling.workspace import (
    estimate_size_bytes,
    materialize,
    run_concurrently,
    staging_folder,
)
from shelfline.sources.inputs import TableInput, load
from shelfline.sources.versions import VersionedTables
from shelfline.sources.warehouse import (
    CORE_REPORTS,
    get_audit_folder,
    open_warehouse,
    get_product_folders,
)


def maintain_reports(
    spark: SparkSession,
    edits: TableInput,
    warehouse: str,
    start_from: str | None = None,
) -> JobResult:
    """Apply a batch of edits as `apply_edits` does, and update the warehouse's core reports in the same commit.

    If other jobs have changed the warehouse since the last run, the reports are first refreshed from the changed files.
    A full refresh (`rebuilt` in the summary) runs only the first time, or when an incremental one is impossible or more
    expensive. A batch without new edits changes nothing. Returns every report metric as of the summary's `version`.
    """
    tables = open_warehouse(spark, warehouse, start_from)
    if not tables.version:
        raise FileNotFoundError(f"no warehouse at {warehouse}")
    with staging_folder(spark) as staging:
        if rebuilt := not (
            tables.is_fresh(CORE_REPORTS)
            or _try_incremental_refresh(spark, warehouse, tables, staging)
        ):
            _run_full_refresh(tables, staging)
        star = tables.read(*schemas.STAR_SCHEMAS)
        audit_folder = get_audit_folder(warehouse, tables)
        if change_set := compute_change_set(
            tables, load(spark, edits, schemas.ROW_EDIT), audit_folder, staging
        ):
            updated_star = star | {"products": change_set.products(tables)}
            totals = report_totals.update_totals(
                tables.read(*TOTALS_SCHEMAS),
                updated_star,
                change_set.removed,
                change_set.added,
                staging,
            )
            change_set.commit(tables, _stage_totals_and_reports(totals, star, staging))
    metrics = report_totals.unpivot_reports(tables.read(CORE_REPORTS)[CORE_REPORTS])
    counts = change_set.counts if change_set else EMPTY_EDIT_COUNTS
    return finish_job(
        metrics,
        audit_folder if change_set else None,
        version=tables.version,
        rebuilt=rebuilt,
        **counts,
    )


def show_maintained_report(
    spark: SparkSession, name: str, warehouse: str, version: int | None = None
) -> JobResult:
    """Read one core report written by `maintain_reports` from a warehouse version, by default the latest."""
    if name not in TOTALS_REPORT_BUILDERS:
        raise ValueError(
            f"expected one of {sorted(TOTALS_REPORT_BUILDERS)}, but got {name!r}"
        )
    tables = open_warehouse(spark, warehouse, version=version)
    if not tables.is_fresh(CORE_REPORTS):
        raise ValueError(
            f"version {tables.version} of {warehouse} was not made by maintain_reports"
        )
    report_df = (
        tables.read(CORE_REPORTS)[CORE_REPORTS]
        .filter(isnotnull(name))
        .select(f"{name}.*")
    )
    return JobResult(report_df, {"version": tables.version})


def _try_incremental_refresh(
    spark: SparkSession, warehouse: str, tables: VersionedTables, staging: str
) -> bool:
    """Refresh stale reports from the changes since their version. Return False if it is gone or a full scan is cheaper.

    Rows in removed files are subtracted and rows in new files are added. A product in an unchanged file is recounted
    if a dimension row it references was inserted or deleted, since it counts only while all three dimension rows exist.
    """
    star = tables.read(*schemas.STAR_SCHEMAS)
    report_version = tables.last_written(CORE_REPORTS)
    if report_version is None or not tables.still_has(report_version):
        return False
    if get_product_folders(tables).mixed or can_broadcast(star["products"]):
        return False
    snapshot = open_warehouse(spark, warehouse, version=report_version)
    new_folders = tables.folders("products", without=snapshot.folders("products"))
    removed = snapshot.read_folders(
        "products", snapshot.folders("products", without=tables.folders("products"))
    )
    added = tables.read_folders("products", new_folders)
    if estimate_size_bytes(removed) + estimate_size_bytes(added) >= estimate_size_bytes(
        star["products"]
    ):
        return False

    previous_dimensions = snapshot.read(
        *(dimension.table for dimension in schemas.DIMENSIONS)
    )
    changed_keys = {}
    for dimension in schemas.DIMENSIONS:
        if snapshot.folders(dimension.table) != tables.folders(dimension.table):
            id_counts = (
                previous_dimensions[dimension.table]
                .union(star[dimension.table])
                .groupBy(col("id").alias(dimension.key))
                .count()
            )
            changed_keys[dimension.key] = id_counts.filter(col("count") == 1)
    to_recount = prune_by_keys(
        tables.read_folders(
            "products", tables.folders("products", without=new_folders)
        ),
        **changed_keys,
    )
    changes = removed.union(to_recount), added.union(to_recount)
    totals = report_totals.update_totals(
        tables.read(*TOTALS_SCHEMAS), star, *changes, staging, previous_dimensions
    )
    tables.commit(replace=_stage_totals_and_reports(totals, star, staging))
    return True


def _run_full_refresh(tables: VersionedTables, staging: str) -> None:
    """Rebuild the totals and reports, and partition mixed product folders by category so later batches don't have to."""
    star = tables.read(*schemas.STAR_SCHEMAS)
    mixed_folders = get_product_folders(tables).mixed
    tables.commit(
        replace=_stage_totals_and_reports(
            report_totals.compute_totals(star), star, staging
        ),
        append=(
            {"products": tables.read_folders("products", mixed_folders)}
            if mixed_folders
            else {}
        ),
        drop=mixed_folders,
    )


def _stage_totals_and_reports(
    totals: Totals, star: StarSchema, staging: str
) -> dict[str, DataFrame]:
    write_tasks = {
        name: partial(materialize, df, staging) for name, df in totals.items()
    }
    staged = run_concurrently(star["products"].sparkSession, write_tasks)
    return staged | {
        CORE_REPORTS: report_totals.build_reports_from_totals(staged, star, staging)
    }
