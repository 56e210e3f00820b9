"""Jobs that write the stored reports and build the dashboard data from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline import filesystem, schemas
from shelfline.operators.charts import CHARTS, build_chart_series
from shelfline.operators.quality import table_row_counts
from shelfline.operators.reports import shop_comparison
from shelfline.operators.star import denormalize
from shelfline.plans import maintenance
from shelfline.plans.cleaning import clean_catalog
from shelfline.plans.receipts import StageCheckpoints
from shelfline.plans.results import JobResult, count_rows, finish_job, reconcile_counts
from shelfline.plans.warehouse import (
    FLAT_TABLE,
    load_star_schema,
    publish_warehouse_files,
    write_tables,
)
from shelfline.scaling.workspace import materialize, staging_folder
from shelfline.sources.delimited import BACKSLASH, read_delimited, write_delimited
from shelfline.sources.inputs import TableInput, load_flat, load_star
from shelfline.sources.parquet import read_parquet, read_table
from shelfline.sources.stored_reports import (
    REPORTS,
    read_report,
    write_report,
    write_reports,
)
from shelfline.sources.warehouse import open_warehouse


def run_report(
    spark: SparkSession,
    name: str,
    flat: TableInput,
    output: str,
    quoted: bool = True,
    escape: str = BACKSLASH,
) -> JobResult:
    """Write one report from the flat table or its TSV files, then read it back and return it."""
    _validate_report_names([name])
    with staging_folder(spark) as staging:
        write_report(load_flat(spark, flat, quoted, escape, staging), name, output)
    return JobResult(read_report(spark, name, output), {})


def refresh_reports(
    spark: SparkSession,
    flat: TableInput,
    output: str,
    names: Sequence[str] = tuple(REPORTS),
    quoted: bool = True,
    escape: str = BACKSLASH,
) -> JobResult:
    """Write the named reports, by default all of them, and return the row count of each written report.

    Text input is parsed only once, into a staging table from which each report reads just the columns it needs.
    """
    _validate_report_names(names)
    with staging_folder(spark) as staging:
        flat_df = load_flat(spark, flat, quoted, escape, staging)
        if (
            not quoted
            and isinstance(flat, str)
            and not filesystem.is_parquet_dataset(spark, flat)
        ):
            flat_df = materialize(flat_df, staging)
        write_reports(flat_df, names, output)
    counts = materialize(
        table_row_counts({name: read_report(spark, name, output) for name in names})
    )
    return finish_job(
        counts.withColumnRenamed("table_name", "report"), None, **dict(counts.collect())
    )


def show_report(spark: SparkSession, name: str, reports: str) -> JobResult:
    """Read one stored report by name, using the schema it was written with."""
    _validate_report_names([name])
    return JobResult(read_report(spark, name, reports), {})


def dashboard_charts(spark: SparkSession, reports: str) -> JobResult:
    """Build ordered chart series from the reports in a folder. A missing report yields an empty chart."""
    return JobResult(
        build_chart_series(
            {name: read_report(spark, name, reports) for name in CHARTS}
        ),
        {},
    )


def raw_catalog_to_reports(
    spark: SparkSession, raw: TableInput, rules: TableInput, output: str
) -> JobResult:
    """Clean, load and denormalize the catalog, then compare the shops, reconciling row counts between stages.

    A rerun with the same `output` resumes at the first incomplete stage, and fails if the input has changed.
    """
    warehouse = f"{output}/warehouse"
    checkpoints = StageCheckpoints(
        spark, f"{output}/finished", {"raw": raw, "rules": rules}
    )

    def clean() -> dict[str, int]:
        summary = clean_catalog(spark, raw, rules, f"{output}/clean").summary
        reconcile_counts(
            audited_rows=summary["audit"]["output_rows"],
            validated_rows=summary["validation"]["rows"],
        )
        return {
            "raw_rows": summary["audit"]["input_rows"],
            "clean_rows": summary["audit"]["output_rows"],
        }

    def load() -> dict[str, int]:
        catalog = read_parquet(spark, f"{output}/clean/catalog", schemas.CATALOG)
        summary = load_star_schema(spark, catalog, warehouse).summary
        reconcile_counts(
            clean_rows=counts["clean_rows"], rows_offered_to_load=summary["input_rows"]
        )
        return {
            "unloadable_rows": summary["input_rows"] - summary["fact_rows"],
            "fact_rows": summary["fact_rows"],
        }

    def flatten() -> dict[str, int]:
        flat_rows = write_tables(
            {FLAT_TABLE: denormalize(load_star(spark, warehouse))}, warehouse
        )[FLAT_TABLE].count()
        reconcile_counts(fact_rows=counts["fact_rows"], flat_rows=flat_rows)
        return {"flat_rows": flat_rows}

    def compare() -> dict[str, int]:
        _write_comparison(read_table(spark, warehouse, FLAT_TABLE), output)
        return {}

    counts: dict[str, int] = {}
    for stage in (clean, load, flatten, compare):
        counts |= checkpoints.run_once(stage.__name__, stage)
    return finish_job(
        _read_comparison(read_table(spark, warehouse, FLAT_TABLE), output),
        output,
        **counts,
    )


def edits_to_reports(
    spark: SparkSession,
    edits: TableInput,
    warehouse: str,
    output: str,
    start_from: str | None = None,
) -> JobResult:
    """Apply inserts, updates and deletes in that order, republish the warehouse, and rebuild the shop comparison.

    Rejected edits are quarantined in the warehouse's `audit` folder. A rerun applies only unhandled edits.
    """
    tables = open_warehouse(spark, warehouse, start_from)
    if not tables.version:
        raise FileNotFoundError(f"no warehouse at {warehouse}")
    products_before = tables.read("products")["products"]
    products_after, edit_counts = maintenance.apply_edits(spark, edits, warehouse)
    flat, published_counts = publish_warehouse_files(
        spark, warehouse, f"{output}/published"
    )
    _write_comparison(flat, output)

    counts = (
        count_rows({"before": products_before, "after": products_after})
        | edit_counts
        | {"published": published_counts["products"]}
    )
    expected = counts["before"] + counts["inserted"] - counts["deleted"]
    reconcile_counts(
        expected=expected, after=counts["after"], published=counts["published"]
    )
    return finish_job(
        _read_comparison(flat, output),
        output,
        **counts,
        flat_rows=published_counts[FLAT_TABLE],
    )


def _write_comparison(flat: DataFrame, output: str) -> None:
    write_delimited(
        shop_comparison(flat).orderBy("source_name", "category_name"),
        f"{output}/shop_comparison",
    )


def _read_comparison(flat: DataFrame, output: str) -> DataFrame:
    return read_delimited(
        flat.sparkSession,
        f"{output}/shop_comparison",
        shop_comparison(flat).schema,
        ",",
        True,
    )


def _validate_report_names(names: Sequence[str]) -> None:
    if not names or not set(names) <= set(REPORTS):
        raise ValueError(
            f"expected one or more of {sorted(REPORTS)}, but got {list(names)}"
        )
