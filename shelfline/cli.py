"""Command-line interface. Each job is a subcommand whose options are derived from the job function's signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any, get_origin

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import (
    backup,
    cleaning,
    crawl,
    imports,
    ingest,
    maintenance,
    modelling,
    recovery,
    report_upkeep,
    reporting,
    warehouse,
)
from shelfline.plans.results import JobResult
from shelfline.queries.registry import all_queries
from shelfline.session import build_session
from shelfline.sources.jdbc import Database
from shelfline.sources.parquet import write_parquet
from shelfline.streaming.catalog import stream_clean_catalog
from shelfline.streaming.edits import stream_row_edits
from shelfline.streaming.ingest import resume_ingest
from shelfline.streaming.progress import stream_crawl_progress


def query(spark: SparkSession, name: str, data_dir: str) -> JobResult:
    """Run a predefined query on a directory of tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {sorted(queries)}")
    return JobResult(queries[name](spark, data_dir), {})


JOBS: Sequence[Callable[..., JobResult]] = (
    crawl.run_crawl_job,
    crawl.collect_feedback,
    ingest.ingest_listings,
    ingest.ingest_deep_products,
    ingest.ingest_collection_products,
    ingest.finalize_job_logs,
    ingest.dedupe_first_seen,
    ingest.consolidate_catalog,
    ingest.export_flat_products,
    ingest.verify_catalog_fields,
    imports.import_crawl_exports,
    imports.import_catalog_csv,
    cleaning.clean_catalog,
    cleaning.audit_cleaning,
    cleaning.validate_catalog,
    cleaning.payloads_to_clean_catalog,
    warehouse.load_star_schema,
    warehouse.publish_warehouse_files,
    warehouse.publish_managed_tables,
    warehouse.register_external_tables,
    warehouse.refresh_from_staging,
    warehouse.finish_refresh,
    warehouse.load_database,
    warehouse.extract_database,
    backup.backup_warehouse,
    recovery.back_up_changes,
    recovery.verify_backups,
    recovery.restore_warehouse,
    maintenance.apply_edits,
    maintenance.insert_products,
    maintenance.update_products,
    maintenance.delete_rows,
    maintenance.edit_dimensions,
    maintenance.upsert_catalog,
    maintenance.merge_brand_spellings,
    reporting.run_report,
    reporting.refresh_reports,
    reporting.show_report,
    reporting.dashboard_charts,
    reporting.raw_catalog_to_reports,
    reporting.edits_to_reports,
    report_upkeep.maintain_reports,
    report_upkeep.show_maintained_report,
    modelling.predict_category,
    modelling.segment_products,
    modelling.assign_segments,
    resume_ingest,
    stream_clean_catalog,
    stream_row_edits,
    stream_crawl_progress,
    query,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and print its summary. Return exit code 1 if the summary reports a failure."""
    parser = build_parser()
    options = vars(parser.parse_args(arguments))
    job = options.pop("_job")
    show_limit = options.pop("show")
    output_path = options.pop("save_rows")
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfline {job.__name__}"
    )
    try:
        result_df, summary = job(spark, **options)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
    _output_results(result_df, show_limit, output_path)
    print(json.dumps(summary, ensure_ascii=False, indent=2))
    return 0 if summary.get("succeeded", True) else 1


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in `JOBS`."""
    parser = argparse.ArgumentParser(
        prog="shelfline", description="Product catalog jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(_job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name != "spark":
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}", **_get_argument_kwargs(parameter)
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print the first N result rows",
        )
        subparser.add_argument(
            "--save-rows", metavar="PATH", help="also write the result rows as Parquet"
        )
    return parser


class _NamedPaths(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=PATH pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if annotation in (int, int | None):
        return kwargs | {"type": int}
    if annotation is Database:
        return kwargs | {
            "type": _database,
            "metavar": "FILE",
            "help": "JSON with url and properties",
        }
    if get_origin(annotation) is Sequence:
        return kwargs | {"nargs": "*"}
    if get_origin(annotation) is Mapping:
        return kwargs | {"nargs": "+", "action": _NamedPaths, "metavar": "NAME=PATH"}
    return kwargs


def _database(settings_file: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    return Database(**json.loads(Path(settings_file).read_text(encoding="utf-8")))


def _output_results(df: DataFrame, show_limit: int, output_path: str | None) -> None:
    if output_path:
        df = write_parquet(df, output_path)
    if show_limit:
        df.show(show_limit, truncate=60)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
