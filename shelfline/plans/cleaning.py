"""Jobs that clean a catalog, audit the changes, and validate the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelfline.operators import cleaning, quality
from shelfline.operators.collection_pages import (
    parse_collection_pages,
    unify_variant_products,
)
from shelfline.operators.responses import CRAWL_ORDER, dedupe_page_items
from shelfline.plans.ingest import build_enriched_products
from shelfline.plans.results import JobResult, finish_job
from shelfline.scaling.workspace import materialize, run_concurrently, staging_folder
from shelfline.sources.delimited import write_delimited
from shelfline.sources.inputs import (
    TableInput,
    load_catalog,
    load_payloads,
    load_raw_export,
    load_rules,
)
from shelfline.sources.json_files import write_json_lines
from shelfline.sources.parquet import write_parquet


def clean_catalog(
    spark: SparkSession,
    raw: TableInput,
    rules: TableInput,
    output: str,
    rejects: str | None = None,
) -> JobResult:
    """Clean a raw export into `catalog` (Parquet) and `csv`, and report audit counts and validation results.

    A malformed CSV record fails the job unless `rejects` provides a path for quarantining such records.
    """
    with staging_folder(spark) as staging:
        parsed = cleaning.parse_export(load_raw_export(spark, raw, rejects, staging))
        return _run_cleaning(parsed, load_rules(spark, rules), output)


def payloads_to_clean_catalog(
    spark: SparkSession, payloads: TableInput, rules: TableInput, output: str
) -> JobResult:
    """Parse both shops' stored responses into unified `records`, then build the clean catalog from them."""
    responses = load_payloads(spark, payloads)
    shop_b_records = unify_variant_products(
        dedupe_page_items(parse_collection_pages(responses, keep_copies=True))
    )
    records = write_parquet(
        build_enriched_products(responses).unionByName(shop_b_records),
        f"{output}/records",
    )
    return _run_cleaning(
        cleaning.parse_records(records, CRAWL_ORDER), load_rules(spark, rules), output
    )


def audit_cleaning(
    spark: SparkSession, raw: TableInput, rules: TableInput, output: str
) -> JobResult:
    """Report how many rows cleaning would drop, repair or merge, without writing a catalog."""
    cleaning_summary = cleaning.build_cleaning_summary(
        cleaning.parse_export(load_raw_export(spark, raw)), load_rules(spark, rules)
    )
    audit = _write_validation_results(
        cleaning.audit_from_summary(cleaning_summary), f"{output}/audit"
    )
    return finish_job(audit, output, **dict(audit.collect()))


def validate_catalog(
    spark: SparkSession, catalog: TableInput, rules: TableInput, output: str
) -> JobResult:
    """Validate a cleaned catalog against the cleaning invariants before it is loaded."""
    results, metrics = _run_validation(
        load_catalog(spark, catalog), load_rules(spark, rules), output
    )
    return finish_job(results, output, **metrics)


def _run_cleaning(parsed: DataFrame, rules: DataFrame, output: str) -> JobResult:
    spark = parsed.sparkSession
    with staging_folder(spark) as staging:
        cleaning_summary = materialize(
            cleaning.build_cleaning_summary(parsed, rules), staging
        )
        catalog = cleaning.catalog_from_summary(cleaning_summary)
        results = run_concurrently(
            spark,
            {
                "catalog": lambda: write_parquet(catalog, f"{output}/catalog"),
                "csv": lambda: write_delimited(
                    catalog.orderBy("source", "category", "name"), f"{output}/csv"
                ),
                "audit": lambda: dict(
                    cleaning.audit_from_summary(cleaning_summary).collect()
                ),
                "validation": lambda: _run_validation(catalog, rules, output).summary,
            },
        )
    return finish_job(
        results["catalog"],
        output,
        audit=results["audit"],
        validation=results["validation"],
    )


def _run_validation(catalog: DataFrame, rules: DataFrame, output: str) -> JobResult:
    """Write the standard checks, then category counts in descending order. The summary contains only the checks."""
    is_category_count = col("metric") == "category_count"
    sorted_results = quality.validate_catalog(catalog, rules).orderBy(
        is_category_count, desc("total"), "metric", "category"
    )
    results = _write_validation_results(sorted_results, f"{output}/validation")
    return JobResult(
        results,
        dict(results.filter(~is_category_count).select("metric", "total").collect()),
    )


def _write_validation_results(results: DataFrame, path: str) -> DataFrame:
    write_json_lines(results, path)
    return results.sparkSession.read.json(path, results.schema)
