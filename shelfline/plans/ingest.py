"""Jobs that parse stored shop responses into unified records and consolidate crawl logs into one catalog."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    isnull,
    lit,
    zeroifnull,
)

from shelfline import schemas, shops
from shelfline.operators import dedupe, enrichment, verification
from shelfline.operators.collection_pages import (
    parse_collection_pages,
    unify_variant_products,
)
from shelfline.operators.listings import (
    parse_listing_pages,
    select_new_items,
    unify_listings,
)
from shelfline.operators.records import (
    flag_availability,
    flatten_consolidated,
    flatten_products,
    add_missing_field_names,
)
from shelfline.operators.responses import dedupe_page_items, explode_page_items
from shelfline.plans.results import JobResult, finish_job
from shelfline.scaling.joins import union_all
from shelfline.scaling.workspace import run_concurrently
from shelfline.sources import metastore
from shelfline.sources.crawl_logs import CrawlLog
from shelfline.sources.delimited import write_delimited
from shelfline.sources.inputs import TableInput, load, load_log, load_payloads
from shelfline.sources.json_files import write_json_lines
from shelfline.sources.parquet import write_parquet

EXPORT_FORMATS = ("json", "csv")


def ingest_listings(
    spark: SparkSession,
    payloads: TableInput,
    output: str,
    categories: Sequence[str] = (),
    formats: Sequence[str] = EXPORT_FORMATS,
) -> JobResult:
    """Export a record for every product on shop A's listing pages, optionally filtered by category."""
    return _ingest_pages(
        parse_listing_pages(_read_category_payloads(spark, payloads, categories)),
        unify_listings,
        output,
        formats,
    )


def ingest_collection_products(
    spark: SparkSession,
    payloads: TableInput,
    output: str,
    collections: Sequence[str] = (),
    formats: Sequence[str] = EXPORT_FORMATS,
    shop_url: str = "",
) -> JobResult:
    """Export a record for every product on shop B's collection pages, optionally filtered by collection."""
    pages = parse_collection_pages(
        _read_category_payloads(spark, payloads, collections)
    )
    return _ingest_pages(
        pages, partial(unify_variant_products, shop_url=shop_url), output, formats
    )


def build_enriched_products(payloads: DataFrame) -> DataFrame:
    """Deduplicate listed products and enrich each from its detail, review and comment responses."""
    return enrichment.enrich(
        unify_listings(
            dedupe_page_items(parse_listing_pages(payloads, keep_copies=True))
        ),
        payloads,
    )


def ingest_deep_products(
    spark: SparkSession,
    payloads: TableInput,
    output: str,
    job: str = shops.LOG_PRIORITY[0],
    with_detail: bool = True,
    with_reviews: bool = True,
    categories: Sequence[str] = (),
    max_pages: int | None = None,
    max_products: int | None = None,
    reviews: int = enrichment.MAX_PREVIEW_ENTRIES,
    comments: int = enrichment.MAX_PREVIEW_ENTRIES,
) -> JobResult:
    """Append shop A's enriched product records to a job's crawl log. Reruns append only new products.

    Processes all categories unless `categories` is given. `max_pages` and `max_products` limit the pages and new
    products per category; `reviews` and `comments` limit the entries kept per product.
    """
    log = CrawlLog(spark, output, job)
    pages = parse_listing_pages(
        _read_category_payloads(spark, payloads, categories), keep_copies=True
    )
    new_listings = unify_listings(
        select_new_items(
            pages, shops.SHOP_A, log.logged_so_far(), max_pages, max_products
        )
    )
    records = enrichment.enrich(
        new_listings,
        load_payloads(spark, payloads),
        with_detail,
        with_reviews,
        reviews,
        comments,
    )
    added_count = log.append(records)
    return finish_job(log.read(), output, job=job, added_products=added_count)


def finalize_job_logs(
    spark: SparkSession,
    sightings: TableInput,
    output: str,
    formats: Sequence[str] = EXPORT_FORMATS,
) -> JobResult:
    """Export the most complete record per product from each crawl job's log, and write per-job `counts`."""
    records = export_records(
        dedupe.dedupe_most_complete(load_log(spark, sightings)),
        output,
        formats,
        ("dataset",),
    )
    _write_product_counts(records, "dataset", output)
    return finish_job(records, output, unique_products=records.count())


def dedupe_first_seen(
    spark: SparkSession,
    sightings: TableInput,
    output: str,
    formats: Sequence[str] = EXPORT_FORMATS,
) -> JobResult:
    """Export the earliest record for each product, with every category it appeared in."""
    records = export_records(
        dedupe.dedupe_first_seen(load_log(spark, sightings)), output, formats
    )
    input_records, unique_products = records.agg(
        zeroifnull(F.sum("num_sightings")), count("*")
    ).first()
    return finish_job(
        records, output, input_records=input_records, unique_products=unique_products
    )


def consolidate_catalog(
    spark: SparkSession,
    logs: Mapping[str, TableInput],
    output: str,
    database: str,
    table: str = "catalog",
) -> JobResult:
    """Merge named crawl logs, highest priority first, into one catalog: nested JSON, flat CSV and a metastore table.

    A missing log is treated as empty. Product counts per source are written to `counts`.
    """
    sightings = union_all(
        load_log(spark, log).withColumn("dataset", lit(name))
        for name, log in logs.items()
    )
    records = write_parquet(
        dedupe.consolidate_by_priority(sightings, list(logs)), f"{output}/records"
    )
    metastore.create_database(spark, database, f"{output}/database")
    table_df = flatten_consolidated(records, "dataset", "seq", nested_as_json=True)
    results = run_concurrently(
        spark,
        {
            "json": lambda: write_json_lines(
                flag_availability(records), f"{output}/json"
            ),
            "csv": lambda: write_delimited(
                flatten_consolidated(records), f"{output}/csv"
            ),
            "table": lambda: metastore.save_table(table_df, database, table),
            "counts": lambda: _write_product_counts(records, "source", output),
            "total": records.count,
        },
    )
    return finish_job(results["table"], output, products=results["total"])


def export_flat_products(
    spark: SparkSession, sightings: TableInput, output: str
) -> JobResult:
    """Export every crawl log record as a flat CSV row that also lists its missing required fields."""
    flattened = flatten_products(
        add_missing_field_names(load_log(spark, sightings)), "seq", "missing_fields"
    )
    write_delimited(
        flattened.withColumn("missing_fields", array_join("missing_fields", "|")),
        f"{output}/csv",
    )
    return JobResult(flattened, {})


def verify_catalog_fields(
    spark: SparkSession, records: TableInput, expectations: TableInput, output: str
) -> JobResult:
    """Check each product's earliest record against expected field values, and write the results to `findings`.

    An expectation has a source, product_id and field, the `expected` value as JSON text, and an optional tolerance.
    """
    catalog = dedupe.get_earliest_records(load_log(spark, records))
    check_results = verification.verify_fields(
        catalog, load(spark, expectations, schemas.EXPECTATION)
    )
    findings = write_parquet(check_results, f"{output}/findings")
    outcome_counts = dict.fromkeys(("ok", "wrong", "not_found"), 0) | dict(
        findings.groupBy("outcome").count().collect()
    )
    return finish_job(
        findings,
        output,
        **outcome_counts,
        succeeded=not outcome_counts["wrong"] and not outcome_counts["not_found"],
    )


def export_records(
    records: DataFrame,
    output: str,
    formats: Sequence[str] = EXPORT_FORMATS,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Write records to Parquet once, then export that copy as nested JSON Lines, flat CSV or both."""
    if unknown_formats := set(formats) - set(EXPORT_FORMATS):
        raise ValueError(
            f"unknown formats {sorted(unknown_formats)}; choose from {EXPORT_FORMATS}"
        )
    stored_records = write_parquet(records, f"{output}/records")
    write_exports(stored_records, output, formats, partition_by)
    return stored_records


def write_exports(
    stored_records: DataFrame,
    output: str,
    formats: Sequence[str],
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write stored records as nested `json` lines, as flat `csv` with a header, or both."""

    def write_json() -> None:
        write_json_lines(
            flag_availability(stored_records),
            f"{output}/json",
            partition_by=partition_by,
        )

    def write_csv() -> None:
        joined_arrays = {
            name: array_join(name, "|")
            for name in ["seen_in_categories"]
            if name in stored_records.columns
        }
        flattened = flatten_products(
            stored_records.withColumns(joined_arrays), *joined_arrays, *partition_by
        )
        write_delimited(flattened, f"{output}/csv", partition_by=partition_by)

    writers = {"json": write_json, "csv": write_csv}
    run_concurrently(
        stored_records.sparkSession, {name: writers[name] for name in formats}
    )


def _read_category_payloads(
    spark: SparkSession, payloads: TableInput, category_keys: Sequence[str]
) -> DataFrame:
    responses = load_payloads(spark, payloads)
    return (
        responses.filter(col("category_key").isin(*category_keys))
        if category_keys
        else responses
    )


def _ingest_pages(
    pages: DataFrame,
    unify_items: Callable[[DataFrame], DataFrame],
    output: str,
    formats: Sequence[str],
) -> JobResult:
    """Export the pages' items as unified records, counting responses with an Observation to avoid parsing twice."""
    response_metrics = Observation()
    observed_pages = pages.observe(
        response_metrics,
        count("*").alias("responses"),
        count_if(isnull("content")).alias("unreadable_responses"),
    )
    records = export_records(
        unify_items(explode_page_items(observed_pages)), output, formats
    )
    return finish_job(records, output, **response_metrics.get, records=records.count())


def _write_product_counts(records: DataFrame, group_column: str, output: str) -> None:
    write_json_lines(
        records.groupBy(group_column).agg(count("*").alias("products")),
        f"{output}/counts",
    )
