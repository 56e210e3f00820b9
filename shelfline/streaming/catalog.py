"""Incrementally update the clean catalog as raw exports arrive."""

from pyspark.sql import DataFrame, SparkSession

from shelfline import schemas
from shelfline.operators import cleaning
from shelfline.plans.results import JobResult
from shelfline.sources.inputs import TableInput, load_rules
from shelfline.streaming.passes import (
    MergeOnReadTable,
    read_landing_stream,
    process_available_batches,
)

_FIELD_TYPES = schemas.get_field_types(schemas.CATALOG) | {
    "instant": schemas.TIMESTAMP,
    "row_no": schemas.LONG,
}
_CANDIDATE_SCHEMA = schemas.struct(
    **{
        name: _FIELD_TYPES[name]
        for name in (*schemas.CATALOG_KEY, *cleaning.CANDIDATE_COLUMNS)
    }
)


def stream_clean_catalog(
    spark: SparkSession,
    landing: str,
    rules: TableInput,
    store: str,
    files_per_batch: int | None = None,
) -> JobResult:
    """Clean and upsert new rows. A product is replaced only by a higher-ranked row, regardless of arrival order."""
    category_rules = load_rules(spark, rules)
    catalog_table = _open_catalog_table(spark, store)

    def process_batch(raw_df: DataFrame) -> None:
        catalog_table.upsert(
            cleaning.candidates(cleaning.parse_export(raw_df), category_rules)
        )

    process_available_batches(
        read_landing_stream(spark, landing, schemas.RAW_CATALOG, files_per_batch),
        store,
        process_batch,
    )
    return JobResult(read_catalog(spark, store), {})


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """Read the catalog as of the last committed batch."""
    return cleaning.to_catalog_rows(_open_catalog_table(spark, store).read())


def _open_catalog_table(spark: SparkSession, store: str) -> MergeOnReadTable:
    return MergeOnReadTable(spark, store, _CANDIDATE_SCHEMA, cleaning.dedupe_latest)
