"""Resumable ingestion that stores only the first sighting of each product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, to_json

from shelfline import filesystem, schemas
from shelfline.operators.dedupe import get_earliest_records
from shelfline.plans.results import JobResult, finish_job
from shelfline.scaling.workspace import materialize, staging_folder
from shelfline.sources.layouts import Bucketed
from shelfline.sources.versions import VersionedTables
from shelfline.streaming.passes import read_landing_stream, process_available_batches

# Batches of up to this many products use point lookups. Larger ones scan all stored keys, without shuffling them.
MAX_PROBES = 5_000

_TABLES = {"products": schemas.SIGHTING, "keys": schemas.struct(key=schemas.STRING)}


def resume_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    files_per_batch: int | None = None,
    key_buckets: int | None = None,
) -> JobResult:
    """Append new products from the incoming sightings and report how many this run added.

    The stored keys are the only deduplication state. Unlike a streaming `dropDuplicates`, this keeps the lowest `seq`
    within a batch and makes replaying a batch idempotent. The keys are stored in a narrow table with `key_buckets`
    buckets, so only the batch is shuffled, and a small batch reads only the row groups whose Bloom filters may contain
    its keys. The bucket count is fixed on the first run and defaults to the cluster's parallelism.
    """
    tables = open_store(spark, store, key_buckets)
    added_counts = []

    def process_batch(sightings: DataFrame) -> None:
        with staging_folder(spark) as staging:
            new_df = materialize(get_unseen_products(sightings, tables), staging)
            tables.commit(
                append={
                    "products": new_df.select(*schemas.SIGHTING.names),
                    "keys": new_df.select("key"),
                }
            )
            added_counts.append(new_df.count())
        for table in _TABLES:
            tables.compact(table)

    process_available_batches(
        read_landing_stream(spark, landing, schemas.SIGHTING, files_per_batch),
        store,
        process_batch,
    )
    return finish_job(
        tables.read("products")["products"],
        store,
        batches=len(added_counts),
        added_products=sum(added_counts),
    )


def open_store(
    spark: SparkSession, store: str, key_buckets: int | None = None
) -> VersionedTables:
    """Open the `products` and `keys` tables, backfilling the keys if the store has only products."""
    settings_path = f"{store}/settings.json"
    if not filesystem.exists(spark, settings_path):
        filesystem.write_json(
            spark,
            settings_path,
            {"key_buckets": key_buckets or spark.sparkContext.defaultParallelism},
        )
    layout = Bucketed("key", filesystem.read_json(spark, settings_path)["key_buckets"])
    tables = VersionedTables(spark, store, _TABLES, {"keys": layout})
    if tables.parts("products") and not tables.parts("keys"):
        tables.commit(
            append={"keys": _add_product_key(tables.read()["products"]).select("key")}
        )
    return tables


def get_unseen_products(sightings: DataFrame, tables: VersionedTables) -> DataFrame:
    """Return the earliest sighting of each product that is not stored yet, with its `key`."""
    new_df = _add_product_key(get_earliest_records(sightings))
    for keys_df in get_candidate_keys(sightings, tables):
        new_df = new_df.join(keys_df, "key", "anti")
    return new_df


def get_candidate_keys(
    sightings: DataFrame, tables: VersionedTables
) -> list[DataFrame]:
    """Return the stored keys as one DataFrame per part, filtered to the batch's keys if the batch is small."""
    key_dfs = tables.read_apart("keys")
    batch_keys = [
        row.key
        for row in _add_product_key(sightings)
        .select("key")
        .distinct()
        .take(MAX_PROBES + 1)
    ]
    if len(batch_keys) > MAX_PROBES:
        return key_dfs
    is_in_batch = col("key").isin(batch_keys)
    return [keys_df.filter(is_in_batch) for keys_df in key_dfs]


def _add_product_key(sightings: DataFrame) -> DataFrame:
    """Add the product `key` column, encoded as JSON so that joins on it are null-safe."""
    return sightings.withColumn("key", to_json(array(*schemas.PRODUCT_KEY)))
