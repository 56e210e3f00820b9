"""Monitor a running crawl with response and failure counts per hour, shop and kind.

Responses are counted however late they arrive, so a watermark could never evict payload ids from a state store. The ids
are kept in a table instead, which is committed atomically with the metrics. Ids increase in storage order, so that
table is partitioned into blocks of consecutive ids, and a batch reads only the partitions it touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    pmod,
    shiftright,
    when,
    zeroifnull,
)

from shelfline.functions.times import utc_hour
from shelfline.operators.responses import parse_json_document
from shelfline.plans.results import JobResult
from shelfline.scaling.workspace import materialize, staging_folder
from shelfline.schemas import TIMESTAMP, LONG, PAYLOAD, STRING, struct
from shelfline.session import allow_duplicate_json_keys
from shelfline.sources.layouts import Partitioned
from shelfline.sources.versions import VersionedTables
from shelfline.streaming.passes import read_landing_stream, process_available_batches

# Response kinds whose body is not JSON.
MARKUP_KINDS = ("sitemap", "product_page")

_GROUP_KEY = ("hour_start", "source", "kind")
_METRIC_COLUMNS = ("responses", "failed", "body_chars")
_TABLE_SCHEMAS = {
    "hours": struct(
        hour_start=TIMESTAMP,
        source=STRING,
        kind=STRING,
        **dict.fromkeys(_METRIC_COLUMNS, LONG)
    ),
    "counted": struct(payload_id=LONG, block=LONG),
}
_BLOCK_BITS = 20
# Block numbers wrap around at this value, which caps the partition count however sparse the ids are.
_NUM_BLOCKS = 4096


def stream_crawl_progress(
    spark: SparkSession, landing: str, store: str, files_per_batch: int | None = None
) -> JobResult:
    """Add newly arrived responses to the stored hourly metrics. Duplicate payloads are counted once."""
    allow_duplicate_json_keys(spark)
    tables = _open_store(spark, store)

    def process_batch(metrics_df: DataFrame) -> None:
        with staging_folder(spark) as staging:
            new_df = get_uncounted_responses(
                materialize(metrics_df.distinct(), staging), store
            )
            tables.commit(
                append={
                    "hours": _aggregate_hourly(new_df),
                    "counted": new_df.select("payload_id", "block"),
                }
            )
        tables.compact("hours", _aggregate_hourly)
        tables.compact("counted")

    process_available_batches(
        _compute_response_metrics(
            read_landing_stream(spark, landing, PAYLOAD, files_per_batch)
        ),
        store,
        process_batch,
    )
    return JobResult(read_progress(spark, store), {})


def read_progress(spark: SparkSession, store: str) -> DataFrame:
    """Read the hourly metrics as of the last committed batch."""
    return _aggregate_hourly(_open_store(spark, store).read("hours")["hours"])


def get_uncounted_responses(responses_df: DataFrame, store: str) -> DataFrame:
    """Return the responses whose `payload_id` has not been counted yet, with the `block` partition column added."""
    with_block_df = responses_df.withColumn(
        "block", pmod(shiftright("payload_id", _BLOCK_BITS), lit(_NUM_BLOCKS))
    )
    blocks = [block for (block,) in with_block_df.select("block").distinct().collect()]
    counted_df = _open_store(responses_df.sparkSession, store).read("counted")[
        "counted"
    ]
    return with_block_df.join(
        counted_df.filter(col("block").isin(blocks)), "payload_id", "anti"
    )


def _open_store(spark: SparkSession, store: str) -> VersionedTables:
    return VersionedTables(
        spark, store, _TABLE_SCHEMAS, {"counted": Partitioned("block")}
    )


def _compute_response_metrics(payloads: DataFrame) -> DataFrame:
    """Compute per-response metrics up front so that response bodies are never shuffled."""
    body_chars = zeroifnull(length("body"))
    is_json = ~col("kind").isin(*MARKUP_KINDS)
    return parse_json_document(
        payloads.withColumn("json", when(is_json, col("body"))), "json"
    ).select(
        "payload_id",
        utc_hour("fetched_at").alias("hour_start"),
        "source",
        "kind",
        lit(1).alias("responses"),
        ((body_chars == 0) | (is_json & isnull("document")))
        .cast("int")
        .alias("failed"),
        body_chars.alias("body_chars"),
    )


def _aggregate_hourly(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*_GROUP_KEY).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
