"""Load job inputs from a DataFrame, a Parquet path, or a path to the dataset's usual text format.

Quoted text is parsed once and materialized under `staging`, which defaults to the shared folder.
"""

from collections.abc import Callable
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from shelfline import filesystem, schemas
from shelfline.functions.numbers import to_wide_decimal
from shelfline.operators.star import StarSchema
from shelfline.scaling.ordering import add_row_numbers
from shelfline.scaling.workspace import materialize, spread
from shelfline.session import allow_duplicate_json_keys
from shelfline.sources.delimited import (
    BACKSLASH,
    read_catalog_csv,
    read_export_csv,
    read_flat_tsv,
)
from shelfline.sources.json_files import read_json_lines
from shelfline.sources.parquet import read_parquet, read_star
from shelfline.sources.versions import is_versioned
from shelfline.sources.warehouse import open_warehouse

TableInput = DataFrame | str
StarInput = StarSchema | str


def load(
    spark: SparkSession,
    source: TableInput,
    schema: StructType,
    text_reader: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Load the input as a DataFrame. Non-Parquet paths are read with `text_reader`, or as JSON Lines by default."""
    if isinstance(source, DataFrame):
        return source
    if filesystem.is_parquet_dataset(spark, source):
        return read_parquet(spark, source, schema)
    return (
        text_reader(source) if text_reader else read_json_lines(spark, [source], schema)
    )


def load_payloads(spark: SparkSession, source: TableInput) -> DataFrame:
    """Load raw shop responses from a table or JSON Lines."""
    allow_duplicate_json_keys(spark)
    return spread(load(spark, source, schemas.PAYLOAD), "payload_id")


def load_raw_export(
    spark: SparkSession,
    source: TableInput,
    rejects: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Load the raw catalog from a table or CSV with a header. Malformed CSV records raise an error or go to `rejects`."""
    df = load(
        spark,
        source,
        schemas.RAW_CATALOG,
        lambda path: read_export_csv(spark, path, rejects, staging),
    )
    return spread(df, "row_no")


def load_catalog(
    spark: SparkSession, source: TableInput, staging: str | None = None
) -> DataFrame:
    """Load a cleaned catalog from a table or CSV with a header. Malformed CSV records raise an error."""
    return load(
        spark,
        source,
        schemas.CATALOG,
        lambda path: read_catalog_csv(spark, path, staging=staging),
    )


def load_rules(spark: SparkSession, source: TableInput) -> DataFrame:
    """Load the category rules from a table or CSV with a header."""
    return load(
        spark,
        source,
        schemas.CATEGORY_RULE,
        lambda path: read_catalog_csv(spark, path, schemas.CATEGORY_RULE),
    )


def load_flat(
    spark: SparkSession,
    source: TableInput,
    quoted: bool = True,
    escape: str = BACKSLASH,
    staging: str | None = None,
) -> DataFrame:
    """Load the flat table from a table or 17-column TSV files."""
    text_reader = partial(
        read_flat_tsv, spark, quoted=quoted, escape=escape, staging=staging
    )
    return load(spark, source, schemas.FLAT, text_reader)


def load_star(spark: SparkSession, source: StarInput) -> StarSchema:
    """Load the star schema from a `StarSchema`, a folder of tables, or the latest version of a warehouse."""
    if not isinstance(source, str):
        return source
    if is_versioned(spark, source):
        return open_warehouse(spark, source).read(*schemas.STAR_SCHEMAS)
    return read_star(spark, source)


def load_log(spark: SparkSession, source: TableInput) -> DataFrame:
    """Load crawl log records from a table or JSON Lines. Return an empty DataFrame if the log does not exist.

    For JSON Lines, `dataset` defaults to the log name. If any line has no `seq`, all lines are renumbered by file name
    and position in the file.
    """
    if isinstance(source, str) and not filesystem.exists(spark, source):
        return read_json_lines(spark, [])

    def read_json_log(path: str) -> DataFrame:
        dataset = coalesce("dataset", lit(PurePosixPath(path).stem))
        log_df = materialize(
            read_json_lines(spark, [path], place="place").withColumn("dataset", dataset)
        )
        numbered_df = (
            log_df
            if log_df.filter(isnull("seq")).isEmpty()
            else add_row_numbers(log_df, "seq", ["place"])
        )
        return numbered_df.drop("place")

    return load(spark, source, schemas.SIGHTING, read_json_log)


def compute_fingerprint(spark: SparkSession, source: TableInput) -> str:
    """Compute a checksum for change detection from a path's file names, sizes and timestamps, or a DataFrame's rows."""
    df = (
        filesystem.list_data_files(spark, source) if isinstance(source, str) else source
    )
    return str(
        df.agg(F.sum(to_wide_decimal(xxhash64(to_json(struct("*")))))).first()[0]
    )
