"""Read and write Parquet, the pipeline's internal storage format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline import filesystem, schemas
from shelfline.sources import intents


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with all columns, including partition columns, in schema order."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in schema.names))
    )


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table within a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table defined in `schemas.TABLES` from a folder of `<name>.parquet` datasets."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the four star schema tables from a folder. Fails if a job has not finished updating them."""
    intents.require_no_unfinished_job(spark, folder)
    return {name: read_table(spark, folder, name) for name in schemas.STAR_SCHEMAS}


def read_max_from_footers(
    spark: SparkSession, folders: Sequence[str], column: str
) -> DataFrame:
    """Return one row with the maximum of a long column, using footer statistics instead of scanning the data.

    Every row group must have statistics, which holds for columns that Spark wrote without nulls. Only the DataSource V2
    Parquet reader supports aggregate pushdown, so the result belongs to a cloned session with that reader enabled.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.sources.useV1SourceList", "")
    cloned_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    df = cloned_session.read.schema(f"`{column}` long").parquet(
        *folders, recursiveFileLookup=True
    )
    return df.agg(F.max(column).alias(column))


def build_overwrite_writer(
    df: DataFrame, *partition_by: str, rebalance: bool = True
) -> DataFrameWriter:
    """Return a writer in overwrite mode.

    Partitioned writes are rebalanced first, so Spark coalesces a small partition into one file and splits a skewed one
    across many tasks. `rebalance` can be disabled for data that was read from already balanced partitions.
    """
    if not partition_by:
        return df.write.mode("overwrite")
    output_df = df.hint("rebalance", *partition_by) if rebalance else df
    return output_df.write.mode("overwrite").partitionBy(*partition_by)


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, rebalance: bool = True
) -> DataFrame:
    """Overwrite the entire dataset and return it as read back from storage."""
    filesystem.check_not_overwriting_input(df, path)
    build_overwrite_writer(df, *partition_by, rebalance=rebalance).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in `df` and return the entire dataset as read back from storage."""
    build_overwrite_writer(df, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)
