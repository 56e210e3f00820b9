"""Helpers for managing databases and tables in the session catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.sources.parquet import build_overwrite_writer


def qualify_table_name(database: str, table: str) -> str:
    """Return the fully qualified table name, quoted for use in SQL."""
    return f"{_quote_identifier(database)}.{_quote_identifier(table)}"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. The location defaults to the session's warehouse directory."""
    location_clause = f"LOCATION {quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def save_table(
    df: DataFrame, database: str, table: str, *partition_by: str
) -> DataFrame:
    """Overwrite a managed Parquet table and return it as read back from the catalog."""
    build_overwrite_writer(df, *partition_by).format("parquet").saveAsTable(
        qualify_table_name(database, table)
    )
    return df.sparkSession.table(qualify_table_name(database, table))


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    path: str,
    *partition_by: str,
) -> DataFrame:
    """Create or replace an external table over an existing Parquet folder, without modifying any files."""
    qualified_name = qualify_table_name(database, table)
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{qualified_name} is not an external table, so dropping it could delete its files"
        )
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {quote_literal(path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(qualified_name)
    return spark.table(qualified_name)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the `table_name` of each table in a database, excluding temporary views."""
    tables_df = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}")
    return tables_df.filter(~tables_df["isTemporary"]).select(
        tables_df["tableName"].alias("table_name")
    )


def list_partitions(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Return each `partition` registered in the catalog for a table."""
    return spark.sql(f"SHOW PARTITIONS {qualify_table_name(database, table)}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
