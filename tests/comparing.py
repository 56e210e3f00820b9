"""Helpers for comparing Spark results with DuckDB results or with expected rows computed in Python."""

import math
from datetime import UTC, datetime
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shelfline import schemas
from shelfline.sources.parquet import table_path


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, converting timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_timestamp(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table without Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    result = _connect_duckdb(data_dir).execute(sql)
    return [column[0] for column in result.description], result.fetchall()


def get_sql_types(data_dir: str, sql: str) -> list[str]:
    """Return the column types of a DuckDB query as Spark type names."""

    def to_spark_type(duckdb_type: str) -> str:
        if duckdb_type.endswith("[]"):
            return f"array<{to_spark_type(duckdb_type.removesuffix('[]'))}>"
        return {"VARCHAR": "string", "INTEGER": "int"}.get(
            duckdb_type, duckdb_type.lower()
        )

    return [
        to_spark_type(str(data_type))
        for data_type in _connect_duckdb(data_dir).sql(sql).types
    ]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == list(zip(columns, get_sql_types(data_dir, sql)))
    assert_same_rows(collect_sorted_tuples(df), expected)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates, in any order. Doubles are compared with a small tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in schemas.TABLES:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (2,) if value != value else (1, value)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
