"""Compare the result of a corpus query with its reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows, collect_sorted_tuples


def assert_equals_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        if (path := Path(data_dir, f"{table}.parquet")).exists():
            connection.register(table, pq.read_table(path))
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(collect_sorted_tuples(df), expected.fetchall())
