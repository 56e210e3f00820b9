"""Helpers for building test inputs and inspecting job output."""

import csv
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfline import schemas

# Simulate a large cluster by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

BASE_TIMESTAMP = datetime(2026, 3, 1, 12, tzinfo=UTC)

CATEGORY_RULES = [
    dict(zip(schemas.CATEGORY_RULE.names, rule))
    for rule in (
        (1, "root", "Mặt Xinh", None, "Da Mặt"),
        (2, "root", "Spa", None, "Dịch Vụ"),
        (3, "keyword", "toc", None, "Tóc"),
        (4, "keyword", "nuoc hoa", "nuoc hoa hong", "Hương"),
        (5, "keyword", "hoa hong", None, "Da Mặt"),
        (6, "whole", "khac", None, "Khác"),
        (7, "slug", "do-trang-diem", None, "Trang Điểm"),
        (8, "service", "Dịch Vụ", None, "Dịch Vụ"),
        (9, "root", "Mặt Xinh", None, "Never Reached"),
    )
]


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every known table to `folder` as Parquet and return its path. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_payload(payload_id: int, kind: str, body: object, **overrides: object) -> dict:
    """Build a payload row fetched `payload_id` minutes after noon. A non-null, non-string body is JSON-encoded."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    row = {"payload_id": payload_id, "source": "shop_a", "kind": kind, "body": text}
    return (
        row | {"fetched_at": BASE_TIMESTAMP + timedelta(minutes=payload_id)} | overrides
    )


def edit(
    edit_id: int,
    kind: str,
    record_id: int | None = None,
    table: str = "products",
    **values: object,
) -> dict:
    """Build an edit row that sets exactly the given columns."""
    header = {
        "edit_id": edit_id,
        "edited_at": BASE_TIMESTAMP,
        "target_table": table,
        "edit_kind": kind,
        "record_id": record_id,
    }
    return header | {"set_columns": list(values)} | values


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_data_files(folder: str | Path) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def read_file_contents(folder: str | Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in list_data_files(folder)}


def read_json_lines(folder: str) -> list[dict]:
    return [
        json.loads(line)
        for path in list_data_files(folder)
        for line in path.read_bytes().splitlines()
    ]


def read_csv_records(folder: str, delimiter: str = ",") -> list[list[str]]:
    """Parse all data files with Python's `csv` reader and return their records, including headers."""
    records = []
    for path in list_data_files(folder):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records.extend(csv.reader(csv_file, delimiter=delimiter))
    return records


def csv_records(folder: str) -> list[dict]:
    header, *records = read_csv_records(folder)
    return [
        dict(zip(header, record, strict=True)) for record in records if record != header
    ]


def get_shuffle_bytes_written(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by a local session's tasks."""
    return _get_task_counter(spark, "shuffleBytesWritten")


def get_records_read(spark: SparkSession) -> int:
    """Return the cumulative number of records read from files by a local session's tasks."""
    return _get_task_counter(spark, "recordsRead")


def _get_task_counter(spark: SparkSession, name: str) -> int:
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter(name).getCount()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
