"""Read and write product records as JSON Lines or JSON arrays, and browser captures as JSON envelopes."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    current_timestamp,
    from_json,
    left,
    length,
    lit,
    map_entries,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfline import filesystem, schemas
from shelfline.functions.numbers import integer_divide
from shelfline.functions.times import format_instant
from shelfline.operators.records import to_json_with_nulls
from shelfline.operators.responses import parse_content
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.ordering import range_partition, add_running_aggregates
from shelfline.scaling.workspace import with_pushdown_barrier, materialize
from shelfline.session import allow_duplicate_json_keys
from shelfline.sources.json_arrays import read_array_files

# A JSON array is written as a single value, so larger exports are split across multiple files.
MAX_ARRAY_BYTES = 32 * 1024 * 1024

_EXPORT_FOLDER_PREFIX = "dataset="
_STAR_BREAKDOWN_COL = "star_breakdown"

# Maps capture log columns to their JSON field names in an envelope.
_EXCHANGE_FIELD_MAP = {
    "call_type": "type",
    "method": "method",
    "url": "url",
    "status": "status",
    "content_type": "contentType",
    "request_body": "requestBody",
    "response_body": "responseBody",
    "page_url": "page",
    "ts": "ts",
}
_EXCHANGE_SCHEMA = schemas.struct(
    **{
        json_key: schemas.CAPTURE[column].dataType
        for column, json_key in _EXCHANGE_FIELD_MAP.items()
    }
)


def write_json_lines(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write one JSON record per line, including null fields."""
    if mode == "overwrite":
        filesystem.check_not_overwriting_input(df, path)
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.json(path, mode=mode, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType = schemas.SIGHTING,
    place: str | None = None,
) -> DataFrame:
    """Read JSON Lines logs, skipping blank lines, lines truncated by a crash and missing paths.

    Every complete JSON object is kept: a field with an unexpected type becomes null instead of dropping the record.
    If given, `place` names an extra column that orders the records by file name and position in the file.
    """
    allow_duplicate_json_keys(spark)
    existing_paths = [path for path in paths if filesystem.exists(spark, path)]
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    position_cols = {place: position} if place else {}
    lines_df = (
        spark.read.text(existing_paths, recursiveFileLookup=True)
        .withColumns(position_cols)
        .withColumnRenamed("value", "body")
    )
    records_df = parse_content(
        lines_df, "$", _with_string_star_breakdown(schema).simpleString()
    ).dropna()
    return _parse_star_breakdown(records_df.select("content.*", *position_cols))


def write_json_arrays(
    sightings_df: DataFrame, folder: str, max_bytes: int = MAX_ARRAY_BYTES
) -> None:
    """Write one export per dataset, as files that each contain a JSON array with one record per line.

    Each input partition is packed separately, so a large dataset is never shuffled to a single task.
    Other exports in the folder are left unchanged.
    """
    keys = ["dataset", "input_partition"]
    record_json = to_json_with_nulls(struct("*"))
    items_df = sightings_df.select(
        "dataset", spark_partition_id(), "seq", record_json
    ).toDF(*keys, "offset", "item")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets_df = items_df.withColumn(
        "bytes_before", zeroifnull(F.sum(octet_length("item")).over(preceding_window))
    )
    arrays_df = _pack_json_arrays(with_offsets_df, keys, max_bytes).select(
        "dataset", "items"
    )
    writer = arrays_df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=1
    )
    writer.mode("overwrite").partitionBy("dataset").text(folder)


def list_exports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map export names to paths, covering both `write_json_arrays` output and standalone `<name>.json` files."""
    exports = {}
    for entry in filesystem.list_names(spark, folder):
        if entry.startswith(_EXPORT_FOLDER_PREFIX):
            exports[unquote(entry.removeprefix(_EXPORT_FOLDER_PREFIX))] = (
                f"{folder}/{entry}"
            )
        elif entry.endswith(".json"):
            exports[entry.removesuffix(".json")] = f"{folder}/{entry}"
    return exports


def read_latest_export(spark: SparkSession, folder: str, site: str) -> DataFrame:
    """Read only the site's latest export, ordered by name, and set `dataset` to that name.

    A truncated file raises an error, because the number of missing records is unknown.
    """
    exports = list_exports(spark, folder)
    latest_name = max(
        (name for name in exports if name.startswith(f"{site}_")), default=None
    )
    if latest_name is None:
        return spark.read.json([], schemas.SIGHTING)
    elements_df, files_df = read_array_files(spark, [exports[latest_name]])
    _require_complete_files(files_df)
    return parse_records(elements_df.select("text"), schemas.SIGHTING).withColumn(
        "dataset", lit(latest_name)
    )


def parse_records(rows: DataFrame, schema: StructType) -> DataFrame:
    """Replace the JSON `text` column with the product record's fields. Fields with an unexpected type become null."""
    parsed_df = with_pushdown_barrier(
        rows, record=from_json("text", _with_string_star_breakdown(schema))
    )
    return _parse_star_breakdown(
        parsed_df.select(*rows.drop("text").columns, "record.*")
    )


def write_capture_exports(
    log_df: DataFrame, folder: str, max_bytes: int = MAX_ARRAY_BYTES
) -> None:
    """Write each export in a capture log to a new folder, as envelopes with about `max_bytes` of exchanges each.

    Each envelope is a separate file, and its `offset` is the position of its first exchange in the export.
    """
    exchange = struct(
        *(
            col(column).alias(json_key)
            for column, json_key in _EXCHANGE_FIELD_MAP.items()
        )
    )
    header = struct(
        format_instant(current_timestamp()).alias("exportedAt"),
        col("export_name").alias("source"),
        "total",
        "offset",
    )
    totals_df = materialize(
        log_df.groupBy("export_name").agg(count("*").alias("total"))
    )
    items_df = range_partition(log_df, ["export_name", "record_id"]).withColumn(
        "item", to_json_with_nulls(exchange)
    )
    with_offsets_df = add_running_aggregates(
        items_df,
        ["export_name"],
        {"offset": lit(1), "bytes_before": octet_length("item")},
    )
    chunks_df = skew_safe_join(
        _pack_json_arrays(with_offsets_df, ["export_name"], max_bytes),
        totals_df,
        ["export_name"],
    )
    envelope = concat(
        left("head", length("head") - 1), lit(',\n"records":'), "items", lit("}")
    )
    envelopes_df = chunks_df.withColumn("head", to_json(header)).select(envelope)
    envelopes_df.write.option("maxRecordsPerFile", 1).text(folder)


def read_capture_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes into one row per exchange, with the export's name and `total` and the exchange's `pos` in it.

    A missing `offset`, as in envelopes written by a browser, defaults to 0. A truncated envelope raises an error.
    """
    elements_df, files_df = read_array_files(
        spark, [path], "records", head=("source", "total", "offset")
    )
    envelopes_df = materialize(files_df)
    _require_complete_files(envelopes_df)
    joined_df = skew_safe_join(
        elements_df,
        envelopes_df,
        ["file"],
        "inner",
        envelopes_df.withColumnRenamed("elements", "count"),
    )
    return with_pushdown_barrier(
        joined_df, exchange=from_json("text", _EXCHANGE_SCHEMA)
    ).select(
        col("source").alias("export_name"),
        (zeroifnull(col("offset").try_cast("int")) + col("pos"))
        .cast("int")
        .alias("pos"),
        col("total").try_cast("long").alias("total"),
        *(
            col(f"exchange.{json_key}").alias(column)
            for column, json_key in _EXCHANGE_FIELD_MAP.items()
        ),
    )


def _require_complete_files(files: DataFrame) -> None:
    if malformed_row := files.filter("torn").first():
        raise ValueError(
            f"{malformed_row.file} is cut off, or is not the JSON that it should be"
        )


def _with_string_star_breakdown(schema: StructType) -> StructType:
    return schemas.struct(
        **{
            field.name: (
                schemas.STRING if field.name == _STAR_BREAKDOWN_COL else field.dataType
            )
            for field in schema
        }
    )


def _parse_star_breakdown(df: DataFrame) -> DataFrame:
    """Parse the star breakdown, which crawlers write either as an array of entries or as an object like {"5": 12}."""
    if _STAR_BREAKDOWN_COL not in df.columns:
        return df
    entries_type = schemas.PRODUCT_RECORD[_STAR_BREAKDOWN_COL].dataType
    object_entries = map_entries(
        from_json(_STAR_BREAKDOWN_COL, "map<string, bigint>")
    ).try_cast(entries_type)
    is_object = col(_STAR_BREAKDOWN_COL).startswith("{")
    return df.withColumn(
        _STAR_BREAKDOWN_COL,
        when(is_object, object_entries).otherwise(
            from_json(_STAR_BREAKDOWN_COL, entries_type)
        ),
    )


def _pack_json_arrays(
    items_df: DataFrame, keys: Sequence[str], max_bytes: int
) -> DataFrame:
    """Pack each key's `item` values into JSON arrays, ordered by `offset` and chunked by `bytes_before`.

    An array can exceed `max_bytes` by less than one item.
    """
    joined_items = array_join(
        sort_array(collect_list(struct("offset", "item")))["item"], ",\n"
    )
    return items_df.groupBy(
        *keys, integer_divide(col("bytes_before"), max_bytes).alias("part")
    ).agg(
        F.min("offset").alias("offset"),
        concat(lit("[\n"), joined_items, lit("\n]")).alias("items"),
    )
