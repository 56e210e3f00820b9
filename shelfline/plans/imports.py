"""Jobs that import files written by other tools and reconcile their records."""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    shiftright,
    substring_index,
    when,
    zeroifnull,
)

from shelfline import filesystem, schemas
from shelfline.functions.text import empty_to_null
from shelfline.operators import star as stars
from shelfline.plans.results import JobResult, ReconciliationError, finish_job
from shelfline.scaling.joins import union_all
from shelfline.scaling.workspace import materialize, run_concurrently, staging_folder
from shelfline.schemas import BOOLEAN, LONG, STRING, struct
from shelfline.sources import delimited
from shelfline.sources.json_arrays import read_array_files
from shelfline.sources.json_files import parse_records
from shelfline.sources.lines import add_running_aggregates_per_file
from shelfline.sources.parquet import read_parquet, write_parquet
from shelfline.sources.versions import VersionedTables
from shelfline.sources.warehouse import get_audit_folder, open_warehouse

BLANK_DIMENSION = "blank_dimension"
# Fields that must match between an export's JSON and CSV files.
COMPARISON_SCHEMA = struct(
    source=STRING, product_id=STRING, name=STRING, price=LONG, scraped_at=STRING
)

_IMPORT_SCHEMAS = {
    "records": struct(
        dataset=STRING,
        pos=LONG,
        **schemas.get_field_types(schemas.PRODUCT_RECORD),
        csv_agrees=BOOLEAN,
    ),
    "exports": struct(
        dataset=STRING, json_records=LONG, csv_records=LONG, disagreeing=LONG
    ),
}
_POSITION_KEY = ["dataset", "pos"]
# Covers the mismatch bitmap of 32 million records in tens of megabytes. Larger bitmaps use a shuffle join.
_MAX_BROADCAST_BITMAP_WORDS = 500_000


def import_catalog_csv(
    spark: SparkSession, catalog: str, target: str, merge_spellings: bool = True
) -> JobResult:
    """Load a catalog's CSV files as the next warehouse version, quarantining malformed records.

    Applies the same rules as `load_star_schema` and treats a NaN discount as missing. The summary has two table paths:
    `rejected` holds each quarantined record with its file, line, text and reason, and `files` reconciles each file's
    record count with its fact and rejected counts. Returns the facts joined with their dimension names.
    """
    tables = open_warehouse(spark, target)
    audit_paths = {
        name: f"{get_audit_folder(target, tables)}/{name}"
        for name in ("rejected", "files")
    }
    with staging_folder(spark) as staging:
        parsed = delimited.parse_csv(
            spark, [catalog], schemas.CATALOG, staging
        ).with_all_columns()
        validated = parsed.withColumn(
            "reason",
            coalesce("reason", when(~stars.has_dimension_values(), BLANK_DIMENSION)),
        )
        records = delimited.materialize_records(validated, staging)
        rejected = write_parquet(
            delimited.get_rejected_records(records), audit_paths["rejected"]
        )

        valid_records = records.filter(isnull("reason")).fillna(0.0, "discount_percent")
        star = stars.build_star(
            stars.fill_load_defaults(valid_records),
            merge_spellings,
            staging,
            keep=["file"],
        )
        file_counts = write_parquet(
            _count_rows_per_file(
                records=records, facts=star["products"], rejected=rejected
            ),
            audit_paths["files"],
        )
        if mismatch := file_counts.filter(
            col("records") != col("facts") + col("rejected")
        ).first():
            raise ReconciliationError(f"row counts differ: {mismatch.asDict()}")
        outcome_counts = dict(
            records.groupBy(coalesce("reason", lit("loaded"))).count().collect()
        )
        star = tables.commit(replace=star | {"products": star["products"].drop("file")})
    counts = (
        dict.fromkeys(("loaded", *delimited.REASONS, BLANK_DIMENSION), 0)
        | outcome_counts
    )
    return finish_job(
        stars.join_dimension_names(star["products"], star, "inner"),
        target,
        **counts,
        **audit_paths,
    )


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Read the rejected records that a job wrote to `path`."""
    return read_parquet(spark, path, schemas.REJECTED_RECORD)


def import_crawl_exports(spark: SparkSession, exports: str, target: str) -> JobResult:
    """Append a folder's crawl exports, each a `<name>.json` array and a `<name>.csv` of any size, to one table.

    Each record is stored in full, with its export name as `dataset`, its array index as `pos`, and `csv_agrees`: whether
    the CSV record at that position matches on the `COMPARISON_SCHEMA` fields, treating null and empty as equal.
    Previously imported exports are skipped. Exports with a truncated or corrupt file, or with no JSON file, are listed
    in the summary and left for a later run. Returns all stored records.
    """
    if not filesystem.exists(spark, exports):
        raise FileNotFoundError(f"no exports at {exports}")
    tables = VersionedTables(spark, target, _IMPORT_SCHEMAS)
    existing_datasets = {
        row.dataset for row in tables.read("exports")["exports"].collect()
    }
    new_files = [
        name
        for name in filesystem.list_names(spark, exports)
        if name.rpartition(".")[0] not in existing_datasets
    ]
    json_names, csv_names = (
        [name.removesuffix(suffix) for name in new_files if name.endswith(suffix)]
        for suffix in (".json", ".csv")
    )

    with staging_folder(spark) as staging:
        parse = partial(parse_records, schema=schemas.PRODUCT_RECORD)
        readers = {
            "json": lambda: read_array_files(
                spark,
                _build_escaped_paths(exports, json_names, ".json"),
                staging=staging,
                parse=parse,
            ),
            "csv": lambda: _read_csv_records(
                spark, _build_escaped_paths(exports, csv_names, ".csv"), staging
            ),
        }
        (json_records, json_files), (csv_records, csv_counts) = run_concurrently(
            spark, readers
        ).values()
        json_counts = dict(
            json_files.filter(~col("torn"))
            .select(_dataset_name(), "elements")
            .collect()
        )
        corrupt_files = [
            f"{name}.json" for name in json_names if name not in json_counts
        ]
        corrupt_files += [
            f"{name}.csv" for name, count in csv_counts.items() if count is None
        ]
        valid_datasets = sorted(
            name for name in json_counts if f"{name}.csv" not in corrupt_files
        )

        records = json_records.select(
            _dataset_name(), "pos", *schemas.PRODUCT_RECORD.names
        ).filter(col("dataset").isin(valid_datasets))
        mismatch_bitmap = materialize(
            _build_mismatch_bitmap(records, csv_records), staging
        )
        bitmap_stats = (
            mismatch_bitmap.groupBy("dataset")
            .agg(F.sum(F.bit_count("bits")), F.count("*"))
            .collect()
        )
        mismatch_counts = {name: bit_count for name, bit_count, _ in bitmap_stats}
        report = [
            (
                name,
                json_counts[name],
                csv_counts.get(name, 0),
                mismatch_counts.get(name, 0),
            )
            for name in valid_datasets
        ]
        if report:
            records = _flag_csv_agreement(
                records,
                mismatch_bitmap,
                sum(word_count for _, _, word_count in bitmap_stats),
            )
            tables.commit(
                append={
                    "records": records,
                    "exports": spark.createDataFrame(
                        report, _IMPORT_SCHEMAS["exports"]
                    ),
                }
            )

    imported = {
        name: dict(zip(_IMPORT_SCHEMAS["exports"].names[1:], counts))
        for name, *counts in report
    }
    file_errors = {
        "torn": sorted(corrupt_files),
        "missing": [f"{name}.json" for name in sorted({*csv_names} - {*json_names})],
    }
    stored_records = tables.read("records")["records"]
    return finish_job(
        stored_records,
        target,
        succeeded=not any(file_errors.values()),
        imported=imported,
        **file_errors,
    )


def _count_rows_per_file(**tables: DataFrame) -> DataFrame:
    tagged_rows = union_all(
        df.select("file", lit(name).alias("table")) for name, df in tables.items()
    )
    return tagged_rows.groupBy("file").agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )


def _build_escaped_paths(folder: str, names: list[str], suffix: str) -> list[str]:
    """Build file paths with glob metacharacters escaped in the names, since Spark treats paths as glob patterns."""
    escaped = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name) for name in names)
    return [f"{folder}/{name}{suffix}" for name in escaped]


def _dataset_name() -> Column:
    return regexp_replace(
        substring_index("file", "/", -1), r"\.(json|csv)\z", ""
    ).alias("dataset")


def _read_csv_records(
    spark: SparkSession, paths: list[str], staging: str
) -> tuple[DataFrame, dict[str, int | None]]:
    """Return each CSV record's position and `in_csv` values (null if unparseable), and the record count per export.

    The count is None if a record or the header is truncated or corrupt.
    """
    records, incomplete_files = delimited.parse_csv(
        spark, paths, COMPARISON_SCHEMA, staging
    )
    staged_records = materialize(records.drop("text"), staging)
    is_corrupt = isnotnull("reason") & (col("reason") != delimited.BAD_NUMBER)
    corruption_flags = union_all(
        [
            staged_records.select("file", is_corrupt.alias("torn")),
            incomplete_files.withColumn("torn", lit(True)),
        ]
    )
    counts = corruption_flags.groupBy(_dataset_name()).agg(
        when(~bool_or("torn"), F.count("*"))
    )
    indexed_records = add_running_aggregates_per_file(
        staged_records, sums={"pos": lit(1)}
    )
    csv_values = when(isnull("reason"), F.struct(*COMPARISON_SCHEMA.names)).alias(
        "in_csv"
    )
    return indexed_records.select(_dataset_name(), "pos", csv_values), dict(
        counts.collect()
    )


def _build_mismatch_bitmap(records: DataFrame, csv_records: DataFrame) -> DataFrame:
    """Build a bitmap of JSON/CSV mismatches, with 64 positions per `word`. Only the compared fields are shuffled."""
    json_columns = (
        (
            empty_to_null(field.name).alias(field.name)
            if field.dataType == STRING
            else field.name
        )
        for field in COMPARISON_SCHEMA
    )
    mismatches = records.join(csv_records, _POSITION_KEY, "left").filter(
        ~F.struct(*json_columns).eqNullSafe(col("in_csv"))
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), _bitmap_bit_offset())
    return mismatches.groupBy("dataset", _bitmap_word_index()).agg(
        bit_or(bit_mask).alias("bits")
    )


def _flag_csv_agreement(
    records: DataFrame, mismatch_bitmap: DataFrame, word_count: int
) -> DataFrame:
    mismatch_bitmap = (
        broadcast(mismatch_bitmap)
        if word_count <= _MAX_BROADCAST_BITMAP_WORDS
        else mismatch_bitmap
    )
    joined = records.select("*", _bitmap_word_index()).join(
        mismatch_bitmap, ["dataset", "word"], "left"
    )
    matches_csv = bit_get(zeroifnull("bits"), _bitmap_bit_offset()) == 0
    return joined.withColumn("csv_agrees", matches_csv).select(
        *_IMPORT_SCHEMAS["records"].names
    )


def _bitmap_word_index() -> Column:
    return shiftright("pos", 6).alias("word")


def _bitmap_bit_offset() -> Column:
    return (col("pos") % 64).cast("int")
