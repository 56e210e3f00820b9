"""Readers and writers for CSV and TSV files.

Fields containing a delimiter, quote or line break are quoted. Embedded quotes are doubled per RFC 4180, except in flat
table files, where quotes and backslashes are backslash-escaped as in Spark's default. Null is written as an empty
field and the empty string as "", so every value round-trips.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    equal_null,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from shelfline import filesystem, schemas
from shelfline.functions.numbers import parse_number_strict
from shelfline.functions.text import empty_to_null, strip
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.ordering import first_per_key
from shelfline.scaling.workspace import (
    with_pushdown_barrier,
    materialize,
    staging_folder,
)
from shelfline.sources.lines import ORIGIN_COLUMNS
from shelfline.sources.parquet import write_parquet
from shelfline.sources.quoted_text import BACKSLASH, QUOTE, Dialect, read_records

# Most tools cannot split a file with quoted line breaks, so keep each file small enough for a single task.
MAX_ROWS_PER_FILE = 1_000_000
# Rejection reasons, in the order they are checked.
UNCLOSED_QUOTE, FIELD_COUNT, BAD_NUMBER = REASONS = (
    "unclosed_quote",
    "field_count",
    "bad_number",
)

# Spark reads "" as null unless a distinct nullValue is set. U+FFFF is a noncharacter, so it should never occur in text.
_NULL_SENTINEL = chr(0xFFFF) + "null"
_CSV_DIALECT = Dialect()
_REJECT_MESSAGES = dict(
    zip(
        REASONS,
        ("an unbalanced quote", "a wrong number of fields", "an unreadable number"),
    )
)


class ParsedCsv(NamedTuple):
    """The result of `parse_csv`. `records` holds each record's origin, raw text, rejection `reason` (if any) and values.

    `incomplete` lists the files whose header is missing schema columns, with the missing names in `lacking`.
    """

    records: DataFrame
    incomplete: DataFrame

    def with_all_columns(self) -> DataFrame:
        """Return the records, or raise ValueError if any file is missing columns."""
        if incomplete_file := self.incomplete.first():
            raise ValueError(
                f"the header of {incomplete_file.file} lacks {', '.join(incomplete_file.lacking)}"
            )
        return self.records


def write_delimited(
    df: DataFrame,
    path: str,
    delimiter: str = ",",
    header: bool = True,
    partition_by: tuple[str, ...] = (),
    escape: str = QUOTE,
) -> None:
    """Write the DataFrame as delimited text files, overwriting `path`."""
    filesystem.check_not_overwriting_input(df, path)
    options = {
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
        "partitionOverwriteMode": "static",
        "lineSep": "\n",
    }
    if header:
        options |= {
            "header": True,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.save(
            path,
            "csv",
            "overwrite",
            partition_by,
            sep=delimiter,
            escape=escape,
            **options,
        )
        return
    # Spark's CSV writer leaves a leading U+FEFF unquoted, which is mistaken for a byte order mark at the start of a file.
    fields = (
        _field(df, name, delimiter, escape)
        for name in df.columns
        if name not in partition_by
    )
    lines_df = df.select(
        array_join(array(*fields), delimiter, "").alias("line"), *partition_by
    )
    lines_df.write.save(path, "text", "overwrite", partition_by, **options)


def _field(df: DataFrame, name: str, delimiter: str, escape: str) -> Column:
    text = escaped = col(name).cast("string")
    if df.schema[name].dataType != schemas.STRING:
        return text
    for character in dict.fromkeys((escape, QUOTE)):
        escaped = replace(escaped, lit(character), lit(escape + character))
    needs_quoting = (
        (text == "")
        | text.contains(delimiter)
        | text.rlike('["\r\n\N{BYTE ORDER MARK}]')
    )
    return when(needs_quoting, concat(lit(QUOTE), escaped, lit(QUOTE))).otherwise(text)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    delimiter: str,
    header: bool,
    escape: str = QUOTE,
) -> DataFrame:
    """Read the output of `write_delimited` by column position, distinguishing nulls from empty strings."""
    reader = spark.read.options(
        escape=escape, multiLine=True, lineSep="\n", nullValue=_NULL_SENTINEL
    )
    return reader.csv(path, schema, sep=delimiter, header=header).select(*schema.names)


def parse_csv(
    spark: SparkSession, paths: list[str], schema: StructType, staging: str
) -> ParsedCsv:
    """Parse CSV files of any size, matching columns by each file's header. No records are dropped.

    Column order and case are ignored, as are extra columns. Empty strings become null, since spreadsheets don't
    distinguish the two. Missing columns are also null. Numbers are parsed with `parse_number_strict`.
    """
    records_df = read_records(spark, paths, _CSV_DIALECT, staging)
    header_names = transform(
        "fields", lambda field: lower(strip(_CSV_DIALECT.value_of(field)))
    )
    indices = transform(
        lit(schema.names),
        lambda name: zeroifnull(array_position(header_names, lower(name))) - 1,
    )
    header = struct(
        "line_no",
        array_size("fields").alias("width"),
        indices.cast("array<int>").alias("places"),
    )
    first_records_df = first_per_key(
        records_df.filter("leading"), ["file"], ["line_no"]
    )
    headers_df = materialize(
        first_records_df.select("file", header.alias("header")), staging
    )
    missing_columns = F.filter(
        lit(schema.names), lambda _, i: col("header.places")[i] < 0
    )

    data_df = skew_safe_join(records_df, headers_df, ["file"]).filter(
        ~equal_null("line_no", "header.line_no")
    )
    raw_fields = {
        name: get("fields", col("header.places")[i])
        for i, name in enumerate(schema.names)
    }
    strings_df = with_pushdown_barrier(
        data_df,
        **{
            name: empty_to_null(_CSV_DIALECT.value_of(field))
            for name, field in raw_fields.items()
        },
    )
    numeric_fields = [field for field in schema if field.dataType != schemas.STRING]
    numeric_cols = {
        field.name: parse_number_strict(col(field.name), field.dataType)
        for field in numeric_fields
    }
    non_blank_flags = array(
        *(coalesce(trim(name) != "", lit(False)) for name in numeric_cols)
    )
    typed_df = strings_df.withColumns({"filled": non_blank_flags, **numeric_cols})
    reason = (
        when(isnull("fields"), UNCLOSED_QUOTE)
        .when(~equal_null(array_size("fields"), "header.width"), FIELD_COUNT)
        .when(col("filled") != array(*map(isnotnull, numeric_cols)), BAD_NUMBER)
    )
    return ParsedCsv(
        typed_df.select(*ORIGIN_COLUMNS, "text", reason.alias("reason"), *schema.names),
        headers_df.select("file", missing_columns.alias("lacking")).filter(
            size("lacking") > 0
        ),
    )


def materialize_records(records_df: DataFrame, staging: str | None) -> DataFrame:
    """Materialize the records to avoid reparsing them. The raw `text` is kept only for rejected records."""
    return materialize(
        records_df.withColumn("text", when(isnotnull("reason"), col("text"))), staging
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the records that have a rejection `reason`, with the `REJECTED_RECORD` schema."""
    return records_df.filter(isnotnull("reason")).select(*schemas.REJECTED_RECORD.names)


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.CATALOG,
    rejects: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Read CSV files with `parse_csv`, requiring every column in the schema.

    Malformed records are written to the `rejects` path if given. Otherwise they raise an error with the file and line.
    """
    with staging_folder(spark) as temp_dir:
        records_df = parse_csv(spark, [path], schema, temp_dir).with_all_columns()
        return _get_valid_records(records_df, rejects, staging).select(*schema.names)


def read_export_csv(
    spark: SparkSession,
    path: str,
    rejects: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Read the raw catalog from CSV, keeping fields as strings. Malformed records are handled as in `read_catalog_csv`.

    Input order is defined by the files' own `row_no` if present, then by file name and line number.
    """
    string_schema = schemas.struct(
        **dict.fromkeys(schemas.RAW_CATALOG.names, schemas.STRING)
    )
    with staging_folder(spark) as temp_dir:
        records_df = _get_valid_records(
            parse_csv(spark, [path], string_schema, temp_dir).records, rejects, staging
        )
    sort_key = struct(col("row_no").try_cast("long").alias("given"), "file", "line_no")
    return records_df.withColumn("row_no", sort_key).select(*string_schema.names)


def _get_valid_records(
    records_df: DataFrame, rejects: str | None, staging: str | None
) -> DataFrame:
    staged_df = materialize_records(records_df, staging)
    if rejects:
        write_parquet(get_rejected_records(staged_df), rejects)
    elif bad_row := get_rejected_records(staged_df).orderBy("file", "line_no").first():
        raise ValueError(
            f"{bad_row.file} has {_REJECT_MESSAGES[bad_row.reason]} in line {bad_row.line_no}: {bad_row.text[:80]!r}"
        )
    return staged_df.filter(isnull("reason"))


def write_flat_tsv(flat_df: DataFrame, path: str, layout: int = 17) -> None:
    """Write the flat table as headerless TSV, preserving every value."""
    write_delimited(
        flat_df.select(*schemas.FLAT_LAYOUTS[layout]),
        path,
        "\t",
        header=False,
        escape=BACKSLASH,
    )


def read_flat_tsv(
    spark: SparkSession,
    path: str,
    layout: int = 17,
    quoted: bool = True,
    money: DataType = schemas.LONG,
    escape: str = BACKSLASH,
    staging: str | None = None,
) -> DataFrame:
    """Read the flat table from headerless TSV. Invalid numbers and missing fields become null; no records are dropped.

    Amounts may be written as 1500 or 1500.0. An unclosed or misplaced quote raises an error with the file and line.
    Pass `escape='"'` for files with doubled quotes, and `quoted=False` for files from tools that never quote: quotes
    are then treated as literal characters, and empty fields are null.

    In both modes the files are scanned once, and large files are split across tasks.
    """
    columns = schemas.FLAT_LAYOUTS[layout]

    def cast_field(name: str, text: Column) -> Column:
        if name not in schemas.MONEY_COLUMNS:
            return text.try_cast(schemas.FLAT[name].dataType).alias(name)
        return (
            (text if money == schemas.DOUBLE else text.try_cast("decimal(38, 10)"))
            .try_cast(money)
            .alias(name)
        )

    def parse_fields(decode_field: Callable[[Column], Column]) -> list[Column]:
        return [
            cast_field(name, decode_field(get("fields", i)))
            for i, name in enumerate(columns)
        ]

    if not quoted:
        return (
            spark.read.text(path)
            .select(split("value", "\t").alias("fields"))
            .select(parse_fields(empty_to_null))
        )
    dialect = Dialect("\t", escape, loose_quotes=False)
    reason = when(isnull("fields"), UNCLOSED_QUOTE).alias("reason")
    with staging_folder(spark) as temp_dir:
        records_df = read_records(spark, [path], dialect, temp_dir)
        parsed_df = records_df.select(
            *ORIGIN_COLUMNS, "text", reason, *parse_fields(dialect.value_of)
        )
        return _get_valid_records(parsed_df, None, staging).select(*columns)
