"""Hash and copy files byte for byte using Spark I/O. Each file is loaded as one value, so it must be under 2 GB."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, decode, lit, sha2, substr, substring

from shelfline import filesystem
from shelfline.scaling.workspace import make_unique_name


def read_files(
    spark: SparkSession, paths: Sequence[str], base: str, **options: bool
) -> DataFrame:
    """Recursively read data files, returning `path` (relative to `base`), `length`, `content` and `sha256`.

    Files are opened only if `content` or `sha256` is used.
    """
    files_df = spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True, **options
    )
    relative_path = substr(
        "path", lit(len(filesystem.get_qualified_path(spark, base).rstrip("/")) + 2)
    )
    return files_df.select(
        relative_path.alias("path"),
        "length",
        "content",
        sha2("content", 256).alias("sha256"),
    )


def write_files(files: DataFrame, target: str) -> None:
    """Write each file's `content` to its `path` under the target folder.

    Spark has no binary file writer, but its text writer preserves a value's bytes and appends a line separator.
    Each file is therefore written as a single line, with its own last byte as the separator.
    """
    spark = files.sparkSession
    staging_dir = f"{target}/_{make_unique_name('drafts')}"
    last_byte = decode(substring("content", -1, 1), "ISO-8859-1").alias("last_byte")
    line = substr("content", lit(1), col("length") - 1).cast("string")
    path_hash = sha2("path", 256).alias("draft")
    for (line_sep,) in files.select(last_byte).distinct().collect():
        writer = (
            files.filter(last_byte == line_sep)
            .select(path_hash, line)
            .write.mode("append")
            .partitionBy("draft")
        )
        writer.option("encoding", "ISO-8859-1").text(
            staging_dir, compression="none", lineSep=line_sep
        )

    for path, partition_value in files.select("path", path_hash).toLocalIterator():
        partition_dir = f"{staging_dir}/draft={partition_value}"
        destination = f"{target}/{path}"
        filesystem.make_directory(spark, destination.rpartition("/")[0])
        filesystem.rename(
            spark,
            partition_dir + filesystem.find_data_file_suffix(spark, partition_dir),
            destination,
        )
    fs, staging_path = filesystem.locate(spark, staging_dir)
    fs.delete(staging_path, True)
