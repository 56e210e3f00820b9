"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All but the last return
the columns of `documents`, with `n_chars` recomputed where a text was shortened. Every stage processes full texts of
any length, drops extra columns, and returns an empty result for empty input. A document that a stage shortens must
still meet the minimum word count of the quality rules.
"""

import argparse
import functools
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    length,
    split,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from shelfline import filesystem
from shelfline.llm.decontamination import decontaminate
from shelfline.llm.line_dedup import remove_repeated_lines
from shelfline.llm.mixing import apply_mix, plan_mix
from shelfline.llm.near_duplicates import drop_near_duplicates
from shelfline.llm.quality import QualityRules, apply_quality_rules
from shelfline.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from shelfline.plans.receipts import StageCheckpoints
from shelfline.plans.results import JobResult, finish_job
from shelfline.scaling.workspace import (
    dropping_shuffle_files,
    materialize,
    staging_folder,
    make_unique_name,
)
from shelfline.session import build_session
from shelfline.sources.parquet import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# When an article has many near-duplicates on the same host, keep the first one intact.
QUALITY_RULES = QualityRules(original_percent=20)
# The operators process at most 3 MB of text at a time. Spark's default batches are much larger and buffered off-heap.
_ARROW_BATCH_BYTES = 2_800_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Limit the Arrow batch size for a stage. The setting is not restored because the result is evaluated lazily."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


@_with_small_batches
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate lines and drop the documents that fail the quality rules.

    Null and empty texts are rejected. A null source forms its own group. Duplicate rows are kept or dropped together.
    """
    return _apply_clean_text(
        apply_quality_rules(docs, rules=QUALITY_RULES).filter("kept")
    )


@_with_small_batches
def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence by id (nulls last).

    Null and empty texts are unchanged, and duplicate rows are not deduplicated against each other.
    """
    return _apply_clean_text(remove_repeated_lines(docs))


@_with_small_batches
def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and deduplicate identical rows.

    If the documents derive from the `documents` table in `sf_dir`, their original texts (before line removal) are
    also compared. Rows with a null id or no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS),
        earlier=_find_untruncated_documents(docs, sf_dir),
    )


@_with_small_batches
def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items. Rows are checked independently; null and empty texts are kept."""
    return _apply_clean_text(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


@_with_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights. `copy` indexes a document's copies.

    A null source forms its own group, texts with no words are never sampled, and the copy counts of duplicate rows
    are summed.
    """
    return apply_mix(docs.select(*DOCUMENT_COLUMNS), plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with staging_folder(spark) as staging_dir, dropping_shuffle_files(spark):
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), staging_dir)
        return materialize(last_stage(spark, docs, sf_dir))


def prepare_corpus(spark: SparkSession, data_dir: str, output: str) -> JobResult:
    """Run all stages like `run`, but checkpoint each under `output` so a rerun resumes at the first incomplete stage.

    The summary reports each stage's `table` (relative to `output`), `documents` and `characters`. Every attempt writes
    to a new directory, so nothing is overwritten. Resuming fails if the input tables have changed.
    """
    input_paths = {
        name: table_path(data_dir, name) for name in ("documents", "benchmark")
    }
    checkpoints = StageCheckpoints(spark, f"{output}/finished", input_paths)
    docs = read_corpus_table(spark, data_dir, "documents")
    summary = {"input": _get_corpus_stats(docs)}
    with dropping_shuffle_files(spark):
        for name, stage in STAGES:
            summary[name] = checkpoints.run_once(
                name, functools.partial(_store, name, stage, docs, data_dir, output)
            )
            docs = spark.read.parquet(f"{output}/{summary[name]['table']}")
    return finish_job(docs, output, **summary)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print the path and size of each stage's table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        "shelfline corpus pipeline"
    )
    print(
        json.dumps(
            prepare_corpus(spark, options.data_dir, options.output).summary, indent=2
        )
    )


def _store(
    name: str, stage: Stage, docs: DataFrame, data_dir: str, output: str
) -> dict[str, str | int]:
    spark = docs.sparkSession
    relative_path = f"tables/{make_unique_name(name)}"
    stage(spark, docs, data_dir).write.parquet(f"{output}/{relative_path}")
    return {
        "table": relative_path,
        **_get_corpus_stats(spark.read.parquet(f"{output}/{relative_path}")),
    }


def _get_corpus_stats(docs: DataFrame) -> dict[str, int]:
    total_chars = zeroifnull(F.sum("n_chars")).alias("characters")
    return docs.agg(count("*").alias("documents"), total_chars).first().asDict()


def _find_untruncated_documents(docs: DataFrame, sf_dir: str) -> DataFrame | None:
    """Return the original `documents` table from `sf_dir` if it exists and `docs` derives from it, otherwise None.

    Lineage is checked by requiring each document's first line to appear in the original with the same id.
    """
    if not filesystem.exists(docs.sparkSession, table_path(sf_dir, "documents")):
        return None
    original_df = read_corpus_table(docs.sparkSession, sf_dir, "documents")
    line_hashes = transform(split("text", "\n"), lambda line: F.hash(line))
    first_line_hash = F.hash(substring_index("text", "\n", 1))
    before_df = original_df.select(
        col("doc_id").alias("id"), line_hashes.alias("lines")
    )
    after_df = docs.dropna(subset=["doc_id", "text"]).select(
        "doc_id", first_line_hash.alias("line")
    )
    unmatched_df = after_df.join(
        before_df,
        (col("doc_id") == col("id")) & array_contains("lines", col("line")),
        "anti",
    )
    return original_df if unmatched_df.isEmpty() else None


def _apply_clean_text(docs: DataFrame) -> DataFrame:
    """Replace `text` with `clean_text` and drop modified rows that fall below the minimum word count.

    Unchanged rows are kept as is, even if their text is null.
    """
    is_unchanged = col("clean_text").eqNullSafe(col("text"))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("clean_text"))
    valid_df = docs.filter(
        is_unchanged
        | col("clean_text").rlike(rf"\A(?:\s*+\S++){{{QUALITY_RULES.min_words}}}")
    )
    return valid_df.withColumns({"text": col("clean_text"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
