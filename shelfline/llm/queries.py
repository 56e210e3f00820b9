"""Queries that run each corpus operator with its production settings on a directory of `<table>.parquet` datasets.

The tables are `documents`, `benchmark`, `labels`, `pages` and `embeddings`. Most queries return one row per input row,
with digests in place of texts, so that two runs are cheap to compare.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    floor,
    from_json,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    when,
    zeroifnull,
    zip_with,
)

from shelfline.functions.numbers import to_wide_decimal
from shelfline.llm import (
    collocations,
    decontamination,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    quality_classifier,
    substring_dedup,
    toxicity,
    url_filter,
    url_forms,
    whitening,
)
from shelfline.llm.documents import is_in_fold
from shelfline.scaling.workspace import (
    materialize,
    new_temp_path,
    spread,
    staging_folder,
)
from shelfline.sources.parquet import table_path

SITE_RULES = url_filter.build_site_rules(
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
SOURCE_WEIGHTS = mixing.round_robin_weights(1, 2, 3)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarize the matching items."""
    overlap_df = decontamination.decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the copy to keep."""
    return near_duplicates.find_near_duplicates(_read_documents(spark, data_dir)).drop(
        "row"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site `rule`, then by `unwanted_host` category; default allow."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts_df = url_filter.filter_urls(
        pages, [*SITE_RULES, *url_filter.BLOCKED_HOST_RULES], form=url_forms.as_written
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    rule_cols = {
        "rule": when(is_site_rule, col("rule")),
        "unwanted_host": when(~is_site_rule, col("rule")),
    }
    return verdicts_df.withColumns(rule_cols).select(
        "page_id", "host", "path", "rule", "verdict", "unwanted_host"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 200-byte substrings."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        _read_documents(spark, data_dir)
    )
    summary_cols = size("spans").cast("long").alias("n_spans"), sha2(
        "kept_bytes", 256
    ).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using `source` as the host."""
    verdicts_df = quality.apply_quality_rules(_read_documents(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_in_fold(4, 2))
    identifier = language_id.train_language_identifier(docs.filter(~col("held_out")))
    return language_id.identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, with at most three copies."""
    plan = mixing.plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = is_in_fold(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
        get("evidence", 0)["doc_id"].alias("nearest_example"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding out 10% of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_in_fold(10, 0))
    model = language_model.train_language_model(
        docs.filter(~col("held_out")), new_temp_path(spark, "language_model")
    )
    return language_model.score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating repeated runs of lines, keeping the first occurrence."""
    deduped_df = line_dedup.remove_repeated_lines(_read_documents(spark, data_dir))
    text, clean_text = (
        coalesce(col_name, lit("")) for col_name in ("text", "clean_text")
    )
    return deduped_df.select(
        "doc_id",
        size("repeated_runs").cast("long").alias("n_runs"),
        "n_removed_lines",
        (length(text) - length(clean_text)).cast("long").alias("n_removed_chars"),
        sha2(clean_text, 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid embeddings to steps of 1/256 and whiten them using the top four principal components.

    The model is fitted on the `n` distinct quantized vectors.
    `deviation` is a vector's squared distance from their mean, multiplied by `n` squared; null on 64-bit overflow.
    `identity_error` is the maximum absolute difference between their whitened covariance and the identity matrix.
    """
    valid_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector("embedding")
    )
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors_df = valid_df.select("vec_id", quantized.alias("embedding"))
    with staging_folder(spark) as staging:
        distinct_df = materialize(vectors_df.select("embedding").distinct(), staging)
        model = whitening.fit_whitening(distinct_df, components=4)
        covariance = whitening.compute_moments(
            whitening.whiten(distinct_df, model), "whitened"
        ).covariance
        deviation_df = vectors_df.withColumn(
            "deviation", _scaled_squared_distance(distinct_df, model.count)
        )
    exploded_df = whitening.whiten(deviation_df, model).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return exploded_df.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))).alias(
            "identity_error"
        ),
    )


def _scaled_squared_distance(vectors_df: DataFrame, count: int) -> Column:
    """Sum (count * value - that dimension's total in `vectors_df`)^2 over all dimensions, in integer arithmetic."""
    totals = (
        vectors_df.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(to_wide_decimal(col("col"))))
        .collect()
    )
    totals_json = lit(str([int(total) for _, total in sorted(totals)]))

    def scaled_diff(value: Column, total: Column) -> Column:
        return (to_wide_decimal(zeroifnull(value)) * count - total).try_cast("long")

    diffs = zip_with(
        "embedding", from_json(totals_json, "array<decimal(38,0)>"), scaled_diff
    )
    return aggregate(
        diffs, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = is_in_fold(5, 0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = quality_classifier.score_quality(
        docs, quality_classifier.train_quality_classifier(docs, labels)
    )
    predicted = (col("score") >= 0.3).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams per language that occur at least ten times.

    `a` is the phrase count, `l` and `r` are the counts of the two sides of its weakest split, and `n` is the total word
    count of the language.
    """
    top_df = collocations.get_top_collocations(
        collocations.find_frequent_phrases(_read_documents(spark, data_dir)), 2000
    )
    count_exprs = (
        "count as a",
        "left_count as l",
        "right_count as r",
        "language_words as n",
    )
    return top_df.selectExpr(
        "lang", "bigint(rank) as rank", "phrase", *count_exprs, "score"
    )
