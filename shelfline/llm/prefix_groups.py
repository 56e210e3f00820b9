"""Use prefix filtering to split documents into small candidate groups that cover every pair that could match.

Shingles are ordered by ascending document frequency. Two matching documents can differ in only a limited number of
shingles, so their first shared shingle appears early in both. Each document is therefore assigned to the group of every
shingle that could be the first shared one. Oversized groups are split the same way on the second shared shingle, and so
on. As a result, pages built from the same template are compared only if their non-template content overlaps.

Shingles that occur in exactly the same documents are merged into one `token`, weighted by the number of shingles.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from shelfline.llm import tasks
from shelfline.llm.arrays import lengths_to_row_indices
from shelfline.llm.shingles import ShingleSets
from shelfline.scaling.joins import skew_safe_join
from shelfline.scaling.workspace import materialize


def order_tokens_by_frequency(
    texts: DataFrame, shingle_words: int, staging: str
) -> DataFrame:
    """Return the `tokens` that each document in `texts` (row, text) shares with another document, rarest first.

    Documents are keyed by `holder`, a hash of `row`. Each token has a `weight` and an offset, `before`, which is the
    number of the document's shingles that precede it.
    """

    def build_postings(batch: pa.RecordBatch) -> tasks.Columns:
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        return {
            "holder": batch["holder"].take(lengths_to_row_indices(shingle_sets.sizes)),
            "shingle": shingle_sets.hashes.view(np.int64),
        }

    keyed_texts = texts.select(xxhash64("row").alias("holder"), "text")
    postings = materialize(
        tasks.map_texts(keyed_texts, build_postings, "holder long, shingle long"),
        staging,
    )
    shingles = postings.groupBy("shingle").agg(
        count("*").alias("count"), bit_xor("holder").alias("token")
    )
    tokens = shingles.groupBy("count", "token").agg(
        F.min("shingle").alias("shingle"), count("*").alias("weight")
    )
    tokens = materialize(tokens, staging)

    token_offset = F.sum("weight").over(
        Window.partitionBy("holder").orderBy("count", "token")
    ) - col("weight")
    doc_tokens = skew_safe_join(
        postings, tokens, ["shingle"], "inner", tokens
    ).withColumn("before", token_offset)
    shared_by_doc = doc_tokens.filter(col("count") > 1).groupBy("holder")
    return materialize(
        shared_by_doc.agg(
            collect_list(struct("token", "before", "weight")).alias("tokens")
        ),
        staging,
    )


def init_prefix_group(members: DataFrame) -> DataFrame:
    """Deduplicate members into a single group, with their `matched` and `passed` shingle counts set to 0."""
    initial_cols = dict.fromkeys(
        ("neighbourhood", "matched", "passed"), lit(0).cast("long")
    )
    return members.withColumns(initial_cols).dropDuplicates(["row"])


def split_by_next_token(
    members: DataFrame, tokens: DataFrame, percent: int
) -> DataFrame:
    """Assign each member to a new group (`neighbourhood`) for every token that could be the next one shared with a match.

    A member whose matched tokens already reach the threshold may share no further token, so it also stays in its
    current group.
    """
    n_shingles = col("n_shingles")
    matched = col("matched")

    def is_candidate_token(token: Column) -> Column:
        return (token["before"] >= col("passed")) & (
            100 * (n_shingles - token["before"] + matched) >= percent * n_shingles
        )

    with_tokens = members.join(tokens, xxhash64("row") == col("holder"))
    regrouped = with_tokens.select(
        *members.columns, inline(F.filter("tokens", is_candidate_token))
    ).withColumns(
        {
            "neighbourhood": xxhash64("neighbourhood", "token"),
            "matched": matched + col("weight"),
            "passed": col("before") + col("weight"),
        }
    )
    return regrouped.select(*members.columns).union(
        members.filter(100 * matched >= percent * n_shingles)
    )
