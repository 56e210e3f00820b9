"""Cluster near-duplicate documents with min-max hashing, verifying every match against the full shingle sets.

1. Documents with identical shingle sets are collapsed to one representative.
2. Signatures are split into LSH bands, and documents that match in a band share a bucket. Buckets that lead to the same
   lowest id are merged into a candidate group (`neighbourhood`), so a document is compared about once, not per band.
3. Each group is split into blocks of bounded size. A task compares two blocks exactly and returns a spanning forest
   instead of all matching pairs. The first pass compares only consecutive blocks, which is enough to connect a cluster
   of duplicates of any size.
4. Unresolved groups are compared exhaustively. An unmatched member (one outside its group's largest component) is
   compared with the other members unless too few of its shingles occur elsewhere in the group. Groups with many
   unmatched members, such as templated pages, are first regrouped by their rarest shingles. As a result, no bucket is
   capped and no match among the candidates is lost.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfline.llm import prefix_groups, tasks
from shelfline.llm.arrays import (
    to_struct_array,
    factorize,
    is_run_start,
    lengths_to_row_indices,
    row_sums,
)
from shelfline.llm.components import find_connected_components
from shelfline.llm.documents import hash_join_narrow, row_key, split_by_membership
from shelfline.llm.shingles import ShingleSets
from shelfline.llm.texts import mix64
from shelfline.scaling.joins import skew_safe_join, union_all
from shelfline.scaling.workspace import (
    dropping_shuffle_files,
    materialize,
    staging_folder,
    make_unique_name,
)

_SKETCH_SCHEMA = "n_shingles long, fingerprint struct<first: long, second: long>, buckets array<long>"
# Every document uses at least one slot in a block, which bounds the size of a task's overlap matrix.
_SLOTS_PER_BLOCK = 800
# A candidate group with more blocks of unmatched members than this is considered oversized.
_MAX_SINGLE_GROUP_BLOCKS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.
    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands, which by default is below
    one in ten million at the threshold. Half of the bands hold minimum hashes, and the rest the corresponding maxima.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 60
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_size) < 1
            or self.bands % 2
        ):
            raise ValueError(
                "all settings must be positive, and the number of bands even"
            )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2_000_000,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row: doc_id, n_shingles, component_id (the lowest id in the component), kept, a `row` key,
    and any input columns listed in `carry`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts as a single shingle.
    A null text or one with no words matches nothing. Rows with identical shingle sets, including duplicate rows, get
    the result of their lowest id. Edges connect those ids, so an id that represents two sets has the edges of both.
    Rows with a null id are excluded from matching and kept with a null component. `block_bytes` limits the amount of
    text per task and does not affect which candidates are confirmed.
    """
    spark = docs.sparkSession
    sketch = tasks.make_chunked_udf(
        spark,
        functools.partial(_compute_sketches, similarity=similarity),
        _SKETCH_SCHEMA,
    )("text").alias("sketch")
    slots = ceil(octet_length("text") / block_bytes * _SLOTS_PER_BLOCK)
    sketches = docs.select(
        row_key(),
        "doc_id",
        least(slots, lit(_SLOTS_PER_BLOCK)).alias("slots"),
        sketch,
        *carry,
    )

    with staging_folder(spark) as staging, dropping_shuffle_files(spark):
        sketches = materialize(
            sketches.select("row", "doc_id", "slots", "sketch.*", *carry), staging
        )
        representatives = materialize(_group_by_fingerprint(sketches), staging)
        members = materialize(
            _build_candidate_groups(representatives, staging), staging
        )
        prefiltered, _ = split_by_membership(
            docs.select(row_key(), "text"), members, "row"
        )
        texts = hash_join_narrow(
            prefiltered, members.select("row"), "row", "semi"
        ).dropDuplicates(["row"])
        components = _cluster_candidates(
            members, materialize(texts, staging), similarity, staging
        )

        fingerprint_components = materialize(
            representatives.select("fingerprint", "node").join(
                components, "node", "left"
            ),
            staging,
        )
        labelled = skew_safe_join(
            sketches.drop("buckets"),
            fingerprint_components,
            ["fingerprint"],
            counts=representatives,
        )
        component = when(
            col("doc_id").isNotNull(), coalesce("component", "node", "doc_id")
        )
        result_cols = component.alias("component_id"), col("doc_id").eqNullSafe(
            component
        ).alias("kept")
        return materialize(
            labelled.select("doc_id", "n_shingles", *result_cols, "row", *carry)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates` with all their columns, deduplicating repeated rows.

    `earlier` holds the documents (doc_id, text) as they were before some were shortened or dropped. Matches between
    those versions also count, since two near-duplicates may no longer be similar after editing. The lowest id still
    present in `docs` is kept.
    """
    key_col = make_unique_name("row")
    labelled = (
        find_near_duplicates(docs, similarity)
        if earlier is None
        else _find_duplicates_incrementally(docs, earlier, similarity)
    )
    key_counts = labelled.groupBy(col("row").alias(key_col), "kept").count()
    duplicate_keys = materialize(key_counts.filter(~col("kept") | (col("count") > 1)))
    possible_duplicates, unaffected = split_by_membership(
        docs.withColumn(key_col, row_key()), duplicate_keys, key_col
    )
    deduplicated = hash_join_narrow(
        possible_duplicates, duplicate_keys.filter(~col("kept")), key_col, "anti"
    ).dropDuplicates([key_col])
    return deduplicated.drop(key_col).union(unaffected.drop(key_col))


def _find_duplicates_incrementally(
    docs: DataFrame, earlier: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    versions = docs.selectExpr("doc_id", "text", "true as now").union(
        earlier.selectExpr("doc_id", "text", "false")
    )
    current = find_near_duplicates(versions, similarity, carry=["now"]).filter("now")
    components = current.groupBy("component_id").agg(
        F.min("doc_id").alias("heir"), count("*").alias("count")
    )
    new_representatives = materialize(
        components.filter(col("heir") != col("component_id"))
    )
    is_kept = col("kept") | equal_null("doc_id", "heir")
    return skew_safe_join(
        current, new_representatives, ["component_id"], counts=components
    ).withColumn("kept", is_kept)


def _compute_sketches(texts: pa.Array, similarity: SimilarityConfig) -> tasks.Columns:
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    signatures = shingle_sets.min_max_signatures(
        similarity.bands * similarity.band_size // 2
    )
    buckets = mix64(np.arange(similarity.bands))[:, None]
    for values in signatures.reshape(
        similarity.bands, similarity.band_size, -1
    ).swapaxes(0, 1):
        buckets = mix64(buckets + values)
    first, second = (
        row_sums(hashes, shingle_sets.offsets, np.uint64).view(np.int64)
        for hashes in (shingle_sets.hashes, mix64(shingle_sets.hashes))
    )
    return {
        "n_shingles": shingle_sets.sizes,
        "fingerprint": to_struct_array(first=first, second=second),
        "buckets": pa.FixedSizeListArray.from_arrays(
            buckets.T.ravel().view(np.int64), similarity.bands
        ),
    }


def _group_by_fingerprint(sketches: DataFrame) -> DataFrame:
    """Return one row per `fingerprint` with its document `count`, its lowest id as `node`, and that document's sketch."""
    valid_sketches = sketches.filter(
        "n_shingles > 0 AND doc_id IS NOT NULL"
    ).withColumnRenamed("doc_id", "node")
    min_id_sketch = F.min(
        struct("node", "row", "n_shingles", "slots", "buckets")
    ).alias("lowest")
    representatives = valid_sketches.groupBy("fingerprint").agg(
        count("*").alias("count"), min_id_sketch
    )
    return representatives.select("fingerprint", "count", "lowest.*")


def _build_candidate_groups(representatives: DataFrame, staging: str) -> DataFrame:
    """Merge LSH buckets into candidate groups and return one row per group member.

    A bucket's pivot is its lowest node. Its group id (`neighbourhood`) is the lowest pivot among all buckets that
    contain that node.
    """
    node_buckets = representatives.select("node", explode("buckets").alias("bucket"))
    has_multiple_nodes = (F.min("node") < F.max("node")).alias("several")
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("count"), has_multiple_nodes
    )
    shared_buckets = materialize(buckets.filter("several").drop("several"), staging)
    node_pivots = (
        skew_safe_join(
            node_buckets, shared_buckets, ["bucket"], "inner", shared_buckets
        )
        .select("node", "pivot")
        .distinct()
    )
    node_pivots = materialize(node_pivots, staging)

    pivot_edges = node_pivots.select("node", "pivot", lit(0)).union(
        node_pivots.select("pivot", "pivot", lit(1))
    )
    pivot_groups = pivot_edges.toDF("pivot", "next", "count").groupBy("pivot")
    pivot_groups = pivot_groups.agg(
        F.min("next").alias("neighbourhood"), F.sum("count").alias("count")
    )
    pivot_groups = materialize(pivot_groups.filter(col("count") > 0), staging)
    memberships = skew_safe_join(
        node_pivots, pivot_groups, ["pivot"], "inner", pivot_groups
    ).select("neighbourhood", "node")
    return memberships.join(
        representatives.select("node", "row", "n_shingles", "slots"), "node"
    ).distinct()


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, staging: str
) -> DataFrame:
    """Verify candidates and return their connected components (steps 3 and 4 in the module docstring).

    A group of up to two blocks is fully resolved by a single block-pair comparison.
    """
    size_aggs = _get_block_count(F.sum("slots")).alias("blocks"), count("*").alias(
        "count"
    )
    large_groups = materialize(
        members.groupBy("neighbourhood").agg(*size_aggs).filter(col("blocks") > 2),
        staging,
    )
    members = skew_safe_join(
        members, large_groups.drop("count"), ["neighbourhood"], counts=large_groups
    ).fillna({"blocks": 2})

    block = _assign_block(col("blocks"))
    consecutive_pairs = sequence(
        greatest(block - 1, lit(0)), least(block, col("blocks") - 2)
    )
    components = find_connected_components(
        materialize(
            _compare_block_pairs(members, consecutive_pairs, texts, similarity), staging
        ),
        staging,
    )
    if large_groups.isEmpty():
        return components

    labelled = members.filter(col("blocks") > 2).join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node")), staging
    )
    has_multiple_components = (F.min("component") < F.max("component")).alias("several")
    unresolved_groups = (
        labelled.groupBy("neighbourhood")
        .agg(has_multiple_components, count("*").alias("count"))
        .filter("several")
    )
    unresolved_groups = materialize(unresolved_groups, staging)
    if unresolved_groups.isEmpty():
        return components

    unresolved_members = skew_safe_join(
        labelled, unresolved_groups, ["neighbourhood"], "semi", unresolved_groups
    )
    candidates = materialize(
        _filter_by_shared_shingles(unresolved_members, texts, similarity), staging
    )
    extra_edges = materialize(
        _compare_unmatched(candidates, texts, similarity, staging), staging
    )
    return (
        components
        if extra_edges.isEmpty()
        else find_connected_components(extra_edges.union(components), staging)
    )


def _get_block_count(slots: Column) -> Column:
    return ceil(slots / _SLOTS_PER_BLOCK)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("row"), num_blocks)


def _filter_by_shared_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with their group to match, e.g. when only one passage is shared."""

    def count_shingles(batch: pa.RecordBatch) -> tasks.Columns:
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        row_indices = lengths_to_row_indices(shingle_sets.sizes)
        codes, shingles = factorize(
            (
                shingle_sets.hashes
                + mix64(batch["neighbourhood"].to_numpy())[row_indices]
            ).view(np.int64)
        )
        first_members = batch["member"].take(
            row_indices[is_run_start(np.maximum.accumulate(codes))]
        )
        return {
            "shingle": shingles,
            "holders": np.bincount(codes),
            "member": first_members,
        }

    members = members.withColumn("member", xxhash64("neighbourhood", "row"))
    member_texts = hash_join_narrow(
        texts, members.select("row", "neighbourhood", "member"), "row", "inner"
    ).drop("row")
    partial_counts = tasks.map_texts(
        member_texts, count_shingles, "shingle long, holders long, member long"
    )
    shingles = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("member").alias("member")
    )
    unshared_counts = (
        shingles.filter(col("holders") == 1)
        .groupBy("member")
        .agg(count("*").alias("private"))
    )
    can_reach_threshold = 100 * (
        col("n_shingles") - zeroifnull("private")
    ) >= similarity.percent * col("n_shingles")
    return (
        members.join(unshared_counts, "member", "left")
        .filter(can_reach_threshold)
        .drop("member", "private")
    )


def _compare_unmatched(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, staging: str
) -> DataFrame:
    """Find edges for unmatched members, first splitting oversized groups for as long as that reduces the shuffle size."""
    is_oversized = col("stray_blocks") > _MAX_SINGLE_GROUP_BLOCKS
    finished = []
    tokens = None
    current = _with_block_layout(members, staging)
    while shuffle_size := _estimate_shuffle_size(
        oversized := current.filter(is_oversized)
    ):
        if tokens is None:
            oversized = materialize(prefix_groups.init_prefix_group(oversized), staging)
            member_texts = hash_join_narrow(
                texts, oversized.select("row"), "row", "semi"
            )
            tokens = prefix_groups.order_tokens_by_frequency(
                member_texts, similarity.shingle_words, staging
            )
        subgroups = prefix_groups.split_by_next_token(
            oversized, tokens, similarity.percent
        )
        refined = _with_block_layout(materialize(subgroups, staging), staging)
        if _estimate_shuffle_size(refined) >= shuffle_size:
            break
        finished.append(current.filter(~is_oversized))
        current = refined
    return _compare_block_pairs(
        union_all([*finished, current]), _get_unmatched_block_pairs(), texts, similarity
    )


def _with_block_layout(members: DataFrame, staging: str) -> DataFrame:
    """Add each group's `largest` component and block counts to its members, dropping groups with no unmatched members."""
    size_aggs = F.sum("slots").alias("slots"), count("*").alias("count")
    layouts = (
        members.groupBy("neighbourhood", "component")
        .agg(*size_aggs)
        .groupBy("neighbourhood")
        .agg(
            max_by("component", struct("slots", "component")).alias("largest"),
            _get_block_count(F.max("slots")).alias("settled_blocks"),
            _get_block_count(F.sum("slots") - F.max("slots")).alias("stray_blocks"),
            _get_block_count(F.sum("slots")).alias("blocks"),
            F.sum("count").alias("count"),
        )
    )
    layouts = materialize(layouts.filter(col("stray_blocks") > 0), staging)
    return skew_safe_join(
        members.drop(*layouts.columns[1:]),
        layouts.drop("count"),
        ["neighbourhood"],
        "inner",
        layouts,
    )


def _get_unmatched_block_pairs() -> Column:
    """Return the block pairs a member takes part in, pairing each block of unmatched members with every block.

    Blocks of the largest component are already connected, so they are not paired with each other. If that component
    would not increase the block count, its members are distributed across the unmatched blocks.
    """
    unmatched_blocks = col("stray_blocks")
    matched_blocks = when(
        col("blocks") > unmatched_blocks, col("settled_blocks")
    ).otherwise(0)
    is_unmatched = (col("component") != col("largest")) | (matched_blocks == 0)
    block = when(is_unmatched, _assign_block(unmatched_blocks)).otherwise(
        unmatched_blocks + _assign_block(matched_blocks)
    )
    other_blocks = sequence(
        lit(0), unmatched_blocks + when(is_unmatched, matched_blocks).otherwise(0) - 1
    )
    return transform(
        other_blocks, lambda other: array(least(block, other), greatest(block, other))
    )


def _estimate_shuffle_size(members: DataFrame) -> int:
    return (
        members.agg(F.sum(col("slots") * size(_get_unmatched_block_pairs()))).first()[0]
        or 0
    )


def _compare_block_pairs(
    members: DataFrame,
    block_pairs: Column,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Shuffle each member to its `block_pairs` within its group and return a spanning forest of each pair's matches."""

    def find_edges(batch: pa.RecordBatch) -> tasks.Columns:
        batch = batch.sort_by([("meeting", "ascending"), ("node", "ascending")])
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        node_ids = batch["node"].to_numpy()
        bounds = pairwise(
            [*np.flatnonzero(is_run_start(batch["meeting"].to_numpy())), len(batch)]
        )
        root_indices = [
            start + shingle_sets.between(start, end).linked_to_first(similarity.percent)
            for start, end in bounds
        ]
        root_ids = node_ids[np.concatenate(root_indices)]
        return {
            "node": node_ids[node_ids != root_ids],
            "other": root_ids[node_ids != root_ids],
        }

    assignments = members.select(
        "row", "node", "neighbourhood", explode(block_pairs).alias("meeting")
    )
    assignments = assignments.select(
        "row", "node", xxhash64("neighbourhood", "meeting").alias("meeting")
    )
    assigned_texts = hash_join_narrow(texts, assignments, "row", "inner").drop("row")
    return tasks.map_groups(
        assigned_texts, "meeting", find_edges, "node long, other long"
    )
