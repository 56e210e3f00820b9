import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from shelfline.llm import hash_arrays, language_model, tasks
from shelfline.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from shelfline.llm.queries import language_model_scores
from shelfline.llm.routed_look_ups import (
    LookupResponses,
    split_into_rounds,
    scanned_alike,
)
from shelfline.scaling.executors import reach
from tests.building import settings, get_shuffle_bytes_written
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_random_ids, generate_text


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (1, {}),
        (2, {}),
        (3, {"mapped_files": 3}),
        (5, {}),
        (3, {"mapped_bytes": 0, "shard_bytes": 400}),
    ],
)
def test_scores_match_reference_kneser_ney(
    spark, documents, tmp_path, monkeypatch, order, layout
):
    monkeypatch.setattr(language_model, "_CHUNK_BYTES", 10_000)
    rng = random.Random(order)
    training = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(rng, rng.randint(0, 80), "a b c d e") for _ in range(150)),
        ]
    )
    train_language_model(
        documents(training),
        f"{tmp_path}/mô hình",
        order,
        **{"shard_bytes": 8000} | layout,
    )

    texts = assign_random_ids(
        [*training.values(), *(generate_text(rng, 30, "a b q") for _ in range(30))]
    )
    scored = score_documents(
        documents(texts), LanguageModel.load(spark, f"{tmp_path}/mô hình")
    )
    reference_model = brute_force.KneserNey(list(training.values()), order)
    expected = {doc_id: reference_model.score(text) for doc_id, text in texts.items()}
    assert dict(collect_sorted_tuples(scored, "doc_id", "score")) == pytest.approx(
        expected, rel=1e-5
    )

    vocabulary = [*(word for (word,) in reference_model.counts[1]), "unknown"]
    for *context, _ in reference_model.grams("a b q"):
        assert sum(
            reference_model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_routed_model_matches_mapped_model_without_shuffling_text(
    at_scale, spark, tmp_path, out
):
    # Use a few very long synthetic words so that shuffled text would far exceed the hashes in size. Two files are identical.
    (input_dir := tmp_path / "texts").mkdir()
    for file_index, rng in enumerate(map(random.Random, [0, 1, 2, 3, 4, 5, 6, 7, 0])):
        texts = [
            f"{generate_text(rng, 8, 'a b c')} {rng.randbytes(100_000).hex()}"
            for _ in range(4)
        ] + [None]
        pq.write_table(
            pa.table({"doc_id": range(5), "text": texts}),
            input_dir / f"{file_index}.parquet",
        )
    docs = spark.read.parquet(str(input_dir))
    shuffle_bytes_before = get_shuffle_bytes_written(spark)

    model = train_language_model(
        docs, f"{out}/routed", shard_bytes=200_000, mapped_bytes=0
    )
    routed_scores = collect_sorted_tuples(
        score_documents(docs, model).selectExpr(
            "doc_id", "zeroifnull(crc32(text))", "n_known", "score"
        )
    )
    assert (
        model.file_bits == 1
        and get_shuffle_bytes_written(spark) - shuffle_bytes_before < 1_000_000
    )

    mapped_scores = score_documents(docs, train_language_model(docs, f"{out}/mapped"))
    expected = collect_sorted_tuples(
        mapped_scores.selectExpr(
            "doc_id", "zeroifnull(crc32(text))", "n_known", "score"
        )
    )
    assert len(routed_scores) == 45 and np.allclose(
        routed_scores, expected, rtol=1e-6, atol=0
    )


def test_only_tables_exceeding_mapped_bytes_are_routed(documents, out, monkeypatch):
    rng = random.Random(0)
    fetched_tables = set()
    original_fetch = LookupResponses.fetch
    docs = documents(
        assign_random_ids([generate_text(rng, 40, "a b c d e") for _ in range(20)])
    )
    mapped_model = train_language_model(docs, out)
    budget_bytes = (
        mapped_model.table(1).stored_bytes() + mapped_model.table(2).stored_bytes()
    )
    monkeypatch.setattr(
        LookupResponses,
        "fetch",
        lambda self, *args: fetched_tables.update(self.tables)
        or original_fetch(self, *args),
    )
    scored = collect_sorted_tuples(
        score_documents(
            docs, replace(mapped_model, routed=True, mapped_bytes=budget_bytes)
        )
    )
    assert fetched_tables == {3} and scored == collect_sorted_tuples(
        score_documents(docs, mapped_model)
    )


def test_responses_fetched_in_rounds_do_not_need_source_table(
    spark, documents, tmp_path, out
):
    def hash_texts(texts: pa.Array) -> np.ndarray:
        return texts.cast(pa.uint64()).to_numpy() << 58

    table = hash_arrays.ShardedHashTable(
        (tmp_path / "table").as_uri(), shard_bits=3, file_bits=2, width=1
    )
    write_partition_sums(
        spark,
        table,
        np.arange(40, dtype=np.uint64) << 58,
        np.arange(40.0).reshape(-1, 1),
    )
    responses = LookupResponses({1: table}, (tmp_path / "answers").as_uri())
    keys = [*range(50), *[17] * 100]
    with scanned_alike(
        documents(assign_random_ids(list(map(str, keys)))).select("text"), out
    ) as texts:
        for lookup_round in split_into_rounds(texts):
            responses.fetch(lookup_round, lambda chunk: {1: hash_texts(chunk)}, 12)
        look_up = replace(
            responses, tables={1: replace(table, folder=(tmp_path / "absent").as_uri())}
        ).look_up
        result = tasks.map_texts(
            texts,
            lambda chunk: {"sum": look_up(1, hash_texts(chunk["text"]))[:, 0]},
            "sum double",
            12,
        )
        assert collect_sorted_tuples(result) == sorted(
            (key if key < 40 else 0,) for key in keys
        )
    assert responses.look_up(1, np.uint64([39, 63, 2]) << 58).ravel().tolist() == [
        39,
        0,
        2,
    ]


def test_partial_sums_omit_default_values(tmp_path):
    hashes = np.random.default_rng(0).integers(1 << 64, size=10_000, dtype=np.uint64)
    table = hash_arrays.ShardedHashTable(
        tmp_path.as_uri(), shard_bits=2, file_bits=1, width=4
    )
    assert pa.table(
        table.partial_sums(hashes, np.ones((len(hashes), 4)))
    ).nbytes < 8 * len(hashes)


def test_model_trained_on_empty_corpus_has_no_known_tokens(documents, out):
    scored = score_documents(
        documents({1: "a b", 2: None}), train_language_model(documents({}), out)
    )
    assert collect_sorted_tuples(
        scored, "n_tokens", "n_known", "score", "perplexity"
    ) == [(1, 0, 0.0, 1.0), (3, 0, 0.0, 1.0)]


def write_partition_sums(
    spark, table: hash_arrays.ShardedHashTable, hashes: np.ndarray, values: np.ndarray
) -> list[int]:
    partitions = (
        pa.table(table.partial_sums(hashes[offset::2], values[offset::2]))
        for offset in (0, 1)
    )
    partial_sums_df = spark.createDataFrame(
        pa.concat_tables(partitions), hash_arrays.PARTIAL_SUMS
    )
    return table.write(partial_sums_df, lambda rows: [len(rows)])


def test_shards_on_remote_storage_are_downloaded_and_memory_mapped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        hash_arrays,
        "reach",
        lambda uri: (fs.SubTreeFileSystem("/", reach(uri)[0]), reach(uri)[1]),
    )
    table = hash_arrays.ShardedHashTable(
        tmp_path.as_uri(), shard_bits=1, file_bits=1, width=1
    )
    hashes = np.uint64([5, 7, 5, 6]) << 20
    write_partition_sums(spark, table, hashes[:3], np.ones((3, 1)))
    assert table.look_up(hashes).ravel().tolist() == [2, 1, 2, 0]


def test_empty_small_and_large_shards_share_a_file(spark, tmp_path):
    # These shard sizes require 1-, 2- and 4-byte row indices. The trailing shards are empty.
    shard_sizes = [3, 0, 70_000, 300, 1, 255, 256, 0, 40]
    rng = np.random.default_rng(0)
    shard_ids = np.repeat(np.arange(len(shard_sizes), dtype=np.uint64), shard_sizes)
    hashes = shard_ids << 60 | rng.integers(
        1 << 60, size=len(shard_ids), dtype=np.uint64
    )
    values = np.arange(1.0, 3 * len(hashes) + 1).reshape(-1, 3)
    table = hash_arrays.ShardedHashTable(
        tmp_path.as_uri(), shard_bits=4, file_bits=1, width=3
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert write_partition_sums(
            spark, table, hashes.repeat(2), values.repeat(2, axis=0)
        ) == [len(hashes)]
    assert len(list(tmp_path.iterdir())) == 2
    assert np.array_equal(table.look_up(hashes), 2 * values)
    assert not table.look_up(rng.integers(1 << 64, size=5000, dtype=np.uint64)).any()


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    def tokenize(text: str) -> list:
        return [*brute_force.words(brute_force.lower(text)), brute_force.END]

    training = {
        doc_id: text
        for doc_id, text in sample_texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    counts = Counter(token for text in training.values() for token in tokenize(text))
    reference_model = brute_force.KneserNey(list(training.values()), 3)
    total_tokens = counts.total()
    rows = collect_dicts(language_model_scores(spark, sample_dir))
    for row in rows:
        token_counts = [
            counts[token] for token in tokenize(sample_texts[row["doc_id"]])
        ]
        unigram_score = sum(
            math.log10((count + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (
            row["held_out"] == (row["doc_id"] not in training)
            and row["train_tokens"] == total_tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (unigram_score, reference_model.score(sample_texts[row["doc_id"]]))
        )
    assert len(rows) == len(sample_texts)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
