"""Test the data structures built inside Spark tasks against pure Python references. No Spark session is required."""

import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    concat_ranges,
    sort_keys,
)
from shelfline.llm.block_max import BlockMaxIndex
from shelfline.llm.fm_index import FmIndex
from shelfline.llm.shingles import ShingleSets
from shelfline.llm.suffix_sorting import sort_in_two_stages
from shelfline.llm.tasks import slice_by_size
from shelfline.llm.texts import NON_SPACE_BYTES, Texts
from shelfline.llm.url_filter import GlobAutomaton
from tests.llm import brute_force

deterministic_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@deterministic_settings
@given(st.lists(st.none() | st.text("aé😀\x00 \n\xa0"), min_size=1))
def test_word_tokenization_and_hashing(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words(
        NON_SPACE_BYTES
    )
    expected = [word.encode() for text in texts for word in brute_force.words(text)]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(words.hashes()))
        == len(set(zip(words.hashes(), expected)))
        == len(set(expected))
    )


def test_word_hashes_avoid_polynomial_hash_collisions():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    assert (
        len(
            set(
                Texts.of(pa.array([thue_morse, complement]))
                .words(NON_SPACE_BYTES)
                .hashes()
            )
        )
        == 2
    )


@deterministic_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1)))
def test_sort_keys_is_stable_for_any_bit_width(keys):
    order, sorted_keys = sort_keys(np.array(keys, np.int64))
    assert order.tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    ) and sorted_keys.tolist() == sorted(keys)


def test_slice_by_size_respects_limit_without_splitting_items():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"a", b"b", b"aaaaa", b"\xff"])).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_two_stage_sort_returns_suffix_and_lcp_arrays(texts):
    suffixes = [
        (text[start:], text_index)
        for text_index, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        len(os.path.commonprefix([suffixes[a][0], suffixes[b][0]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    result = sort_in_two_stages(Texts.of(pa.array(texts)))
    assert result.order.tolist() == suffix_array and result.common.tolist() == [0, *lcp]


@deterministic_settings
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(0, 5), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, phrase, sample_step):
    symbols = [*symbols, 5]
    index = FmIndex(np.array(symbols), sample_step)
    range_start, range_end = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert (
        sorted(index.locate(concat_ranges(range_start, range_end - range_start)))
        == expected
    )


GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "\\*": r"\*",
    "?": "[^/]",
    "a*": "a[^/]*",
    "/**": "/.*",
    "?*": "[^/]+",
}


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5)),
    st.lists(st.text("aé/*", max_size=6)),
)
def test_automaton_finds_first_matching_glob(globs, texts):
    patterns = ["".join(GLOB_TO_REGEX[part] for part in glob) for glob in globs] + [
        ".*"
    ]
    expected = [
        next(i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text))
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(glob) for glob in globs])
    assert (
        automaton.first_matches(Texts.of(pa.array(texts, pa.string()))).tolist()
        == expected
    )


def test_block_max_index_returns_exact_top_k_and_breaks_ties_by_row():
    def to_sparse(matrix: np.ndarray) -> SparseRows:
        return SparseRows(
            lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
            np.nonzero(matrix)[1],
            matrix[matrix > 0],
        )

    rng = np.random.default_rng(1)
    column_densities = 0.7 / np.arange(1, 401)
    rows, queries = (
        rng.integers(1, 5, (n, 400)) * (rng.random((n, 400)) < column_densities) / 4
        for n in (900, 200)
    )
    neighbours, dot_products = BlockMaxIndex(
        to_sparse(rows), 400, block_size=8
    ).nearest(to_sparse(queries), 7)
    all_dot_products = queries @ rows.T
    expected_top_k = np.argsort(-all_dot_products, axis=1, kind="stable")[:, :7]
    assert (
        dot_products == np.take_along_axis(all_dot_products, expected_top_k, axis=1)
    ).all()
    assert (neighbours == np.where(dot_products > 0, expected_top_k, -1)).all()


def test_min_max_hash_is_unbiased_and_has_lower_variance_than_minhash():
    pairs = [
        text for n in range(3000) for text in (f"{n}a {n}b {n}c", f"{n}b {n}c {n}d")
    ]
    signatures = ShingleSets.of(pa.array(pairs), 1).min_max_signatures(32)
    matches = signatures[:, :, 0::2] == signatures[:, :, 1::2]
    assert np.allclose(matches.mean(axis=(1, 2)), 0.5, atol=0.01)
    assert matches[:, :16].mean(axis=(0, 1)).var() < 0.8 * matches[0].mean(axis=0).var()
