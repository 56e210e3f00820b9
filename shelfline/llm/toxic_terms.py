"""Term counts and per-term toxicity estimates for the toxicity model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.arrays import (
    SparseRows,
    factorize,
    lengths_to_offsets,
    is_run_start,
    sigmoid,
)
from shelfline.llm.shingles import ShingleSets
from shelfline.llm.texts import ALPHANUMERIC_BYTES, Texts

# Assumed probability that a text containing an abusive word is toxic.
_ABUSIVE_SHARE = 0.95
# Words sharing a prefix of this many bytes may be variants of one word, each too rare to score individually.
_SHARED_PREFIX_LENGTHS = range(4, 9)
_NUM_ITERATIONS = 30


def count_words(texts: pa.Array) -> tuple[SparseRows, pa.Array]:
    """Return a sparse document-term count matrix and its vocabulary.

    Words are lowercased runs of letters, digits and non-ASCII characters.
    """
    words = Texts.of(pc.utf8_lower(texts)).words(ALPHANUMERIC_BYTES)
    term_ids, vocabulary = factorize(words.to_arrow())
    doc_term_keys = np.sort(words.rows << 32 | term_ids)
    run_starts = np.flatnonzero(is_run_start(doc_term_keys))
    offsets = lengths_to_offsets(
        np.bincount(doc_term_keys[run_starts] >> 32, minlength=len(texts))
    )
    return (
        SparseRows(
            offsets,
            doc_term_keys[run_starts].astype(np.int32),
            np.diff(run_starts, append=len(doc_term_keys)),
        ),
        vocabulary,
    )


def is_first_occurrence(chunks: list[pa.Array]) -> np.ndarray:
    """Return a mask of the texts that differ from all earlier texts in each of four min-max shingle hashes."""
    signatures = np.hstack(
        [
            ShingleSets.of(texts, 5).min_max_signatures(2).reshape(4, len(texts))
            for texts in chunks
        ]
    )
    return np.all(
        [
            is_run_start(np.maximum.accumulate(factorize(hashes)[0]))
            for hashes in signatures
        ],
        axis=0,
    )


def blame(
    vocabulary: pa.Array, term_counts: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each word is abusive, given the labels of the texts containing it.

    Harmless words are assumed to occur in toxic texts at the base rate across all words. The prior is estimated by
    expectation maximization. A word with a non-negative log-likelihood ratio uses the pooled ratio of the words
    sharing its prefix if that is higher.
    """
    doc_freqs, toxic_doc_freqs = (
        np.bincount(term_counts.columns, weights, len(vocabulary))
        for weights in (None, labels[term_counts.rows])
    )
    base_rate = toxic_doc_freqs.sum() / max(doc_freqs.sum(), 1)
    if not 0 < base_rate < _ABUSIVE_SHARE:
        return np.zeros(len(vocabulary))
    toxic_weight = np.log(_ABUSIVE_SHARE / base_rate)
    clean_weight = np.log((1 - base_rate) / (1 - _ABUSIVE_SHARE))
    pooled_llr = term_llr = (
        toxic_doc_freqs * toxic_weight - (doc_freqs - toxic_doc_freqs) * clean_weight
    )

    prior_log_odds = -np.log(len(vocabulary))
    recurring_llr = term_llr[doc_freqs > 1]
    for _ in range(_NUM_ITERATIONS):
        expected_abusive = sigmoid(recurring_llr + prior_log_odds).sum()
        prior_log_odds = np.log(
            (expected_abusive + 1) / (len(vocabulary) - expected_abusive + 1)
        )
    for prefix_length in _SHARED_PREFIX_LENGTHS:
        prefix_ids, _ = factorize(pc.binary_slice(vocabulary, 0, prefix_length))
        pooled_llr = np.maximum(
            pooled_llr,
            np.where(
                term_llr >= 0, np.bincount(prefix_ids, term_llr)[prefix_ids], term_llr
            ),
        )
    return sigmoid(pooled_llr + prior_log_odds)
