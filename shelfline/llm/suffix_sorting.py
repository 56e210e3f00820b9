"""In-memory suffix array construction for a single shard."""

from dataclasses import dataclass

import numpy as np

from shelfline.llm.arrays import lengths_to_offsets, is_run_start, sort_keys
from shelfline.llm.texts import Texts

# Byte values are incremented by one to reserve 0 as an end-of-text sentinel that sorts first.
_ALPHABET_SIZE = 257


def sort_by_prefix_doubling(keys: np.ndarray, depth: int = 1) -> np.ndarray:
    """Build a suffix array from keys that order the suffixes by at least their first `depth` symbols.

    Each pass doubles the depth and sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(keys)
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        suffixes, bucket_starts, tied = _refine_buckets(slots, suffixes, keys)
        order[slots], rank[suffixes] = suffixes, bucket_starts + 1
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            bucket_starts[tied] * (size + 1) + rank[np.minimum(suffixes + depth, size)]
        )
        depth *= 2
    return order


def _refine_buckets(
    slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffixes sorted by key, the first slot of each suffix's bucket, and the indices of tied suffixes."""
    order, keys = sort_keys(keys)
    is_bucket_start = is_run_start(keys)
    return (
        suffixes[order],
        np.maximum.accumulate(slots * is_bucket_start),
        np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1))),
    )


@dataclass(frozen=True)
class SuffixArray:
    """Generalized suffix array over multiple texts, each terminated by a sentinel that never matches.

    `order` holds positions in the sequence including sentinels, so byte `i` of text `t` is at `offsets[t] + t + i`.
    `common[r]` is the length of the longest common prefix (LCP) of suffixes `order[r]` and `order[r - 1]`.
    """

    order: np.ndarray
    common: np.ndarray


def sort_in_two_stages(texts: Texts) -> SuffixArray:
    """Build a suffix array by sorting the S-type suffixes and inducing the L-type ones (Itoh and Tanaka, 1999)."""
    symbols = np.insert(texts.data.astype(np.uint16) + 1, texts.offsets[1:], 0)
    s_type_mask = _is_s_type(symbols)
    order = _induced_sort(
        symbols, s_type_mask, _radix_sort_suffixes(symbols, np.flatnonzero(s_type_mask))
    )
    return SuffixArray(order, _compute_lcp(symbols, order))


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before the suffix starting one position later.

    The next differing symbol determines the type of a whole run of equal symbols. Sentinels are ordered by position.
    """
    run_starts = np.flatnonzero(is_run_start(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True),
        np.diff(run_starts, append=len(symbols)),
    )


def _radix_sort_suffixes(symbols: np.ndarray, s_positions: np.ndarray) -> np.ndarray:
    """Radix-sort the S-type suffixes up to the next S-type position, then break ties by prefix doubling."""
    padded = np.append(symbols, [0] * 4).astype(np.int64)
    gaps = np.diff(s_positions, append=s_positions[-1])
    is_sentinel = symbols[s_positions] == 0
    ranks = np.cumsum(is_sentinel) - 1
    suffixes = np.flatnonzero(~is_sentinel)
    slots = np.arange(len(suffixes)) + is_sentinel.sum()
    bucket_starts = 0
    depth = 0
    while len(slots):
        keys = bucket_starts
        is_active = True
        starts = s_positions[suffixes] + depth
        width = 2 if depth else 4
        for step in range(width):
            symbol = padded[starts + step] * is_active
            keys = keys * _ALPHABET_SIZE + symbol
            is_active = symbol > 0
        depth += width
        suffixes, bucket_starts, tied = _refine_buckets(slots, suffixes, keys)
        ranks[suffixes] = bucket_starts
        needs_refinement = np.zeros(len(s_positions), bool)
        needs_refinement[bucket_starts[tied][gaps[suffixes[tied]] > depth]] = True
        tied = tied[needs_refinement[bucket_starts[tied]]]
        slots = slots[tied]
        suffixes = suffixes[tied]
        bucket_starts = bucket_starts[tied]
    # For equal symbols, an L-type suffix sorts before an S-type one, so ties are ordered by descending gap.
    return s_positions[
        sort_by_prefix_doubling(ranks * (gaps.max() + 1) + gaps.max() - gaps)
    ]


def _induced_sort(
    symbols: np.ndarray, s_type_mask: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan the buckets in ascending order, inserting each L-type suffix when the scan reaches its successor."""
    bucket_offsets = lengths_to_offsets(np.bincount(symbols, minlength=_ALPHABET_SIZE))
    first_symbols = symbols[sorted_s_suffixes]
    s_bucket_offsets = np.searchsorted(first_symbols, np.arange(_ALPHABET_SIZE + 1))
    order = np.empty(len(symbols), np.int64)
    order[
        np.arange(len(sorted_s_suffixes))
        + (bucket_offsets - s_bucket_offsets)[1:][first_symbols]
    ] = sorted_s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    def induce_predecessors(start: int, end: int) -> None:
        predecessors = order[start:end] - 1
        predecessors = predecessors[~s_type_mask[predecessors]]
        predecessors = predecessors[np.argsort(symbols[predecessors], kind="stable")]
        counts = np.bincount(symbols[predecessors], minlength=_ALPHABET_SIZE)
        order[
            np.arange(len(predecessors))
            + np.repeat(bucket_heads - lengths_to_offsets(counts)[:-1], counts)
        ] = predecessors
        bucket_heads[:] += counts

    for symbol in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[symbol]
        while scan_start < (scan_end := bucket_heads[symbol]):
            induce_predecessors(scan_start, scan_end)
            scan_start = scan_end
        induce_predecessors(scan_start, bucket_offsets[symbol + 1])
    return order


def _compute_lcp(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compute the LCP array, comparing only adjacent suffixes preceded by different symbols or by a sentinel.

    Every other LCP value is one less than that of the previous text position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    preceding_symbols = symbols[order - 1]
    irreducible_ranks = np.flatnonzero(
        is_run_start(preceding_symbols) | (preceding_symbols == 0)
    )[1:]
    suffixes = order[irreducible_ranks]
    neighbours = order[irreducible_ranks - 1]
    match_ends, depth = np.arange(len(symbols)), 0
    while len(suffixes):
        symbol = symbols[depth:][suffixes]
        matching = np.flatnonzero(
            (symbol == symbols[depth:][neighbours]) & (symbol > 0)
        )
        suffixes = suffixes[matching]
        neighbours = neighbours[matching]
        depth = depth + 1
        match_ends[suffixes] = suffixes + depth
    return np.maximum.accumulate(match_ends)[order] - order
