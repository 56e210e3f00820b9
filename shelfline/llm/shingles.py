"""Task-local word shingle sets, with min-max hash signatures and exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfline.llm.arrays import (
    factorize,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    row_sums,
)
from shelfline.llm.texts import (
    LOWER_CASE_TABLE,
    NON_SPACE_BYTES,
    Texts,
    mix64,
    span_hashes,
)

_COLUMNS_PER_BATCH = 1024


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set `i` holds the distinct 64-bit hashes `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build each text's set of lower-cased word n-grams.

        A text with at least one word but fewer than `shingle_size` produces a single shingle.
        """
        words = Texts.of(texts).translated(LOWER_CASE_TABLE).words(NON_SPACE_BYTES)
        rows, starts, lengths = words.windows(shingle_size)
        hashes = span_hashes(words.hashes(), starts, starts + lengths)
        first_seen = is_run_start(
            np.maximum.accumulate(factorize(hashes + rows.view(np.uint64))[0])
        )
        return cls(
            hashes[first_seen],
            lengths_to_offsets(np.bincount(rows[first_seen], minlength=len(texts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def between(self, start: int, end: int) -> "ShingleSets":
        """Return the sets from `start` (inclusive) to `end` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def min_max_signatures(self, num_permutations: int) -> np.ndarray:
        """Return signatures of shape (2, num_permutations, number of sets): minima at index 0, maxima at index 1.

        Each matches between two sets with probability equal to their Jaccard similarity, so one permutation gives two
        estimates, whose mean has lower variance than that of two minima (Ji et al., 2013). Empty sets get zeros.
        """
        non_empty = self.sizes > 0
        signatures = np.zeros((2, num_permutations, len(non_empty)), np.uint32)
        values = (self.hashes >> 32).astype(np.uint32)
        starts = self.offsets[:-1][non_empty]
        # The values are already hashed, so multiplying by an odd number is a good enough permutation.
        for i, multiplier in enumerate(
            mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
        ):
            permuted = values * multiplier
            signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
            signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
        return signatures

    def linked_to_first(self, threshold_percent: int) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets share an edge if their Jaccard similarity is at least `threshold_percent`.
        """
        sizes, (shingle_ids, _) = self.sizes, factorize(self.hashes)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        is_candidate = (
            100 * row_sums(is_shared, self.offsets) >= threshold_percent * sizes
        )
        rows = lengths_to_row_indices(sizes)
        mask = is_shared & is_candidate[rows]
        intersections = _compute_intersection_sizes(
            (np.cumsum(is_candidate) - 1)[rows[mask]],
            shingle_ids[mask],
            np.count_nonzero(is_candidate),
        )
        adjacency = 100 * intersections >= threshold_percent * (
            np.add.outer(sizes[is_candidate], sizes[is_candidate]) - intersections
        )
        labels = np.arange(len(sizes))
        labels[is_candidate] = labels[is_candidate][_label_components(adjacency)]
        return labels


def _compute_intersection_sizes(
    rows: np.ndarray, shingle_ids: np.ndarray, row_count: int
) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product. Shingles in exactly the same sets share one column."""
    membership_hashes = np.zeros(shingle_ids.max(initial=0) + 1, np.uint64)
    np.add.at(membership_hashes, shingle_ids, mix64(rows + 1))
    shingle_to_column, _ = factorize(membership_hashes)
    columns = shingle_to_column[shingle_ids]
    weights = np.bincount(shingle_to_column)
    intersections = np.zeros((row_count, row_count))
    for start in range(0, len(weights), _COLUMNS_PER_BATCH):
        batch_weights = weights[start : start + _COLUMNS_PER_BATCH]
        in_batch = (columns - start) // _COLUMNS_PER_BATCH == 0
        incidence = np.zeros((row_count, len(batch_weights)))
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence * batch_weights) @ incidence.T
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
