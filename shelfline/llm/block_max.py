"""Exact nearest neighbours by dot product, using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from shelfline.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    sort_keys,
)
from shelfline.llm.tasks import slice_by_size

# Scores are rounded to this many decimal places so that floating-point summation order cannot break a tie.
DECIMAL_PLACES = 12

_POSTINGS_PER_BATCH = 2_000_000
_ROUNDING_TOLERANCE = 1e-9
# A term's postings are stored densely if it occurs in at least this fraction of the rows and this many rows.
_DENSE_SHARE, _DENSE_ROWS = 1 / 64, 8


class BlockMaxIndex:
    """Inverted index over rows of positive values, with a posting list and a maximum per term and block of rows.

    The maxima give an upper bound on the score of any row in a block. A query visits blocks in descending order of
    bound and prunes those that cannot reach its current k-th best score, so it helps to keep similar rows adjacent.
    Frequent terms are stored as a dense matrix per block, since a matrix product is much faster than traversing
    their posting lists.
    """

    def __init__(self, vectors: SparseRows, width: int, block_size: int = 128):
        self._block_size = block_size
        self._blocks = len(vectors) // block_size + 1
        is_frequent = np.bincount(vectors.columns, minlength=width) >= max(
            _DENSE_SHARE * len(vectors), _DENSE_ROWS
        )
        self._frequent_number = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        self._frequent_maxima = np.zeros((np.count_nonzero(is_frequent), self._blocks))
        self._matrices = []
        for block, start in enumerate(range(0, len(vectors) + 1, block_size)):
            matrix = self._frequent_part(
                vectors.take(np.arange(start, min(start + block_size, len(vectors))))
            ).T
            self._frequent_maxima[:, block] = matrix.max(axis=1, initial=0)
            block_terms = np.flatnonzero(self._frequent_maxima[:, block])
            self._matrices.append((block_terms, matrix[block_terms]))

        is_rare = ~is_frequent[vectors.columns]
        rows = vectors.rows[is_rare]
        order, keys = sort_keys(
            vectors.columns[is_rare].astype(np.int64) * self._blocks
            + rows // block_size
        )
        starts = np.flatnonzero(is_run_start(keys))
        self._places = (rows % block_size)[order]
        self._values = vectors.values[is_rare][order]
        terms, self._block_of_list = np.divmod(keys[starts], self._blocks)
        self._first_list = lengths_to_offsets(np.bincount(terms, minlength=width))
        self._offsets = np.append(starts, len(keys))
        self._maxima = np.maximum.reduceat(self._values, starts)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of the `k` highest positive dot products for each query.

        Ties go to the lower row index. Unfilled slots have row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        starts, ends = (
            self._offsets[self._first_list[queries.columns + shift]] for shift in (0, 1)
        )
        costs = (
            row_sums(ends - starts, queries.offsets)
            + len(self._frequent_maxima)
            + self._blocks * self._block_size
        )
        for batch in slice_by_size(costs, _POSTINGS_PER_BATCH):
            self._search(
                queries.take(np.arange(batch.start, batch.stop)),
                rows[batch],
                scores[batch],
            )
        return rows, scores

    def _frequent_part(self, vectors: SparseRows) -> np.ndarray:
        dense_ids = self._frequent_number[vectors.columns]
        matrix = np.zeros((len(vectors), len(self._frequent_maxima)))
        matrix[vectors.rows[dense_ids >= 0], dense_ids[dense_ids >= 0]] = (
            vectors.values[dense_ids >= 0]
        )
        return matrix

    def _search(
        self, queries: SparseRows, top_rows: np.ndarray, top_scores: np.ndarray
    ) -> None:
        first_lists = self._first_list[queries.columns]
        dense_queries = self._frequent_part(queries)
        list_counts = self._first_list[queries.columns + 1] - first_lists
        list_ids = concat_ranges(first_lists, list_counts)
        entries = lengths_to_row_indices(list_counts)
        weights = queries.values[entries]
        pair_ids = (
            self._block_of_list[list_ids] * len(top_scores) + queries.rows[entries]
        )
        bounds = (dense_queries @ self._frequent_maxima).T
        bounds = bounds + np.bincount(
            pair_ids, weights * self._maxima[list_ids], bounds.size
        ).reshape(bounds.shape)
        block_ranks = np.argsort(np.argsort(-bounds, axis=0), axis=0)

        num_visited, is_candidate = 0, bounds > 0
        while (
            is_active := is_candidate
            & (block_ranks >= num_visited)
            & (block_ranks <= 4 * num_visited)
        ).any():
            blocks, query_ids = np.nonzero(is_active)
            selected = np.flatnonzero(is_active.ravel()[pair_ids])
            lengths = (
                self._offsets[list_ids[selected] + 1]
                - self._offsets[list_ids[selected]]
            )
            postings = concat_ranges(self._offsets[list_ids[selected]], lengths)
            slots = (
                np.repeat(
                    (np.cumsum(is_active) - 1)[pair_ids[selected]] * self._block_size,
                    lengths,
                )
                + self._places[postings]
            )
            term_scores = np.repeat(weights[selected], lengths) * self._values[postings]
            scores = (
                np.bincount(slots, term_scores, len(query_ids) * self._block_size)
                .astype(float)
                .reshape(len(query_ids), -1)
            )
            for block in np.unique(blocks):
                (block_terms, matrix), block_slice = self._matrices[block], slice(
                    *np.searchsorted(blocks, (block, block + 1))
                )
                scores[block_slice, : matrix.shape[1]] += (
                    dense_queries[query_ids[block_slice]].take(block_terms, axis=1)
                    @ matrix
                )

            _update_top_k(
                top_rows, top_scores, query_ids, blocks * self._block_size, scores
            )
            num_visited = 4 * num_visited + 1
            is_candidate = is_candidate & (
                bounds + _ROUNDING_TOLERANCE >= top_scores[:, -1]
            )


def _update_top_k(
    top_rows: np.ndarray,
    top_scores: np.ndarray,
    query_ids: np.ndarray,
    block_starts: np.ndarray,
    block_scores: np.ndarray,
) -> None:
    k = top_scores.shape[1]
    thresholds = top_scores[query_ids, -1]
    if k < block_scores.shape[1]:
        thresholds[thresholds == 0] = np.partition(block_scores[thresholds == 0], -k)[
            :, -k
        ]
    pairs, row_offsets = np.nonzero(
        block_scores > np.maximum(thresholds - _ROUNDING_TOLERANCE, 0)[:, None]
    )
    filled = np.nonzero(top_scores)
    query_ids = np.concatenate((filled[0], query_ids[pairs]))
    rows = np.concatenate((top_rows[filled], block_starts[pairs] + row_offsets))
    scores = np.concatenate(
        (top_scores[filled], block_scores[pairs, row_offsets].round(DECIMAL_PLACES))
    )
    order = np.lexsort((rows, -scores, query_ids))
    ranks = concat_ranges(0, np.bincount(query_ids))
    order, ranks = order[ranks < k], ranks[ranks < k]
    top_rows[query_ids[order], ranks], top_scores[query_ids[order], ranks] = (
        rows[order],
        scores[order],
    )
