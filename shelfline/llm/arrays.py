"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + length - 1` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative 64-bit keys, returning the sort indices and the sorted keys.

    `sort` is several times faster than `argsort`, so the index is packed into the key's low bits when both fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the values, returning their 0-based codes and the distinct values in code order."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. Positions index the flat array, and ends are exclusive."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = is_run_start(rows)
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return rows[is_new_span], starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def to_list_array(
    row_indices: np.ndarray, row_count: int, values: pa.Array
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=row_count)), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_struct_lists(
    list_array: pa.ListArray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into row indices and one array per field. Null lists are treated as empty."""
    row_indices = lengths_to_row_indices(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, [field.to_numpy() for field in list_array.flatten().flatten()]


@dataclass(frozen=True)
class SparseRows:
    """Sparse row vectors in CSR format. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, list_array: pa.ListArray) -> "SparseRows":
        """Build sparse rows from an Arrow array with one list of (column, value) structs per row."""
        row_indices, (columns, values) = flatten_struct_lists(list_array)
        return cls(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(list_array))),
            columns,
            values,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return lengths_to_row_indices(np.diff(self.offsets))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list of (column, value) structs per row."""
        return pa.ListArray.from_arrays(
            self.offsets, to_struct_array(column=self.columns, value=self.values)
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def with_unit_length(self, values: np.ndarray) -> "SparseRows":
        """Return rows with the same sparsity pattern and the given values, L2-normalized per row."""
        norms = np.sqrt(row_sums(values * values, self.offsets, values.dtype))
        return SparseRows(
            self.offsets, self.columns, values / np.repeat(norms, np.diff(self.offsets))
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return row_sums(self.values * vector[self.columns], self.offsets, np.float64)
