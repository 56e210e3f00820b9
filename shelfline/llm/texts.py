"""Vectorized tokenization and hashing over a UTF-8 buffer. Words are offsets, avoiding per-word Python objects."""

import functools
import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)

_HASH_BASE = 0x9E3779B97F4A7C15
# Long strings can be crafted to collide under any polynomial hash modulo 2^64, so longer words use BLAKE2b.
_LONGEST_POLYNOMIAL_WORD = 127


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
LOWER_CASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous byte buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def translated(self, table: bytes) -> "Texts":
        """Return the texts with each byte mapped through the translation table."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def matches(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to the given `byte_class`."""
        return self.translated(class_table).data.view(bool)

    def words(self, word_bytes: bytes) -> "Words":
        """Tokenize each text into maximal runs of the given `byte_class`."""
        is_word_byte = self.matches(word_bytes)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given spans of `data` removed."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        return Texts(
            self.data[keep_mask], lengths_to_offsets(row_sums(keep_mask, self.offsets))
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word `i` is `data[starts[i]:ends[i]]`, and text `t` has words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @functools.cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_row_indices(self.counts)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_gaps = Texts(
            self.data,
            np.append(np.column_stack((self.starts, self.ends)), len(self.data)),
        )
        return words_and_gaps.to_arrow().take(np.arange(len(self.starts)) * 2)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = span_hashes(self.data, self.starts, self.ends)
        for word_idx in np.flatnonzero(
            self.ends - self.starts > _LONGEST_POLYNOMIAL_WORD
        ):
            digest = hashlib.blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            )
            hashes[word_idx] = int.from_bytes(digest.digest())
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each sliding window of `size` words.

        A shorter text produces a single window if it has at least one word.
        """
        lengths = np.minimum(self.counts, size)
        windows_per_text = np.where(lengths > 0, self.counts - lengths + 1, 0)
        rows = lengths_to_row_indices(windows_per_text)
        return rows, concat_ranges(self.offsets[:-1], windows_per_text), lengths[rows]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `values[start:end]`. The cost is independent of span length."""
    prefix_sums, inverse_powers = _prefix_polynomials(values)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        + (ends - starts).view(np.uint64)
    )


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `length` values, indexed by start position."""
    prefix_sums, inverse_powers = _prefix_polynomials(values)
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return window_sums * inverse_powers[: len(window_sums)]


def _prefix_polynomials(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix sums of `values[i] * BASE^(i + 1)` and the inverse powers that shift a range sum to index 0."""
    powers, inverse_powers = _compute_base_powers(max(len(values).bit_length(), 20))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=prefix_sums[1:])
    return np.cumsum(prefix_sums, out=prefix_sums), inverse_powers


@functools.lru_cache(maxsize=1)
def _compute_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse_powers = (
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers, inverse_powers * _HASH_BASE
