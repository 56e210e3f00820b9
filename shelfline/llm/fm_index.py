"""An FM-index (Ferragina and Manzini, 2000) over the word ids of one shard, with vectorized phrase search."""

import numpy as np

from shelfline.llm.arrays import lengths_to_offsets
from shelfline.llm.suffix_sorting import sort_by_prefix_doubling


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            (self._words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix layout of Claude and Navarro, 2012).

    Nodes split on the least significant bit first, so the leaves are sorted by symbol. A traversal therefore ends at
    a symbol's rank plus the count of all smaller symbols, which is exactly the LF-mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) > 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than the given one, plus the equal ones before the position.

        `symbols` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            go_right = bits.at(positions) if symbols is None else (symbols >> level) & 1
            ones = bits.rank(positions)
            positions = np.where(go_right, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of a sequence of positive integers, with a suffix array sampled at `sample_step`."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        symbols = np.append(symbols, 0)
        suffix_array = sort_by_prefix_doubling(
            symbols * (symbols.max() + 1) + np.append(symbols[1:], 0), depth=2
        )
        is_sampled = suffix_array % sample_step == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols.astype(np.int32)[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Find the suffix array range of each phrase `symbols[start:start + length]` by backward search.

        The result holds the start rows and the exclusive end rows. A symbol below 1 never matches.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._size
        active, matched_length = np.arange(len(starts)), 0
        while len(active):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            bounds[:, active] = low, high = self._transform.sorted_rank(
                bounds[:, active], symbol
            ) * (symbol > 0)
            active = active[(low < high) & (lengths[active] > matched_length)]
        return bounds

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, following the LF-mapping to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
