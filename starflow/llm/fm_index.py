"""An FM-index over one shard's words, with vectorized search for many phrases at once."""

import numpy as np

from starflow.llm.batches import sizes_to_offsets

# Suffix array sampling interval. Other positions are recovered by LF-mapping back to a sampled one.
_SAMPLE_RATE = 8


class FmIndex:
    """An FM-index over non-negative ``symbols``, which must end in a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        symbol_bits = max(int(symbols.max()).bit_length(), 1)
        suffix_array = _build_suffix_array(symbols, symbol_bits)
        is_sampled = suffix_array % _SAMPLE_RATE == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

        # The wavelet tree of the Burrows-Wheeler transform is stored level by level, lowest bit
        # first. Below the last level the symbols are sorted, so one descent is one LF-mapping step.
        self._levels = []
        level_symbols = symbols[suffix_array - 1].astype(np.uint32)
        for bit in range(symbol_bits):
            is_set = level_symbols & (1 << bit) != 0
            self._levels.append(_BitVector(is_set))
            level_symbols = np.concatenate(
                (level_symbols.compress(~is_set), level_symbols.compress(is_set))
            )

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count for each ``symbols[end - size : end]``.

        A negative symbol represents one that is not in the index.
        """
        unknown_before = sizes_to_offsets(symbols >> len(self._levels) != 0)
        active = np.flatnonzero(unknown_before[ends] == unknown_before[ends - sizes])
        n_matched = 0
        bounds = np.zeros((2, len(ends)), np.int64)
        bounds[1, active] = self._sampled.size
        while len(active):
            n_matched += 1
            query_symbols = symbols[ends[active] - n_matched]
            rows = bounds[:, active]
            for bit, level in enumerate(self._levels):
                rows = level.descend(rows, query_symbols >> bit & 1)
            bounds[:, active] = rows
            active = active[(rows[0] < rows[1]) & (sizes[active] > n_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix in the indexed symbols."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_RATE):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for level in self._levels:
                rows = level.descend(rows, level.get(rows))
        return positions


class _BitVector:
    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        self._words = np.zeros(self.size // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
            != 0
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, which holds all the zeros followed by all the ones."""
        ranks = self.rank(positions)
        return np.where(
            bits, self.size - self._ones_before[-1] + ranks, positions - ranks
        )


def _build_suffix_array(symbols: np.ndarray, symbol_bits: int) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    n_symbols = len(symbols)
    prefix_len = 63 // symbol_bits
    padded = np.pad(symbols.astype(np.int64), (0, prefix_len))
    keys = np.zeros(n_symbols, np.int64)
    for start in range(prefix_len):
        keys = keys << symbol_bits | padded[start : start + n_symbols]
    suffix_array = np.empty(n_symbols, np.int64)
    ranks = np.empty(n_symbols, np.int64)
    rows = tied = np.arange(n_symbols)
    while len(rows):
        order = np.argsort(keys)
        suffix_array[rows] = tied = tied[order]
        is_run_start = np.diff(keys[order], prepend=-1) != 0
        ranks[tied] = np.maximum.accumulate(rows * is_run_start)
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        rows = rows.compress(still_tied)
        tied = tied.compress(still_tied)
        keys = ranks[tied] * n_symbols + ranks[tied + prefix_len]
        prefix_len *= 2
    return suffix_array
