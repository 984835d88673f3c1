"""Hashed affixes and n-grams of a vocabulary's words, as features for the text classifiers."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from starflow.llm.batches import expand_ranges, to_buffers

# Parallel arrays with one entry per fragment: its word index and its 64-bit hash.
Features = tuple[np.ndarray, np.ndarray]

_PREFIX, _SUFFIX, _NGRAM = 1, 2, 3


class NgramExtractor:
    """Extracts word fragments of up to 7 bytes. Words shorter than the fragment are skipped."""

    def __init__(self, vocabulary: pa.Array):
        self._data, offsets = to_buffers(vocabulary)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        padded = np.concatenate((self._data, np.zeros(8, np.uint8)))
        self._next_eight = np.ndarray(len(self._data) + 1, "<u8", padded, strides=(1,))

    def prefixes(self, size: int) -> Features:
        word_indices = np.flatnonzero(self._sizes >= size)
        return word_indices, self._hash(self._starts[word_indices], size, _PREFIX)

    def suffixes(self, size: int) -> Features:
        word_indices = np.flatnonzero(self._sizes >= size)
        return word_indices, self._hash(
            (self._starts + self._sizes - size)[word_indices], size, _SUFFIX
        )

    def ngrams(self, size: int) -> Features:
        word_indices, starts = expand_ranges(
            self._starts, np.maximum(self._sizes - size + 1, 0)
        )
        return word_indices, self._hash(starts, size, _NGRAM)

    def stems(self, sizes: Iterable[int]) -> Features:
        """Hash each whole word and its prefixes of the given sizes, which may exceed 7 bytes."""
        _, positions = expand_ranges(np.zeros_like(self._sizes), self._sizes)
        byte_hashes = _mix_hash((positions << 8 | self._data).view(np.uint64))
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(byte_hashes)))
        start_sums = prefix_sums[self._starts]
        end_sums = prefix_sums[self._starts + self._sizes]
        parts = [(np.arange(len(start_sums)), ~(end_sums - start_sums))]
        for size in sizes:
            word_indices = np.flatnonzero(self._sizes >= size)
            parts.append(
                (
                    word_indices,
                    prefix_sums[self._starts[word_indices] + size]
                    - start_sums[word_indices],
                )
            )
        return concatenate(parts)

    def _hash(self, starts: np.ndarray, size: int, feature_type: int) -> np.ndarray:
        fragments = self._next_eight[starts] & np.uint64(256**size - 1)
        return _mix_hash(fragments | np.uint64(feature_type << 56))


def concatenate(parts: Iterable[Features]) -> Features:
    word_indices, hashes = zip(*parts)
    return np.concatenate(word_indices), np.concatenate(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    # Both odd multipliers come from the SplitMix64 generator.
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values
