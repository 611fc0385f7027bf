"""Vectorized 64-bit hashing of byte strings, and a lookup table for the hashes."""

from __future__ import annotations

import numpy as np

from railtidy.llm.arrays import lengths_to_bounds, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    extended = prefix_hashes * GOLDEN_RATIO_64
    extended += element_hashes
    return extended


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian ``uint64`` at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data``. Spans must be non-empty."""
    words = sliding_uint64(data)

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = words[offsets] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(extend(remaining_bytes.view(np.uint64), chunks))

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) >> 3
    span_idx = np.repeat(long_idx, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
    )
    hashes[long_idx] += np.add.reduceat(
        tail_hashes, lengths_to_bounds(n_tail_chunks)[:-1]
    )
    return hashes


class KeyTable:
    """A table of distinct hashes, with a bitmap prefilter that skips the search for most misses."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        prefix_bits = min(len(keys).bit_length() + 5, 25)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending positions of the hashes found in the table, and their key indices."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        candidates = hashes[positions]
        sorted_idx = np.minimum(
            np.searchsorted(self._sorted, candidates), len(self._sorted) - 1
        )
        is_match = self._sorted[sorted_idx] == candidates
        return positions[is_match], self._order[sorted_idx[is_match]]
