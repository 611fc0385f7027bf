"""Elias-Fano encoding of sorted integers, with random access.

Each value takes about 2 + log2(max / count) bits. Its low bits are bit-packed and its high bits are
unary-coded: the value at index ``i`` sets bit ``high + i`` of a bit vector. Decoding runs a select
query for the ``i``-th set bit, scanning from the preceding sample (Elias 1974; Vigna, WSDM 2013).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_INTERVAL = 256

# Header fields: value count, low bits per value, and the lengths of the three arrays.
_HEADER_FORMAT = "<IBIII"


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, with a padding word so that a read can always span two."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of up to 2^30 unsigned 64-bit integers."""

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not decrease")
        mean_gap = int(values.max(initial=0)) // max(len(values), 1)
        low_width = max(mean_gap.bit_length() - 1, 0)
        set_bits = (values >> low_width).astype(np.int64) + np.arange(len(values))
        unary = np.zeros(set_bits.max(initial=0) + 1, bool)
        unary[set_bits] = True
        lows = _words(_unpack_bits(values)[:, :low_width])
        return cls(
            len(values),
            low_width,
            lows,
            _words(unary),
            set_bits[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def read(cls, source: BinaryIO) -> EliasFano:
        header = source.read(struct.calcsize(_HEADER_FORMAT))
        count, low_width, n_lows, n_highs, n_samples = struct.unpack(
            _HEADER_FORMAT, header
        )
        lows = np.frombuffer(source.read(8 * n_lows), "<u8", n_lows)
        highs = np.frombuffer(source.read(8 * n_highs), "<u8", n_highs)
        samples = np.frombuffer(source.read(4 * n_samples), "<u4", n_samples)
        return cls(count, low_width, lows, highs, samples)

    def to_bytes(self) -> bytes:
        arrays = (self.lows, self.highs, self.samples)
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_width, *map(len, arrays)
        )
        return header + b"".join(array.tobytes() for array in arrays)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions without decoding the whole sequence."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values")
        high = (self._select(positions) - positions).astype(np.uint64)
        return (high << self.low_width) | self._low_bits(positions)

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(positions.astype(np.uint64) * self.low_width, 64)
        bits = (self.lows[word_idx] >> shift) | (
            self.lows[word_idx + 1] << 1 << (63 - shift)
        )
        return bits & np.uint64((1 << self.low_width) - 1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each given rank."""
        sample_idx, remaining = np.divmod(ranks, _SAMPLE_INTERVAL)
        word_idx, shift = np.divmod(self.samples[sample_idx].astype(np.uint64), 64)
        current = self.highs[word_idx] >> shift << shift
        active = np.flatnonzero(remaining >= np.bitwise_count(current))
        while len(active):
            remaining[active] -= np.bitwise_count(current[active])
            word_idx[active] += 1
            current[active] = self.highs[word_idx[active]]
            active = active[remaining[active] >= np.bitwise_count(current[active])]
        rank_reached = (
            _unpack_bits(current).cumsum(axis=1, dtype=np.uint8) > remaining[:, None]
        )
        return 64 * word_idx.astype(np.int64) + rank_reached.argmax(axis=1)
