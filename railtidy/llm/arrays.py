"""Helpers for ragged NumPy arrays and their Arrow equivalents, used within a single task.

A ragged array is a flat array plus ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds (prefix sums starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def find_row_indices(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the row index for each position in the flat array."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def row_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = bounds[1:] > bounds[:-1]
    sums = np.zeros(len(non_empty), np.result_type(flat, np.int64))
    sums[non_empty] = np.add.reduceat(flat, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous batches whose weight exceeds ``limit`` by at most one row."""
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_bounds(weights)[:-1] // limit)
    )
    return [
        slice(*batch_bounds)
        for batch_bounds in pairwise([*batch_starts.tolist(), len(weights)])
    ]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices. Fast for low-cardinality input."""
    encoded = pa.array(values).dictionary_encode()
    uniques, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return uniques, ranks[encoded.indices.to_numpy()]


def factorize_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of non-negative integers.

    Uses a fast path when each value and its index can be packed into 63 bits.
    """
    index_bits = len(codes).bit_length()
    if int(codes.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(codes, return_inverse=True)
    packed = codes << index_bits
    packed |= np.arange(len(codes))
    packed.sort()
    sorted_codes = packed >> index_bits
    inverse = np.empty(len(codes), np.int32)
    is_run_start = run_start_mask(sorted_codes)
    packed &= (1 << index_bits) - 1
    inverse[packed] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_codes.compress(is_run_start), inverse


def dense_group_ids(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based group ids, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Byte-shuffle values into one row per byte position, so low-entropy bytes compress well."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, row_bytes).T


def from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.stack(planes.reshape(dtype.itemsize, -1), axis=1).ravel().view(dtype)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and row bounds of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    buffers = [None, pa.py_buffer(bounds * flat.itemsize), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_struct_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list-of-structs array from row bounds and one flat array per field."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
    )
