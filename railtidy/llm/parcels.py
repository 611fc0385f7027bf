"""Compress runs of NumPy records into binary values so Spark shuffles only a few bytes per record.

Each field is stored in its own block, so readers can skip it. A field that is mostly zero, or
mostly unchanged from the previous record, is encoded as a bitmap of the exceptions plus their
values. Values are split into byte planes, with the ascending sort key delta-encoded first. Byte
strings are compressed as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from railtidy.llm.arrays import lengths_to_bounds, to_byte_planes

_SORT_KEY_FIELD = "key"
_ALL, _NON_ZERO, _CHANGED = range(3)

# Byte distributions vary widely between planes, so planes longer than this get their own zstd block.
_SHORT_PLANE_BYTES = 300


def _split_fields(values: np.ndarray) -> list[tuple[np.ndarray, bool]]:
    names = values.dtype.names
    return (
        [(values[n], n == _SORT_KEY_FIELD) for n in names]
        if names
        else [(values, False)]
    )


def _is_byte_string(field: np.ndarray) -> bool:
    return field.ndim > 1 and field.dtype == np.uint8


def _choose_encoding(field: np.ndarray, bounds: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the encoding to use for a field and a mask of the values to store."""
    record_axes = tuple(range(1, field.ndim))
    non_zero = field.any(record_axes)
    changed = np.ones(len(field), bool)
    changed[1:] = (field[1:] != field[:-1]).any(record_axes)
    changed[bounds[:-1]] = True
    encoding, mask = min(
        (_NON_ZERO, non_zero), (_CHANGED, changed), key=lambda option: option[1].sum()
    )
    # For values of one or two bytes, a bitmap only saves space if it eliminates nearly all of them.
    is_wide = field.ndim > 1 or field.max(initial=0) > 1 << 32
    use_bitmap = mask.sum() < (0.9 if is_wide else 0.1) * len(field)
    return (encoding, mask) if use_bitmap else (_ALL, np.ones_like(mask))


def _pack_field(
    field: np.ndarray, is_sorted: bool, bounds: np.ndarray
) -> Iterator[bytes]:
    field, compressor = np.ascontiguousarray(field), zstandard.ZstdCompressor(1)
    if _is_byte_string(field):
        rows = (field[start:stop] for start, stop in pairwise(bounds))
        yield from (
            len(row).to_bytes(4) + compressor.compress(row.ravel()) for row in rows
        )
        return
    encoding, mask = _choose_encoding(field, bounds)
    values, value_bounds = field, bounds
    if encoding != _ALL:
        values = field.compress(mask, axis=0)
        value_bounds = lengths_to_bounds(mask)[bounds]
    if is_sorted:
        row_starts = value_bounds[value_bounds < len(values)]
        values, base_values = np.diff(values, prepend=values[:1]), values[row_starts]
        values[row_starts] = base_values
    elif values.dtype == np.int64:
        # Zigzag-encode so that small negative numbers also have zero high bytes.
        values = values << 1 ^ values >> 63
    planes = np.ascontiguousarray(to_byte_planes(values))
    used_planes = planes.any(axis=1)
    planes = planes[used_planes]
    header = bytes([encoding, *np.packbits(used_planes)])
    for (start, stop), (first, last) in zip(
        pairwise(bounds.tolist()), pairwise(value_bounds)
    ):
        row_planes = planes[:, first:last]
        bitmap = np.packbits(mask[start:stop]).tobytes() if encoding != _ALL else b""
        stream = compressor.compressobj(len(header) + len(bitmap) + row_planes.size)
        parts = [(stop - start).to_bytes(4)]
        for section in (
            header + bitmap,
            *(
                row_planes
                if last - first > _SHORT_PLANE_BYTES
                else [row_planes.ravel()]
            ),
        ):
            parts += [
                stream.compress(section),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        yield b"".join([*parts, stream.flush()])


def _unpack_block(data: np.ndarray, is_sorted: bool, out: np.ndarray) -> None:
    if _is_byte_string(out):
        out[:] = data.reshape(out.shape)
        return
    n_planes, encoding = out[:1].nbytes, data[0]
    sizes = (1, -(-n_planes // 8), -(-len(out) // 8) * (encoding != _ALL))
    _, used_planes, mask, payload = np.split(data, np.cumsum(sizes))
    used_planes = np.flatnonzero(np.unpackbits(used_planes))
    mask = np.unpackbits(mask)[: len(out)]
    n_values = len(out) if encoding == _ALL else np.count_nonzero(mask)
    values = np.zeros((n_values, *out.shape[1:]), out.dtype)
    to_byte_planes(values)[used_planes] = payload.reshape(len(used_planes), n_values)
    if is_sorted:
        values = values.cumsum()
    elif values.dtype == np.int64:
        values = (values.view(np.uint64) >> 1).view(np.int64) ^ -(values & 1)
    if encoding == _NON_ZERO:
        out[np.flatnonzero(mask)] = values
    elif encoding == _CHANGED:
        out[:] = values.take(mask.cumsum(dtype=np.int64) - 1, axis=0)
    else:
        out[:] = values


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each non-empty row of records as a list of compressed blocks, one per field."""
    blocks = zip(*(_pack_field(*field, bounds) for field in _split_fields(values)))
    return pa.array(list(blocks), pa.list_(pa.binary()))


def unpack(packed: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode any rows produced by :func:`pack` into their records and row bounds."""
    rows = packed.to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    bounds = lengths_to_bounds([int.from_bytes(blocks[0][:4]) for blocks in rows])
    values = np.zeros(bounds[-1], dtype)
    for (start, stop), blocks in zip(pairwise(bounds.tolist()), rows):
        for (field, is_sorted), block in zip(_split_fields(values[start:stop]), blocks):
            _unpack_block(
                np.frombuffer(decompress(block[4:]), np.uint8), is_sorted, field
            )
    return values, bounds
