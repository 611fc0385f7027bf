"""Column-wise suffix sorting for a collection of short strings.

Iterating from the last column to the first, each round inserts one suffix per string into the
collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array (Bauer, Cox,
Rosone and Sciortino, WABI 2012). A shorter string is included once its end column is reached. Both
arrays are stored in one file at two bytes per suffix, which each round reads sequentially while
writing the next version. Suffixes are never compared directly: a suffix's position and its LCP
with its neighbours are derived from the position of the suffix that is one symbol shorter.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np
from pyarrow.fs import FileSystem, SubTreeFileSystem

from railtidy.llm.arrays import lengths_to_bounds

# Sentinel that pads the strings and precedes each one in the BWT. Never occurs in valid UTF-8.
END = 0xFF

CHUNK_ENTRIES = 1 << 17


class SortedSuffixes(NamedTuple):
    """Sorted suffixes: string index, offset in that string, and LCP with the previous suffix."""

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray


class _Insertion(NamedTuple):
    """The row indices of one round's new suffixes, in ascending order, and its LCP updates."""

    rows: np.ndarray
    strings: np.ndarray
    changed_rows: np.ndarray
    changed_to: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for mostly ascending ranges; 255 if empty."""
    values = np.append(values, np.uint8(255))
    long_ranges = np.flatnonzero(stops - starts > 1)[::-1]
    minima = values.take(starts)
    # In reverse order, ``reduceat`` sees the gaps between ranges as empty and does not scan them.
    range_bounds = np.stack([starts[long_ranges], stops[long_ranges]], axis=1).ravel()
    minima[long_ranges] = np.minimum.reduceat(values, range_bounds)[::2]
    return minima


class _InsertionBuilder:
    """Builds the next round's insertion incrementally from the current round's BWT and LCP chunks.

    Suffixes that start with a given symbol are ordered like that symbol's occurrences in the BWT.
    The LCP of two adjacent ones is one more than the minimum LCP between those occurrences.
    """

    def __init__(self, first_rows: np.ndarray) -> None:
        self._next_row = first_rows
        self._least_since = np.full(256, -1)
        self._grown: list[tuple[np.ndarray, ...]] = []
        self._changed: list[tuple[np.ndarray, ...]] = []

    def see(
        self,
        bwt: np.ndarray,
        common: np.ndarray,
        inserted_mask: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Process one chunk of the BWT and its LCP values (``common``).

        ``inserted_mask`` marks the newly inserted suffixes, and ``string_ids`` holds their string
        indices, sorted by BWT symbol.
        """
        order = np.argsort(bwt, kind="stable")
        bucket_ends = np.searchsorted(
            bwt, np.arange(256, dtype=np.uint8), "right", order
        )
        counts = np.diff(bucket_ends, prepend=0)
        symbols = np.flatnonzero(counts)
        row_offsets = self._next_row - bucket_ends + counts
        bucket_starts = (bucket_ends - counts)[symbols]

        is_new = inserted_mask.take(order, mode="wrap")
        is_affected = is_new.copy()
        is_affected[1:] |= is_new[:-1]
        # A symbol's first occurrence in this chunk may follow one inserted in an earlier chunk.
        is_affected[bucket_starts] = True
        ranks = np.flatnonzero(is_affected)
        positions = order.take(ranks)
        first_indices = np.searchsorted(ranks, bucket_starts)
        range_starts = order.take(ranks - 1) + 1
        range_starts[first_indices] = 0
        min_lcp = _range_minima(common, range_starts, positions + 1).astype(np.int16)
        min_lcp[first_indices] = np.minimum(
            min_lcp[first_indices], self._least_since[symbols]
        )
        row_symbols = bwt.take(positions)
        rows = ranks + row_offsets.take(row_symbols)

        non_sentinel = slice(np.searchsorted(row_symbols, np.uint8(END)))
        extended = np.flatnonzero(is_new.take(ranks[non_sentinel]))
        self._grown.append(
            (
                row_symbols.take(extended),
                rows.take(extended),
                string_ids[: len(extended)],
            )
        )
        self._changed.append(
            (row_symbols[non_sentinel], rows[non_sentinel], min_lcp[non_sentinel] + 1)
        )

        self._next_row += counts
        np.minimum(self._least_since, common.min(), out=self._least_since)
        range_stops = np.full(len(symbols), len(bwt))
        self._least_since[symbols] = _range_minima(
            common, order[bucket_ends[symbols] - 1] + 1, range_stops
        )

    def insertion(self, empty_suffixes: _Insertion) -> _Insertion:
        """Return the next insertion: ``empty_suffixes``, then the extended suffixes by symbol."""
        columns = []
        for chunks in (self._grown, self._changed):
            symbols, *value_columns = map(np.concatenate, zip(*chunks))
            order = np.argsort(symbols, kind="stable")
            columns += [column.take(order) for column in value_columns]
        return _Insertion(*map(np.concatenate, zip(empty_suffixes, columns)))


def _empty_suffix_insertion(lengths: np.ndarray, column: int) -> _Insertion:
    """Return the empty suffixes of the strings that end at ``column``, ordered by string index."""
    active_ids = np.flatnonzero(lengths >= column)
    rows = np.flatnonzero(lengths[active_ids] == column)
    return _Insertion(rows, active_ids[rows], rows, np.zeros(len(rows), np.int16))


def _apply_insertion(
    reader: BinaryIO,
    size: int,
    insertion: _Insertion,
    symbols: np.ndarray,
    builder: _InsertionBuilder,
) -> Iterator[np.ndarray]:
    """Merge an insertion into the previous round's entries, yielding ``size`` entries in chunks.

    Each entry stores the BWT symbol in its low byte and the LCP in its high byte.
    """
    for start in range(0, size, CHUNK_ENTRIES):
        chunk_bounds = (start, min(start + CHUNK_ENTRIES, size))
        inserts = slice(*np.searchsorted(insertion.rows, chunk_bounds))
        updates = slice(*np.searchsorted(insertion.changed_rows, chunk_bounds))
        positions = insertion.rows[inserts] - start
        entries = np.empty(chunk_bounds[1] - start, "<u2")
        is_new = np.zeros(chunk_bounds[1] - start, bool)
        entries[positions], is_new[positions] = symbols[inserts], True
        entries[~is_new] = np.frombuffer(
            reader.read(2 * (len(entries) - len(positions))), "<u2"
        )
        lcp = entries.view(np.uint8)[1::2]
        lcp[insertion.changed_rows[updates] - start] = insertion.changed_to[updates]
        string_ids = insertion.strings[inserts].take(
            np.argsort(symbols[inserts], kind="stable")
        )
        builder.see(
            entries.astype(np.uint8),
            (entries >> 8).astype(np.uint8),
            is_new,
            string_ids,
        )
        yield entries


def _extract_long_suffixes(
    entries: np.ndarray, whole: _Insertion, lengths: np.ndarray, min_length: int
) -> SortedSuffixes:
    """Extract the suffixes of at least ``min_length`` bytes from the final BWT.

    Starts at the rows of the full strings (``whole``) and follows the inverse LF mapping to
    successively shorter suffixes: after the empty suffixes, the n-th row maps to the n-th entry
    in symbol order.
    """
    inverse_lf = np.argsort(entries.astype(np.uint8), kind="stable")
    rows = whole.rows
    string_ids = whole.strings
    batches = []
    while len(rows):
        is_long = lengths[string_ids] - len(batches) >= min_length
        rows = rows[is_long]
        string_ids = string_ids[is_long]
        batches.append((rows, string_ids, np.full(len(rows), len(batches))))
        rows = inverse_lf[rows - len(lengths)]
    rows, string_ids, offsets = map(np.concatenate, zip(*batches))
    order = np.argsort(rows)
    return SortedSuffixes(string_ids[order], offsets[order], entries[rows[order]] >> 8)


@contextmanager
def _task_temp_dir(parent_uri: str) -> Iterator[FileSystem]:
    """Create a temporary directory unique to this task attempt and delete it on exit."""
    fs, parent_dir = FileSystem.from_uri(parent_uri)
    temp_dir = f"{parent_dir}/railtidy-bwt-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)


def sort_suffixes(
    strings: np.ndarray, min_length: int, work_uri: str
) -> SortedSuffixes:
    """Return the sorted suffixes of at least ``min_length`` bytes (``min_length`` must be >= 1).

    ``strings`` has one row of under 255 bytes per string, padded with ``END``. Intermediate files
    are written to a temporary directory under ``work_uri``. The returned ``common`` is the LCP
    with the preceding suffix of any length, including those shorter than ``min_length``.
    """
    lengths = (strings != END).sum(axis=1)
    symbol_counts = np.zeros(256, np.int64)
    preceding_symbols = np.vstack([np.full(len(strings), END, np.uint8), strings.T])
    next_insertion = _empty_suffix_insertion(lengths, lengths.max())
    with _task_temp_dir(work_uri) as temp_fs:
        temp_fs.open_output_stream(str(lengths.max() + 1)).close()
        for column in range(lengths.max(), -1, -1):
            insertion, symbols = next_insertion, preceding_symbols[column].take(
                next_insertion.strings
            )
            symbol_counts += np.bincount(symbols, minlength=256)
            builder = _InsertionBuilder(
                (lengths >= column - 1).sum() + lengths_to_bounds(symbol_counts)[:-1]
            )
            with (
                temp_fs.open_input_file(str(column + 1)) as reader,
                temp_fs.open_output_stream(str(column)) as writer,
            ):
                for entries in _apply_insertion(
                    reader, symbol_counts.sum(), insertion, symbols, builder
                ):
                    writer.write(entries)
            temp_fs.delete_file(str(column + 1))
            next_insertion = builder.insertion(
                _empty_suffix_insertion(lengths, column - 1)
            )
        with temp_fs.open_input_file("0") as final_file:
            entries = np.frombuffer(final_file.read(), "<u2")
    return _extract_long_suffixes(entries, insertion, lengths, min_length)
