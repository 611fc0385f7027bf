"""Exact, byte-level substring deduplication: remove passages that occur in an earlier document.

A suffix array of a whole corpus cannot be built on one node, and column-wise construction takes one
round per byte of the longest string. Documents are therefore split into short overlapping pieces by
minimizer: all windows of a piece have the same minimum seed hash, and identical windows have the
same one regardless of position. Pieces with different minimizers never need to be compared.

1. Count the minimizers. Most occur once, and their pieces are never shuffled. Within duplicated
   text, a minimizer always has the same piece and neighbours, and such pieces are concatenated.
2. Group the remaining pieces by minimizer and sort their suffixes. Identical windows become
   adjacent, and the common prefix lengths give the smallest id of the documents containing each.
3. Return the resulting match masks to the shards and remove the matched spans.

Hashes are only used to partition and prefilter pieces; every match comes from the sorted suffixes.
Only two copies of a duplicate piece are sorted: one for the first document that contains it, and
one for all later documents.

At the boundary of a frequent passage, one minimizer occurs in very many distinct pieces. To avoid
skew, these are split into single windows, which are partitioned evenly by their own hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from railtidy.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_binary,
    dense_group_ids,
    split_by_weight,
    concat_ranges,
    find_row_indices,
    row_sums,
    run_start_mask,
    to_struct_list_array,
)
from railtidy.llm.collection_bwt import END, sort_suffixes
from railtidy.llm.corpus import select_texts
from railtidy.llm.hashing import GOLDEN_RATIO_64, sliding_uint64, extend, mix64
from railtidy.llm.shards import SHARD_BYTES, MergeResult, Shards, make_records
from railtidy.sources.filesystem import HadoopPath
from railtidy.sources.scratch import get_shared_dir

# Approximate number of pieces per suffix sort. One block usually covers a whole bucket.
BLOCK_PIECES = 50_000

# A minimizer with more distinct pieces than this, or than fit in a block, is a hot key (_CROWDED).
_MAX_VARIANTS = 20_000

_ALONE, _UNIFORM, _VARIED, _CROWDED = range(4)
_MINIMIZER_STATS_DTYPE = np.dtype(
    [("key", "<u8"), ("sample", "<u8"), ("pieces", "<u4"), ("variants", "<u4")]
)

# Bitmasks of a piece's repeated windows: for the first document containing it, and for later ones.
_MATCH_MASK_DTYPE = np.dtype([("first", "<u4"), ("later", "<u4")])

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_CACHE_CHUNK_BYTES = 1 << 15

_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"


class _Pieces(NamedTuple):
    """Runs of windows in a shard's bytes, with their grouping keys and document ids (``owners``).

    A piece with ``has_later`` set also represents its duplicates in documents with greater ids.
    """

    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    has_later: np.ndarray

    def take(self, indices: np.ndarray) -> _Pieces:
        return _Pieces(*(column[indices] for column in self))

    def follows(self) -> np.ndarray:
        """Return whether each piece's windows are contiguous with those of the previous piece."""
        return self.starts == np.roll(self.starts + self.n_windows, 1)


class _DuplicateGroups(NamedTuple):
    """Groups (``kind``) of identical byte rows, each with an example row and its minimum document id."""

    examples: np.ndarray
    kind: np.ndarray
    first_owners: np.ndarray
    has_later: np.ndarray
    is_later: np.ndarray

    @classmethod
    def among(
        cls, rows: np.ndarray, owners: np.ndarray, has_later: np.ndarray
    ) -> _DuplicateGroups:
        values = to_binary_array(rows.ravel(), rows.shape[1] * np.arange(len(rows) + 1))
        encoded = values.dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        examples = np.empty(len(encoded.dictionary), np.int64)
        examples[group_ids] = np.arange(len(rows))
        first_owners = np.full(len(examples), _NULL_ID_SENTINEL)
        np.minimum.at(first_owners, group_ids, owners)
        is_later = owners > first_owners[group_ids]
        any_later = np.bincount(group_ids, is_later | has_later) > 0
        return cls(examples, group_ids, first_owners, any_later, is_later)

    def spread(self, group_masks: np.ndarray) -> np.ndarray:
        """Expand per-group match masks to per-row match masks."""
        row_masks = group_masks[self.kind]
        row_masks["first"] = np.where(
            self.is_later, row_masks["later"], row_masks["first"]
        )
        return row_masks


@dataclass(frozen=True)
class _WindowConfig:
    """Window ``length`` in bytes, and the seed and piece sizes derived from it."""

    length: int

    @property
    def seed(self) -> int:
        return 8 * max(self.length // 16, 1)

    @property
    def per_piece(self) -> int:
        return min(self.length, 32)

    @property
    def piece_bytes(self) -> int:
        return self.length + self.per_piece - 1

    @property
    def record(self) -> np.dtype:
        text_field = ("text", "u1", (self.piece_bytes,))
        return np.dtype(
            [("key", "<u8"), ("owner", "<i8"), ("has_later", "?"), text_field]
        )

    def pieces_of(
        self, run_starts: np.ndarray, n_windows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split runs of windows into pieces and return each one's run id, start and window count."""
        n_pieces = -(-n_windows // self.per_piece)
        run_ids = np.repeat(np.arange(len(run_starts)), n_pieces)
        offsets = concat_ranges(0, n_pieces)
        offsets *= self.per_piece
        return (
            run_ids,
            run_starts[run_ids] + offsets,
            np.minimum(n_windows[run_ids] - offsets, self.per_piece),
        )

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the window at each start offset."""
        words = sliding_uint64(data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, self.length - 8, 8), self.length - 8):
            hashes = extend(hashes ^ hashes >> 32, words[starts + offset])
        return mix64(hashes)

    def might_overlap(self, texts: np.ndarray) -> np.ndarray:
        """Return whether each piece has a window whose hash is duplicated among these pieces."""
        n_windows = (texts != END).sum(axis=1) - self.length + 1
        starts = concat_ranges(self.piece_bytes * np.arange(len(texts)), n_windows)
        group_ids = dense_group_ids(self.hashes(texts.ravel(), starts))
        return (
            row_sums(
                np.bincount(group_ids)[group_ids] > 1, lengths_to_bounds(n_windows)
            )
            > 0
        )

    def minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return the minimum seed hash of each window."""
        words = sliding_uint64(data).copy()
        n_seeds = len(data) - self.seed + 1
        min_hashes = np.zeros(n_seeds, np.uint64)
        for offset in range(0, self.seed, 8):
            min_hashes ^= min_hashes >> 32
            min_hashes += words[offset : offset + n_seeds]
            min_hashes *= GOLDEN_RATIO_64
        covered = 1
        seeds_per_window = self.length - self.seed + 1
        while covered < seeds_per_window:
            step = min(covered, seeds_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes


def _count_variants(
    keys: np.ndarray, key: np.ndarray, samples: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative sample per distinct key, and the number of other distinct samples."""
    representatives = np.empty_like(keys)
    representatives[key] = samples
    variant_idx = np.flatnonzero(samples != representatives[key])
    _, distinct_idx = np.unique(
        mix64(keys[key[variant_idx]]) ^ samples[variant_idx], return_index=True
    )
    return representatives, np.bincount(
        key[variant_idx[distinct_idx]], minlength=len(keys)
    )


class _ShardPieces:
    """The pieces of one shard. Each pass recomputes them in the same order."""

    def __init__(
        self, batch: pa.RecordBatch, windows: _WindowConfig, key_mask: np.uint64
    ) -> None:
        self._ids = batch["doc_id"]
        self._windows = windows
        self._key_mask = key_mask
        self._data, self._bounds = flatten_binary(batch["text"])
        self._pieces = self._cut()

    def _cut(self) -> _Pieces:
        data = self._data
        bounds = self._bounds
        windows = self._windows
        # Also break runs where windows start or stop crossing a document boundary.
        stops = np.maximum(bounds[1:] - windows.length + 1, bounds[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[stops] = True
        n_windows = max(len(data) - windows.length + 1, 0)
        runs = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
        for offset in range(0, n_windows, _CACHE_CHUNK_BYTES):
            minimizers = windows.minimizers(
                data[offset : offset + _CACHE_CHUNK_BYTES + windows.length - 1]
            )
            run_starts = np.flatnonzero(
                run_start_mask(minimizers)
                | is_boundary[offset : offset + len(minimizers)]
            )
            runs.append(
                (offset + run_starts, mix64(minimizers[run_starts]) & self._key_mask)
            )
        run_starts, keys = map(np.concatenate, zip(*runs))
        is_run_start = run_start_mask(keys) | is_boundary[run_starts]
        run_starts = run_starts[is_run_start]
        keys = keys[is_run_start]
        run_ends = np.append(run_starts, n_windows)[1:]
        rows = find_row_indices(run_starts, bounds)
        run_ids, starts, sizes = windows.pieces_of(
            run_starts, (run_ends - run_starts) * (run_starts < stops[rows])
        )
        owners = self._ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[rows[run_ids]]
        return _Pieces(
            starts, sizes, keys[run_ids], owners, np.zeros(len(run_ids), bool)
        )

    def _bytes_of(self, pieces: _Pieces) -> np.ndarray:
        width = self._windows.piece_bytes
        rows = sliding_window_view(np.pad(self._data, (0, width)), width)[pieces.starts]
        padding = np.triu(np.full((width + 1, width), END, np.uint8))
        rows |= padding[pieces.n_windows + self._windows.length - 1]
        return rows

    def _distinct(self, pieces: _Pieces) -> tuple[_Pieces, _DuplicateGroups]:
        groups = _DuplicateGroups.among(
            self._bytes_of(pieces), pieces.owners, pieces.has_later
        )
        unique_pieces = pieces.take(groups.examples)
        return (
            unique_pieces._replace(
                owners=groups.first_owners, has_later=groups.has_later
            ),
            groups,
        )

    def _samples(self) -> np.ndarray:
        """Return a 48-bit hash of each piece's bytes and the keys of its neighbours in the document."""
        starts, n_windows, keys, *_ = self._pieces
        is_contiguous = self._pieces.follows()
        samples = n_windows.astype(np.uint64)
        for neighbour_keys in (
            np.roll(keys, 1) * is_contiguous,
            np.roll(keys * is_contiguous, -1),
        ):
            samples = mix64(samples + neighbour_keys)
        for window_starts in (starts, starts + n_windows - 1):
            samples = extend(samples, self._windows.hashes(self._data, window_starts))
        return samples >> 16

    def census(self) -> np.ndarray:
        """Return each minimizer's piece count, one sample hash, and the number of other variants."""
        keys, key_idx, counts = np.unique(
            self._pieces.keys, return_inverse=True, return_counts=True
        )
        samples, variants = _count_variants(keys, key_idx, self._samples())
        return make_records(
            _MINIMIZER_STATS_DTYPE,
            key=keys,
            sample=samples,
            pieces=counts,
            variants=variants,
        )

    def _joined(
        self, pieces: _Pieces, categories: np.ndarray
    ) -> tuple[_Pieces, np.ndarray]:
        """Concatenate and re-split each chain of uniform pieces, which always occur together."""
        is_uniform = categories == _UNIFORM
        heads = np.flatnonzero(
            ~(is_uniform & np.roll(is_uniform, 1) & pieces.follows())
        )
        lengths = np.add.reduceat(pieces.n_windows, heads)
        chain_ids, starts, n_windows = self._windows.pieces_of(
            pieces.starts[heads], lengths
        )
        merged = pieces.take(heads[chain_ids])._replace(
            starts=starts, n_windows=n_windows
        )
        resplit_idx = np.flatnonzero(is_uniform[heads[chain_ids]])
        merged.keys[resplit_idx] = (
            self._windows.hashes(self._data, starts[resplit_idx]) & self._key_mask
        )
        return merged, categories[heads[chain_ids]]

    def suspects(self, categories: np.ndarray) -> _CandidatePieces:
        """Return the pieces whose minimizer occurs more than once, given the minimizer categories."""
        _, key_idx = np.unique(self._pieces.keys, return_inverse=True)
        candidate_idx = np.flatnonzero(categories[key_idx] != _ALONE)
        pieces, categories = self._joined(
            self._pieces.take(candidate_idx), categories[key_idx[candidate_idx]]
        )
        unique_pieces, groups = self._distinct(pieces)
        is_hot_key = categories[groups.examples] == _CROWDED
        n_parts = np.where(is_hot_key, unique_pieces.n_windows, 1)
        parent_idx = np.repeat(np.arange(len(is_hot_key)), n_parts)
        offsets = concat_ranges(0, n_parts)
        parts = unique_pieces.take(parent_idx)
        hot_idx = np.flatnonzero(is_hot_key[parent_idx])
        parts.starts[:] += offsets
        parts.n_windows[hot_idx] = 1
        parts.keys[hot_idx] = (
            self._windows.hashes(self._data, parts.starts[hot_idx]) & self._key_mask
        )
        unique_parts, part_groups = self._distinct(parts)
        order = np.argsort(unique_parts.keys, kind="stable")
        return _CandidatePieces(
            pieces,
            groups,
            parent_idx,
            offsets,
            part_groups,
            order,
            unique_parts.take(order),
        )

    def question(self, categories: np.ndarray) -> np.ndarray:
        candidates = self.suspects(categories).sent
        owner_fields = {"owner": candidates.owners, "has_later": candidates.has_later}
        return make_records(
            self._windows.record,
            key=candidates.keys,
            **owner_fields,
            text=self._bytes_of(candidates),
        )

    def result(self, categories: np.ndarray, match_masks: np.ndarray) -> pa.RecordBatch:
        first_windows, last_windows = self.suspects(categories).repeated_windows(
            match_masks
        )
        ends = last_windows + self._windows.length
        rows = find_row_indices(first_windows, self._bounds)
        is_span_start = run_start_mask(rows)
        is_span_start[1:] |= first_windows[1:] > ends[:-1]
        starts = first_windows[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]
        edges = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(self._data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        span_bounds = np.searchsorted(rows, np.arange(len(self._bounds)))
        doc_starts = self._bounds[rows]
        kept_bounds = self._bounds - lengths_to_bounds(ends - starts)[span_bounds]
        return pa.record_batch(
            {
                "doc_id": self._ids,
                "n_bytes": np.diff(self._bounds),
                "removed": to_struct_list_array(
                    span_bounds, start=starts - doc_starts, end=ends - doc_starts
                ),
                "kept": to_binary_array(self._data[keep_mask], kept_bounds),
            }
        )


class _CandidatePieces(NamedTuple):
    """A shard's candidate ``pieces``, the reduced set ``sent`` to the shuffle, and the mapping back.

    Pieces are deduplicated, those with hot keys are split into parts, and the parts are deduplicated.
    """

    pieces: _Pieces
    copies: _DuplicateGroups
    whole_of_part: np.ndarray
    shift_of_part: np.ndarray
    part_copies: _DuplicateGroups
    order: np.ndarray
    sent: _Pieces

    def repeated_windows(
        self, match_masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last repeated window of each matched piece. The two always overlap."""
        part_masks = self.part_copies.spread(match_masks[np.argsort(self.order)])
        group_masks = np.zeros(len(self.copies.examples), _MATCH_MASK_DTYPE)
        for name in _MATCH_MASK_DTYPE.names:
            group_masks[name] = np.bincount(
                self.whole_of_part, part_masks[name] << self.shift_of_part
            )
        bits = self.copies.spread(group_masks)["first"].astype(np.int64)
        starts = self.pieces.starts[bits > 0]
        bits = bits[bits > 0]
        return starts + np.frexp(bits & -bits)[1] - 1, starts + np.frexp(bits)[1] - 1


def _merge_minimizer_stats(census: np.ndarray) -> MergeResult:
    """Sum the piece and variant counts by minimizer and sample."""
    group_ids = dense_group_ids(mix64(census["key"]) ^ census["sample"])
    merged = np.empty(group_ids.max() + 1, census.dtype)
    merged[group_ids] = census
    for name in ("pieces", "variants"):
        merged[name] = np.bincount(group_ids, census[name])
    order = np.argsort(merged["key"])
    return merged[order], lambda categories: categories[np.argsort(order)][group_ids]


def _classify_minimizers(census: np.ndarray, block_pieces: int) -> np.ndarray:
    """Categorize each minimizer. Differing samples count as variants, as they do within a shard."""
    keys, key_idx = np.unique(census["key"], return_inverse=True)
    n_pieces, n_variants = (
        np.bincount(key_idx, census[name]) for name in ("pieces", "variants")
    )
    n_variants += _count_variants(keys, key_idx, census["sample"])[1]
    conditions = [
        n_pieces == 1,
        n_variants == 0,
        n_variants < min(block_pieces, _MAX_VARIANTS),
    ]
    return np.select(conditions, [_ALONE, _UNIFORM, _VARIED], _CROWDED)[key_idx]


def _merge_duplicate_pieces(asked: np.ndarray) -> MergeResult:
    """Deduplicate the requested pieces, keeping the smallest document id for each."""
    groups = _DuplicateGroups.among(asked["text"], asked["owner"], asked["has_later"])
    unique_pieces = asked[groups.examples]
    unique_pieces["owner"], unique_pieces["has_later"] = (
        groups.first_owners,
        groups.has_later,
    )
    order = np.argsort(unique_pieces["key"], kind="stable")
    return unique_pieces[order], lambda match_masks: groups.spread(
        match_masks[np.argsort(order)]
    )


def _mark_repeats_by_suffix_sort(
    pieces: np.ndarray, windows: _WindowConfig, work_uri: str
) -> np.ndarray:
    """Sort the suffixes and mark each window that also occurs in a document with a smaller id."""
    later_pieces = pieces[pieces["has_later"]]
    suffixes = sort_suffixes(
        np.vstack([pieces["text"], later_pieces["text"]]), windows.length, work_uri
    )
    owners = np.concatenate([pieces["owner"], later_pieces["owner"] + 1])[
        suffixes.string
    ]
    is_group_start = suffixes.common < windows.length
    is_repeat = (
        owners
        > np.minimum.reduceat(owners, np.flatnonzero(is_group_start))[
            is_group_start.cumsum() - 1
        ]
    )
    bits = np.bincount(suffixes.string, is_repeat << suffixes.offset)
    match_masks = np.zeros(len(pieces), _MATCH_MASK_DTYPE)
    match_masks["first"], match_masks["later"][pieces["has_later"]] = np.split(
        bits, [len(pieces)]
    )
    return match_masks


def _find_repeated_windows(
    asked: np.ndarray, windows: _WindowConfig, block_pieces: int, work_uri: str
) -> np.ndarray:
    """Return, per piece, a bitmask of the windows that also occur in a document with a smaller id."""
    pieces, expand_masks = _merge_duplicate_pieces(asked)
    is_key_start = run_start_mask(pieces["key"])
    is_candidate = pieces["has_later"].copy()
    shared_key_idx = np.flatnonzero(~(is_key_start & np.roll(is_key_start, -1)))
    is_candidate[shared_key_idx] |= windows.might_overlap(
        pieces["text"][shared_key_idx]
    )
    candidate_idx = np.flatnonzero(is_candidate)
    match_masks = np.zeros(len(pieces), _MATCH_MASK_DTYPE)
    group_bounds = np.append(
        np.flatnonzero(run_start_mask(pieces["key"][candidate_idx])), len(candidate_idx)
    )
    for group_slice in split_by_weight(np.diff(group_bounds), block_pieces):
        block = candidate_idx[
            group_bounds[group_slice.start] : group_bounds[group_slice.stop]
        ]
        match_masks[block] = _mark_repeats_by_suffix_sort(
            pieces[block], windows, work_uri
        )
    return expand_masks(match_masks)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross documents. Returns ``doc_id``,
    ``n_bytes``, the maximal ``removed`` spans (``start`` and ``end`` in bytes) and the ``kept``
    bytes, in which a removal may have split a multi-byte character.

    Returns one row per input row, and none for an empty table. Null texts are treated as empty, and
    texts may be of any length. Repeats within a document, or between rows with the same id, are not
    counted as duplicates. Null ids are treated as the largest possible id. Extra columns are
    ignored, regardless of their names.
    """
    if not 8 <= min_bytes <= 200:
        raise ValueError("min_bytes must be from 8 to 200")
    spark = docs.sparkSession
    windows = _WindowConfig(min_bytes)
    work_uri = HadoopPath(spark, get_shared_dir(spark)).uri
    shards = Shards.of(select_texts(docs), shard_bytes)
    build_pieces = partial(_ShardPieces, windows=windows, key_mask=shards.key_mask)
    classified_shards = shards.ask(
        lambda batch: build_pieces(batch).census(),
        partial(_classify_minimizers, block_pieces=block_pieces),
        _MINIMIZER_STATS_DTYPE,
        _merge_minimizer_stats,
    )
    matched_shards = classified_shards.ask(
        lambda batch, categories: build_pieces(batch).question(categories),
        partial(
            _find_repeated_windows,
            windows=windows,
            block_pieces=block_pieces,
            work_uri=work_uri,
        ),
        windows.record,
        _merge_duplicate_pieces,
        _MATCH_MASK_DTYPE,
    )
    return matched_shards.map(
        lambda batch, *responses: build_pieces(batch).result(*responses), _RESULT_SCHEMA
    )
