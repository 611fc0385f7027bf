"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Compute each shingle's document frequency. A document with too many unique shingles cannot match
   any other, which prunes most of a corpus. Identical sets are deduplicated.
2. Apply prefix filtering: similar sets share one of their rarest shingles (the prefix). Each prefix
   shingle assigns its sets to the group of the smallest set id among them, so a set is shuffled
   once per group rather than once per shingle.
3. Join the sets of each group within one task (:mod:`railtidy.llm.set_join`). Oversized groups are
   split into slices, which are joined pairwise.

Clustering does not materialize all pairs: tasks return spanning edges, and slices of a large group
are not joined if their sets are already known to be connected. Shingles are compared by their
64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from railtidy.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_binary,
    to_list_array,
    concat_ranges,
    run_start_mask,
)
from railtidy.llm.corpus import (
    BATCH_BYTES,
    fingerprint,
    filter_by_keys,
    build_lookup,
    rebatch_by_bytes,
    select_texts,
)
from railtidy.llm.hashing import KeyTable
from railtidy.llm.set_join import SetJoin, min_overlap
from railtidy.llm.shards import KEY_COUNT_DTYPE, SHARD_BYTES, Shards, make_records
from railtidy.llm.words import hash_shingles, spaced_words
from railtidy.operators.frames import aggregate, assign
from railtidy.operators.graph import connected_components
from railtidy.operators.ordering import latest_per_key
from railtidy.sources.scratch import checkpoint, stage

SLICE_SHINGLES = 1_000_000

# Fixed cost added to each set's shingle count when sizing slices.
_PER_SET_OVERHEAD = 100

_SIGNATURE_SCHEMA = (
    "doc_id BIGINT, fingerprint BIGINT, n_shingles BIGINT, digest BINARY, "
    "prefix ARRAY<BIGINT>, shared BINARY"
)
_EDGE_SCHEMA = "key_a BIGINT, key_b BIGINT"


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    hashes, bounds = hash_shingles(spaced_words(texts), width)
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        hashes[start:stop].sort()
    is_distinct = np.append(run_start_mask(hashes), True)
    is_distinct[bounds] = True
    indices = np.flatnonzero(is_distinct)
    return hashes[indices[:-1]], np.diff(np.searchsorted(indices, bounds))


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of a shard's sets, computed in chunks to limit peak memory."""
    chunks = (
        _distinct_shingles(chunk["text"], width)
        for chunk in rebatch_by_bytes([batch], BATCH_BYTES)
    )
    hashes, sizes = map(np.concatenate, zip(*chunks))
    return hashes, lengths_to_bounds(sizes)


def _count_shingles(
    batch: pa.RecordBatch, width: int, key_mask: np.uint64
) -> np.ndarray:
    keys, counts = np.unique(
        _shingle_sets(batch, width)[0] & key_mask, return_counts=True
    )
    return make_records(KEY_COUNT_DTYPE, key=keys, count=counts)


def _compute_signatures(
    batch: pa.RecordBatch,
    counts: np.ndarray,
    width: int,
    percent: int,
    key_mask: np.uint64,
) -> pa.RecordBatch:
    """Compute a ``digest`` for each set that could match another.

    The first row per digest also stores the ``shared`` shingles, rarest first, and their prefix.
    """
    hashes, bounds = _shingle_sets(batch, width)
    keys = np.sort(hashes & key_mask)
    positions, key_indices = KeyTable(keys[run_start_mask(keys)][counts > 1]).find(
        hashes & key_mask
    )
    doc_freq = counts[counts > 1][key_indices]
    shared_bounds = np.searchsorted(positions, bounds)
    sizes = np.diff(bounds)
    n_shared = np.diff(shared_bounds)
    n_prefix = np.where(sizes > 0, n_shared - min_overlap(sizes, percent) + 1, 0)

    digests = [None] * len(batch)
    first_rows = {}
    sorted_shingles = [np.empty(0, np.uint64)]
    for row in np.flatnonzero(n_prefix > 0).tolist():
        digests[row] = xxhash.xxh3_128_digest(hashes[bounds[row] : bounds[row + 1]])
        if first_rows.setdefault(digests[row], row) == row:
            row_slice = slice(*shared_bounds[row : row + 2])
            sorted_shingles.append(
                hashes[positions[row_slice]][
                    np.argsort(doc_freq[row_slice], kind="stable")
                ]
            )
    is_first = np.isin(np.arange(len(batch)), list(first_rows.values()))
    shared = np.concatenate(sorted_shingles)
    starts = lengths_to_bounds(n_shared * is_first)
    prefixes = shared[concat_ranges(starts[:-1], n_prefix * is_first)].view(np.int64)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "fingerprint": batch["fingerprint"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": to_list_array(prefixes, lengths_to_bounds(n_prefix * is_first)),
            "shared": to_binary_array(shared, starts),
        }
    )


def _build_set_join(tile: pa.Table, percent: int) -> SetJoin:
    data, bounds = flatten_binary(tile["shared"].combine_chunks())
    return SetJoin(
        data.view(np.uint64), bounds // 8, tile["n_shingles"].to_numpy(), percent
    )


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    roots = _build_set_join(tile, percent).components()
    is_non_root = roots != np.arange(len(ids))
    return pa.table({"key_a": ids[is_non_root], "key_b": ids[roots[is_non_root]]})


def _find_all_edges(tile: pa.Table, percent: int) -> pa.Table:
    ids = tile["set_id"].to_numpy()
    probes, matches, _ = zip(*_build_set_join(tile, percent).answers())
    endpoints = np.sort(
        [ids[np.repeat(probes, list(map(len, matches)))], ids[np.concatenate(matches)]],
        0,
    )
    return pa.table({"key_a": endpoints[0], "key_b": endpoints[1]})


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    width yields one shingle. A null or blank text yields none and matches nothing, not even its own
    duplicates. Duplicate rows and rows with a null id are matched on their text like any other.
    The first row of a cluster is the one with the smallest id, nulls last. Texts are never
    truncated, extra columns are ignored regardless of their names, and empty input produces empty
    results.
    """

    rows: DataFrame
    sets: DataFrame
    percent: int
    slice_shingles: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        shard_bytes: int = SHARD_BYTES,
        slice_shingles: int = SLICE_SHINGLES,
    ) -> JaccardJoin:
        """Prepare the join using shingles of ``width`` consecutive words."""
        if width < 1 or not 1 <= percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")
        shards = Shards.of(
            select_texts(docs, fingerprint=fingerprint("text")), shard_bytes
        )
        options = {"width": width, "key_mask": shards.key_mask}
        shingle_counts = shards.ask(partial(_count_shingles, **options))
        signatures = shingle_counts.map(
            partial(_compute_signatures, percent=percent, **options), _SIGNATURE_SCHEMA
        )
        rows = stage(
            assign(signatures, {"row": "monotonically_increasing_id()"}), "shingle-sets"
        )
        first_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, fingerprint, row))"
        sets = aggregate(
            rows.filter("digest IS NOT NULL"),
            ["digest"],
            {"set_id": "min(row)", "first": first_expr},
        )
        return cls(rows, checkpoint(sets), percent, slice_shingles)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for each document.

        ``component_id`` is the id of the first document in the connected component. ``fingerprint``
        is a hash of the text.
        """
        members = self._sliced(self._members(), n_slices="true")
        # Partition each group with two independent hashes, so shared sets connect its slices.
        slices_expr = (
            "array(pmod(xxhash64(set_id), n_slices), pmod(hash(set_id), n_slices))"
        )
        tiles = assign(members, {"tile": f"explode(array_distinct({slices_expr}))"})
        edges = checkpoint(self._join(tiles, _find_spanning_edges))
        large_groups = members.filter("n_slices > 1").drop("n_slices")
        if not large_groups.isEmpty():
            edges = edges.union(
                self._join(
                    self._tiles(self._cores(large_groups, edges)), _find_spanning_edges
                )
            )
        components = checkpoint(connected_components(self.sets, edges, "set_id"))
        first_lookup = build_lookup(
            aggregate(components, ["component"], {"first": "min(first)"})
        )
        representatives = first_lookup.join_to(
            components.select("digest", "component"), ["component"]
        )
        return self._per_document(representatives, "component_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets, as their first ids ``doc_a`` and ``doc_b``.

        Use :meth:`membership` to find documents with identical sets.
        """
        tiles = self._tiles(assign(self._members(), {"in_core": "false"}))
        edges = checkpoint(self._join(tiles, _find_all_edges).distinct())
        id_lookup = build_lookup(self.sets.select("set_id", "first.doc_id"))
        doc_pairs = id_lookup.translate(edges, {"key_a": "a", "key_b": "b"})
        sorted_ids = "array_sort(array(a, b))"
        return doc_pairs.selectExpr(
            f"{sorted_ids}[0] AS doc_a", f"{sorted_ids}[1] AS doc_b"
        )

    def membership(self) -> DataFrame:
        """Like :meth:`classes`, but with ``representative_id``, the first id with the same set."""
        return self._per_document(self.sets, "representative_id")

    def _per_document(self, representatives: DataFrame, output_col: str) -> DataFrame:
        doc_metadata = self.rows.drop("prefix", "shared")
        joined = build_lookup(representatives.select("digest", "first")).join_to(
            doc_metadata, ["digest"]
        )
        return joined.selectExpr(
            "doc_id",
            "n_shingles",
            f"coalesce(first.doc_id, doc_id) AS {output_col}",
            "coalesce(first.row = row, true) AS is_first",
            "fingerprint",
        )

    def _members(self) -> DataFrame:
        """Return ``group``, ``set_id`` and ``weight`` such that any two similar sets share a group."""
        prefixes = self.rows.selectExpr(
            "row AS set_id", f"n_shingles + {_PER_SET_OVERHEAD} AS weight", "prefix"
        )
        distinct_sets = build_lookup(self.sets.select("set_id")).join_to(
            prefixes, ["set_id"], "semi"
        )
        postings = distinct_sets.selectExpr(
            "set_id", "weight", "explode(prefix) AS shingle"
        )
        leaders = aggregate(
            postings, ["shingle"], {"leader": "min(set_id)", "n": "count(*)"}
        )
        with_leader = build_lookup(leaders.filter("n > 1").drop("n")).join_to(
            postings, ["shingle"], "inner"
        )
        members = checkpoint(with_leader.drop("shingle").distinct())
        # Most groups are tiny, so hash them into buckets and join each bucket as one group.
        (total_weight,) = members.selectExpr("coalesce(sum(weight), 1)").first()
        group_expr = f"pmod(xxhash64(leader), {math.ceil(4 * total_weight / self.slice_shingles)})"
        return checkpoint(
            members.selectExpr(f"{group_expr} AS group", "set_id", "weight").distinct()
        )

    def _sliced(self, members: DataFrame, **conditions: str) -> DataFrame:
        """Add a column per condition with the number of slices a group's matching members need."""
        slice_counts = {
            name: f"int(ceil(sum(if({condition}, weight, 0)) / {self.slice_shingles}))"
            for name, condition in conditions.items()
        }
        return build_lookup(aggregate(members, ["group"], slice_counts)).join_to(
            members, ["group"], "inner"
        )

    @staticmethod
    def _cores(members: DataFrame, edges: DataFrame) -> DataFrame:
        """Add ``in_core``, which flags members of each group's largest connected component."""
        components = checkpoint(connected_components(members, edges, "set_id"))
        component_weights = aggregate(
            components, ["group", "component"], {"weight": "sum(weight)"}
        )
        cores = aggregate(
            component_weights,
            ["group"],
            {"core": "max(struct(weight, component)).component"},
        )
        joined = build_lookup(cores).join_to(components, ["group"], "inner")
        return joined.selectExpr(
            "group", "set_id", "weight", "component = core AS in_core"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Assign members to one tile per pair of slices, skipping pairs of two core slices."""
        sliced = self._sliced(members, n_core="in_core", n_rest="NOT in_core")
        slice_expr = "if(in_core, n_rest + pmod(hash(set_id), n_core), pmod(hash(set_id), n_rest))"
        with_slice = assign(sliced.filter("n_rest > 0"), {"own": slice_expr})
        other_expr = "explode(sequence(0, if(in_core, n_rest, n_rest + n_core) - 1))"
        slice_pairs = assign(with_slice, {"other": other_expr}).filter(
            "own != other OR n_rest + n_core = 1"
        )
        tile_expr = (
            "bigint(least(own, other)) * (n_rest + n_core) + greatest(own, other)"
        )
        return assign(slice_pairs, {"tile": tile_expr})

    def _join(
        self, tiles: DataFrame, find_edges: Callable[[pa.Table, int], pa.Table]
    ) -> DataFrame:
        percent = self.percent
        shingle_sets = self.rows.selectExpr("row AS set_id", "n_shingles", "shared")
        tile_lookup = build_lookup(tiles.select("set_id", "group", "tile"))
        tiled_sets = tile_lookup.join_to(shingle_sets, ["set_id"], "inner")

        def join_tile(tile: pa.Table) -> pa.Table:
            return find_edges(tile, percent)

        return tiled_sets.groupBy("group", "tile").applyInArrow(join_tile, _EDGE_SCHEMA)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the first row of each :class:`JaccardJoin` cluster, with all its columns.

    If several rows share that row's id and text, exactly one is kept. ``options`` are passed to
    :meth:`JaccardJoin.of`.
    """
    clusters = JaccardJoin.of(docs, **options).classes()
    flag_exprs = {"some_go": "bool_or(NOT is_first)", "one_stays": "bool_or(is_first)"}
    affected_keys = checkpoint(
        aggregate(clusters, ["doc_id", "fingerprint"], flag_exprs).filter("some_go")
    )
    unaffected_docs = filter_by_keys(docs, affected_keys, "anti", "text")
    duplicate_keys = affected_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicates = filter_by_keys(docs, duplicate_keys, "semi", "text").selectExpr(
        "doc_id", "text", "to_json(struct(*)) AS content", "struct(*) AS whole"
    )
    return unaffected_docs.union(
        latest_per_key(duplicates, ["doc_id", "text"], ["content"]).select("whole.*")
    )
