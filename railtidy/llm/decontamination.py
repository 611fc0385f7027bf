"""Detect benchmark items in documents using approximate word-level matching.

By the pigeonhole principle, if an item occurs with at most ``k`` edits, at least one of any
``k + 1`` disjoint pieces (word n-grams) occurs unchanged. An exact search for the pieces therefore
has no false negatives, and edit distance only needs to be computed around the hits. The rarest
pieces are indexed, and all hits in a batch of documents are verified together. Texts are compared
as word sequences, so differences in case, punctuation and whitespace do not count as edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railtidy.llm.arrays import (
    lengths_to_bounds,
    split_by_weight,
    concat_ranges,
    find_row_indices,
    run_start_mask,
)
from railtidy.llm.corpus import (
    fingerprint,
    filter_by_keys,
    build_lookup,
    map_batches,
    select_texts,
    sanitize_text,
)
from railtidy.llm.edit_distance import find_best_matches
from railtidy.llm.hashing import KeyTable
from railtidy.llm.rare_pieces import iter_ngram_hashes, select_rarest_pieces
from railtidy.llm.words import tokenize_multilingual
from railtidy.operators.frames import aggregate, project, union_all
from railtidy.sources.scratch import checkpoint

# Size of each broadcast block of the benchmark. Every extra block requires another corpus scan.
BLOCK_BYTES = 32 << 20

_WINDOW_BATCH_SIZE = 1 << 19

_MATCHES_SCHEMA = (
    "doc_id BIGINT, fingerprint BIGINT, item_id BIGINT, edits BIGINT, end_word BIGINT"
)


class PieceIndex:
    """An inverted index of the pieces in a block of benchmark items, keyed by n-gram hash."""

    def __init__(self, items: pa.Table, error_percent: int) -> None:
        tokens = tokenize_multilingual(items["text"].combine_chunks())
        self._ids = items["item_id"].combine_chunks()
        self._words = tokens.hashes()
        self._bounds = tokens.bounds
        self._sizes = np.diff(tokens.bounds)
        self._budgets = self._sizes * error_percent // 100

        piece_counts = np.minimum(self._budgets + 1, self._sizes)
        positions, lengths = select_rarest_pieces(
            self._words, tokens.bounds, piece_counts
        )
        hashes = np.zeros(len(positions), np.uint64)
        for length, ngram_hashes in enumerate(iter_ngram_hashes(self._words), 1):
            hashes[lengths == length] = ngram_hashes[positions[lengths == length]]
        keys, counts = np.unique(hashes, return_counts=True)
        self._keys = KeyTable(keys)
        self._key_bounds = lengths_to_bounds(counts)
        self._lengths = set(lengths.tolist())
        positions = positions[np.argsort(hashes)]
        self._piece_items = find_row_indices(positions, tokens.bounds)
        self._piece_offsets = positions - tokens.bounds[self._piece_items]

    def windows(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the (row, item, start, stop) arrays of candidate windows, in bounded batches.

        Hits that align an item at roughly the same position are merged into one window.
        """
        ngrams = enumerate(
            iter_ngram_hashes(word_hashes, max(self._lengths, default=0)), 1
        )
        matches = [
            self._keys.find(hashes)
            for length, hashes in ngrams
            if length in self._lengths
        ]
        hits, keys = np.hstack([np.empty((2, 0), np.int64), *matches])
        offsets = self._key_bounds[keys]
        counts = self._key_bounds[keys + 1] - self._key_bounds[keys]
        for chunk in split_by_weight(counts, _WINDOW_BATCH_SIZE):
            hit = np.repeat(hits[chunk], counts[chunk])
            piece = concat_ranges(offsets[chunk], counts[chunk])
            row = find_row_indices(hit, bounds)
            item = self._piece_items[piece]
            item_start = hit - self._piece_offsets[piece]
            row, item, item_start = np.stack([row, item, item_start])[
                :, np.lexsort((item_start, item, row))
            ]
            is_new_window = (
                run_start_mask(row)
                | run_start_mask(item)
                | run_start_mask(item_start // self._sizes[item])
            )
            row, item, max_edits = (
                row[is_new_window],
                item[is_new_window],
                self._budgets[item[is_new_window]],
            )
            start = np.maximum(item_start[is_new_window] - max_edits, bounds[row])
            stop = (
                item_start[np.roll(is_new_window, -1)] + self._sizes[item] + max_edits
            )
            yield row, item, start, np.minimum(stop, bounds[row + 1])

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best match of each item in each text: fewest edits, then earliest position."""
        tokens = tokenize_multilingual(batch["text"])
        word_hashes = tokens.hashes()
        matches = np.empty((4, 0), np.int64)
        for row, item, start, stop in self.windows(word_hashes, tokens.bounds):
            edits, end = find_best_matches(
                self._words, self._bounds, item, word_hashes, start, stop
            )
            candidates = np.stack([row, item, edits, start + end - tokens.bounds[row]])
            matches = np.hstack([matches, candidates[:, edits <= self._budgets[item]]])
            matches = matches[:, np.lexsort(matches[::-1])]
            matches = matches[
                :, run_start_mask(matches[0]) | run_start_mask(matches[1])
            ]
        rows, items, edits, ends = matches
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "fingerprint": batch["fingerprint"].take(rows),
                "item_id": self._ids.take(items),
                "edits": edits,
                "end_word": ends,
            }
        )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    An item matches if its word-level edit distance (insertions, deletions and substitutions) to
    some span of the document is at most ``error_percent`` of its word count. The output columns are
    ``doc_id``, the ``fingerprint`` of the text, ``item_id``, the minimum number of ``edits``, and
    ``end_word``, the word offset at which the first best match ends.

    Every item with at least one word is searched; null or wordless items never match. In scripts
    written without spaces, each character is a word. Items and texts are never truncated. Duplicate
    items are deduplicated, duplicate documents produce duplicate rows, and null ids are preserved.
    Extra columns are ignored regardless of their names.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    texts_df = select_texts(docs, fingerprint=fingerprint("text"))
    items_df = project(
        benchmark, [], {"item_id": "bigint(item_id)", "text": sanitize_text("text")}
    )
    (n_bytes,) = items_df.selectExpr(
        "coalesce(sum(octet_length(text) + 16), 1)"
    ).first()
    n_blocks = math.ceil(n_bytes / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).distinct()
        index = PieceIndex(block_df.toArrow(), error_percent)
        return checkpoint(
            map_batches(
                texts_df, lambda batches: map(index.search, batches), _MATCHES_SCHEMA
            )
        )

    return union_all(map(search_block, range(n_blocks)))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the ``closest_item`` with its ``edits``.

    The result has exactly one row per input row, including duplicates and null ids, so empty input
    produces no rows. Null and empty texts are never contaminated, and an empty benchmark flags
    nothing. Ties for the closest item are broken by the smallest id. ``options`` are passed to
    :func:`find_benchmark_items`.
    """
    key_expr = "struct(doc_id, fingerprint) AS key"
    matches_df = find_benchmark_items(docs, benchmark, **options).selectExpr(
        key_expr, "item_id", "edits"
    )
    agg_exprs = {"n_items": "count(*)", "closest": "min(struct(edits, item_id))"}
    match_lookup = build_lookup(aggregate(matches_df.distinct(), ["key"], agg_exprs))
    keyed_df = select_texts(docs, fingerprint=fingerprint("text")).selectExpr(
        "doc_id", key_expr
    )
    return match_lookup.join_to(keyed_df, ["key"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.item_id AS closest_item",
        "closest.edits AS edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`contamination_report` flags, keeping all columns."""
    return filter_by_keys(
        docs, find_benchmark_items(docs, benchmark, **options), "anti", "text"
    )
