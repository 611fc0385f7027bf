"""Select the pieces (word n-grams) used as lookup keys for benchmark items.

Given any ``k + 1`` disjoint pieces of an item, at least one is unchanged after ``k`` edits, and the
pieces need not cover the item. With an even split, the items of a templated benchmark would share
their first piece, and every text containing that phrase would be verified against all of them.
Instead, dynamic programming selects the pieces with the fewest expected hits for each item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from railtidy.llm.arrays import (
    dense_group_ids,
    split_by_weight,
    concat_ranges,
    run_start_mask,
)
from railtidy.llm.hashing import extend

MAX_PIECE_WORDS = 6

# Longer items are split into chunks, each with a share of the quota, to keep selection linear-time.
_CHUNK_WORDS = 256
_CELL_BATCH_SIZE = 1 << 21


def iter_ngram_hashes(
    words: np.ndarray, max_n: int = MAX_PIECE_WORDS
) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position, for n from 1 to ``max_n``."""
    ngram_hashes = np.zeros(len(words) + 1, np.uint64)
    for offset in range(max_n):
        ngram_hashes = extend(ngram_hashes[:-1], words[offset:])
        yield ngram_hashes


def _estimate_hit_rates(words: np.ndarray) -> np.ndarray:
    """Estimate each piece's hit rate as its unigram-model probability plus its repeat frequency."""
    rates = np.ones((MAX_PIECE_WORDS, len(words)), np.float32)
    probs = np.ones(len(words) + 1)
    for offset, ngram_hashes in enumerate(iter_ngram_hashes(words)):
        group_ids = dense_group_ids(ngram_hashes)
        counts = np.bincount(group_ids)[group_ids]
        if not offset:
            word_probs = counts / len(words)
        probs = probs[:-1] * word_probs[offset:]
        rates[offset, : len(ngram_hashes)] = probs + (counts - 1) / len(words)
    return rates


def _select_min_cost_pieces(
    rates: np.ndarray, quota: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and lengths of each chunk's pieces. ``rates`` has axes (length, chunk, start)."""
    max_length, n_chunks, size = rates.shape
    min_cost = np.zeros((n_chunks, size + 1))
    backpointers = []
    for _ in range(quota):
        cost_by_length = np.full((max_length, *min_cost.shape), np.inf)
        for length in range(1, min(max_length, size) + 1):
            piece_cost = rates[length - 1, :, : size - length + 1]
            cost_by_length[length - 1, :, length:] = min_cost[:, :-length] + piece_cost
        cost_at_end = cost_by_length.min(axis=0)
        min_cost = np.minimum.accumulate(cost_at_end, axis=1)
        ends = np.maximum.accumulate(
            (cost_at_end == min_cost) * np.arange(size + 1), axis=1
        )
        backpointers.append((ends, cost_by_length.argmin(axis=0) + 1))
    chunk_ids, starts = np.arange(n_chunks), size
    for ends, lengths in reversed(backpointers):
        end = ends[chunk_ids, starts]
        starts = end - lengths[chunk_ids, end]
        yield starts, end - starts


def select_rarest_pieces(
    words: np.ndarray, bounds: np.ndarray, quotas: np.ndarray
) -> np.ndarray:
    """Return the starts and lengths of ``quotas`` disjoint pieces per item, at most one per word."""
    sizes = np.diff(bounds)
    rates = _estimate_hit_rates(words)
    n_chunks = np.minimum(-(-sizes // _CHUNK_WORDS), quotas)
    item_ids = np.repeat(np.arange(len(sizes)), n_chunks)
    piece_bounds = (
        (concat_ranges(0, n_chunks) + [[0], [1]])
        * quotas[item_ids]
        // n_chunks[item_ids]
    )
    chunk_starts, chunk_ends = (
        bounds[item_ids] + piece_bounds * sizes[item_ids] // quotas[item_ids]
    )
    chunk_sizes = chunk_ends - chunk_starts
    chunk_quotas = piece_bounds[1] - piece_bounds[0]

    order = np.lexsort((chunk_quotas, chunk_sizes))
    selected = [np.empty((2, 0), np.int64)]
    group_starts = np.flatnonzero(
        run_start_mask(chunk_sizes[order]) | run_start_mask(chunk_quotas[order])
    )
    for group in np.split(order, group_starts)[1:]:
        for batch in split_by_weight(
            chunk_sizes[group] * (chunk_quotas[group] + MAX_PIECE_WORDS),
            _CELL_BATCH_SIZE,
        ):
            offsets = chunk_starts[group[batch]]
            batch_rates = rates[:, offsets[:, None] + np.arange(chunk_sizes[group[0]])]
            selected += [
                [offsets + start, length]
                for start, length in _select_min_cost_pieces(
                    batch_rates, chunk_quotas[group[0]]
                )
            ]
    return np.hstack(selected)
