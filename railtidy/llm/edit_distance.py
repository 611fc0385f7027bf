"""Vectorized approximate string matching using Myers' bit-vector algorithm (JACM 1999).

Each column of the edit distance matrix is stored as two bit vectors that mark its positive and
negative vertical deltas. Each search occupies one lane of an array, and all lanes advance one symbol
at a time in lockstep. Patterns of up to 64 symbols use ``uint64`` bit vectors; longer ones use
Python integers.
"""

from __future__ import annotations

import numpy as np

from railtidy.llm.arrays import lengths_to_bounds, split_by_weight, concat_ranges
from railtidy.llm.hashing import KeyTable, extend, mix64

# Number of text symbols matched against their patterns per batch.
_SYMBOL_BATCH_SIZE = 1 << 20


def _build_match_masks(
    patterns: np.ndarray,
    pattern_lengths: np.ndarray,
    text_pattern_ids: np.ndarray,
    text: np.ndarray,
    dtype: type,
) -> np.ndarray:
    """Return, for each text symbol, a bitmask of the positions where it occurs in its pattern."""
    pattern_ids = np.repeat(
        np.arange(len(pattern_lengths), dtype=np.uint64), pattern_lengths
    )
    keys, inverse = np.unique(
        mix64(extend(mix64(pattern_ids), patterns)), return_inverse=True
    )
    key_masks = np.zeros(len(keys), dtype)
    match_masks = np.zeros(len(text), dtype)
    np.bitwise_or.at(
        key_masks, inverse, 1 << concat_ranges(0, pattern_lengths).astype(dtype)
    )
    positions, key_idx = KeyTable(keys).find(
        mix64(extend(mix64(text_pattern_ids.astype(np.uint64)), text))
    )
    match_masks[positions] = key_masks[key_idx]
    return match_masks


def _scan_lanes(
    match_masks: np.ndarray, text_lengths: np.ndarray, pattern_lengths: np.ndarray
) -> np.ndarray:
    """Return each lane's minimum edit distance and the earliest end offset that achieves it.

    Lanes must be sorted by text length, descending.
    """
    offsets = lengths_to_bounds(text_lengths)[:-1]
    high_bit = 1 << (pattern_lengths - 1).astype(match_masks.dtype)
    full_mask = high_bit - 1 + high_bit
    vert_pos = full_mask
    vert_neg = 0 * full_mask
    distance = pattern_lengths
    best = np.stack([pattern_lengths, 0 * pattern_lengths])
    for step, n in enumerate(
        np.searchsorted(-text_lengths, -np.arange(text_lengths[0])).tolist()
    ):
        vert_pos = vert_pos[:n]
        vert_neg = vert_neg[:n]
        high_bit = high_bit[:n]
        full_mask = full_mask[:n]
        eq_mask = match_masks[offsets[:n] + step]
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance[:n] + (horiz_pos & high_bit != 0) - (horiz_neg & high_bit != 0)
        )
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        improved = np.flatnonzero(distance < best[0, :n])
        best[0, improved], best[1, improved] = distance[improved], step + 1
    return best


def find_best_matches(
    patterns: np.ndarray,
    bounds: np.ndarray,
    pattern_ids: np.ndarray,
    text: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Find the best substring match in each window of ``text`` for its pattern in ``pattern_ids``.

    Symbols are 64-bit hashes, and patterns must be non-empty. Row 0 of the result holds the minimum
    edit distance, and row 1 the end offset of the first best match, relative to the window start.
    """
    pattern_lengths = np.diff(bounds)
    window_lengths = stops - starts
    result = np.empty((2, len(pattern_ids)), np.int64)
    order = np.argsort(-window_lengths, kind="stable")
    is_long = pattern_lengths[pattern_ids[order]] > 64
    for dtype, window_idx in ((np.uint64, order[~is_long]), (object, order[is_long])):
        for chunk in split_by_weight(window_lengths[window_idx], _SYMBOL_BATCH_SIZE):
            batch_idx = window_idx[chunk]
            unique_ids, inverse = np.unique(pattern_ids[batch_idx], return_inverse=True)
            match_masks = _build_match_masks(
                patterns[
                    concat_ranges(bounds[unique_ids], pattern_lengths[unique_ids])
                ],
                pattern_lengths[unique_ids],
                np.repeat(inverse, window_lengths[batch_idx]),
                text[concat_ranges(starts[batch_idx], window_lengths[batch_idx])],
                dtype,
            )
            result[:, batch_idx] = _scan_lanes(
                match_masks,
                window_lengths[batch_idx],
                pattern_lengths[pattern_ids[batch_idx]],
            )
    return result
