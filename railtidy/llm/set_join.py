"""Exact Jaccard similarity self-join within one task, using relations between sets to skip work.

Both optimizations are from Wang et al. (VLDB 2017).

- Each posting list is split into blocks of equal-size sets, sorted by the element's position in
  the set. Once an entry fails the positional filter for the required overlap, the rest of the
  block does too and is skipped.
- Very similar sets have nearly the same matches. Only one of them (the leader) probes the index,
  and the others (its followers) adjust its overlap counts for the few elements that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from railtidy.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    row_sums,
    run_start_mask,
)


class OverlapCounts(NamedTuple):
    """The intersection sizes between the set ``of`` and each set in ``others``."""

    of: int
    others: np.ndarray
    overlaps: np.ndarray


def _ceil_div(dividend: np.ndarray | int, divisor: int) -> np.ndarray | int:
    return -(-dividend // divisor)


def min_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the minimum overlap a set of ``size`` elements needs to reach ``percent`` similarity."""
    return _ceil_div(size * percent, 100)


class SetJoin:
    """Self-join of the sets in ``elements`` and ``bounds``. ``sizes`` also count unshared elements."""

    def __init__(
        self, elements: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, percent: int
    ) -> None:
        self._bounds = bounds
        self._sizes = sizes
        self._percent = percent
        # Maximum Jaccard distance between a follower and its leader, in percent.
        self._reach = min(100 - percent, percent // 2)
        set_ids = np.repeat(np.arange(len(sizes)), np.diff(bounds))

        # Renumber elements by ascending frequency and sort each set in that order.
        _, element_ids, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(counts, kind="stable")
        element_ids = np.argsort(frequency_order)[element_ids]
        self._elements = np.sort(set_ids * len(counts) + element_ids) % len(counts)
        self._holders = np.sort(element_ids * len(sizes) + set_ids) % len(sizes)
        self._holder_bounds = lengths_to_bounds(counts[frequency_order])
        self._marked = np.zeros(len(counts), bool)
        self._index_prefixes(set_ids)

    def _index_prefixes(self, set_ids: np.ndarray) -> None:
        n_remaining = self._bounds[1:][set_ids] - np.arange(len(set_ids))
        in_prefix = (
            n_remaining
            >= min_overlap(self._sizes, self._percent - self._reach)[set_ids]
        )
        prefix_set_ids = set_ids[in_prefix]
        sizes = self._sizes[prefix_set_ids]
        self._span = int(self._sizes.max()) + 1
        block_keys = self._elements[in_prefix] * self._span + sizes
        positions = sizes - n_remaining[in_prefix]
        order = np.lexsort((positions, block_keys))
        is_block_start = run_start_mask(block_keys[order])
        self._blocks, self._block_starts = block_keys[order][
            is_block_start
        ], np.flatnonzero(is_block_start)
        self._entries = (is_block_start.cumsum() - 1) * self._span + positions[order]
        self._entry_sets = prefix_set_ids[order]

    def _elements_of(self, set_id: int) -> np.ndarray:
        return self._elements[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _contained(self, elements: np.ndarray, set_id: int) -> np.ndarray:
        self._marked[self._elements_of(set_id)] = True
        is_member = self._marked[elements]
        self._marked[self._elements_of(set_id)] = False
        return is_member

    def _probe(
        self, set_id: int, percent: int, is_pending: np.ndarray
    ) -> OverlapCounts:
        """Probe the index for pending sets that are at least ``percent`` similar to ``set_id``."""
        size = int(self._sizes[set_id])
        elements = self._elements_of(set_id)
        min_size = min_overlap(size, percent)
        prefix_keys = elements[: max(len(elements) - min_size + 1, 0)] * self._span
        max_size = min(size * 100 // percent, self._span - 1)
        first_blocks = np.searchsorted(self._blocks, prefix_keys + min_size)
        n_blocks = (
            np.searchsorted(self._blocks, prefix_keys + max_size, "right")
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, n_blocks)
        other_sizes = self._blocks[blocks] % self._span
        required_overlaps = _ceil_div((size + other_sizes) * percent, 100 + percent)
        is_feasible = required_overlaps <= len(elements) - np.repeat(
            np.arange(len(prefix_keys)), n_blocks
        )
        last_entries = (blocks * self._span + other_sizes - required_overlaps)[
            is_feasible
        ]
        starts = self._block_starts[blocks[is_feasible]]
        entries = concat_ranges(
            starts, np.searchsorted(self._entries, last_entries, "right") - starts
        )
        candidates = self._entry_sets[entries]
        candidates = np.sort(candidates[is_pending[candidates]])
        candidates = candidates[run_start_mask(candidates)]

        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        is_shared = self._contained(
            self._elements[concat_ranges(self._bounds[candidates], lengths)], set_id
        )
        return self._similar(
            OverlapCounts(
                set_id, candidates, row_sums(is_shared, lengths_to_bounds(lengths))
            ),
            percent,
        )

    def _similarity(self, counts: OverlapCounts) -> np.ndarray:
        """Return the Jaccard similarities as integer percentages, rounded down."""
        union_sizes = (
            self._sizes[counts.of] + self._sizes[counts.others] - counts.overlaps
        )
        return 100 * counts.overlaps // union_sizes

    def _similar(self, counts: OverlapCounts, percent: int) -> OverlapCounts:
        is_similar = self._similarity(counts) >= percent
        return OverlapCounts(
            counts.of, counts.others[is_similar], counts.overlaps[is_similar]
        )

    def _only_in(
        self, set_id: int, other_id: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Count each candidate's elements that are in ``set_id`` but not in ``other_id``."""
        elements = self._elements_of(set_id)
        elements = elements[~self._contained(elements, other_id)]
        starts = self._holder_bounds[elements]
        postings = self._holders[
            concat_ranges(starts, self._holder_bounds[elements + 1] - starts)
        ]
        return np.bincount(postings, minlength=len(self._sizes))[candidates]

    def _derive(
        self, set_id: int, leader_matches: OverlapCounts, is_pending: np.ndarray
    ) -> OverlapCounts:
        """Derive a set's matches from its leader's matches at a relaxed threshold."""
        keep_mask = is_pending[leader_matches.others]
        candidates = leader_matches.others[keep_mask]
        overlaps = leader_matches.overlaps[keep_mask]
        if len(candidates):
            overlaps += self._only_in(
                set_id, leader_matches.of, candidates
            ) - self._only_in(leader_matches.of, set_id, candidates)
        return self._similar(OverlapCounts(set_id, candidates, overlaps), self._percent)

    def answers(self) -> Iterator[OverlapCounts]:
        """Yield each set's matches, reporting every similar pair exactly once."""
        is_pending = np.ones(len(self._sizes), bool)
        # The set with the most frequent elements is likely the original of its near-duplicates.
        mean_frequency = (
            row_sums(np.diff(self._holder_bounds)[self._elements], self._bounds)
            / self._sizes
        )
        for leader in np.argsort(-mean_frequency, kind="stable").tolist():
            if not is_pending[leader]:
                continue
            is_pending[leader] = False
            matches = self._probe(leader, self._percent, is_pending)
            yield matches
            followers = self._similar(matches, 100 - self._reach)
            if len(followers.others):
                # Jaccard distance is a metric, so the triangle inequality bounds a follower's matches.
                max_distance = 100 - int(self._similarity(followers).min())
                relaxed_matches = self._probe(
                    leader, self._percent - max_distance, is_pending
                )
                for follower in followers.others.tolist():
                    is_pending[follower] = False
                    yield self._derive(follower, relaxed_matches, is_pending)

    def components(self) -> np.ndarray:
        """Return the smallest id in each set's connected component, without materializing all pairs."""
        parent = np.arange(len(self._sizes))

        def find_roots(set_ids: np.ndarray) -> np.ndarray:
            while (parent[set_ids] != set_ids).any():
                set_ids = parent[set_ids]
            return set_ids

        for set_id, match_ids, _ in self.answers():
            if len(match_ids):
                linked_ids = np.append(match_ids, set_id)
                roots = find_roots(linked_ids)
                parent[roots] = parent[linked_ids] = roots.min()
        return find_roots(parent)
