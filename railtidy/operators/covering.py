"""Bit mask families under which bitmaps within a given Hamming distance collide at least once.

This implements the covering LSH of Pagh (SODA 2016). Each bit is assigned a ``d``-bit vector, and
each of the ``2**d - 1`` non-zero vectors defines a mask that selects the bits whose dot product
with it is odd. Fewer than ``d`` differing bits cannot span the space, so some mask selects none of
them. If the bits are partitioned into groups whose dimensions sum to more than the allowed
distance, at least one group has fewer differing bits than dimensions.

Fewer, larger groups give more masks that each select more bits: more signatures per key, but fewer
collisions between keys. The trade-off is tuned on a sample and affects only performance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Computing, shuffling and sorting a signature costs about as much as this many join comparisons.
SIGNATURE_COST = 20

_MAX_MASKS = 2048


@dataclass(frozen=True, eq=False)
class Covering:
    """A family of masks, each two 64-bit words. Any smaller distance is covered by a prefix.

    Dimensions are assigned round-robin to the ``n_groups``, and masks are stored in that order.
    """

    n_groups: int
    masks: np.ndarray

    @classmethod
    def design(cls, distance: int, n_groups: int, diff_probs: np.ndarray) -> Covering:
        """Build a covering for ``distance``, given each bit's probability of differing in two keys.

        Starting with the most discriminative bit, each is greedily assigned the vector that
        eliminates the most remaining collisions.
        """
        group, vector = np.array(
            [
                (step % n_groups, vector)
                for step in range(distance + 1)
                for vector in range(1 << step // n_groups, 2 << step // n_groups)
            ]
        ).T
        is_odd = np.bitwise_count(vector[:, None] & vector) % 2 == 1
        selection_matrix = ((group[:, None] == group) & is_odd).astype(np.float32)
        collision_probs = np.ones(len(group), np.float32)
        bits = np.zeros((len(group), len(diff_probs)), bool)
        for bit in np.argsort(-diff_probs, kind="stable"):
            bits[:, bit] = selection_matrix[
                (selection_matrix @ collision_probs).argmax()
            ]
            collision_probs[bits[:, bit]] *= 1 - diff_probs[bit]
        return cls(n_groups, np.packbits(bits, axis=1).view(np.int64))

    def meetings_per_pair(self, bitmaps: np.ndarray) -> float:
        """Return the mean number of collisions per pair of bitmaps, smoothed to stay above 0."""
        bucket_sizes = (
            np.unique_counts((bitmaps & mask).view("V16")).counts for mask in self.masks
        )
        n_collisions = sum(int(sizes @ (sizes - 1)) for sizes in bucket_sizes)
        return (n_collisions + 1) / (math.perm(len(bitmaps), 2) + 1)


# A single all-zero mask, under which every pair of keys collides exactly once.
ALL_PAIRS_COVERING = Covering(0, np.zeros((1, 2), np.int64))


def count_masks(distance: int, n_groups: int) -> int:
    dimension, n_larger = divmod(distance + 1, n_groups)
    return ((n_groups + n_larger) << dimension) - n_groups


def may_reduce_cost(distance: int, pairs_per_key: float) -> bool:
    """Return whether the smallest covering could cost less than comparing all pairs."""
    return distance < _MAX_MASKS and SIGNATURE_COST * distance < pairs_per_key


def select_cheapest_covering(
    sample: np.ndarray, distance: int, pairs_per_key: float, variant: int = 0
) -> Covering:
    """Return the covering with the lowest signature and collision cost on the sample bitmaps.

    It never produces more collisions on the sample than ``ALL_PAIRS_COVERING``. Each ``variant``
    seeds a different assignment of the bits.
    """
    best = ALL_PAIRS_COVERING
    best_cost = SIGNATURE_COST + pairs_per_key
    if len(sample) < 2:
        return best
    bit_freqs = np.unpackbits(sample.view(np.uint8), axis=1).mean(axis=0)
    diff_probs = 2 * bit_freqs * (1 - bit_freqs) + 1 / len(sample) ** 2
    if variant:
        diff_probs *= np.random.default_rng(variant).uniform(0.5, 1, len(diff_probs))
    for n_groups in sorted(
        {-(-(distance + 1) // size) for size in range(1, 12)}, reverse=True
    ):
        n_masks = count_masks(distance, n_groups)
        if n_masks > _MAX_MASKS or SIGNATURE_COST * n_masks >= best_cost:
            break
        covering = Covering.design(distance, n_groups, diff_probs)
        cost = SIGNATURE_COST * n_masks + pairs_per_key * covering.meetings_per_pair(
            sample
        )
        if cost < best_cost:
            best, best_cost = covering, cost
    return best
