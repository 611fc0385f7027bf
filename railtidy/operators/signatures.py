"""Blocking signatures for similarity joins, built so that similar keys share at least one.

Each token of a key (a character and its occurrence number) flips one bit of a 128-bit bitmap. The
bitmaps of similar keys have a bounded Hamming distance, so they are equal under at least one mask
of a covering (see :mod:`railtidy.operators.covering`). A signature is a hash of a masked bitmap.

Keys are grouped into length bands, and a pair is compared in the band of its longer key. Each band
uses the cheapest covering for its keys: larger bands justify more masks, which lowers the fraction
of pairs compared. Small bands, and keys that no masks separate, fall back to all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtidy.functions.sql import literal_list
from railtidy.functions.text import character_tokens
from railtidy.operators.covering import (
    ALL_PAIRS_COVERING,
    Covering,
    select_cheapest_covering,
    may_reduce_cost,
)
from railtidy.operators.frames import (
    aggregate,
    assign,
    assign_without_pushdown,
    project,
)

_KEYS_PER_TASK = 2_000
_MAX_TASKS = 20_000

# Number of tokens ranked by frequency. Rarer tokens come after them, ordered by token value.
_RANKED_TOKENS = 512

# Maximum ratio between the longest and shortest key length in a band.
_BAND_RATIO = 1.25
_MAX_LENGTH_BANDS = math.ceil(math.log(2**31, _BAND_RATIO))

# Keys sampled per band to evaluate coverings, unless comparing all pairs is faster than sampling.
_SAMPLE_KEY_COUNT = 300
_FEW_PAIRS = 1_000_000

_MAX_MINHASH_BANDS = 256

BITMAP_COLUMNS = ("bitmap_even", "bitmap_odd")


class LengthBand(NamedTuple):
    """A bucket of keys by length, bounded by the observed minimum and maximum (inclusive)."""

    shortest: int
    longest: int
    n_keys: int


def _array_element_expr(values: Sequence[int], index: str) -> str:
    """Build SQL for ``values[index]``. A single string literal parses quickly and is cast once."""
    return f"CAST(split('{' '.join(map(str, values)) or 0}', ' ') AS ARRAY<BIGINT>)[{index}]"


def explode_by_mask(
    signatures: DataFrame, coverings: Sequence[Covering], condition: str = "true"
) -> DataFrame:
    """Explode rows matching ``condition`` into one per ``mask`` their band and distance require.

    Two similar keys that shared a signature still share at least one of the new signatures.
    """
    masks = [covering.masks for covering in (ALL_PAIRS_COVERING, *coverings)]
    n_groups = _array_element_expr(
        [covering.n_groups for covering in coverings], "band"
    )
    n_masks = "shiftleft(n_groups + (distance + 1) % n_groups, int((distance + 1) DIV n_groups))"
    mask_offset = _array_element_expr(
        np.cumsum([len(band_masks) for band_masks in masks]), "band"
    )
    df = assign(
        signatures.drop("mask"), {"n_groups": f"if({condition}, {n_groups}, 0)"}
    )
    mask_exprs = {
        "first_mask": f"int(if(n_groups = 0, 0, {mask_offset}))",
        "mask": f"explode(sequence(0, int(if(n_groups = 0, 0, {n_masks} - n_groups - 1))))",
    }
    masked_bitmaps = (
        f"{bitmap} & {_array_element_expr(words, 'first_mask + mask')}"
        for bitmap, words in zip(BITMAP_COLUMNS, np.concatenate(masks).T)
    )
    signature_expr = {
        "signature": f"xxhash64(signature, mask, {', '.join(masked_bitmaps)})"
    }
    return assign(assign(df, mask_exprs), signature_expr).drop("n_groups", "first_mask")


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates signatures for a vocabulary's ``match_key`` column at a given threshold.

    Each output row has the input columns, the key's ``size`` and ``BITMAP_COLUMNS``, a
    ``signature``, and the ``band`` and maximum ``distance`` within which to search for matches.
    """

    vocabulary: DataFrame
    threshold: int
    frequent_tokens: Sequence[int]
    bands: Sequence[LengthBand]

    @classmethod
    def of(cls, keys: DataFrame, threshold: int) -> SignatureGenerator:
        """Build a generator by counting keys per band and ranking the most frequent tokens."""
        if not (isinstance(threshold, int) and 0 < threshold <= 100):
            raise ValueError(
                f"The threshold must be a whole number from 1 to 100: {threshold!r}"
            )
        # Append a negative sentinel token to each key so the same aggregation also counts bands.
        band_token = f"-1 - floor(log({_BAND_RATIO}D, length(match_key)))"
        tokens = keys.selectExpr(
            "length(match_key) AS size",
            f"explode(array_append({character_tokens('match_key')}, {band_token})) AS token",
        )
        agg_exprs = {"shortest": "min(size)", "longest": "max(size)", "n": "count(*)"}
        counts = aggregate(tokens, ["token"], agg_exprs)
        ordered = counts.orderBy(F.expr("token >= 0"), F.desc("n"), "token")
        top_tokens = ordered.limit(_MAX_LENGTH_BANDS + _RANKED_TOKENS).collect()
        frequent_tokens = [row.token for row in top_tokens if row.token >= 0][
            :_RANKED_TOKENS
        ] or [-1]
        bands = sorted(LengthBand(*row[1:]) for row in top_tokens if row.token < 0)
        return cls(keys, threshold, frequent_tokens, bands)

    @property
    def n_keys(self) -> int:
        return sum(band.n_keys for band in self.bands)

    def _distance(self, band: LengthBand) -> int:
        """Return the maximum token distance between similar keys in this band or shorter ones."""
        return 2 * band.longest * (100 - self.threshold) // 100

    def _pairs_per_key(self, band: LengthBand) -> float:
        """Estimate the number of pairs whose longer key is in the band, per key involved."""
        min_length = band.shortest * self.threshold / (200 - self.threshold)
        n_candidates = sum(
            b.n_keys for b in self.bands if min_length <= b.longest <= band.longest
        )
        n_pairs = band.n_keys * n_candidates
        return n_pairs / (band.n_keys + n_candidates) if n_pairs > _FEW_PAIRS else 0

    def _own_band(self, keys: DataFrame) -> DataFrame:
        upper_bounds = (
            f"array({literal_list([*(band.longest for band in self.bands), 2**31])})"
        )
        return assign(
            keys, {"band": f"size(filter({upper_bounds}, n -> n < length(match_key)))"}
        )

    @cached_property
    def _samples(self) -> list[np.ndarray]:
        """Sampled key bitmaps for each band in which a covering may reduce the cost."""
        fractions = [
            _SAMPLE_KEY_COUNT
            / band.n_keys
            * may_reduce_cost(self._distance(band), self._pairs_per_key(band))
            for band in self.bands
        ]
        rows = []
        if any(fractions):
            uniform_hash = f"pmod(xxhash64(match_key), {2**52}) / {2**52}"
            is_sampled = f"{uniform_hash} < array({literal_list(fractions)})[band]"
            sampled_keys = self._own_band(self.vocabulary).filter(is_sampled)
            bitmaps = project(
                self._with_bitmaps(sampled_keys), ["band", *BITMAP_COLUMNS]
            )
            max_rows = 2 * _SAMPLE_KEY_COUNT * len(self.bands)
            rows = (
                bitmaps.orderBy(F.xxhash64(*bitmaps.columns)).limit(max_rows).collect()
            )
        samples = np.array(rows, np.int64).reshape(-1, 1 + len(BITMAP_COLUMNS))
        return [
            samples[samples[:, 0] == band, 1:].copy() for band in range(len(self.bands))
        ]

    def coverings_for(
        self, pairs_per_key: Sequence[float], variant: int = 0
    ) -> list[Covering]:
        """Return the cheapest covering for each band, given its pairs per key without one."""
        return [
            select_cheapest_covering(sample, self._distance(band), pairs, variant)
            for band, sample, pairs in zip(self.bands, self._samples, pairs_per_key)
        ]

    @cached_property
    def coverings(self) -> list[Covering]:
        return self.coverings_for([self._pairs_per_key(band) for band in self.bands])

    def _with_bitmaps(self, keys: DataFrame) -> DataFrame:
        """Add ``size`` and the ``BITMAP_COLUMNS``. The most frequent tokens get distinct bits."""
        rank = f"array_position(array({literal_list(self.frequent_tokens)}), token)"
        ranks = (
            f"transform({character_tokens('match_key')}, "
            f"token -> if({rank} > 0, {rank}, token + {_RANKED_TOKENS + 1}))"
        )
        bit_template = "shiftleft(bigint(token % 2 = {}), int(token DIV 2 % 64))"
        bitmaps = {
            name: f"aggregate(tokens, 0L, (bits, token) -> bits ^ {bit_template.format(parity)})"
            for parity, name in enumerate(BITMAP_COLUMNS)
        }
        ranked = assign_without_pushdown(keys, "tokens", ranks)
        return project(ranked, keys.columns, {"size": "length(match_key)", **bitmaps})

    def _spread(self, keys: DataFrame) -> DataFrame:
        n_partitions = min(self.n_keys // _KEYS_PER_TASK + 1, _MAX_TASKS)
        return self._with_bitmaps(keys.repartition(n_partitions, "match_key"))

    def _signed(
        self, banded_keys: DataFrame, seed: str, max_match_size: str
    ) -> DataFrame:
        signature_exprs = {
            "distance": f"(size + {max_match_size}) * {100 - self.threshold}L DIV 100",
            "signature": f"xxhash64({seed}, band)",
        }
        return explode_by_mask(assign(banded_keys, signature_exprs), self.coverings)

    def as_longer(self, keys: DataFrame, seed: str = "0") -> DataFrame:
        """Generate probe signatures, which match a key to similar keys of equal or shorter length.

        Only keys with the same value of the ``seed`` expression can match.
        """
        return self._signed(self._own_band(self._spread(keys)), seed, "size")

    def as_shorter(self, keys: DataFrame, seed: str = "0") -> DataFrame:
        """Generate index signatures for each key, in every band that could contain a match."""
        shortest, longest = (
            _array_element_expr([band[i] for band in self.bands], "band")
            for i in (0, 1)
        )
        max_match_size = (
            f"least(size * {200 - self.threshold}L DIV {self.threshold}, {longest})"
        )
        band_expr = {"band": f"explode(sequence(0, {max(len(self.bands) - 1, 0)}))"}
        banded_keys = assign(self._spread(keys), band_expr)
        eligible_keys = banded_keys.filter(
            f"{max_match_size} >= greatest(size, {shortest})"
        )
        return self._signed(eligible_keys, seed, max_match_size)

    def minhash_bands(self, keys: DataFrame, recall: float, width: int) -> DataFrame:
        """Generate MinHash LSH signatures. Pairs at the threshold collide with probability ``recall``.

        The number of signatures is independent of key length. Each band has ``width`` hashes, or
        fewer if a low threshold would otherwise require too many bands.
        """
        jaccard = self.threshold / (200 - self.threshold)

        def count_required_bands(width: int) -> int:
            return math.ceil(-math.log(1 - recall) / jaccard**width)

        while width > 1 and count_required_bands(width) > _MAX_MINHASH_BANDS:
            width -= 1
        # Hash the raw tokens, because their ranks depend on the rest of the vocabulary.
        tokens = self._spread(keys).selectExpr(
            "*",
            f"explode({character_tokens('match_key')}) AS token",
            f"explode(sequence(1, {count_required_bands(width)})) AS band",
        )
        # The rows are already partitioned by match key, so this aggregation needs no shuffle.
        minhashes = ", ".join(
            f"min(xxhash64(token, band, {row}))" for row in range(width)
        )
        group_columns = [*keys.columns, "size", *BITMAP_COLUMNS, "band"]
        return aggregate(
            tokens, group_columns, {"signature": f"xxhash64({minhashes})"}
        ).drop("band")
