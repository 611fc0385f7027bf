"""Similarity joins that avoid an all-pairs comparison.

An equi-join on signatures generates candidate pairs, a bitmap filter in the join condition prunes
nearly all false positives, and the remaining pairs are scored exactly. Output pairs have
``key_a`` < ``key_b`` and a ``score``. A vocabulary has one row per ``match_key``; it is read
several times and should be checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtidy.functions.text import similarity_score
from railtidy.operators import covering
from railtidy.operators.covering import Covering
from railtidy.operators.frames import (
    aggregate,
    assign,
    assign_without_pushdown,
    project,
)
from railtidy.operators.graph import connected_components
from railtidy.operators.lookup import Lookup, hint_shuffle_join
from railtidy.operators.signatures import (
    BITMAP_COLUMNS,
    SignatureGenerator,
    explode_by_mask,
)
from railtidy.sources.scratch import checkpoint

# A signature shared by more than this many keys is hot, and its pairs are spread across tasks.
CROWD = 3_000

# A hot signature is split only if a sample of its keys shows a large enough cost saving.
_SAMPLE_KEY_COUNT = 100
_MIN_COST_SAVING = 0.25
_MAX_SPLIT_ROUNDS = 3

_PAIR_ORDER_CONDITION = (
    "(a.size > b.size OR a.size = b.size AND a.match_key > b.match_key)"
)
_ROW_HASH = "xxhash64(match_key, signature)"


def _find_hot_signatures(
    signatures: DataFrame, generator: SignatureGenerator, **extra_aggs: str
) -> Lookup | None:
    """Return the hot signatures with ``n_keys`` and ``extra_aggs``, or None if there are none."""
    if generator.n_keys <= CROWD:
        return None
    counts = aggregate(signatures, ["signature"], {"n_keys": "count(*)", **extra_aggs})
    hot_signatures = Lookup.of(counts.filter(f"n_keys > {CROWD}"))
    return None if hot_signatures.is_empty else hot_signatures


def _select_signatures_to_split(
    signatures: DataFrame, hot_signatures: Lookup, coverings: list[Covering]
) -> Lookup:
    """Return the hot signatures whose cost the coverings would reduce, estimated from a sample."""
    hot_rows = hot_signatures.join_to(signatures, ["signature", "band"], "inner")
    sample = hot_rows.filter(f"pmod({_ROW_HASH}, n_keys) < {_SAMPLE_KEY_COUNT}")
    bucket_counts = aggregate(
        explode_by_mask(assign(sample, {"crowd": "signature"}), coverings),
        ["crowd", "n_keys", "signature"],
        {"n": "count(*)", "n_tried": "count_if(mask = 0)"},
    )
    collision_rate = "try_divide(sum(n * (n - 1)), sum(n_tried) * (sum(n_tried) - 1))"
    signature_cost = f"{2 * covering.SIGNATURE_COST} * sum(n) / sum(n_tried) / n_keys"
    costs = aggregate(
        bucket_counts,
        ["crowd", "n_keys"],
        {"cost": f"{collision_rate} + {signature_cost}"},
    )
    to_split = costs.filter(f"cost < {1 - _MIN_COST_SAVING}")
    return Lookup.of(to_split.selectExpr("crowd AS signature", "true AS is_split"))


def _mitigate_signature_skew(
    longer: DataFrame, shorter: DataFrame, generator: SignatureGenerator
) -> tuple[DataFrame, DataFrame]:
    """Split hot signatures on additional tokens while that reduces cost, then tile the rest.

    The signatures left for tiling belong to near-duplicate keys, such as misspellings of one name.
    """
    variant = 0
    while hot_signatures := _find_hot_signatures(shorter, generator, band="min(band)"):
        variant += 1
        avg_keys_by_band = dict(
            aggregate(
                hot_signatures.frame, ["band"], {"n_keys": "avg(n_keys)"}
            ).collect()
        )
        pairs_per_key = [
            avg_keys_by_band.get(band, 0) / 2 for band in range(len(generator.bands))
        ]
        coverings = generator.coverings_for(pairs_per_key, variant)
        to_split = _select_signatures_to_split(shorter, hot_signatures, coverings)
        if to_split.is_empty:
            return _tile_hot_signatures(longer, shorter)
        longer, shorter = (
            explode_by_mask(
                to_split.join_to(side, ["signature"]), coverings, "is_split"
            ).drop("is_split")
            for side in (longer, shorter)
        )
        if variant == _MAX_SPLIT_ROUNDS:
            return _tile_hot_signatures(longer, shorter)
    return longer, shorter


def _salt_signatures(
    signatures: DataFrame, template_df: DataFrame, salt: str
) -> DataFrame:
    """Hash ``salt`` into the signature and select the columns of ``template_df``."""
    return project(
        assign(signatures, {"signature": f"xxhash64(signature, {salt})"}),
        template_df.columns,
    )


def _tile_hot_signatures(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot signature into a grid of tiles, so that every pair joins in exactly one."""
    both_sides = left.selectExpr("signature", "true AS is_left").union(
        right.selectExpr("signature", "false")
    )
    grid_shape = {
        "n_rows": f"greatest(int(ceil(count_if(is_left) / {CROWD})), 1)",
        "n_columns": f"greatest(int(ceil(count_if(NOT is_left) / {CROWD})), 1)",
    }
    grids = Lookup.of(
        aggregate(both_sides, ["signature"], grid_shape).filter(
            "n_rows + n_columns > 2"
        )
    )

    def assign_tiles(
        side: DataFrame, n_buckets: str, n_replicas: str, salt: str
    ) -> DataFrame:
        replicated = grids.join_to(side, ["signature"]).selectExpr(
            "*",
            f"pmod(hash(match_key), coalesce({n_buckets}, 1)) AS own",
            f"explode(sequence(0, coalesce({n_replicas}, 1) - 1)) AS other",
        )
        return _salt_signatures(replicated, side, salt)

    return (
        assign_tiles(left, "n_rows", "n_columns", "own, other"),
        assign_tiles(right, "n_columns", "n_rows", "other, own"),
    )


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: int, wanted: str
) -> DataFrame:
    """Join left keys ``a`` to right keys ``b`` on signature and apply the bitmap filter.

    The Hamming distance between two bitmaps is a lower bound on the number of tokens in which their
    keys differ (Sandes et al., 2017).
    """
    hamming_distance = " + ".join(
        f"bit_count(a.{name} ^ b.{name})" for name in BITMAP_COLUMNS
    )
    min_distance = f"greatest({hamming_distance}, abs(a.size - b.size))"
    may_match = f"100L * {min_distance} <= {100 - threshold}L * (a.size + b.size)"
    joined = left.alias("a").join(
        hint_shuffle_join(right).alias("b"),
        F.expr(f"a.signature = b.signature AND {may_match} AND {wanted}"),
    )
    return joined.selectExpr(
        "least(a.match_key, b.match_key) AS key_a",
        "greatest(a.match_key, b.match_key) AS key_b",
    ).distinct()


def _find_matches(
    left: DataFrame, right: DataFrame, threshold: int, wanted: str
) -> DataFrame:
    """Return the candidate pairs whose exact score is at least ``threshold``."""
    candidates = _generate_candidate_pairs(left, right, threshold, wanted)
    scored = assign_without_pushdown(
        candidates, "score", similarity_score("key_a", "key_b")
    )
    return scored.filter(f"score >= {threshold}")


def _find_all_matches(
    longer: DataFrame,
    shorter: DataFrame,
    generator: SignatureGenerator,
    wanted: str = "true",
) -> DataFrame:
    sides = _mitigate_signature_skew(longer, shorter, generator)
    return _find_matches(
        *sides, generator.threshold, f"{_PAIR_ORDER_CONDITION} AND {wanted}"
    )


def similarity_join(vocabulary: DataFrame, threshold: int) -> DataFrame:
    """Return exactly the pairs of keys whose score is at least ``threshold``."""
    keys = vocabulary.select("match_key")
    generator = SignatureGenerator.of(keys, threshold)
    return _find_all_matches(
        generator.as_longer(keys), generator.as_shorter(keys), generator
    )


def bipartite_similarity_join(
    vocabulary: DataFrame, side: str, threshold: int
) -> DataFrame:
    """Return similar pairs whose boolean column ``side`` differs. No other pairs are compared."""
    keys = vocabulary.select("match_key", side).toDF("match_key", "side")
    generator = SignatureGenerator.of(keys, threshold)
    return _find_all_matches(
        generator.as_longer(keys, "NOT side"),
        generator.as_shorter(keys, "side"),
        generator,
    )


def approximate_similarity_join(
    vocabulary: DataFrame, threshold: int, recall: float = 0.97, band_width: int = 4
) -> DataFrame:
    """Find similar pairs approximately with MinHash LSH. Fixed hashes make runs deterministic.

    A pair exactly at the threshold is found with probability ``recall``, more similar pairs with
    higher probability, and anagrams always. Wider bands need more signatures but produce fewer
    false positives: use about 6 for a few hundred thousand keys and 8 for a few million.
    """
    keys = vocabulary.select("match_key")
    generator = SignatureGenerator.of(keys, threshold)
    minhashes = checkpoint(generator.minhash_bands(keys, recall, band_width))
    sides = (
        _tile_hot_signatures(minhashes, minhashes)
        if _find_hot_signatures(minhashes, generator)
        else (minhashes, minhashes)
    )
    return _find_matches(*sides, threshold, _PAIR_ORDER_CONDITION)


def _find_cross_component_pairs(
    keys: DataFrame, generator: SignatureGenerator
) -> DataFrame:
    """Return the similar pairs whose keys have different ``component`` values.

    When one component dominates a signature, its keys are joined only to the keys of other
    components with that signature.
    """
    longer = generator.as_longer(keys)
    shorter = generator.as_shorter(keys)
    component_counts = aggregate(shorter, ["signature", "component"], {"n": "count(*)"})
    dominant_agg = {"owner": "max(struct(n, component)).component"}
    dominant_components = Lookup.of(
        aggregate(
            component_counts.filter(f"n > {CROWD // 10}"), ["signature"], dominant_agg
        )
    )
    is_dominant = "component <=> owner"
    probes = dominant_components.join_to(longer, ["signature"]).selectExpr(
        "*",
        f"explode(if({is_dominant}, array(false), array(false, true))) AS seeks_insiders",
    )
    return _find_all_matches(
        _salt_signatures(probes, longer, "seeks_insiders"),
        _salt_signatures(
            dominant_components.join_to(shorter, ["signature"]), shorter, is_dominant
        ),
        generator,
        "a.component != b.component",
    )


def find_linking_pairs(vocabulary: DataFrame, threshold: int) -> DataFrame:
    """Return a subset of the similar pairs with the same connected components as the full set.

    A frequently misspelled name has many keys that nearly all match each other, so its pair count
    grows quadratically. To avoid this, the keys of each hot signature are first compared with a
    single pivot key, and the full search then looks only for pairs across the resulting components.
    """
    keys = vocabulary.select("match_key")
    generator = SignatureGenerator.of(keys, threshold)
    signatures = generator.as_shorter(keys)
    hot_signatures = _find_hot_signatures(
        signatures, generator, pivot_lot=f"min({_ROW_HASH})"
    )
    if not hot_signatures:
        return _find_matches(
            generator.as_longer(keys), signatures, threshold, _PAIR_ORDER_CONDITION
        )
    hot_rows = hot_signatures.join_to(signatures, ["signature"], "inner")
    pivots = hot_rows.filter(f"{_ROW_HASH} = pivot_lot")
    pivot_pairs = checkpoint(
        _find_matches(hot_rows, pivots, threshold, "a.match_key != b.match_key")
    )
    partial_components = checkpoint(
        connected_components(keys, pivot_pairs, "match_key")
    )
    return pivot_pairs.union(_find_cross_component_pairs(partial_components, generator))
