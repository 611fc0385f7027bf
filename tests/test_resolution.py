"""Test match keys, similarity joins and clustering against hand-computed and brute-force results.

All misspellings are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from railtidy.functions.text import similarity_score
from railtidy.operators import covering, graph, resolution, signatures, similarity
from railtidy.operators.resolution import EntityResolution
from railtidy.plans import stations, stations_sql
from railtidy.schema import STATION_KEY_RULES, STATION_KEYWORDS
from railtidy.sources.scratch import checkpoint
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_single_column_df,
    frame,
    read_rows,
    collect_rows,
    run_sql,
)


def brute_force_pairs(keys, threshold):
    char_counts = {key: Counter(key) for key in keys}
    scored = (
        (a, b, 200 * (char_counts[a] & char_counts[b]).total() // (len(a) + len(b)))
        for a, b in combinations(sorted(keys), 2)
    )
    return [pair for pair in scored if pair[2] >= threshold]


def generate_misspelled_keys():
    """Generate groups of near-duplicate keys, from one to a few hundred characters long."""
    rng = random.Random(3)
    alphabet = "AEIOU NRSTLBKXZ\N{STEAM LOCOMOTIVE}"
    keys = set()
    for length in (*range(1, 26), 44, 50, 52, 60, 75, 300):
        word = rng.choices(alphabet, k=length)
        for _ in range(6):
            sampled_chars = rng.sample(
                word, max(length - rng.randrange(length // 3 + 2), 1)
            )
            keys.add("".join(sampled_chars + rng.choices(alphabet, k=rng.randrange(3))))
    return sorted(keys)


def test_build_match_keys(spark):
    cases = {
        "5t malo": "SAINT MALO",
        "ST-MALO": "STMALO",
        " P4R15 \t LY0N ": "PARIS LY0N",
    }
    cases |= {
        "EST PORT": "ESAINT PORT",
        "L'`@ - 8 ST ": "LA B ST",
        "-": None,
        "N4": None,
        "": None,
    }
    spellings = make_single_column_df(spark, "spelling STRING", cases)
    assert (
        dict(collect_rows(resolution.build_match_keys(spellings, STATION_KEY_RULES)))
        == cases
    )


def test_similarity_score_ignores_order_and_rounds_down(spark):
    cases = [
        ("ST JEAN", "JEAN ST", 100),
        ("NANCY", "ANNECY", 90),
        ("NANTES", "VANNES", 83),
    ]
    cases += [("ABCDE", "ABCDF", 80), ("RENNES", "VANNES", 66), ("A", "B", 0)]
    df = frame(spark, "a STRING, b STRING", cases)
    assert collect_rows(df.selectExpr("*", similarity_score("a", "b"))) == cases


@pytest.mark.parametrize("threshold", [1, 50, 75, 80, 95, 100])
def test_similarity_join_matches_brute_force(spark, threshold):
    keys = generate_misspelled_keys()
    pairs = similarity.similarity_join(
        make_single_column_df(spark, "match_key STRING", keys), threshold
    )
    assert_same_rows(pairs, brute_force_pairs(keys, threshold))


@pytest.fixture
def signature_cost(monkeypatch):
    """Return a signature cost setter, so small inputs can use coverings meant for large ones."""
    monkeypatch.setattr(signatures, "_FEW_PAIRS", 0)
    return lambda cost: monkeypatch.setattr(covering, "SIGNATURE_COST", cost)


@pytest.mark.parametrize(
    ("distance", "n_groups"), [(0, 1), (3, 1), (4, 2), (4, 3), (4, 5)]
)
def test_covering_has_mask_excluding_all_differing_bits(distance, n_groups):
    design = covering.Covering.design(distance, n_groups, np.linspace(0.5, 0.01, 128))
    mask_bits = np.unpackbits(design.masks.view(np.uint8), axis=1)[:, ::8]
    for n_differing in range(distance + 1):
        active_masks = mask_bits[: covering.count_masks(n_differing, n_groups)]
        for differing_bits in combinations(range(16), n_differing):
            assert not active_masks[:, differing_bits].any(axis=1).all()


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("cost", [20, 0.1, 0.01])
def test_signature_splitting_and_tiling_preserve_all_pairs(spark, signature_cost, cost):
    signature_cost(cost)
    keys = generate_misspelled_keys()
    pairs = similarity.similarity_join(
        make_single_column_df(spark, "match_key STRING", keys), 80
    )
    assert_same_rows(pairs, brute_force_pairs(keys, 80))


def test_long_key_candidates_are_unique_and_length_compatible(spark):
    rng = random.Random(5)
    lengths = [45] * 40 + [60] * 40 + [100] * 40
    keys = ["".join(rng.choices("AEIOU NRSTLBKXZ", k=length)) for length in lengths]
    vocabulary = make_single_column_df(spark, "match_key STRING", keys)
    generator = signatures.SignatureGenerator.of(vocabulary, 80)
    longer_df = generator.as_longer(vocabulary)
    shorter_df = generator.as_shorter(vocabulary)
    candidates = longer_df.alias("a").join(shorter_df.alias("b"), "signature")
    pair_counts = Counter(collect_rows(candidates.select("a.match_key", "b.match_key")))
    assert set(pair_counts.values()) == {1}
    assert {(len(a), len(b)) for a, b in pair_counts} == {
        (45, 45),
        (60, 45),
        (60, 60),
        (100, 100),
    }


def generate_long_names(count, length, words=None):
    """Generate fixed-length strings from ``words``, or by default from random syllables."""
    rng = random.Random(length)
    syllables = (
        "BOUR CHA DIG FON GUE JOU LES MAR NEU PLO QUIM RIX SAINT TRE VIL WY ZAC".split()
    )
    words = words or [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(300)
    ]
    return sorted(
        {" ".join(rng.choices(words, k=length))[:length] for _ in range(count)}
    )


def count_signature_matches(longer_df, shorter_df):
    """Count the rows produced by a join on signature, excluding self-matches."""
    candidates = longer_df.alias("a").join(
        shorter_df.alias("b").hint("merge"), "signature"
    )
    return candidates.filter("a.match_key != b.match_key").count()


def generate_random_keys(spark, count, length):
    char_exprs = ", ".join(
        f"char(65 + pmod(xxhash64(id, {i}), 26))" for i in range(length)
    )
    return spark.range(count, numPartitions=4).selectExpr(
        f"concat({char_exprs}) AS match_key"
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (20, [2_000, 20_000]),
        (35, [5_000, 40_000]),
        (45, [10_000, 80_000]),
        (60, [60_000, 200_000]),
    ],
)
def test_signature_match_rate_decreases_with_vocabulary_size(spark, length, sizes):
    sample_df = generate_random_keys(spark, 500, length)
    match_rates = []
    for size in (500, *sizes):
        generator = signatures.SignatureGenerator.of(
            checkpoint(generate_random_keys(spark, size, length)), 80
        )
        n_matches = count_signature_matches(
            generator.as_longer(sample_df), generator.as_shorter(sample_df)
        )
        match_rates.append(n_matches / math.perm(500, 2))
    assert 1 == match_rates[0] > match_rates[1] > match_rates[2]


@pytest.mark.parametrize("length", [45, 60])
def test_signatures_prune_most_pairs_of_diverse_long_keys(
    spark, signature_cost, tables, length
):
    signature_cost(0.1)
    names = (
        read_rows(tables, "route_months")["dep_station"]
        .drop_null()
        .unique()
        .to_pylist()
    )
    keys = generate_long_names(400, length, sorted(names))
    vocabulary = make_single_column_df(spark, "match_key STRING", keys)
    generator = signatures.SignatureGenerator.of(vocabulary, 80)
    signature_dfs = generator.as_longer(vocabulary), generator.as_shorter(vocabulary)
    candidates = similarity._generate_candidate_pairs(
        *signature_dfs, 80, "a.match_key > b.match_key"
    )
    assert count_signature_matches(*signature_dfs) < math.perm(len(keys), 2) / 2
    assert candidates.count() < math.comb(len(keys), 2) / 50


def test_falls_back_to_all_pairs_when_masks_are_not_selective(spark, signature_cost):
    signature_cost(0.1)
    vocabulary = make_single_column_df(
        spark, "match_key STRING", generate_long_names(200, 100)
    )
    assert signatures.SignatureGenerator.of(vocabulary, 80).coverings == [
        covering.ALL_PAIRS_COVERING
    ]


def test_skewed_signatures_are_split_by_additional_tokens(
    spark, monkeypatch, signature_cost
):
    vocabulary = checkpoint(generate_random_keys(spark, 700, 12))
    signature_cost(20)
    generator = signatures.SignatureGenerator.of(vocabulary, 80)
    signature_dfs = generator.as_longer(vocabulary), generator.as_shorter(vocabulary)
    signature_cost(0.2)
    monkeypatch.setattr(similarity, "CROWD", 20)
    split_dfs = [
        checkpoint(df)
        for df in similarity._mitigate_signature_skew(*signature_dfs, generator)
    ]
    assert count_signature_matches(*split_dfs) < 0.7 * count_signature_matches(
        *signature_dfs
    )
    pairs = similarity._find_matches(*split_dfs, 80, "a.match_key > b.match_key")
    assert_same_rows(
        pairs, brute_force_pairs([key for (key,) in vocabulary.collect()], 80)
    )


@pytest.mark.parametrize("threshold", [80, 90, 100])
def test_masks_preserve_pairs_at_threshold(spark, signature_cost, threshold):
    signature_cost(0.01)
    rng, keys = random.Random(threshold), set(generate_misspelled_keys())
    for length in range(30, 130, 2):
        (key,) = generate_long_names(1, length)
        # Add two variants right at the threshold: one with only replacements, one only deletions.
        n_replaced = length * (100 - threshold) // 100
        n_deleted = length * (200 - 2 * threshold) // (200 - threshold)
        keys |= {
            key,
            key[n_deleted:],
            key[n_replaced:] + "".join(rng.choices("K012345", k=n_replaced)),
        }
    is_new = {key: i % 2 == 0 for i, key in enumerate(sorted(keys))}
    vocabulary = frame(spark, "match_key STRING, is_new BOOLEAN", is_new.items())
    expected = brute_force_pairs(keys, threshold)
    assert (
        sum(
            c.n_groups > 0
            for c in signatures.SignatureGenerator.of(vocabulary, threshold).coverings
        )
        > 8
    )
    assert_same_rows(similarity.similarity_join(vocabulary, threshold), expected)
    assert_same_rows(
        similarity.bipartite_similarity_join(vocabulary, "is_new", threshold),
        [pair for pair in expected if is_new[pair[0]] != is_new[pair[1]]],
    )


def test_bipartite_join_excludes_same_side_pairs(spark):
    is_new = {key: i % 3 == 0 for i, key in enumerate(generate_misspelled_keys())}
    keys = frame(spark, "match_key STRING, is_new BOOLEAN", is_new.items())
    expected = [
        pair
        for pair in brute_force_pairs(is_new, 80)
        if is_new[pair[0]] != is_new[pair[1]]
    ]
    assert_same_rows(similarity.bipartite_similarity_join(keys, "is_new", 80), expected)


@pytest.mark.parametrize("threshold", [0, 101, 80.5])
def test_similarity_join_rejects_invalid_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        similarity.similarity_join(
            make_single_column_df(spark, "match_key STRING", []), threshold
        )


def test_approximate_join_has_high_recall_and_finds_all_anagrams(spark, any_tables):
    exact_pairs = set(run_sql(stations_sql.SIMILAR_PAIRS, any_tables)[1])
    approx_pairs = collect_rows(
        stations.approx_similar_station_pairs(spark, any_tables)
    )
    missed_pairs = exact_pairs - set(approx_pairs)
    assert len(approx_pairs) == len(exact_pairs) - len(missed_pairs)
    assert len(missed_pairs) <= math.ceil(len(exact_pairs) / 10)
    assert all(score < 100 for *_, score in missed_pairs)


def generate_mixed_graph():
    """Return shuffled nodes and edges forming a long path, a star, a cycle and an isolated node."""
    nodes = [f"n{i:03}" for i in range(131)]
    random.Random(4).shuffle(nodes)
    path = nodes[:70]
    star = nodes[70:110]
    cycle = nodes[110:130]
    return nodes, [
        *pairwise(path),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(cycle * 2),
    ]


def distances_from(origin, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {origin: 0}, [origin]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_linking_pairs_connect_dense_cluster_with_few_edges(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CROWD", 30)
    base_key = "VORMEZAC SAINT ULBIN"
    typos = {
        base_key[:i] + char + base_key[i + 1 :]
        for i in range(20)
        for char in "DEFGHKPQWXY"
    }
    shifted_keys = [base_key[offset:] + "0123456789"[:offset] for offset in range(10)]
    keys = sorted({*typos, *shifted_keys, *generate_misspelled_keys()})
    all_pairs = brute_force_pairs(keys, 80)
    pairs = collect_rows(
        similarity.find_linking_pairs(
            make_single_column_df(spark, "match_key STRING", keys), 80
        )
    )
    assert set(pairs) <= set(all_pairs) and len(pairs) < len(all_pairs) / 5
    roots = {
        key: min(distances_from(key, [pair[:2] for pair in pairs])) for key in keys
    }
    assert all(roots[a] == roots[b] for a, b, _ in all_pairs)


@pytest.mark.parametrize("edges_per_task", [10_000, 12])
def test_connected_components_use_smallest_node_as_id(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    nodes, edges = generate_mixed_graph()
    edges_df = frame(spark, "key_a STRING, key_b STRING", edges)
    components = graph.connected_components(
        make_single_column_df(spark, "id STRING", nodes), edges_df, "id"
    )
    assert_same_rows(
        components, [(node, min(distances_from(node, edges))) for node in nodes]
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 8])
def test_hop_distances_match_shortest_paths(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    cycle = [f"r{i:02}" for i in range(24)]
    graphs = {
        "r05": [*pairwise([*cycle, cycle[0]]), ("r02", "r15")],
        "y": [("x", "y"), ("x", "z")],
    }
    rows = [(*edge, origin) for origin, edges in graphs.items() for edge in edges]
    expected = [row for item in graphs.items() for row in distances_from(*item).items()]
    edges = frame(spark, "key_a STRING, key_b STRING, origin STRING", rows)
    assert_same_rows(graph.compute_hop_distances(edges), expected)


@pytest.mark.parametrize(("n_rows", "selected"), [(50, False), (51, True)])
def test_label_detection_requires_more_than_fifty_rows(spark, n_rows, selected):
    rows = [("ABCDE"[i % 5], "ABCDE"[i % 5], None, i) for i in range(n_rows)]
    df = frame(
        spark, "`Gare A.` STRING, town STRING, arrival STRING, station INT", rows
    )
    profile = resolution.detect_label_columns(df, STATION_KEYWORDS)
    assert collect_rows(profile.select("column_name", "selected")) == [
        ("Gare A.", selected)
    ]


def test_table_without_station_columns_is_unchanged(spark):
    df = make_single_column_df(spark, "town STRING", ["abcde", "ABCDF"])
    assert_same_rows(stations.resolve_stations(df).rewrite(df), df)


def test_cluster_resolves_to_most_frequent_key_or_smallest_on_tie(spark):
    rows = [("abcde", "ABCFG"), ("ABCDF", "abcfg"), ("XYZW", "WXYZ"), ("none", None)]
    df = frame(spark, "`from` STRING, `to` STRING", rows)
    resolver = EntityResolution.of_columns(df, df.columns, STATION_KEY_RULES, 80)
    expected = [("ABCFG", "ABCFG"), ("ABCFG", "ABCFG"), ("WXYZ", "WXYZ"), (None, None)]
    assert_same_rows(resolver.rewrite(df), expected)
    assert collect_rows(resolution.cluster_stats(resolver.members)) == [(2, 2, 3)]


@pytest.mark.usefixtures("small_tasks", "no_broadcast")
def test_large_vocabulary_code_paths_match_sql(spark, tiny_tables):
    resolved_df = stations.resolve_station_names(spark, tiny_tables)
    assert_matches_sql(resolved_df, stations_sql.RESOLVED_TIMETABLE, tiny_tables)
