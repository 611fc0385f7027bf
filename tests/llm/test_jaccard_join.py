from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from railtidy.llm import queries
from railtidy.llm.arrays import lengths_to_bounds
from railtidy.llm.jaccard_join import JaccardJoin
from railtidy.llm.set_join import SetJoin
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    folded_words,
    generate_text,
)
from tests.support import assert_same_rows, read_rows


def brute_force_similar_pairs(sets, percent):
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]


def run_set_join(sets, percent):
    """Build a SetJoin. Negative elements are unique to their set and only count toward its size."""
    shared = [[element for element in members if element >= 0] for members in sets]
    elements = np.array(sum(shared, []), np.uint64)
    sizes = np.array(list(map(len, sets)))
    return SetJoin(elements, lengths_to_bounds(list(map(len, shared))), sizes, percent)


@pytest.mark.parametrize("percent", [1, 30, 50, 67, 80, 85, 100])
def test_candidate_pruning_has_no_false_negatives(percent):
    for seed in range(25):
        rng = random.Random(seed)
        sets = [{0, *rng.sample(range(40), rng.randint(0, 30))} for _ in range(4)]
        for n in range(30):
            changes = rng.sample([-n - 1] * 8 + list(range(1, 40)), rng.randint(0, 3))
            sets.append(
                {element for element in rng.choice(sets) if element >= 0} ^ set(changes)
            )
        actual = [
            (min(probe_id, match_id), max(probe_id, match_id), overlap)
            for probe_id, match_ids, overlaps in run_set_join(sets, percent).answers()
            for match_id, overlap in zip(match_ids, overlaps)
        ]
        pairs = brute_force_similar_pairs(sets, percent)
        assert sorted(actual) == [(a, b, len(sets[a] & sets[b])) for a, b in pairs]


def test_near_duplicates_skip_index_probes(monkeypatch):
    calls, original_probe = [], SetJoin._probe
    monkeypatch.setattr(
        SetJoin, "_probe", lambda *args: calls.append(1) or original_probe(*args)
    )
    sets = [set(range(100)) - {n} for n in range(100)]
    assert run_set_join(sets, 85).components().tolist() == [0] * 100
    assert len(calls) == 2


def shingle_set(text, width):
    words = folded_words(text)
    n_shingles = max(len(words) - width + 1, bool(words))
    return frozenset(tuple(words[i : i + width]) for i in range(n_shingles))


def brute_force_classes(rows, width, percent):
    sets = [shingle_set(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    for a, b in brute_force_similar_pairs(sets, percent):
        merged = components[a] | components[b]
        for n in merged:
            components[n] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[n][0] for n in members} - {None}, default=None),
        )
        for (doc_id, _), shingles, members in zip(rows, sets, components)
    ]


def generate_near_duplicate_rows():
    original = generate_text(1, 80)
    chain = [generate_text(2, 60)]
    for n in range(15):
        chain.append(apply_random_edits(chain[-1], n, 1))
    texts = [apply_random_edits(original, n, n % 5) for n in range(70)] + chain
    return list(enumerate([*texts, "A b", "a\tB", "a b c", "É", "é"], 1))


def test_classes_match_brute_force_with_oversized_cluster_and_edge_cases(spark):
    rows = generate_near_duplicate_rows() + EDGE_CASE_ROWS
    random.Random(1).shuffle(rows)
    join = JaccardJoin.of(
        make_documents_df(spark, rows), 4, 85, shard_bytes=20_000, slice_shingles=2_000
    )
    classes = join.classes().collect()
    assert_same_rows([row[:3] for row in classes], brute_force_classes(rows, 4, 85))
    assert all(row.doc_id == row.component_id for row in classes if row.is_first)
    assert sum(row.is_first for row in classes if row.doc_id == 906) == 2


def test_pairs_and_membership_match_brute_force(spark):
    rows = generate_near_duplicate_rows()
    representatives = {shingle_set(text, 5): doc_id for doc_id, text in reversed(rows)}
    ids = list(representatives.values())
    join = JaccardJoin.of(make_documents_df(spark, rows), slice_shingles=3_000)
    pairs = [
        tuple(sorted((ids[a], ids[b])))
        for a, b in brute_force_similar_pairs(representatives, 80)
    ]
    assert_same_rows(join.pairs(), pairs)
    assert_same_rows(
        join.membership().select("doc_id", "representative_id"),
        [(doc_id, representatives[shingle_set(text, 5)]) for doc_id, text in rows],
    )


def test_query_matches_brute_force(spark, tiny_tables):
    docs = read_rows(tiny_tables, "documents")
    rows = list(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    assert_same_rows(
        queries.near_duplicate_classes(spark, tiny_tables),
        brute_force_classes(rows, 4, 85),
    )
