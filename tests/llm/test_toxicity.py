from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtidy.llm import queries
from railtidy.llm.toxicity import (
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
    select_training_texts,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    make_labels_df,
    generate_text,
)
from tests.support import read_rows, collect_rows


def brute_force_segments(scores, start, stop):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    left, right = (
        brute_force_segments(scores, *bounds) for bounds in ((start, a), (b, stop))
    )
    return [*left, (a, b - 1, total), *right]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = list(accumulate(scores))
    positive_steps = [
        (i, prefix_sums[i] - score, prefix_sums[i])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == brute_force_segments(
        scores, 0, len(scores)
    )


def test_query_on_held_out_labels(spark, tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(tables, "labels").to_pylist()
    }
    scored = queries.toxic_passages(spark, tables).collect()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.7
    )


def test_detects_all_passages_without_bias_from_duplicates(spark):
    # The insults are nonsense words.
    insult = "Grübx snorgle, flarb"
    duplicated_text = generate_text(7, 60, "ba be bi bo bu")
    clean = [(n, generate_text(n, 50)) for n in range(200)]
    toxic = [
        (200 + n, f"{generate_text(200 + n, 25)} {insult} {generate_text(n, 25)}")
        for n in range(20)
    ]
    duplicates = [(300 + n, f"{duplicated_text} {insult}") for n in range(40)]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic + duplicates]
    model = fit_toxicity(
        make_documents_df(spark, clean + toxic + duplicates + EDGE_CASE_ROWS),
        make_labels_df(
            spark,
            "toxic",
            [*labels, (900, 0), (901, None), (906, 0), (906, 0), (None, 1)],
        ),
    )

    two_passage_text = f"É— {insult}! {generate_text(1, 9_000)} GRÜBXES snorgles {generate_text(2, 20)}"
    rows = [
        (1, two_passage_text),
        (2, apply_random_edits(duplicated_text, 1, 3)),
        *EDGE_CASE_ROWS,
    ]
    toxic_row, *clean_rows = score_toxicity(
        make_documents_df(spark, rows), model
    ).collect()
    assert [two_passage_text[p.start : p.end] for p in toxic_row.passages] == [
        insult,
        "GRÜBXES snorgles",
    ]
    assert toxic_row.score > 0.9
    assert [(row.doc_id, row.passages) for row in clean_rows] == [
        (row[0], []) for row in rows[1:]
    ]
    assert all(0 < row.score < 0.3 for row in clean_rows)


def test_handles_empty_labels_and_documents(spark, caplog):
    model = fit_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, "toxic", [])
    )
    assert "lack toxic labels" in caplog.text
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    scores = [
        row.score
        for row in score_toxicity(
            make_documents_df(spark, EDGE_CASE_ROWS), model
        ).collect()
    ]
    assert scores == pytest.approx([0.1] * len(EDGE_CASE_ROWS))


class ReferenceToxicityModel:
    """Dictionary-based reference for word scores and their null distribution (ASCII text only)."""

    def __init__(self, examples):
        counts, stems = defaultdict(lambda: np.zeros(2)), {}
        for text, label in examples:
            chains = [self.terms(word) for word in re.findall(r"\w+", text)]
            stems |= {
                term: stem
                for chain in chains
                for stem, term in zip([None, *chain], chain)
            }
            for term in {term for chain in chains for term in chain}:
                counts[term][1 - label] += 1
        self.shares = (sum(counts.values()) + 1) / (sum(counts.values()).sum() + 2)
        odds = {
            term: np.divide(*(n / self.shares + 10))
            for term, n in counts.items()
            if n[0] > 1
        }
        toxic_terms = {term for term in odds if math.log(odds[term]) > 0.5}
        child_terms = {
            term
            for term, n in counts.items()
            if stems[term] in toxic_terms and n[1] > 1
        }
        self.listed = {term: counts[term] for term in toxic_terms | child_terms}
        clean_results = [
            self.segments(text, own=(0, 1)) for text, label in examples if not label
        ]
        totals = [
            total for _, segment_scores in clean_results for total in segment_scores
        ]
        self.rate = (1 + len(totals)) / (
            1 + sum(n_words for n_words, _ in clean_results)
        )
        self.decay = (1 + len(totals)) / (1 + sum(totals))

    @staticmethod
    def terms(word):
        return [
            *(f"{word[:length]}-" for length in (4, 5, 7) if len(word) >= length),
            word,
        ]

    def word_score(self, word, own):
        prior, evidence = 10 * self.shares, np.zeros(2)
        for counts in (
            self.listed[term] - own for term in self.terms(word) if term in self.listed
        ):
            backoff_counts = prior + np.maximum(evidence - counts, 0)
            prior = 10 * backoff_counts / backoff_counts.sum()
            evidence = counts
        return (
            np.clip(math.log(np.divide(*((prior + evidence) / self.shares))), -8, 8) - 1
        )

    def segments(self, text, own):
        scores = [self.word_score(word, own) for word in re.findall(r"\w+", text)]
        return len(scores), [
            total for *_, total in brute_force_segments(scores, 0, len(scores))
        ]

    def p_values(self, text, own=(0, 0)):
        n_words, totals = self.segments(text, own)
        return [
            -math.expm1(-self.rate * n_words * math.exp(-self.decay * t))
            for t in totals
        ]

    def evidence(self, text, own=(0, 0)):
        return math.log1p(-sum(map(math.log, self.p_values(text, own))))


@pytest.mark.parametrize(
    "max_fan_out", [None, 100, 1], ids=["broadcast", "fetched", "relayed"]
)
def test_scores_match_reference_model(spark, request, monkeypatch, max_fan_out):
    if max_fan_out:
        request.getfixturevalue("no_broadcast")
        monkeypatch.setattr("railtidy.llm.shards.MAX_FAN_OUT", max_fan_out)
    # The insults are nonsense words, and a few labels are deliberately flipped.
    insults = ["snorgle flarb", "snorgles", "flarbing snorg", "", "", "", "", "", ""]
    texts = [
        f"{generate_text(n, 9)} {insults[n % 9]} {generate_text(n + 500, 9)}"
        for n in range(150)
    ]
    examples = [
        (text, int((n % 9 < 3) != (n % 37 == 0))) for n, text in enumerate(texts[:120])
    ]
    unmatched_labels = [(-n, n % 2) for n in range(1, 2000)]
    labels_df = make_labels_df(
        spark, "toxic", [*enumerate(label for _, label in examples), *unmatched_labels]
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    reference = ReferenceToxicityModel(examples)
    model = fit_toxicity(docs_df, labels_df, max_examples=120)

    def predict_proba(evidence):
        return 1 / (1 + math.exp(-model.slope * evidence - model.intercept))

    for row in score_toxicity(docs_df, model, significance=1).collect():
        assert [p.p_value for p in row.passages] == pytest.approx(
            reference.p_values(texts[row.doc_id])
        )
        assert row.score == pytest.approx(
            predict_proba(reference.evidence(texts[row.doc_id]))
        )
    # The gradient of the regularized log loss is zero at the fitted slope and intercept.
    leave_one_out = [
        (reference.evidence(text, (label, 1 - label)), label)
        for text, label in examples
    ]
    gradient = sum(
        (predict_proba(x) - label) * np.array([x, 1]) for x, label in leave_one_out
    )
    assert gradient + (0.1 * model.slope, 0) == pytest.approx([0, 0], abs=1e-3)


def test_lexicon_too_large_to_broadcast_is_not_truncated(spark):
    vocabulary = [f"{n * 7919 % 16**5:05x}" for n in range(110_000)]
    toxic = [
        " ".join(random.Random(n).sample(vocabulary, len(vocabulary))) for n in range(6)
    ]
    clean = " ".join(f"zzzzzzz{n}" for n in range(200_000))
    labels_df = make_labels_df(spark, "toxic", [(n, int(n < 6)) for n in range(7)])
    lexicon = fit_toxicity(
        make_documents_df(spark, enumerate([*toxic, clean])), labels_df
    ).lexicon
    # The terms include each word and its four- and five-character prefixes.
    n_terms = 2 * len(vocabulary) + len({word[:4] for word in vocabulary})
    assert lexicon.table.summary.n_rows == n_terms and not lexicon.table.fits_broadcast


def test_training_set_drops_near_duplicates_but_keeps_texts_sharing_a_phrase(spark):
    shared_phrase_texts = [
        f"{generate_text(n + 10, 25)} {generate_text(1, 25)} {generate_text(n + 500, 25)}"
        for n in range(30)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(2, 400), n, 1) for n in range(30)
    ]
    labels_df = make_labels_df(spark, "toxic", [(n, 1) for n in range(60)])
    examples_df = select_training_texts(
        make_documents_df(spark, enumerate(shared_phrase_texts + near_duplicates)),
        labels_df,
        100,
    )
    selected = {text for text, _ in collect_rows(examples_df)}
    assert (
        selected >= set(shared_phrase_texts)
        and 1 <= len(selected & set(near_duplicates)) <= 3
    )
