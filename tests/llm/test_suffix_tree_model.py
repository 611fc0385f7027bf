from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from railtidy.llm import queries
from railtidy.llm.suffix_tree_model import TreeOptions, score_with_suffix_tree
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, folded_words
from tests.support import assert_same_rows, read_rows


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree language model."""

    def __init__(self, texts, options):
        self.options = options
        self.following = defaultdict(Counter)
        self.summary = cache(self.summary)
        for text in texts:
            for contexts, token in self.events(text):
                for context in contexts:
                    self.following[context][token] += 1
        self.n_tokens = self.following[()].total()
        self.retained = {
            context for context in self.following if self.is_retained(context)
        }

    def events(self, text):
        tokens = [" start", *folded_words(text), " end"]
        for i in range(1, len(tokens)):
            depths = range(min(i, self.options.max_depth) + 1)
            yield [tuple(tokens[i - depth : i]) for depth in depths], tokens[i]

    def summary(self, context):
        counts = list(self.following[context].values())
        n_singletons = counts.count(1)
        n_doubletons = counts.count(2)
        return (
            sum(counts),
            len(counts),
            (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2),
        )

    def chance(self, context, token, n_excluded=0):
        total, n_types, discount = self.summary(context)
        count = self.following[context][token] - n_excluded
        if not context:
            return (count + 1) / (total - n_excluded + n_types + 1)
        backoff_mass = (
            discount
            * (n_types - (n_excluded and not count))
            * self.chance(context[1:], token, n_excluded)
        )
        return (max(count - discount, 0) + backoff_mass) / (total - n_excluded)

    def is_retained(self, context):
        next_token_counts = self.following[context]
        if not context or next_token_counts.total() < self.options.min_count:
            return not context
        divergence = sum(
            n
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, n in next_token_counts.items()
        )
        return divergence >= self.options.min_divergence * next_token_counts.total()

    def score(self, text):
        events = [
            (max(self.retained & set(c), key=len), token)
            for c, token in self.events(text)
        ]
        return (
            len(events),
            sum(token in self.following[()] for _, token in events),
            self.n_tokens,
            sum(math.log10(self.chance((), token)) for _, token in events),
            sum(math.log10(self.chance(*event)) for event in events),
            sum(len(context) for context, _ in events) / len(events),
        )


def generate_phrases(seed):
    """Generate text in which only the token after "the" depends on two tokens of context."""
    phrases = ["over the moon", "under the weather", "Over the moon", "x", "y", "z"]
    return " ".join(random.Random(seed).choices(phrases, k=20))


def test_scores_match_reference_for_edge_cases_across_shards(spark):
    rows = [(n, generate_phrases(n)) for n in range(80)] + EDGE_CASE_ROWS
    options = TreeOptions(min_count=5, min_divergence=0.1)
    holdout_mask = [doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows]
    tree = ReferenceSuffixTree(
        [text for (_, text), is_held_out in zip(rows, holdout_mask) if not is_held_out],
        options,
    )
    assert ("over", "the") in tree.retained and (
        "x",
        "over",
        "the",
    ) not in tree.retained
    vocabulary = [*tree.following[()], "unknown"]
    assert math.isclose(
        sum(tree.chance(("over", "the"), token) for token in vocabulary), 1
    )
    docs_df = make_documents_df(spark, rows)
    assert_same_rows(
        score_with_suffix_tree(docs_df, "doc_id % 5 = 0", options, shard_bytes=6_000),
        [
            (doc_id, is_held_out, *tree.score(text))
            for (doc_id, text), is_held_out in zip(rows, holdout_mask)
        ],
    )


def test_retains_context_with_low_relative_frequency(spark):
    rows = [(n, "once in blue moon") for n in range(20)] + [(20, "x " * 500_000)]
    tree = ReferenceSuffixTree([text for _, text in rows], TreeOptions())
    assert ("blue",) in tree.retained
    scored_df = score_with_suffix_tree(make_documents_df(spark, rows)).filter(
        "doc_id < 20"
    )
    assert_same_rows(
        scored_df, [(doc_id, False, *tree.score(text)) for doc_id, text in rows[:20]]
    )


@pytest.mark.parametrize("max_depth, max_fan_out", [(0, 100), (2, 2), (4, 100)])
def test_varying_max_depth_with_many_shards_and_cells(
    spark, monkeypatch, max_depth, max_fan_out
):
    monkeypatch.setattr("railtidy.llm.suffix_tree_model.CELL_TOKENS", 10)
    monkeypatch.setattr("railtidy.llm.shards.MAX_FAN_OUT", max_fan_out)
    rows = [(n, generate_phrases(n)) for n in range(20)]
    options = TreeOptions(max_depth, min_count=2)
    tree = ReferenceSuffixTree([text for _, text in rows], options)
    assert_same_rows(
        score_with_suffix_tree(
            make_documents_df(spark, rows), options=options, shard_bytes=1_000
        ),
        [(doc_id, False, *tree.score(text)) for doc_id, text in rows],
    )


def test_handles_empty_training_set(spark):
    assert score_with_suffix_tree(make_documents_df(spark, [])).collect() == []
    scored_df = score_with_suffix_tree(
        make_documents_df(spark, [(1, "a b"), (2, None)]), "true"
    )
    zero_metrics = (0, 0, 0.0, 0.0, 0.0)
    assert_same_rows(
        scored_df, [(1, True, 3, *zero_metrics), (2, True, 1, *zero_metrics)]
    )


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, tiny_tables):
    docs = read_rows(tiny_tables, "documents").to_pylist()
    holdout_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs]
    tree = ReferenceSuffixTree(
        [
            doc["text"]
            for doc, is_held_out in zip(docs, holdout_mask)
            if not is_held_out
        ],
        TreeOptions(),
    )
    scored_rows = queries.suffix_tree_scores(spark, tiny_tables).collect()
    assert_same_rows(
        map(tuple, scored_rows),
        [
            (doc["doc_id"], is_held_out, *tree.score(doc["text"]))
            for doc, is_held_out in zip(docs, holdout_mask)
        ],
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
