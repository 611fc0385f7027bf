from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from railtidy.llm import queries
from railtidy.llm.arrays import lengths_to_bounds, concat_ranges, find_row_indices
from railtidy.llm.decontamination import (
    PieceIndex,
    contamination_report,
    find_benchmark_items,
)
from railtidy.llm.edit_distance import find_best_matches
from railtidy.llm.rare_pieces import select_rarest_pieces
from railtidy.llm.words import bare_words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, frame, read_rows


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def make_benchmark_df(spark, items):
    return frame(spark, "item_id BIGINT, text STRING", items).selectExpr(
        "*", "7 AS doc_id"
    )


def encode_symbols(texts):
    return np.array([*map(ord, "".join(texts))], np.uint64), lengths_to_bounds(
        [*map(len, texts)]
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("abc", min_size=1) | st.text("abc", min_size=62, max_size=90),
        min_size=1,
    ),
    st.lists(st.text("abcd", max_size=120), min_size=1, max_size=4),
)
def test_bit_parallel_edit_distance_matches_reference(patterns, texts):
    pattern_indices, text_indices = np.divmod(
        np.arange(len(patterns) * len(texts)), len(texts)
    )
    text, bounds = encode_symbols(texts)
    windows = bounds[text_indices], bounds[text_indices + 1]
    matches = find_best_matches(
        *encode_symbols(patterns), pattern_indices, text, *windows
    )
    assert list(zip(*matches)) == [
        reference_edit_distance(pattern, text) for pattern in patterns for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.text("abc", max_size=30), st.integers(1, 20))),
    st.integers(0, 99),
)
def test_selects_quota_of_disjoint_pieces_per_item(item_specs, percent):
    words, bounds = encode_symbols([text * n_repeats for text, n_repeats in item_specs])
    quotas = np.minimum(np.diff(bounds) * percent // 100 + 1, np.diff(bounds))
    starts, lengths = select_rarest_pieces(words, bounds, quotas)
    assert (
        len(set(concat_ranges(starts, lengths))) == lengths.sum()
        and (lengths > 0).all()
    )
    assert (
        find_row_indices(starts, bounds)
        == find_row_indices(starts + lengths - 1, bounds)
    ).all()
    assert (
        np.bincount(find_row_indices(starts, bounds), minlength=len(quotas)) == quotas
    ).all()


def test_piece_filter_has_no_false_negatives(spark):
    rng = random.Random(1)
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(60)]
    items = [rng.choices("abcd", k=rng.randint(3, 16)) for _ in range(30)] + texts[:4]
    expected = [
        (doc_id, item_id, *reference_edit_distance(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if item and reference_edit_distance(item, text)[0] <= len(item) * 25 // 100
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    matches_df = find_benchmark_items(
        docs_df, benchmark_df, error_percent=25, block_bytes=600
    )
    assert len(expected) > 100
    assert_same_rows(matches_df.drop("fingerprint"), expected)


def test_report_handles_edge_case_rows(spark):
    item = generate_text(1, 30)
    noisy_text = f"{generate_text(2, 20_000)} {item.upper().replace(' ', '!  ')}"
    leaks = [
        (906, noisy_text),
        (None, apply_random_edits(item, 1, 1)),
        (None, apply_random_edits(item, 1, 1)),
    ]
    docs_df = make_documents_df(
        spark, [*leaks, (3, item[: len(item) // 2]), *EDGE_CASE_ROWS]
    )
    items = [
        (8, item),
        (5, item),
        (5, item),
        (None, generate_text(3, 9)),
        (1, None),
        (1, "?"),
        (2, "last"),
    ]
    *other_rows, (last_id, _) = EDGE_CASE_ROWS
    clean_rows = [
        (doc_id, False, 0, None, None) for doc_id, _ in [(3, ""), *other_rows]
    ]
    assert_same_rows(
        contamination_report(docs_df, make_benchmark_df(spark, items)),
        [
            (906, True, 2, 5, 0),
            *[(None, True, 2, 5, 1)] * 2,
            (last_id, True, 1, 2, 0),
            *clean_rows,
        ],
    )
    assert (
        contamination_report(docs_df, make_benchmark_df(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_matches_short_long_and_cjk_items(spark):
    question = "世界上最高的山峰是哪一座？"
    essay = generate_text(5, 700)
    texts = ["So, who wrote Moby-Dick?", "Who wrote it?", f"请问{question[:-1]}呢"]
    texts += [apply_random_edits(essay, 1, 1), question.replace("山峰", "山")]
    benchmark_df = make_benchmark_df(
        spark, enumerate(["Who wrote Moby Dick?", question, essay])
    )
    matches_df = find_benchmark_items(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    expected = [(0, 0, 0), (2, 1, 0), (3, 2, 1), (4, 1, 1)]
    assert_same_rows(matches_df.select("doc_id", "item_id", "edits"), expected)


def test_shared_template_adds_no_candidate_windows():
    def count_windows(n_items):
        samples = (random.Random(n).sample(range(9000), 12) for n in range(n_items))
        items = [
            f"Which of the following is {numbers}? Choose one answer."
            for numbers in samples
        ]
        texts = [
            f"{generate_text(n, 50)} which of the following is {generate_text(n, 9)}"
            for n in range(100)
        ]
        words = bare_words(pa.array([*texts, items[0]]))
        index = PieceIndex(pa.table({"item_id": range(n_items), "text": items}), 20)
        return sum(
            len(rows) for rows, *_ in index.windows(words.hashes(), words.bounds)
        )

    assert count_windows(20) == count_windows(500) == count_windows(2000) == 1


def test_query_flags_all_exact_matches_and_few_other_documents(spark, tables):
    def normalise(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise, read_rows(tables, "benchmark").to_pylist()))
    texts = {
        doc["doc_id"]: normalise(doc)
        for doc in read_rows(tables, "documents").to_pylist()
    }
    exact_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = queries.benchmark_contamination(spark, tables).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(texts) and exact_ids and exact_ids <= flagged_ids
    assert len(flagged_ids) < 1.2 * len(exact_ids)
