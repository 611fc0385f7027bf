"""Tests for the helpers shared by all LLM operators."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railtidy.llm.arrays import lengths_to_bounds
from railtidy.llm.corpus import (
    sample_by_id_hash,
    clean_labels,
    rebatch_by_bytes,
    select_texts,
)
from railtidy.llm.parcels import pack, unpack
from railtidy.llm.shards import KEY_COUNT_DTYPE, Shards, make_records
from railtidy.llm.words import bare_words, spaced_words
from tests.llm.samples import (
    make_documents_df,
    folded_words,
    make_labels_df,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = st.lists(st.text("aAbé É—\u00a0\n\t.\0", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    splitters = {
        spaced_words: folded_words,
        bare_words: lambda t: re.findall(r"\w+", t.lower()),
    }
    for split, reference_split in splitters.items():
        words = split(pa.array(["skipped", *texts])[1:])
        expected = [word for text in texts for word in reference_split(text)]
        assert np.diff(words.bounds).tolist() == [
            len(reference_split(text)) for text in texts
        ]
        hashes = words.hashes().tolist()
        assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 400))
def test_rebatching_preserves_rows_and_limits_batch_size(batches, byte_limit):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    rebatched = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(input_batches, byte_limit)
    ]
    assert sum(rebatched, []) == sum(batches, [])
    assert all(
        texts and len("".join(texts[:-1]).encode()) < byte_limit for texts in rebatched
    )


RECORD = st.tuples(
    st.just(0) | st.integers(0, 2**64 - 1),
    st.just(0) | st.integers(-(2**63), 2**63 - 1),
    st.booleans(),
    *[st.tuples(st.integers(0, 1), st.integers(0, 1))] * 2,
)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(RECORD, st.sampled_from([1, 1, 2, 400])), min_size=1))
)
def test_record_serialization_round_trip(runs):
    array_fields = [("text", "u1", (2,)), ("tallies", "<u4", (2,))]
    dtype = np.dtype([("key", "<u8"), ("owner", "<i8"), ("flag", "?"), *array_fields])
    rows = [[record for record, repeats in row for _ in range(repeats)] for row in runs]
    payloads = pack(
        np.array(sum(rows, []), dtype), lengths_to_bounds([*map(len, rows)])
    )
    values, bounds = unpack(payloads[::-1], dtype)
    assert values.tobytes() == np.array(sum(rows[::-1], []), dtype).tobytes()
    assert np.diff(bounds).tolist() == [*map(len, rows[::-1])]


@pytest.mark.parametrize("max_fan_out", [100, 2], ids=["direct", "through relays"])
def test_every_shard_receives_global_word_counts(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr("railtidy.llm.shards.MAX_FAN_OUT", max_fan_out)

    def count_words(batch):
        keys, counts = np.unique(
            spaced_words(batch["text"]).hashes(), return_counts=True
        )
        return make_records(KEY_COUNT_DTYPE, key=keys, count=counts)

    def get_first_word_counts(batch, totals):
        words = spaced_words(batch["text"])
        key_indices = np.unique(words.hashes(), return_inverse=True)[1]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n": totals[key_indices[words.bounds[:-1]]]}
        )

    rows = [(n, generate_text(n, 30)) for n in range(40)]
    shards = Shards.of(select_texts(make_documents_df(spark, rows)), shard_bytes=1000)
    counts = Counter(word for _, text in rows for word in text.split())
    assert shards.count > 9
    assert_same_rows(
        shards.ask(count_words).map(get_first_word_counts, "doc_id BIGINT, n BIGINT"),
        [(n, counts[text.split()[0]]) for n, text in rows],
    )


def test_relays_pre_aggregate_hot_key(spark, monkeypatch):
    monkeypatch.setattr("railtidy.llm.shards.MAX_FAN_OUT", 2)
    max_uint32 = 2**32 - 1

    def emit_hot_key(batch, *responses):
        return make_records(
            KEY_COUNT_DTYPE, key=np.array([7]), count=np.array([max_uint32])
        )

    def build_result_batch(batch, totals, n_records):
        return pa.record_batch({"total": totals, "n_records": n_records})

    shards = Shards.of(
        select_texts(make_documents_df(spark, [(n, "a") for n in range(25)])),
        shard_bytes=1,
    )
    aggregated = shards.ask(emit_hot_key).ask(
        emit_hot_key, lambda records: np.full(len(records), len(records))
    )
    ((total, n_records),) = set(
        collect_rows(
            aggregated.map(build_result_batch, "total BIGINT, n_records BIGINT")
        )
    )
    assert shards.count == 25 and total == 25 * max_uint32
    assert n_records <= math.sqrt(shards.count)


def test_invalid_bytes_are_replaced(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_rows(select_texts(invalid_utf8_df)) == [(1, "a\ufffdb")]


def test_invalid_labels_are_dropped_and_sample_size_is_bounded(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, None),
        (3, 0),
        (3, 1),
        (4, 7),
        (5, None),
        (None, 1),
    ]
    assert_same_rows(
        clean_labels(make_labels_df(spark, "toxic", rows), "toxic"), [(1, 1), (2, 0)]
    )
    ids_df = spark.range(1000).toDF("doc_id")
    sample = collect_rows(sample_by_id_hash(ids_df, 100))
    assert 80 < len(sample) <= 100
    assert sample == collect_rows(sample_by_id_hash(ids_df.repartition(3), 100))
