from __future__ import annotations

import hashlib
import math
import os
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from railtidy.llm import collection_bwt, queries, repeated_passages
from railtidy.llm.collection_bwt import END, sort_suffixes
from railtidy.llm.repeated_passages import remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, read_rows


@pytest.mark.parametrize("chunk", [7, 1000])
@pytest.mark.parametrize("min_length", [1, 4])
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path, monkeypatch, chunk, min_length
):
    monkeypatch.setattr(collection_bwt, "CHUNK_ENTRIES", chunk)
    for seed in range(12):
        rng = random.Random(seed)
        alphabet = b"\0ab\xc3"[: seed % 4 + 1]
        lengths = rng.choices(range(11), k=seed + 1)
        strings = [bytes(rng.choices(alphabet, k=length)) for length in lengths]
        matrix = np.array([list(s.ljust(10, bytes([END]))) for s in strings], np.uint8)
        sorted_suffixes = sorted(
            (s[offset:], n, offset)
            for n, s in enumerate(strings)
            for offset in range(len(s) + 1)
        )
        expected = [
            (n, offset, len(os.path.commonprefix([previous[0], suffix])))
            for previous, (suffix, n, offset) in pairwise(sorted_suffixes)
            if len(suffix) >= min_length
        ]
        assert (
            list(zip(*sort_suffixes(matrix, min_length, tmp_path.as_uri()))) == expected
        )
    assert not list(tmp_path.iterdir())


def brute_force_remove_repeats(rows, length):
    encoded_docs = [
        (math.inf if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, data in sorted(encoded_docs, key=lambda doc: doc[0], reverse=True):
        min_rank_by_window.update(
            (data[offset : offset + length], rank)
            for offset in range(len(data) - length + 1)
        )
    for rank, doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if min_rank_by_window[data[offset : offset + length]] < rank:
                removal_mask[offset : offset + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], kept_bytes


@pytest.mark.parametrize(
    ("length", "block_pieces"), [(50, 20_000), (50, 12), (9, 300), (90, 50)]
)
def test_edge_cases_across_shards_with_skewed_minimizers(spark, length, block_pieces):
    passage = generate_text(1, 20)
    original = generate_text(2, 150)
    rows = [
        (n, f"{generate_text(n + 10, 12)} {passage} {generate_text(n + 500, 12)}")
        for n in range(50)
    ]
    rows += [(100 + n, apply_random_edits(original, n, 3)) for n in range(6)]
    rows += [
        (200, original[:length]),
        (201, original[: length - 1]),
        (202, original[length - 1 :]),
    ]
    rows += [(203, "ab" * 200), (204, "ba" * 70), (205, "z" * length)]
    rows += [(206, "é" * 99), (207, "é" * 60)]
    rows += [row for row in EDGE_CASE_ROWS if length > 9 or row[0] != 904]
    rows += [(1000, f"x{generate_text(904, 30_000)[-700:]}")]
    random.Random(3).shuffle(rows)
    deduplicated_rows = remove_repeated_passages(
        make_documents_df(spark, rows), length, 6_000, block_pieces
    ).collect()
    assert_same_rows(
        [
            (r.doc_id, r.n_bytes, [tuple(span) for span in r.removed], bytes(r.kept))
            for r in deduplicated_rows
        ],
        brute_force_remove_repeats(rows, length),
    )


def test_limited_fan_out_keeps_first_occurrence_of_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr("railtidy.llm.shards.MAX_FAN_OUT", 2)
    rows = [
        (
            n // 2,
            f"{generate_text(n + 10, 9)} {generate_text(1, 25)} {generate_text(n % 7, 12)}",
        )
        for n in range(50)
    ]
    rows += [
        (None, generate_text(1, 25)),
        (None, generate_text(99, 25)),
        (None, generate_text(99, 25)),
    ]
    random.Random(4).shuffle(rows)
    deduplicated_rows = remove_repeated_passages(
        make_documents_df(spark, rows), 50, 1_200, 12
    ).collect()
    assert_same_rows(
        [
            (r.doc_id, r.n_bytes, [tuple(span) for span in r.removed], bytes(r.kept))
            for r in deduplicated_rows
        ],
        brute_force_remove_repeats(rows, 50),
    )


def test_removes_nothing_when_common_prefix_lengths_are_zero(spark, monkeypatch):
    def sort_suffixes_with_zero_lcp(*args):
        suffixes = sort_suffixes(*args)
        return suffixes._replace(common=0 * suffixes.common)

    monkeypatch.setattr(repeated_passages, "sort_suffixes", sort_suffixes_with_zero_lcp)
    docs_df = make_documents_df(
        spark,
        [(n, apply_random_edits(generate_text(1, 90), n, n % 2)) for n in range(6)],
    )
    assert remove_repeated_passages(docs_df).filter("size(removed) > 0").isEmpty()


def test_splits_minimizer_that_is_frequent_globally_but_rare_per_shard():
    def count_max_per_key_and_total_pieces(texts):
        window_config = repeated_passages._WindowConfig(50)
        key_mask = ~np.uint64(0xFFFF)
        batches = (
            pa.record_batch({"doc_id": [n], "text": [text]})
            for n, text in enumerate(texts)
        )
        shards = [
            repeated_passages._ShardPieces(batch, window_config, key_mask)
            for batch in batches
        ]
        shard_stats = [shard.census() for shard in shards]
        statuses = repeated_passages._classify_minimizers(
            np.concatenate(shard_stats), block_pieces=12
        )
        shard_statuses = np.split(
            statuses, np.cumsum([len(stats) for stats in shard_stats])
        )
        pieces = np.concatenate(
            [shard.question(status) for shard, status in zip(shards, shard_statuses)]
        )
        distinct_pieces, _ = repeated_passages._merge_duplicate_pieces(pieces)
        return np.unique(distinct_pieces["key"], return_counts=True)[1].max(), len(
            distinct_pieces
        )

    shared_passage_texts = [
        f"{generate_text(n + 10, 9)} {generate_text(1, 25)} {generate_text(n + 500, 9)}"
        for n in range(80)
    ]
    assert count_max_per_key_and_total_pieces(shared_passage_texts)[0] <= 12
    # Exact duplicates do not count as distinct variants, so their pieces are not split.
    base_texts = [generate_text(1, 25)]
    assert count_max_per_key_and_total_pieces(
        80 * base_texts
    ) == count_max_per_key_and_total_pieces(2 * base_texts)


@pytest.mark.parametrize("seed", range(8))
def test_no_windows_are_missed_where_duplicate_piece_chains_diverge(tmp_path, seed):
    rng = random.Random(seed)
    window_config = repeated_passages._WindowConfig((20, 50)[seed % 2])
    parts = [generate_text(10 * seed + n, rng.randint(1, 40)) for n in range(9)] + [
        "ab" * 60
    ]
    texts = [
        "".join(rng.choices(parts, k=3))[rng.choice([0, 0, 7]) :] for _ in range(8)
    ]
    rows = list(enumerate(rng.choices(texts, k=16)))
    batches = (
        pa.record_batch(list(zip(*rows[n::3])), ["doc_id", "text"]) for n in range(3)
    )
    # Use a narrow key mask to force many minimizer collisions.
    shards = [
        repeated_passages._ShardPieces(batch, window_config, np.uint64(0xFF8 << 52))
        for batch in batches
    ]

    def simulate_exchange(requests, handler, *args):
        responses = handler(np.concatenate(requests), *args)
        return np.split(responses, np.cumsum([len(request) for request in requests]))

    shard_statuses = simulate_exchange(
        [shard.census() for shard in shards], repeated_passages._classify_minimizers, 99
    )
    requests = [shard.question(status) for shard, status in zip(shards, shard_statuses)]
    repeated_windows = simulate_exchange(
        requests,
        repeated_passages._find_repeated_windows,
        window_config,
        99,
        tmp_path.as_uri(),
    )
    deduplicated_batch = pa.concat_batches(
        map(
            repeated_passages._ShardPieces.result,
            shards,
            shard_statuses,
            repeated_windows,
        )
    )
    expected = {
        doc_id: kept_bytes
        for doc_id, *_, kept_bytes in brute_force_remove_repeats(
            rows, window_config.length
        )
    }
    assert {
        row["doc_id"]: row["kept"] for row in deduplicated_batch.to_pylist()
    } == expected


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, None), (2, "ab")])
    )
    assert_same_rows(result_df, [(1, 0, [], b""), (2, 2, [], b"ab")])


def test_repeated_passages_query_matches_reference(spark, tables):
    docs = read_rows(tables, "documents")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(
            zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()), 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, tables), expected)
