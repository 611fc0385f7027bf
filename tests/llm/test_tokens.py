"""Tests for tokenization, indexed token files and sequence packing."""

from __future__ import annotations

import io
import json
import random
import zlib
from collections import defaultdict
from dataclasses import astuple
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from railtidy.llm import queries
from railtidy.llm.elias_fano import EliasFano
from railtidy.llm.packing import (
    SequenceLimits,
    Piece,
    pack_pieces,
    pack_conversations,
    pack_examples,
)
from railtidy.llm.sequence_files import iter_training_batches
from railtidy.llm.token_files import read_token_files, write_token_files
from railtidy.llm.tokenizing import Encoder, read_tokenizer_definition
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, frame, read_rows

BYTES, WORDS = map(queries.vocabulary_path, ("byte_bpe_50k.json", "word_bpe_49k.json"))


@cache
def tokenizer(path):
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    return loaded


def reference_token_ids(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_per_word_encoding_matches_reference_tokenizer(path):
    fragments = [*" \n\n  \t\r.,'sStΣé1", "the", "'ll"]
    fragments += ["\u0301", "\u00a0", "\u2003", "\x85", "\x1c", "中"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(5000)]
    ids, bounds = Encoder(read_tokenizer_definition(path)).encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, bounds[1:-1]), strict=True):
        assert token_ids.tolist() == reference_token_ids(path, text)


@pytest.mark.parametrize("path", [BYTES, WORDS])
@pytest.mark.parametrize("added", [[], ["x\x01"]], ids=["plain", "overlapping token"])
def test_encodes_text_containing_word_separator(path, added):
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    reference.add_special_tokens(added)
    rng = random.Random(2)
    fragments = ["\x01 ~", *"\x01 ~x.", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2000)]
    encoder = Encoder(reference.to_str())
    assert encoder._cuts_words
    for _ in ("new words", "known words"):
        ids, bounds = encoder.encode(pa.array(texts))
        for text, token_ids in zip(texts, np.split(ids, bounds[1:-1]), strict=True):
            assert (
                token_ids.tolist()
                == reference.encode(text, add_special_tokens=False).ids
            )


@pytest.mark.parametrize("path", [BYTES, WORDS])
@pytest.mark.parametrize("added", [[], ["ab"]], ids=["plain", "token within words"])
def test_simple_word_fast_path_matches_reference_tokenizer(path, added):
    reference = Tokenizer.from_file(path)
    reference.add_tokens(added)
    rng = random.Random(3)
    alphabet = [*map(chr, range(0x20, 0x100)), *"  abest'\n" * 20]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(20_000)]
    encoder = Encoder(reference.to_str())
    assert encoder._spelling and encoder._cuts_words == (not added)
    ids, bounds = encoder.encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, bounds[1:-1]), strict=True):
        assert (
            token_ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        )


def test_encodes_whole_text_when_word_splitting_is_unsupported():
    definition = json.loads(read_tokenizer_definition(BYTES))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One line.\nAnd another,\x01 ~ too."
    modified_json = json.dumps(definition)
    ids, _ = Encoder(modified_json).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(modified_json).encode(text).ids


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)), st.integers(1, 200))
def test_elias_fano_round_trip(base_values, repeats):
    values = sorted(base_values * repeats)
    sequence = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    assert sequence.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        sequence.take([len(values)])


def test_elias_fano_size_is_near_optimal():
    boundaries = np.random.default_rng(1).integers(1, 2000, 50_000).cumsum()
    bits_per_value = 8 * len(EliasFano.of(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < np.log2(1000) + 2.25


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_token_files_round_trip(spark, tmp_path, end_id):
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 37 % 101, generate_text(n, 400)) for n in range(60)),
    ]
    write_token_files(
        make_documents_df(spark, rows),
        WORDS,
        str(tmp_path),
        end_id,
        file_text_bytes=120_000,
    )
    (tmp_path / "tokens-of-a-failed-task.ids").write_bytes(b"\1")
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert len(list(tmp_path.glob("*.index"))) > 2
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored] == [None] * 3 + non_null_doc_ids
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert_same_rows(
        [(row.doc_id, bytes(row.ids)) for row in stored],
        [
            (doc_id, token_ids_to_bytes([*reference_token_ids(WORDS, text), end_id]))
            for doc_id, text in rows
        ],
    )


def test_duplicate_doc_ids_are_written_in_deterministic_order(spark, tmp_path):
    rows = [(7, generate_text(n, 3)) for n in range(6)]
    results = []
    for step in (1, -1):
        write_token_files(
            make_documents_df(spark, rows[::step]), WORDS, f"{tmp_path}/{step}", 1
        )
        results.append(
            read_token_files(spark, f"{tmp_path}/{step}").orderBy("start").collect()
        )
    assert results[0] == results[1] and len(results[0]) == len(rows)


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), WORDS, str(tmp_path), 1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, [(1, "a")]), WORDS, str(tmp_path), 1)


def test_token_query(spark, tiny_tables):
    expected, start = [], 0
    for doc in read_rows(tiny_tables, "documents").sort_by("doc_id").to_pylist():
        ids = [*reference_token_ids(WORDS, doc["text"]), 1]
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(token_ids_to_bytes(ids)))
        )
        start += len(ids)
    assert_same_rows(queries.token_files(spark, tiny_tables), expected)


def make_examples(masks):
    return [Piece.of(n, np.array(mask, bool)) for n, mask in enumerate(masks)]


MASKS = st.lists(st.lists(st.booleans(), min_size=1, max_size=60), max_size=30)


@settings(deadline=None)
@given(
    MASKS,
    st.builds(
        SequenceLimits, st.integers(1, 40), st.integers(1, 5), st.integers(1, 40)
    ),
    st.none() | st.integers(0, 3),
)
def test_packs_each_token_exactly_once_within_limits(masks, limits, max_padding):
    examples = make_examples(masks)
    sequences = list(pack_pieces(examples, limits, max_padding, pool_size=20))
    for sequence in sequences:
        assert 0 < len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.n_loss for piece in sequence) <= limits.loss_tokens

    def flatten_tokens(pieces):
        assert all(
            (p.length, p.n_loss) == (len(p.bears_loss), sum(p.bears_loss))
            for p in pieces
        )
        return sorted(
            (p.example, *token)
            for p in pieces
            for token in enumerate(p.bears_loss, p.start)
        )

    packed_pieces = sum(sequences, [])
    assert flatten_tokens(packed_pieces) == flatten_tokens(examples)
    if max_padding is None:
        split_examples = (
            examples[piece.example] for piece in packed_pieces if piece.start
        )
        assert all(
            e.length > limits.tokens or e.n_loss > limits.loss_tokens
            for e in split_examples
        )


@settings(deadline=None)
@given(
    MASKS,
    st.builds(
        SequenceLimits, st.integers(61, 90), st.integers(1, 9), st.integers(60, 90)
    ),
)
def test_packing_selects_feasible_piece_with_max_dot_product(masks, limits):
    pending = {n: np.array([len(mask), 1, sum(mask)]) for n, mask in enumerate(masks)}
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    weights = sum(pending.values()) / capacity
    for sequence in pack_pieces(make_examples(masks), limits):
        remaining = capacity.copy()
        for piece in sequence:
            feasible = {
                n: demand / capacity
                for n, demand in pending.items()
                if all(demand <= remaining)
            }
            dot_products = {
                n: sum(weights * share * remaining / capacity)
                for n, share in feasible.items()
            }
            assert dot_products[piece.example] == pytest.approx(
                max(dot_products.values())
            )
            ties = (n for n in feasible if all(feasible[n] == feasible[piece.example]))
            assert piece.example == min(ties)
            remaining -= pending.pop(piece.example)
        assert not any(all(demand <= remaining) for demand in pending.values())


def test_dot_products_pair_complementary_examples():
    token_heavy = [[False] * 65 + [True] * 5] * 4
    loss_heavy = [[True] * 30] * 4
    sequences = pack_pieces(
        make_examples(token_heavy + loss_heavy),
        SequenceLimits(tokens=100, segments=4, loss_tokens=35),
    )
    assert [sorted(piece.length for piece in sequence) for sequence in sequences] == [
        [30, 70]
    ] * 4


def reference_chat_ids(turns):
    """Yield a (token ID, loss mask flag) pair for each token in a conversation."""
    for role, text in turns:
        yield from (
            (token, False) for token in reference_token_ids(BYTES, f"{role}:\n")
        )
        yield from (
            (token, role == "assistant")
            for token in [*reference_token_ids(BYTES, text), 0]
        )


def test_loss_is_assistant_only_in_edge_case_conversations(spark):
    # The chat turns are synthetic test data.
    rows = [
        (1, n, ("user", "assistant")[n % 2], generate_text(n, 4 + 200 * (n == 3)))
        for n in range(6)
    ]
    rows += [(None, 1, "assistant", "Yes.")] * 2 + [
        (None, None, None, None),
        (2, 0, "system", ""),
    ]
    turns_df = frame(
        spark, "conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows[::-1]
    )
    turns_df = turns_df.selectExpr("*", "1 AS part", "2 AS texts", "3 AS ids")
    parts = {(1, 0): rows[:3], (1, 1): rows[3:6], (2, 0): rows[9:]}
    parts[None, 0] = [(" ", " "), *rows[6:8]]
    actual = defaultdict(dict)
    for sequence in pack_conversations(
        turns_df, BYTES, 0, SequenceLimits(99, 2, 60), part_turns=3
    ).collect():
        tokens = list(zip(np.frombuffer(sequence.ids, "<u4"), sequence.loss_mask))
        for p in sequence.pieces:
            actual[p.conv_id, p.part].update(
                enumerate(tokens[p.offset :][: p.length], p.start)
            )
    assert actual == {
        key: dict(enumerate(reference_chat_ids(row[-2:] for row in part_rows)))
        for key, part_rows in parts.items()
    }
    assert pack_conversations(turns_df.limit(0), BYTES, 0).collect() == []


def test_training_batches_match_conversations_and_each_limit_is_binding(
    spark, tables, tmp_path
):
    turns = defaultdict(list)
    limits = queries.CHAT_LIMITS
    for row in read_rows(tables, "conversations").sort_by("turn").to_pylist():
        turns[row["conv_id"]].append((row["role"], row["text"]))
    examples = {
        conv_id: list(reference_chat_ids(conv_turns))
        for conv_id, conv_turns in turns.items()
    }
    summary_df = queries.conversation_packing(spark, tables, str(tmp_path))

    segments = []
    for batch in iter_training_batches(
        str(tmp_path / "sequences"), limits.tokens, 7, batch_size=5
    ):
        for ids, loss_mask, segment_ids, positions in zip(*batch.values()):
            assert (
                set(ids[segment_ids == 0]) <= {7}
                and not loss_mask[segment_ids == 0].any()
            )
            for in_segment in (segment_ids == n + 1 for n in range(segment_ids.max())):
                assert positions[in_segment].tolist() == list(range(in_segment.sum()))
                segments.append(
                    list(zip(ids[in_segment].tolist(), loss_mask[in_segment].tolist()))
                )
    assert sorted(segments) == sorted(examples.values())

    # A limit is binding if no other limit prevents adding a pending conversation to a sequence.
    exceeded_limits = set()
    for row in summary_df.orderBy("sequence_id").collect():
        examples = {
            n: ids
            for n, ids in examples.items()
            if str(n) not in row.conv_ids.split(",")
        }
        for ids in examples.values():
            required = np.add(row[1:4], (len(ids), 1, sum(loss for _, loss in ids)))
            exceeded_limits.add(tuple(np.flatnonzero(required > astuple(limits))))
    assert {(0,), (1,), (2,)} <= exceeded_limits


def test_instruction_packing_handles_edge_case_rows(spark):
    # Both the prompts and the responses are synthetic.
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "if(doc_id > 902, 'Do go on:', NULL) AS q"
    )
    limits = SequenceLimits(tokens=512, segments=3, loss_tokens=400)
    sequences = pack_examples(docs_df, BYTES, 0, limits, prompt="q").collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = [
        (p.doc_id, p.doc_tokens, p.start + n, int(token), n >= p.length - p.n_loss)
        for sequence in sequences
        for p in sequence.pieces
        for n, token in enumerate(
            np.frombuffer(sequence.ids, "<u4", p.length, 4 * p.offset)
        )
    ]
    expected = []
    for doc_id, text, prompt in docs_df.select("doc_id", "text", "q").collect():
        prompt_ids = reference_token_ids(BYTES, prompt)
        ids = [*prompt_ids, *reference_token_ids(BYTES, text), 0]
        expected += [
            (doc_id, len(ids), n, token, n >= len(prompt_ids))
            for n, token in enumerate(ids)
        ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert pack_examples(make_documents_df(spark, []), BYTES, 0).collect() == []


def test_packing_query(spark, tiny_tables):
    docs = read_rows(tiny_tables, "documents").to_pylist()
    ids_by_doc = {
        doc["doc_id"]: [*reference_token_ids(BYTES, doc["text"]), 0] for doc in docs
    }
    pieces = queries.sequence_packing(spark, tiny_tables).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: p.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(token_ids[piece.start :][: piece.length])
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)
