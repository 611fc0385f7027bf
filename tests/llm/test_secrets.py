from __future__ import annotations

import base64
import hashlib
import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from tokenizers import Tokenizer

from railtidy.llm import queries
from railtidy.llm.secrets import (
    RandomnessTest,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from railtidy.llm.tokenizing import read_tokenizer_definition
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, read_rows

VOCABULARY_PATH = queries.vocabulary_path(queries.SECRET_VOCABULARY)

# Fake credentials for testing only.
RANDOM_KEY = "q7Zk2Xv9LmP4tRb8WnYc3HsJ"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(read_tokenizer_definition(VOCABULARY_PATH))


def find_regex_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_reference_on_fuzzed_input(scanner):
    fragments = [
        "token",
        "Api_Key",
        "toKen",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "é",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "ABCDEFGH12", "\n"]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=14))
        assert [
            s for s in scanner.scan(text) if s.kind != "random"
        ] == find_regex_spans(text)


def test_detects_random_strings_by_token_count(scanner):
    rng = random.Random(2)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(300)]
    assert (
        sum(scanner.scan(f"é use {key}.") == [("random", 6, 46)] for key in keys) > 290
    )
    lenient_scanner = SecretScanner(
        read_tokenizer_definition(VOCABULARY_PATH),
        RandomnessTest(max_chars_per_token=1.0),
    )
    assert not any(map(lenient_scanner.scan, keys))


def test_random_spans_match_reference_tokenizer(scanner):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path("byte_bpe_50k.json"))

    def count_tokens(text):
        return len(tokenizer.encode(text, add_special_tokens=False))

    def is_random(candidate):
        parts = re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+", candidate)
        is_word_like = len(candidate) + 1 >= 2.5 * count_tokens(
            f" {' '.join(parts).lower()}"
        )
        return (
            len(candidate) >= 20
            and not is_word_like
            and len(candidate) < 2 * count_tokens(candidate)
        )

    rng, seen_outcomes = random.Random(4), set()
    for trial in range(400):
        fragments = [*"qXz7Rk2J", " ", *["train", "Station", "number"] * (trial % 4)]
        text = "".join(rng.choices(fragments, k=80))
        is_random_by_span = {
            match.span(): is_random(match[0]) for match in re.finditer(r"\S+", text)
        }
        assert scanner.scan(text) == [
            ("random", *span) for span in is_random_by_span if is_random_by_span[span]
        ]
        seen_outcomes |= {
            is_random_by_span[start, end]
            for start, end in is_random_by_span
            if end - start >= 20
        }
    assert seen_outcomes == {True, False}


@pytest.mark.parametrize("prefix", ["", "sk_live_"])
@pytest.mark.parametrize(
    "alphabet",
    [
        ascii_lowercase,
        ascii_uppercase,
        ascii_uppercase + "234567",
        ascii_lowercase + digits,
    ],
    ids=["lower case", "upper case", "base32", "lower case and digits"],
)
def test_detects_single_case_keys(scanner, alphabet, prefix):
    # Fake credentials for testing only.
    rng = random.Random(3)
    keys = [prefix + "".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert (
        sum(
            scanner.scan(f"use {key}.") == [("random", 4, 4 + len(key))] for key in keys
        )
        > 270
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "123E4567-E89B-12D3-A456-426614174000",
        "9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        f"sha384-{RANDOM_KEY}",
        f"checksum: {RANDOM_KEY}",
        f"data:image/png;base64,{RANDOM_KEY}",
        "AbstractSingletonProxyFactoryBean2",
        "/usr/lib/x86_64-linux-gnu/libssl3",
        "Donaudampfschifffahrtsgesellschaft",
        "TheyAreAllInTheTopTenNow",
        "antidisestablishmentarianism",
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "anticonstitutionnellement",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "MAX_RETRY_COUNT_PER_HTTP_HOST",
        "logs/2024/01/15T12-30-45Z",
        "31415926535897932384e-19",
        "jobs/123e4567-e89b-12d3-a456-426614174000/log",
    ],
)
def test_ignores_digests_and_identifiers(scanner, harmless):
    assert scanner.scan(f"see {harmless} here") == []


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = generate_text(1, 20_000)
    secret_rows = [
        (1, f"é passwd='{'ab12' * 8}' {ACCESS_KEY}"),
        (None, f"{long_text} {RANDOM_KEY}"),
    ]
    docs_df = make_documents_df(spark, [*secret_rows, *EDGE_CASE_ROWS])
    assert find_secrets(docs_df, VOCABULARY_PATH).collect() == [
        (1, [("assign", 2, 42), ("hex", 10, 42), ("access", 44, 64)]),
        (None, [("random", len(long_text) + 1, len(long_text) + 25)]),
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
    ]
    expected_rows = [
        (1, "é passwd='[REDACTED]' [REDACTED]"),
        (None, f"{long_text} [REDACTED]"),
    ]
    redacted_df = redact_secrets(docs_df, VOCABULARY_PATH)
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        redacted_df, make_documents_df(spark, [*expected_rows, *EDGE_CASE_ROWS])
    )
    assert find_secrets(make_documents_df(spark, []), VOCABULARY_PATH).collect() == []


def test_secret_scan_query_matches_reference(spark, tables, scanner):
    expected = []
    for doc in read_rows(tables, "documents").to_pylist():
        spans = find_regex_spans(doc["text"])
        regex_spans_str = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        digest = hashlib.sha256(regex_spans_str.encode()).hexdigest()
        all_spans_str = ",".join(
            "{}:{}:{}".format(*span) for span in scanner.scan(doc["text"])
        )
        expected.append((doc["doc_id"], *counts, digest, all_spans_str))
    assert_same_rows(queries.secret_scan(spark, tables), expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # Fake credentials for testing only.
    docs_df = make_documents_df(spark, [(1, f"é token=short Secret: '{RANDOM_KEY}'")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    digest = hashlib.sha256(b"assign:14:47").hexdigest()
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert result_df.collect() == [(1, 1, 0, 0, digest, "assign:14:47")]
    assert (
        redact_secrets(docs_df, VOCABULARY_PATH).first().text
        == "é token=short Secret: '[REDACTED]'"
    )


def test_smaller_piece_length_increases_token_count(scanner):
    single_char_scanner = SecretScanner(
        read_tokenizer_definition(VOCABULARY_PATH), RandomnessTest(piece_length=1)
    )
    assert scanner.scan("internationalization") == []
    assert single_char_scanner.scan("internationalization") == [("random", 0, 20)]
