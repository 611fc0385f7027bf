"""Detect and redact credentials.

Three regular expressions match known secret formats. Other secrets are detected by their
randomness: a BPE vocabulary has long tokens for natural language and only short ones for noise, so
a random string has few characters per token. Digests, UUIDs, and names or paths made of words and
numbers can tokenize just as poorly but are harmless, so they are excluded before that test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from tiktoken import Encoding

from railtidy.llm.corpus import limit_arrow_batch_size, sanitize_text
from railtidy.llm.tokenizing import read_tokenizer_definition

# Also the tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# (kind, pattern, minimum secret length). The secret is the pattern's capture group.
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)

# Splits text before the BPE merges of a GPT-2 style rank file are applied.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DIGEST_NAME = (
    r"(?:md5|sha-?(?:1|224|256|384|512)|blake\w{1,2}|checksum|digest|etag|commit|\bh1)"
)
_DIGEST_LABEL = re.compile(
    rf"""(?i)(?:{_DIGEST_NAME}(?:sum)?["' :=]{{1,4}}|;base64,)\Z"""
)
_NAMED_DIGEST = re.compile(rf"(?i){_DIGEST_NAME}-")
_UUID_OR_HEX_DIGEST = re.compile(
    r"(?i)(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    + "".join(f"|[0-9a-f]{{{bits // 4}}}" for bits in (128, 160, 224, 256, 384, 512))
    + r")(?![a-z0-9])"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_ALPHANUMERIC_RUN = re.compile(r"[A-Za-z0-9]+")

# Digits, optionally with an exponent or a timestamp's T and Z markers.
_NUMBER = re.compile(r"[0-9]+(?:[eET][0-9]*)?Z?")

# Words, counting their leading space, exceed this ratio. Random letters average about 1.7.
_WORD_CHARS_PER_TOKEN = 2.5

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


class Span(NamedTuple):
    """The location of a secret in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class RandomnessTest:
    """Thresholds that flag runs of ``min_length`` or more key characters below ``max_chars_per_token``.

    BPE merging is quadratic in the length of a run, so tokens are counted in chunks of
    ``piece_length`` characters. Every chunk is counted, and each split may add a token.
    """

    min_length: int = 20
    max_chars_per_token: float = 2.0
    piece_length: int = 1024


def _is_digest(candidate: re.Match) -> bool:
    """Return whether the string or its preceding label indicates a hash or embedded data."""
    start = candidate.start()
    label_match = _DIGEST_LABEL.search(candidate.string, max(start - 20, 0), start)
    return bool(label_match or _NAMED_DIGEST.match(candidate[0]))


class SecretScanner:
    """Scans text for secrets, given the contents of a tiktoken rank file."""

    def __init__(
        self, rank_file: str, randomness_test: RandomnessTest = RandomnessTest()
    ) -> None:
        lines = map(str.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._bpe = Encoding(
            "scan",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._test = randomness_test
        self._forms = [
            (kind, re.compile(pattern, re.ASCII), min_length)
            for kind, pattern, min_length in _SECRET_PATTERNS
        ]
        self._candidate = re.compile(
            rf"[A-Za-z0-9+/_-]{{{randomness_test.min_length},}}={{0,2}}"
        )

    def suspects(self, texts: pa.Array) -> pa.Array:
        """Return whether each text may contain a secret. One combined regex filters out most texts."""
        patterns = [self._candidate, *(pattern for _, pattern, _ in self._forms)]
        return pc.match_substring_regex(texts, "|".join(p.pattern for p in patterns))

    def scan(self, text: str, values_only: bool = False) -> list[Span]:
        """Return spans sorted by start, omitting random strings that a pattern matched exactly.

        An assignment's span starts at its keyword, or at the value if ``values_only`` is set.
        """
        matches = [
            (kind, match)
            for kind, pattern, min_length in self._forms
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        spans = [
            Span(kind, *match.span(1 if values_only else 0)) for kind, match in matches
        ]
        matched_spans = {match.span(1) for _, match in matches}
        spans += [
            Span("random", *match.span())
            for match in self._candidate.finditer(text)
            if match.span() not in matched_spans and self._is_random(match)
        ]
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def _is_random(self, candidate: re.Match) -> bool:
        string = candidate[0]
        if _is_digest(candidate) or self._is_identifier(string):
            return False
        return len(string) < self._test.max_chars_per_token * self._count_tokens(string)

    def _is_identifier(self, string: str) -> bool:
        """Return whether the string consists of words, numbers, UUIDs and digests, like a name or path.

        Segments long enough to be keys are also checked alone, so adjacent words cannot mask them.
        """
        remainder = _UUID_OR_HEX_DIGEST.sub("", string)
        segments = [
            segment
            for segment in _ALPHANUMERIC_RUN.findall(remainder)
            if not _NUMBER.fullmatch(segment)
        ]
        long_segments = (
            [segment] for segment in segments if len(segment) >= self._test.min_length
        )
        return all(map(self._are_words, [segments, *long_segments]))

    def _are_words(self, segments: list[str]) -> bool:
        """Return whether the segments, split into lowercase words, tokenize like natural language."""
        parts = (part for segment in segments for part in _NAME_PART.findall(segment))
        n_tokens = sum(self._count_tokens(f" {part.lower()}") for part in parts)
        return (
            sum(len(segment) + 1 for segment in segments)
            >= _WORD_CHARS_PER_TOKEN * n_tokens
        )

    def _count_tokens(self, string: str) -> int:
        chunk_size = self._test.piece_length
        chunks = (
            string[start : start + chunk_size]
            for start in range(0, len(string), chunk_size)
        )
        return sum(len(self._bpe.encode_ordinary(chunk)) for chunk in chunks)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str | None:
    """Replace each group of overlapping spans with one mask. Return None if there are no spans."""
    unmasked_parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            unmasked_parts.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return mask.join([*unmasked_parts, text[cursor:]]) if spans else None


def _build_scan_column(
    docs: DataFrame,
    vocabulary_path: str,
    randomness_test: RandomnessTest,
    result_fn: Callable[[str, list[Span]], object],
    result_type: str,
    values_only: bool = False,
) -> Column:
    """Build a column of ``result_fn(text, spans)`` for candidate texts, and null for the rest."""
    limit_arrow_batch_size(docs.sparkSession)
    rank_file = read_tokenizer_definition(vocabulary_path)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rank_file, randomness_test)
        for texts in batches:
            candidates = pc.if_else(scanner.suspects(texts), texts, None).to_pylist()
            results = [
                text and result_fn(text, scanner.scan(text, values_only))
                for text in candidates
            ]
            yield pa.array(results, arrow_type)

    return scan(F.expr(sanitize_text("text")))


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    randomness_test: RandomnessTest = RandomnessTest(),
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: each secret's ``kind``, ``start`` and ``end`` in code points.

    The kinds are ``assign`` (a password, secret, token or API key, from that keyword to the end of
    its value), ``access`` (a cloud access key), ``hex`` (24 or more hexadecimal digits) and
    ``random``. Spans of different kinds may overlap. ``vocabulary_path`` points to a tiktoken rank
    file.

    Returns one row per input row, including duplicate rows and null ids, and none for an empty
    table. Texts of any length are scanned in full; null or empty texts have no spans. Extra columns
    are ignored, regardless of their names.
    """
    spans_col = _build_scan_column(
        docs, vocabulary_path, randomness_test, lambda _, spans: spans, _SPANS_TYPE
    )
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(spans_col, F.array()).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    vocabulary_path: str,
    randomness_test: RandomnessTest = RandomnessTest(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows and columns of ``docs``, with each secret replaced by ``mask``.

    ``n_chars``, if present, is recomputed for redacted texts. Rows without a secret are unchanged,
    including those with null text. In an assignment, only the value is redacted, not the keyword.
    """
    masked_col = _build_scan_column(
        docs,
        vocabulary_path,
        randomness_test,
        lambda text, spans: _mask_spans(text, spans, mask),
        "STRING",
        values_only=True,
    )
    updated_cols = {"text": F.coalesce(masked_col, F.col("text"))}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = F.coalesce(F.length(masked_col), F.col("n_chars"))
    return docs.withColumns(updated_cols)
