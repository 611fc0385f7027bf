"""Tokenize batches of text and hash their words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtidy.llm.arrays import lengths_to_bounds, flatten_binary, concat_ranges
from railtidy.llm.hashing import extend, hash_spans, mix64

_SPACE = ord(" ")

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


_WHITESPACE_TABLE = _build_translation_table(b"\t\n\v\f\r")
_PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class TokenSpans:
    """Tokens stored as byte spans of ``data``.

    ``bounds`` holds each text's token offsets, and ``text_bounds`` holds its byte offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def _tokenize(texts: pa.Array, translation_table: bytes) -> TokenSpans:
    raw_bytes, text_bounds = flatten_binary(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    in_token = data != _SPACE
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[text_bounds] = False
    starts = np.flatnonzero(in_token > continues_token[:-1])
    inclusive_ends = np.flatnonzero(in_token > continues_token[1:])
    bounds = np.searchsorted(starts, text_bounds)
    return TokenSpans(data, starts, inclusive_ends - starts + 1, bounds, text_bounds)


def spaced_words(texts: pa.Array) -> TokenSpans:
    """Split on ASCII whitespace, lowercasing A-Z and keeping punctuation."""
    return _tokenize(texts, _WHITESPACE_TABLE)


def bare_words(texts: pa.Array) -> TokenSpans:
    """Split into lowercase alphanumeric tokens in any script, preserving character offsets."""
    cleaned_texts = pc.replace_substring_regex(
        texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )
    return _tokenize(pc.utf8_lower(cleaned_texts), _PUNCTUATION_TABLE)


def tokenize_multilingual(texts: pa.Array) -> TokenSpans:
    """Tokenize like :func:`bare_words`, but with one token per character in unspaced scripts."""
    # These characters all take three or four UTF-8 bytes, so skip the regex if no such lead byte occurs.
    if flatten_binary(texts)[0].max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return bare_words(texts)


def hash_shingles(
    words: TokenSpans, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and bounds of each text's ``shingle_size``-word shingles.

    Duplicates are kept. A shorter text yields one shingle, and a text without words yields none.
    """
    n_words = np.diff(words.bounds)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], shingle_size - 1), 0
    )
    window_hashes = padded_hashes
    for offset in range(1, shingle_size):
        window_hashes = extend(window_hashes[:-1], padded_hashes[offset:])
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    text_starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(n_shingles))
    return mix64(
        window_hashes[concat_ranges(text_starts, n_shingles)]
    ), lengths_to_bounds(n_shingles)
