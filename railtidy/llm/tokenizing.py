"""Encode texts with a ``tokenizers`` definition, caching the token ids of each word per task."""

from __future__ import annotations

import os
import string
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from railtidy.llm.arrays import to_binary_array, flatten_binary

# Maximum number of cached words. The cache keeps the first words seen, which tend to be common.
_WORD_CACHE_SIZE = 500_000
_TEXT_BATCH_SIZE = 512

# Words are encoded in batches, joined into one text with the separator (an added token) before
# each word. No word can contain the separator, because texts are split at the space inside it.
_WORD_BATCH_SIZE = 64
_SEPARATOR = "\x01 ~"

# A plain word is an optional space, an optional ASCII capital, then lowercase Latin-1 letters.
_LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(0xDF, 0x100)))
)
_PLAIN_WORD = f"^ ?[A-Z]?[{_LOWERCASE_LETTERS}]+$"

# If word-by-word encoding changes the ids of this text, the encoder falls back to whole texts.
_PROBE_TEXT = (
    "It's one of the  3,5 \t tests.\n\nÉté... in the (end),\r\n   a.b,\n中 文 12 34.\n"
)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file. Its contents ship with the tasks, so executors need no local copy."""
    return Path(path).read_text(encoding="utf-8")


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each character of a plain word to its form after normalization and pre-tokenization.

    Return None if those steps do more to plain words than substitute individual characters.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(word: str) -> list[str]:
        word = word if normalizer is None else normalizer.normalize_str(word)
        return (
            [word]
            if pre_tokenizer is None
            else [p for p, _ in pre_tokenizer.pre_tokenize_str(word)]
        )

    char_map = {
        ord(c): "".join(pre_tokenize(c))
        for c in string.ascii_uppercase + _LOWERCASE_LETTERS
    }
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(char_map[ord("a")])
    capitals = ("", *string.ascii_uppercase)
    probe_words = (
        space + capital + _LOWERCASE_LETTERS
        for space in ("", " ")
        for capital in capitals
    )
    return (
        char_map
        if all(pre_tokenize(word) == [word.translate(char_map)] for word in probe_words)
        else None
    )


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return split offsets: text bounds, a space or newline before a word, a comma or period after."""
    current_bytes, next_bytes = data[:-1], data[1:]
    # UTF-8 sequences with a lead byte from C3 to E0 are never whitespace.
    next_is_visible = ((next_bytes > 0x20) & (next_bytes < 0x7F)) | (
        (next_bytes > 0xC2) & (next_bytes < 0xE1)
    )
    is_lowercase = (current_bytes >= ord("a")) & (current_bytes <= ord("z"))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (
        (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
    ) & next_is_visible
    # Ignore the lookahead at the last byte of a text, since it reads into the next text.
    is_split[bounds - 1] = False
    is_split[1:-1] |= is_lowercase & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_split[bounds] = True
    return np.flatnonzero(is_split)


class Encoder:
    """Produces the same ids as tokenizing each whole text, without adding special tokens.

    Special token strings are encoded as ordinary text, so a document cannot inject special tokens.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load(definition)
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.large_binary())
        self._spelling = _build_char_mapping(self._tokenizer)
        probe = pa.array([_PROBE_TEXT])
        expected, _ = self._whole(probe)
        # A non-special added token also changes how the preceding whitespace is split.
        only_special = all(
            t.special for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._cuts_words = only_special and np.array_equal(
            self._by_word(probe)[0], expected
        )
        if not self._cuts_words:
            # Reload without the separator token, since a whole text might contain it.
            self._tokenizer = _load(definition)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and text bounds, appending ``end_id`` to each text if given."""
        data, byte_bounds = (
            self._by_word(texts) if self._cuts_words else self._whole(texts)
        )
        ids = data.view(np.uint32)
        bounds = byte_bounds // 4
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _ids_of(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of token ids."""
        chunks = [pa.array([], pa.large_binary())]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [array("I", encoding.ids).tobytes() for encoding in encodings]
            chunks.append(pa.array(ids, pa.large_binary()))
        return pa.concat_arrays(chunks)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as one binary value, joining words to amortize the per-text overhead."""
        joined_ids = array("I")
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            joined = _SEPARATOR.join(
                ["", *words[start : start + _WORD_BATCH_SIZE].to_pylist()]
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            joined_ids.fromlist(encoding.ids)
        ids = np.array(joined_ids, np.uint32)
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        starts = np.flatnonzero(np.append(is_separator, True))
        if len(starts) != len(words) + 1:
            # A special token string overlapped a separator, so encode the words individually.
            return self._ids_of(words)
        return to_binary_array(
            ids[~is_separator], starts - np.arange(len(starts))
        ).cast(pa.large_binary())

    def _ids_of_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode each plain word as one binary value by calling the tokenizer's model directly."""
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        bounds = array("q", [0])
        for start in range(0, len(words), _TEXT_BATCH_SIZE):
            for word in words[start : start + _TEXT_BATCH_SIZE].to_pylist():
                ids.fromlist(
                    [token.id for token in tokenize(word.translate(self._spelling))]
                )
                bounds.append(len(ids))
        return to_binary_array(np.array(ids, np.uint32), np.array(bounds)).cast(
            pa.large_binary()
        )

    def _ids_of_new_words(self, words: pa.Array) -> pa.Array:
        if self._spelling is None:
            return self._ids_of_words(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        non_plain_ids = self._ids_of_words(words.filter(~is_plain))
        all_ids = pa.concat_arrays(
            [non_plain_ids, self._ids_of_plain_words(words.filter(is_plain))]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_binary(self._ids_of(texts))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_binary(texts)
        if not len(data):
            return data, bounds
        starts = _find_split_points(data, bounds)
        n_cached = len(self._words)
        words = to_binary_array(data, starts).view(pa.string())
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_ids = self._ids_of_new_words(dict_array.dictionary[n_cached:])
        word_ids = pa.concat_arrays([self._word_ids, new_ids])
        self._words, self._word_ids = (
            dict_array.dictionary[:_WORD_CACHE_SIZE],
            word_ids[:_WORD_CACHE_SIZE],
        )
        ids, word_bounds = flatten_binary(word_ids.take(dict_array.indices[n_cached:]))
        return ids, word_bounds[np.searchsorted(starts, bounds)]
