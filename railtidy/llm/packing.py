"""Pack examples into training sequences under multiple constraints.

Each sequence has a limit on tokens, segments (the attention mask has a slot for each) and loss
tokens (their logits dominate memory use), which makes this a vector bin packing problem.
Sequences are filled using the dot-product heuristic of Panigrahy et al. (2011): the next piece is
the one whose demand vector has the largest weighted dot product with the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railtidy.functions.sql import literal_list
from railtidy.llm.arrays import to_binary_array, lengths_to_bounds, to_struct_list_array
from railtidy.llm.conversations import MAX_PART_TURNS, collect_turns, split_by_size
from railtidy.llm.corpus import map_batches, sanitize_text
from railtidy.llm.tokenizing import Encoder, read_tokenizer_definition
from railtidy.operators.frames import project

_TURN_COLUMNS = ("prompts", "texts", "is_learned")
_PLACEMENT_FIELDS = (
    "start BIGINT, length BIGINT, n_loss BIGINT, doc_tokens BIGINT, offset BIGINT"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


@dataclass(frozen=True)
class PackingOptions:
    """Search settings that affect which pieces share a sequence, but never drop any.

    Examples are packed in batches of about ``batch_bytes`` of text. At most ``pool_size`` pieces
    are candidates at a time, which bounds the cost of each selection.
    """

    pool_size: int = 2048
    batch_bytes: int = 4 << 20


class Piece(NamedTuple):
    """A contiguous token span of an example. The ``bears_loss`` mask flags ``n_loss`` tokens."""

    example: int
    start: int
    length: int
    n_loss: int
    bears_loss: np.ndarray

    @classmethod
    def of(cls, example: int, loss_mask: np.ndarray, start: int = 0) -> Piece:
        return cls(
            example, start, len(loss_mask), int(np.count_nonzero(loss_mask)), loss_mask
        )

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Piece, Piece]:
        """Split into the longest prefix that satisfies both limits and the remainder."""
        head = Piece.of(self.example, self.bears_loss[:max_tokens], self.start)
        if head.n_loss > max_loss_tokens:
            return self.cut(
                np.flatnonzero(head.bears_loss)[max_loss_tokens], max_loss_tokens
            )
        tail_fields = (
            self.start + head.length,
            self.length - head.length,
            self.n_loss - head.n_loss,
        )
        return head, Piece(self.example, *tail_fields, self.bears_loss[max_tokens:])


def _split_oversized(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[Piece]:
    """Split examples that are too large for a single sequence."""
    for piece in examples:
        while piece.length > limits.tokens or piece.n_loss > limits.loss_tokens:
            head, piece = piece.cut(limits.tokens, limits.loss_tokens)
            yield head
        yield piece


class _PiecePool:
    """Pending pieces and their demand matrix, with rows for tokens, segments and loss tokens."""

    def __init__(self, pieces: Iterable[Piece], limits: SequenceLimits) -> None:
        self._pieces = list(pieces)
        self._capacity = np.array(
            [limits.tokens, limits.segments, limits.loss_tokens], float
        )
        self._demands = np.array(
            [(p.length, 1, p.n_loss) for p in self._pieces], float
        ).T.copy()
        self._waiting = np.ones(len(self._pieces), bool)
        # Normalize demand and remaining capacity by each limit, and weight by mean relative demand.
        self._weights = self._demands.mean(axis=1) / self._capacity**3

    def sequences(self, max_padding: int | None) -> Iterator[list[Piece]]:
        while self._waiting.any():
            sequence, remaining = [], self._capacity.copy()
            while remaining[0] and remaining[1]:
                piece = self._take_best(remaining)
                if (
                    piece is None
                    and max_padding is not None
                    and remaining[0] > max_padding
                ):
                    piece = self._take_head(remaining)
                if piece is None:
                    break
                sequence.append(piece)
                remaining -= (piece.length, 1, piece.n_loss)
            yield sequence

    def _take_best(self, remaining: np.ndarray) -> Piece | None:
        tokens, _, loss_tokens = self._demands
        fits = self._waiting & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
        best = ((self._weights * remaining) @ self._demands * fits).argmax()
        if not fits[best]:
            return None
        self._waiting[best] = False
        return self._pieces[best]

    def _take_head(self, remaining: np.ndarray) -> Piece | None:
        """Take the prefix estimated to fill the most capacity, leaving the remainder in the pool."""
        tokens, _, loss_tokens = self._demands
        best = (
            np.minimum(remaining[0], tokens - loss_tokens + remaining[2])
            * self._waiting
        ).argmax()
        head, tail = self._pieces[best].cut(int(remaining[0]), int(remaining[2]))
        if not (self._waiting[best] and head.length):
            return None
        self._pieces[best], self._demands[:, best] = tail, (tail.length, 1, tail.n_loss)
        return head


def pack_pieces(
    examples: Iterable[Piece],
    limits: SequenceLimits,
    max_padding: int | None = None,
    pool_size: int = PackingOptions.pool_size,
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence, breaking ties in favor of the earliest piece."""
    pieces = list(_split_oversized(examples, limits))
    yield from ([piece] for piece in pieces if piece.length == limits.tokens)
    for candidates in batched(
        (piece for piece in pieces if piece.length < limits.tokens), pool_size
    ):
        yield from _PiecePool(candidates, limits).sequences(max_padding)


def _encode_examples(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize the examples' turns and return the token ids, loss mask and example bounds."""
    prompt_ids, prompt_bounds = encoder.encode(batch["prompts"].flatten())
    text_ids, text_bounds = encoder.encode(batch["texts"].flatten(), end_id)
    ids = np.insert(
        text_ids, np.repeat(text_bounds[:-1], np.diff(prompt_bounds)), prompt_ids
    )
    is_learned = batch["is_learned"].flatten().to_numpy(zero_copy_only=False)
    lengths = np.column_stack([np.diff(prompt_bounds), np.diff(text_bounds)])
    loss_mask = np.repeat(np.outer(is_learned, [False, True]), lengths.ravel())
    turn_bounds = lengths_to_bounds(batch["texts"].value_lengths().to_numpy())
    return ids, loss_mask, (prompt_bounds + text_bounds)[turn_bounds]


def _build_sequence_batch(
    sequences: list[list[Piece]],
    ids: np.ndarray,
    bounds: np.ndarray,
    example_keys: pa.RecordBatch,
) -> pa.RecordBatch:
    *int_fields, masks = zip(*(piece for sequence in sequences for piece in sequence))
    example, start, length, n_loss = np.array(int_fields)
    n_pieces = np.array([len(sequence) for sequence in sequences])
    piece_bounds = lengths_to_bounds(length)
    sequence_bounds = piece_bounds[lengths_to_bounds(n_pieces)]
    packed_ids = np.concatenate(
        [ids[pos : pos + n] for pos, n in zip(bounds[example] + start, length)]
    )
    pieces = to_struct_list_array(
        lengths_to_bounds(n_pieces),
        **{
            name: example_keys[name].take(example) for name in example_keys.column_names
        },
        start=start,
        length=length,
        n_loss=n_loss,
        doc_tokens=np.diff(bounds)[example],
        offset=piece_bounds[:-1] - np.repeat(sequence_bounds[:-1], n_pieces),
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(sequence_bounds),
            "ids": to_binary_array(
                packed_ids.astype("<u4", copy=False), sequence_bounds
            ),
            "loss_mask": to_binary_array(np.concatenate(masks), sequence_bounds),
            "pieces": pieces,
        }
    )


def _pack(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    max_padding: int | None,
    options: PackingOptions,
) -> DataFrame:
    """Pack rows whose turns are in ``_TURN_COLUMNS``, copying the other columns to each piece."""
    tokenizer_definition = read_tokenizer_definition(tokenizer_path)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            ids, loss_mask, bounds = _encode_examples(batch, encoder, end_id)
            unsplit_pieces = starmap(
                Piece.of, enumerate(np.split(loss_mask, bounds[1:-1]))
            )
            sequences = list(
                pack_pieces(unsplit_pieces, limits, max_padding, options.pool_size)
            )
            yield _build_sequence_batch(
                sequences, ids, bounds, batch.drop_columns(_TURN_COLUMNS)
            )

    piece_type = f"STRUCT<{examples.drop(*_TURN_COLUMNS).schema.toNullable().toDDL()}, {_PLACEMENT_FIELDS}>"
    schema = (
        f"n_tokens BIGINT, ids BINARY, loss_mask BINARY, pieces ARRAY<{piece_type}>"
    )
    sequences = map_batches(examples, pack_batches, schema, options.batch_bytes)
    return sequences.selectExpr("monotonically_increasing_id() AS sequence_id", "*")


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_padding: int | None = None,
    options: PackingOptions = PackingOptions(),
) -> DataFrame:
    """Tokenize and pack examples within each partition, without a shuffle.

    An example consists of the tokens of the ``prompt`` column, which are masked from the loss,
    followed by those of ``text`` and ``end_id``, which are not. It is split only if it exceeds a
    limit on its own, or to fill a gap longer than ``max_padding`` (if set) that no whole piece fits.

    Returns one row per sequence: a unique ``sequence_id``, ``n_tokens``, the unpadded ``ids`` as
    little-endian unsigned 32-bit integers, a ``loss_mask`` with one byte per token, and ``pieces``
    with ``doc_id``, ``start`` in the example, ``length``, ``n_loss``, ``doc_tokens`` and ``offset``
    in the sequence.

    Every row is an example, including duplicates and rows with a null id. A null or empty text
    encodes to just ``end_id``, a null prompt is treated as empty, and a very long text spans
    multiple sequences. Empty input produces no sequences. Extra columns are ignored regardless of
    their names.
    """
    example_exprs = {
        "doc_id": "bigint(doc_id)",
        "prompts": f"array({sanitize_text(prompt)})" if prompt else "array('')",
        "texts": f"array({sanitize_text('text')})",
        "is_learned": "array(true)",
    }
    return _pack(
        project(docs, [], example_exprs),
        tokenizer_path,
        end_id,
        limits,
        max_padding,
        options,
    )


def pack_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = MAX_PART_TURNS,
    options: PackingOptions = PackingOptions(),
) -> DataFrame:
    """Like :func:`pack_examples`, for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation is one example. A turn is encoded as a ``role:`` line, its text and
    ``end_id``; the last two contribute to the loss for roles in ``loss_roles``. Pieces carry their
    ``conv_id`` and ``part``, because a conversation with more than ``part_turns`` turns, or several
    megabytes of text, is split into multiple examples.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    are kept, a null role or text becomes a single space, and rows with a null ``conv_id`` form one
    conversation. Empty input produces no sequences. Extra columns are ignored regardless of their
    names.
    """
    short_convs, long_convs = split_by_size(conversations, part_turns)
    turn_exprs = {
        "prompts": r"transform(turns.role, role -> role || ':\n')",
        "texts": "turns.text",
        "is_learned": f"transform(turns.role, role -> role IN ({literal_list(loss_roles)}))",
    }
    parts = collect_turns(
        short_convs if long_convs is None else short_convs.union(long_convs)
    )
    examples = project(parts, ["conv_id", "part"], turn_exprs)
    return _pack(examples, tokenizer_path, end_id, limits, None, options)
