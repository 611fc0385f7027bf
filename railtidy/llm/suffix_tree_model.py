"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is the last few tokens. It is retained if it is frequent and its next-token distribution
diverges from that of its parent, the context one token shorter. Each token is scored in the longest
retained context, whose distribution is smoothed towards the parent's by absolute discounting, down
to add-one smoothed frequencies at the root.

The tree grows with the corpus, so it is never materialized in one place. Each shard requests only
the statistics that its own texts need:

1. Words are counted and assigned ids, and the texts are encoded as word ids.
2. For each depth, events (a context plus its next token) are partitioned by context, so event
   counts and context statistics are aggregated together. A very frequent context is salted by the
   next token into *cells*. The frequent events are exactly the contexts of the next depth, and are
   assigned consecutive keys in the same step, which cost about one byte each to shuffle.
3. Divergences are summed per context, and the texts are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railtidy.llm.arrays import (
    lengths_to_bounds,
    from_byte_planes,
    dense_group_ids,
    to_list_array,
    factorize_sorted,
    factorize_codes,
    concat_ranges,
    row_sums,
    run_start_mask,
    to_byte_planes,
)
from railtidy.llm.corpus import select_texts
from railtidy.llm.hashing import extend, mix64
from railtidy.llm.shards import (
    KEY_COUNT_DTYPE,
    SHARD_BYTES,
    MergeResult,
    Shards,
    assign_buckets,
    bucket_start_key,
    make_records,
    total_counts,
)
from railtidy.llm.words import spaced_words

# A context gets one additional cell per this many tokens.
CELL_TOKENS = 250_000

# Sentinel hash for the end-of-text token, which also precedes the next text.
_END_TOKEN_HASH = np.uint64(4)

# Reserved word id. An event with this id only requests the count-of-counts of its cell.
_NO_WORD_ID = 0

_WORD_DTYPE = np.dtype([("word", "<u8"), ("count", "<i8")])
_TOKEN_DTYPE = np.dtype("<i4")
_EVENT_DTYPE = np.dtype([("key", "<u8"), ("word", "<u8"), ("count", "<u4")])
_WEIGHT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])

# An event's count; its context key and number of extra cells, if it is itself a context; and the
# count-of-counts of its cell (how many events occur once, twice, and three or more times).
_TALLY_DTYPE = np.dtype(
    [("count", "<i8"), ("key", "<u8"), ("more_cells", "<u4"), ("tallies", "<u4", (3,))]
)

# Log-ratios are quantized to integer steps so that their sums do not depend on the sharding.
_STEPS_PER_NAT = 4096


@dataclass(frozen=True)
class TreeOptions:
    """Thresholds that determine which contexts are retained.

    A context has up to ``max_depth`` tokens. It must precede at least ``min_count`` training tokens
    regardless of corpus size, and diverge from its parent by at least ``min_divergence`` nats.
    """

    max_depth: int = 3
    min_count: int = 20
    min_divergence: float = 0.02

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth < 64 or self.min_count < 2:
            raise ValueError("Expected max_depth from 0 to 63 and min_count >= 2")


class _ShardTokens:
    """The tokens of a shard: the words of each text, followed by an end-of-text token."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        words = spaced_words(batch["text"])
        self._batch = batch
        self._lengths = np.diff(words.bounds) + 1
        self._hashes, self._tokens = factorize_sorted(
            np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH)
        )
        is_train = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), self._lengths
        )
        self._counts = np.bincount(self._tokens, is_train)

    def count_words(self) -> np.ndarray:
        return make_records(KEY_COUNT_DTYPE, key=self._hashes, count=self._counts)

    def encoded(self, words: np.ndarray) -> pa.RecordBatch:
        """Encode the shard as one row with the inputs to later passes and partial corpus totals."""
        order = np.argsort(words["word"])
        list_columns = {
            "doc_id": self._batch["doc_id"],
            "held_out": self._batch["held_out"],
            "lengths": self._lengths,
            "words": to_byte_planes(
                np.concatenate([np.zeros(1, _WORD_DTYPE), words[order]])
            ).ravel(),
            "tokens": to_byte_planes(
                (np.argsort(order) + 1).astype(_TOKEN_DTYPE)[self._tokens]
            ).ravel(),
        }
        subtotals = {
            "n_tokens": [int(self._counts.sum())],
            "n_types": [(self._counts / np.maximum(words["count"], 1)).sum()],
        }
        return pa.record_batch(
            {n: to_list_array(v, [0, len(v)]) for n, v in list_columns.items()}
            | subtotals
        )


def _assign_word_ids(asked: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each word's total count and a globally unique id. Frequent words get small ids."""
    keys, group_ids = np.unique(asked["key"], return_inverse=True)
    words = np.empty(len(keys), _WORD_DTYPE)
    words["count"] = np.bincount(group_ids, asked["count"])
    ranks = np.argsort(np.argsort(-words["count"], kind="stable"))
    words["word"] = 1 + ranks * n_buckets + assign_buckets(keys, n_buckets)
    return words[group_ids]


def _hash_events(events: np.ndarray) -> np.ndarray:
    return mix64(events["key"]) + events["word"]


def _merge_events(asked: np.ndarray) -> MergeResult:
    event_ids = dense_group_ids(_hash_events(asked))
    merged = np.empty(event_ids.max() + 1, asked.dtype)
    merged[event_ids], merged["count"] = asked, np.bincount(event_ids, asked["count"])
    order = np.argsort(merged["key"], kind="stable")
    return merged[order], lambda replies: replies[np.argsort(order)][event_ids]


class _CorpusStats(NamedTuple):
    """Total and distinct training token counts, and the settings for partitioning events."""

    n_tokens: int
    n_types: int
    n_buckets: int
    cell_tokens: int

    def context_keys(
        self, depth: int, buckets: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Build context keys within the bucket that assigned them, so its load cannot grow."""
        return (
            bucket_start_key(buckets, self.n_buckets)
            + (depth << 26)
            + indices.astype(np.uint64)
        )


def _aggregate_events(
    asked: np.ndarray, depth: int, corpus: _CorpusStats, options: TreeOptions
) -> np.ndarray:
    """Compute a bucket's event counts, per-cell count-of-counts and next-depth context keys."""
    event_ids = dense_group_ids(_hash_events(asked))
    counts = np.bincount(event_ids, asked["count"]).astype(np.int64)
    merged = np.zeros(len(counts), _TALLY_DTYPE)
    source_rows = np.empty(len(counts), np.int64)
    merged["count"], source_rows[event_ids] = counts, np.arange(len(asked))
    keys = asked["key"][source_rows]
    cell_ids = dense_group_ids(keys).astype(np.int64)
    count_of_counts = np.bincount(
        4 * cell_ids + np.minimum(counts, 3), minlength=4 * cell_ids.max() + 4
    )
    merged["tallies"] = (
        count_of_counts.reshape(-1, 4)[:, 1:].astype(np.uint32).take(cell_ids, axis=0)
    )
    if depth < options.max_depth:
        frequent = np.flatnonzero(counts >= options.min_count)
        frequent = frequent[
            np.lexsort((asked["word"][source_rows[frequent]], keys[frequent]))
        ]
        bucket = assign_buckets(keys[:1], corpus.n_buckets)
        merged["key"][frequent] = corpus.context_keys(
            depth + 1, bucket, np.arange(len(frequent))
        )
        merged["more_cells"][frequent] = counts[frequent] // corpus.cell_tokens
    return merged.take(event_ids)


def _has_nonnegative_total(asked: np.ndarray) -> np.ndarray:
    return total_counts(asked) >= 0


class _ContextLevel(NamedTuple):
    """The tokens of a shard that have a frequent context of a given length.

    ``places`` holds the token positions, and ``events`` the index of each one's distinct event.
    ``cells`` and ``words`` map each event to its cell and shard-local word. ``keys`` and ``nodes``
    map each cell to its key and tree node. ``contexts`` holds the key of each node.
    """

    places: np.ndarray
    events: np.ndarray
    cells: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    nodes: np.ndarray
    contexts: np.ndarray

    def tallies(self, reply: np.ndarray) -> Iterator[np.ndarray]:
        """Count the distinct tokens that follow each node once, twice, and three or more times."""
        cell_counts = reply["tallies"][np.flatnonzero(run_start_mask(self.cells))]
        return (np.bincount(self.nodes, counts) for counts in cell_counts.T)


class _Subtree:
    """The part of the tree that is reachable from one shard's tokens.

    ``replies`` holds the replies received so far: one to :meth:`count_events` per depth, then one
    to :meth:`divergences`.
    """

    def __init__(
        self,
        encoded: pa.RecordBatch,
        *replies: np.ndarray,
        corpus: _CorpusStats,
        options: TreeOptions,
    ) -> None:
        self._corpus = corpus
        self._options = options
        self._replies = replies
        self._doc_ids, self._held_out, lengths, words, tokens = (
            column.flatten() for column in encoded.columns[:5]
        )
        self._words = from_byte_planes(words.to_numpy(), _WORD_DTYPE)
        self._tokens = from_byte_planes(tokens.to_numpy(), _TOKEN_DTYPE)
        self._bounds = lengths_to_bounds(lengths.to_numpy())
        self._trains = np.repeat(
            ~self._held_out.to_numpy(zero_copy_only=False), lengths.to_numpy()
        )
        self._levels: list[_ContextLevel] = []
        if options.max_depth:
            counts = self._words["count"]
            ranks, buckets = np.divmod(self._words["word"] - 1, corpus.n_buckets)
            keys = corpus.context_keys(1, buckets, ranks) * (
                counts >= options.min_count
            )
            self._deepen(keys, counts // corpus.cell_tokens)
            for reply in replies[: options.max_depth - 1]:
                self._deepen(reply["key"], reply["more_cells"])

    def _following(self, is_frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions after the deepest level's frequent events, and their node ids."""
        if not self._levels:
            positions = np.flatnonzero(is_frequent[self._tokens])
            events = self._tokens[positions]
        else:
            deepest = self._levels[-1]
            # A context may start with the end-of-text token, but must not span two texts.
            extendable = np.flatnonzero(
                (is_frequent & (deepest.words != self._tokens[-1]))[deepest.events]
            )
            positions = deepest.places[extendable]
            events = deepest.events[extendable]
        next_positions = (positions + 1).astype(np.int32)
        next_positions[next_positions == len(self._tokens)] = 0
        return next_positions, (np.cumsum(is_frequent) - 1)[events]

    def _deepen(self, context_keys: np.ndarray, extra_cells: np.ndarray) -> None:
        """Append a level, given the context key and extra cells of each deepest-level event."""
        frequent = np.flatnonzero(context_keys)
        word_bits = len(self._words).bit_length()
        contexts = context_keys[frequent]
        n_cells = 1 + extra_cells[frequent].astype(np.int64)
        nodes = np.repeat(np.arange(len(contexts)), n_cells)
        keys = contexts[nodes]
        salts = concat_ranges(0, n_cells).view(np.uint64)
        keys[salts > 0] = mix64(extend(keys[salts > 0], salts[salts > 0]))
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.arange(len(keys))

        positions, node_ids = self._following(context_keys > 0)
        tokens = self._tokens[positions]
        word_hashes = (mix64(self._words["word"]) >> 33).view(np.int64)
        cell_ids = ranks[
            lengths_to_bounds(n_cells)[node_ids]
            + (word_hashes[tokens] * n_cells[node_ids] >> 31)
        ]
        empty_cells = np.flatnonzero(np.bincount(cell_ids, minlength=len(keys)) == 0)
        codes = np.concatenate(
            [cell_ids << word_bits | tokens, empty_cells << word_bits | _NO_WORD_ID]
        )
        unique_codes, events = factorize_codes(codes)
        cells = unique_codes >> word_bits
        words = unique_codes & ((1 << word_bits) - 1)
        index_columns = (
            column.astype(np.int32)
            for column in (events[: len(positions)], cells, words)
        )
        self._levels.append(
            _ContextLevel(
                positions, *index_columns, keys[order], nodes[order], contexts
            )
        )

    def _training_counts(self, level: _ContextLevel) -> np.ndarray:
        return np.bincount(level.events, self._trains[level.places], len(level.words))

    def count_events(self) -> np.ndarray:
        """Count each event of the deepest level in the shard's training texts."""
        level = self._levels[-1]
        keys = level.keys[level.cells]
        words = self._words["word"][level.words]
        return make_records(
            _EVENT_DTYPE, key=keys, word=words, count=self._training_counts(level)
        )

    def _root_chances(self, own: int) -> np.ndarray:
        """Return each token's unigram probability. ``own=1`` gives leave-one-out estimates."""
        total = max(self._corpus.n_tokens + self._corpus.n_types + 1 - own, 1)
        return ((np.maximum(self._words["count"] - own, 0) + 1) / total)[self._tokens]

    def _chances(
        self, own: int
    ) -> Iterator[tuple[_ContextLevel, np.ndarray, np.ndarray]]:
        """Yield each level with its event probabilities in the context and in the parent context.

        ``own=1`` gives leave-one-out estimates: a token is excluded from the counts predicting it.
        """
        token_probs = self._root_chances(own)
        prev_counts = self._words["count"]
        for level, reply in zip(self._levels, self._replies):
            n1, n2, n3_plus = level.tallies(reply)
            node_ids = level.nodes[level.cells]
            context_counts = prev_counts[prev_counts >= self._options.min_count] - own
            parent_probs = np.ones(len(node_ids))
            counts = np.maximum(reply["count"] - own, 0)
            parent_probs[level.events] = token_probs[level.places]
            # Discount estimate of Ney, Essen and Kneser (1994), smoothed to avoid 0 and 1.
            discount = ((n1 + 1) / (n1 + 2 * n2 + 2))[node_ids]
            event_probs = (
                discount
                * ((n1 + n2 + n3_plus)[node_ids] - own * (reply["count"] == 1))
                * parent_probs
            )
            event_probs += np.maximum(counts - discount, 0)
            event_probs /= context_counts[node_ids]
            token_probs[level.places], prev_counts = (
                event_probs[level.events],
                reply["count"],
            )
            yield level, event_probs, parent_probs

    def _contexts(self) -> np.ndarray:
        return np.concatenate(
            [np.empty(0, np.uint64), *(level.contexts for level in self._levels)]
        )

    def divergences(self) -> np.ndarray:
        """Sum, per node, each token's log-ratio against the parent minus ``min_divergence``.

        The mean log-ratio is a Kullback-Leibler divergence. Leave-one-out estimates prevent a
        context from diverging merely by overfitting to rare words.
        """
        contexts = self._contexts()
        margins = [np.empty(0)]
        for level, event_probs, parent_probs in self._chances(own=1):
            counts = self._training_counts(level)
            excess_nats = (
                np.log(np.where(counts > 0, event_probs / parent_probs, 1))
                - self._options.min_divergence
            )
            gains = counts * np.rint(_STEPS_PER_NAT * excess_nats)
            margins.append(np.bincount(level.nodes[level.cells], gains))
        order = np.argsort(contexts)
        return make_records(
            _WEIGHT_DTYPE, key=contexts[order], count=np.concatenate(margins)[order]
        )

    def score(self) -> pa.RecordBatch:
        is_retained = np.empty_like(self._replies[-1])
        is_retained[np.argsort(self._contexts())] = self._replies[-1]
        token_probs = self._root_chances(own=0)
        bounds = self._bounds
        base_scores = row_sums(np.log10(token_probs), bounds)
        depths = np.zeros(len(token_probs), np.int32)
        for depth, (level, event_probs, _) in enumerate(self._chances(own=0), 1):
            selected = np.flatnonzero(
                is_retained[level.nodes][level.cells][level.events]
            )
            positions = level.places[selected]
            is_retained = is_retained[len(level.contexts) :]
            token_probs[positions], depths[positions] = (
                event_probs[level.events[selected]],
                depth,
            )
        return pa.record_batch(
            {
                "doc_id": self._doc_ids,
                "held_out": self._held_out,
                "n_tokens": np.diff(bounds),
                "n_known": row_sums((self._words["count"] > 0)[self._tokens], bounds),
                "train_tokens": np.full(len(base_scores), self._corpus.n_tokens),
                "base_score": base_scores,
                "score": row_sums(np.log10(token_probs), bounds),
                "mean_context": row_sums(depths, bounds) / np.diff(bounds),
            }
        )


def _encode_shards(texts: DataFrame, shard_bytes: int) -> tuple[Shards, _CorpusStats]:
    shards = Shards.of(texts, shard_bytes)
    shards = shards.ask(
        lambda batch: _ShardTokens(batch).count_words(),
        partial(_assign_word_ids, n_buckets=shards.n_buckets),
        reply_dtype=_WORD_DTYPE,
    ).rewrite(lambda batch, words: _ShardTokens(batch).encoded(words))
    total_cols = ["n_tokens", "n_types"]
    subtotals = shards.map(
        lambda encoded: encoded.select(total_cols), "n_tokens BIGINT, n_types DOUBLE"
    )
    totals = subtotals.selectExpr(
        *(f"bigint(round(coalesce(sum({n}), 0)))" for n in total_cols)
    ).first()
    # This lower bound keeps a shard from requesting statistics for more cells than it has tokens.
    return shards, _CorpusStats(
        *totals, shards.n_buckets, cell_tokens=max(CELL_TOKENS, shards.count)
    )


def score_with_suffix_tree(
    docs: DataFrame,
    held_out: str = "false",
    options: TreeOptions = TreeOptions(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on documents where the SQL condition ``held_out`` is not true, and score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Tokens are compared by 64-bit hash. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (seen in training), ``train_tokens``, the text's log10 probability at the root (``base_score``)
    and under the tree (``score``), and ``mean_context``, the mean length of the contexts used.

    The output has one row per input row, including null ids and duplicates, each of which counts
    in training. Empty input gives empty output. A null or empty text is just the end-of-text token.
    Without training data, every token is out of vocabulary and has probability 1. Texts are never
    truncated, and extra columns are ignored regardless of their names.
    """
    texts = select_texts(docs, held_out=f"coalesce({held_out}, false)")
    shards, corpus = _encode_shards(texts, shard_bytes)

    def bind_to_subtree(method: Callable) -> Callable:
        return lambda *args: method(_Subtree(*args, corpus=corpus, options=options))

    count_events = bind_to_subtree(_Subtree.count_events)
    required_fields = ["key", "more_cells"]
    for depth in range(1, options.max_depth + 1):
        aggregate = partial(
            _aggregate_events, depth=depth, corpus=corpus, options=options
        )
        shards = shards.ask(
            count_events,
            aggregate,
            _EVENT_DTYPE,
            _merge_events,
            _TALLY_DTYPE,
            reading=required_fields,
        )
    shards = shards.ask(
        bind_to_subtree(_Subtree.divergences),
        _has_nonnegative_total,
        _WEIGHT_DTYPE,
        reply_dtype=np.dtype(bool),
    )
    return shards.map(
        bind_to_subtree(_Subtree.score),
        "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, "
        "base_score DOUBLE, score DOUBLE, mean_context DOUBLE",
    )
