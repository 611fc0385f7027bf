"""Join every word, shingle or passage of a corpus to its corpus-wide aggregate.

Exploding the texts into one row per key, aggregating and joining back would shuffle many times the
corpus size and skew all occurrences of a hot key into one task. Instead, the documents are split
into shards of bounded size. A shard sends each of its distinct keys once, packed and compressed,
to the bucket that owns the key, and receives one value per key. A bucket therefore processes one
record per key and shard, regardless of how often the key occurs.

There are as many buckets as shards. With very many shards, each message would hold only a few
keys, so requests are routed through relays, which caps the fan-out at the square root of the shard
count. Relays pre-aggregate their input, so this also roughly bounds the records per key in a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from railtidy.llm.arrays import run_start_mask
from railtidy.llm.corpus import map_batches
from railtidy.llm.parcels import pack, unpack
from railtidy.operators.frames import assign, union_all
from railtidy.sources.scratch import checkpoint, checkpoint_and_release

# A task needs about 25 times this much memory. Larger shards have fewer distinct keys per byte.
SHARD_BYTES = 8 << 20

# Maximum shard count for sending requests directly to the buckets, without relays.
MAX_FAN_OUT = 8192

KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])

# Merged records sorted by key, and a function that maps their replies back to the input records.
MergeResult = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]

_MESSAGE_SCHEMA = "shard BIGINT, bucket BIGINT, block ARRAY<BINARY>"


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Combine the field arrays into a structured array of requests for :meth:`Shards.ask`."""
    records = np.empty(len(fields["key"]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def total_counts(asked: np.ndarray) -> np.ndarray:
    """Return, for each ``KEY_COUNT_DTYPE`` record, the total count of its key across all shards."""
    _, group_ids = np.unique(asked["key"], return_inverse=True)
    return np.bincount(group_ids, asked["count"])[group_ids]


def add_up(asked: np.ndarray) -> MergeResult:
    """Group records by key and sum their other fields. Records with the same key share a reply."""
    keys, group_ids = np.unique(asked["key"], return_inverse=True)
    sums = {
        name: np.bincount(group_ids, asked[name])
        for name in asked.dtype.names
        if name != "key"
    }
    return (
        make_records(asked.dtype, key=keys, **sums),
        lambda replies: replies[group_ids],
    )


def _widen_dtype(dtype: np.dtype) -> np.dtype:
    """Widen uint32 fields to uint64 so that counts summed across shards do not overflow."""
    return np.dtype(
        [(n, "<u8" if dtype[n] == "<u4" else dtype[n]) for n in dtype.names]
    )


def _serialize_batch(batch: pa.RecordBatch) -> pa.Array:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return pa.array([sink.getvalue().to_pybytes()])


def _deserialize_batch(block: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(block.as_py(), options=options).read_next_batch()


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the bucket of each hash, splitting the key space into ``n_buckets`` equal ranges."""
    return ((keys >> 32) * n_buckets >> 32).astype(np.int64)


def bucket_start_key(buckets: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each bucket's smallest key. Keys differing only in the low 32 bits share a bucket."""
    return ((buckets.astype(np.uint64) << 32) + (n_buckets - 1)) // n_buckets << 32


def _partition_requests(
    sender_id: int, asked: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Range-partition records sorted by key into one message per non-empty bucket."""
    buckets = assign_buckets(asked["key"], n_buckets)
    starts = np.flatnonzero(run_start_mask(buckets))
    blocks = pack(asked, np.append(starts, len(asked)))
    return pa.record_batch(
        {
            "shard": np.full(len(starts), sender_id),
            "bucket": buckets[starts],
            "block": blocks,
        }
    )


@dataclass(frozen=True)
class Shards:
    """Checkpointed document batches, together with the replies to their requests so far.

    Per-shard callbacks receive the shard's batch, followed by one array per reply.
    """

    blocks: DataFrame
    count: int
    replies: tuple[tuple[DataFrame, np.dtype], ...] = ()

    @classmethod
    def of(cls, texts: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
        """Split rows into shards within their partitions, so key skew cannot inflate a shard."""

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"block": _serialize_batch(batch)}) for batch in batches
            )

        serialized = map_batches(texts, serialize_batches, "block BINARY", shard_bytes)
        blocks = checkpoint(
            serialized.selectExpr("monotonically_increasing_id() AS shard", "block")
        )
        return cls(blocks, max(blocks.count(), 1))

    @property
    def key_mask(self) -> np.uint64:
        """Bit mask that keeps enough leading hash bits for about one key in 1,000 to collide.

        Truncated hashes are cheaper to shuffle, and suffice where collisions only cause extra work.
        """
        bits = min(self.count.bit_length() + 30, 64)
        return np.uint64(((1 << bits) - 1) << (64 - bits))

    @property
    def _is_direct(self) -> bool:
        return self.count <= MAX_FAN_OUT

    @property
    def _fan_out(self) -> int:
        return self.count if self._is_direct else math.ceil(math.sqrt(self.count))

    @property
    def n_buckets(self) -> int:
        return self.count if self._is_direct else self._fan_out**2

    def map(self, func: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the resulting rows."""
        return self._apply(lambda _, *args: func(*args), schema)

    def rewrite(self, func: Callable[..., pa.RecordBatch]) -> Shards:
        """Return new shards with the output of ``func``, dropping the old batches and replies."""

        def rewrite_shard(shard_id: int, *args) -> pa.RecordBatch:
            return pa.record_batch(
                {"shard": [shard_id], "block": _serialize_batch(func(*args))}
            )

        blocks = self._apply(rewrite_shard, "shard BIGINT, block BINARY")
        return Shards(checkpoint_and_release(blocks), self.count)

    def ask(
        self,
        request_fn: Callable[..., np.ndarray],
        reply_fn: Callable[[np.ndarray], np.ndarray] = total_counts,
        dtype: np.dtype = KEY_COUNT_DTYPE,
        merge_fn: Callable[[np.ndarray], MergeResult] = add_up,
        reply_dtype: np.dtype = np.dtype("<i8"),
        reading: Sequence[str] = (),
    ) -> Shards:
        """Append a reply with one value for each record that ``request_fn`` builds from a shard.

        Records must be sorted by ``key``, a hash. ``reply_fn`` receives all shards' records for one
        key range. There are as many ranges as shards, so each holds about one shard's worth.
        Relays pre-aggregate with ``merge_fn``, which must not change any reply. If ``request_fn``
        needs only some fields of earlier replies, list them in ``reading`` to shuffle only those.
        """
        requests = (self._with_fields(reading) if reading else self)._sent(request_fn)
        return self._answered(requests, reply_fn, dtype, merge_fn, reply_dtype)

    def look_up(
        self, key_fn: Callable[..., np.ndarray], lookup_df: DataFrame
    ) -> Shards:
        """Append a reply with the ``lookup_df`` row for each key of a shard, or zeros if unmatched.

        Keys must be sorted. The lookup table may be of any size and has a ``key`` column plus
        integer value columns.
        """
        value_dtype = np.dtype(
            [(name, "<i8") for name in lookup_df.columns if name != "key"]
        )
        dtype = np.dtype([("key", "<u8"), *value_dtype.descr])

        def build_requests(*args) -> np.ndarray:
            return make_records(
                dtype, key=key_fn(*args), **dict.fromkeys(value_dtype.names, 0)
            )

        def build_lookup_records(batch: pa.RecordBatch) -> np.ndarray:
            records = make_records(
                dtype, **{name: batch[name].to_numpy() for name in dtype.names}
            )
            return records[np.argsort(records["key"])]

        def join_values(asked: np.ndarray) -> np.ndarray:
            sums, expand_replies = add_up(asked)
            return expand_replies(sums[list(value_dtype.names)])

        right = Shards.of(lookup_df)
        left, right = (
            replace(side, count=self.count + right.count) for side in (self, right)
        )
        lookup_messages = assign(
            right._sent(build_lookup_records), {"shard": "-1 - shard"}
        )
        return left._answered(
            left._sent(build_requests).union(lookup_messages),
            join_values,
            dtype,
            add_up,
            value_dtype,
        )

    def _with_fields(self, names: Sequence[str]) -> Shards:
        def select_fields(
            messages: DataFrame, dtype: np.dtype
        ) -> tuple[DataFrame, np.dtype]:
            blocks = ", ".join(f"block[{dtype.names.index(name)}]" for name in names)
            fields = [(name, dtype[name]) for name in names]
            return assign(messages, {"block": f"array({blocks})"}), np.dtype(fields)

        return replace(
            self, replies=tuple(select_fields(*reply) for reply in self.replies)
        )

    def _sent(self, request_fn: Callable[..., np.ndarray]) -> DataFrame:
        fan_out = self._fan_out
        return self._apply(
            lambda shard_id, *args: _partition_requests(
                shard_id, request_fn(*args), fan_out
            ),
            _MESSAGE_SCHEMA,
        )

    def _answered(
        self,
        requests: DataFrame,
        reply_fn: Callable[[np.ndarray], np.ndarray],
        dtype: np.dtype,
        merge_fn: Callable[[np.ndarray], MergeResult],
        reply_dtype: np.dtype,
    ) -> Shards:
        """Compute and append the replies to ``requests``, dropping those for negative shard ids."""
        received_dtype = dtype if self._is_direct else _widen_dtype(dtype)

        def reply_to_bucket(messages: pa.Table) -> pa.Table:
            records, bounds = unpack(messages["block"], received_dtype)
            return messages.set_column(
                2, "block", pack(reply_fn(records).astype(reply_dtype), bounds)
            )

        def compute_replies(messages: DataFrame) -> DataFrame:
            return self._group(messages, "bucket").applyInArrow(
                reply_to_bucket, _MESSAGE_SCHEMA
            )

        if self._is_direct:
            replies = compute_replies(requests)
        else:
            replies = self._relay(
                requests, compute_replies, dtype, merge_fn, reply_dtype
            )
        checkpointed = checkpoint_and_release(replies.filter("shard >= 0"))
        return replace(self, replies=(*self.replies, (checkpointed, reply_dtype)))

    def _relay(
        self,
        requests: DataFrame,
        compute_replies: Callable[[DataFrame], DataFrame],
        dtype: np.dtype,
        merge_fn: Callable[[np.ndarray], MergeResult],
        reply_dtype: np.dtype,
    ) -> DataFrame:
        """Return replies to coarsely partitioned requests, which relays merge and repartition."""
        fan_out = self._fan_out

        def forward_requests(messages: pa.Table) -> pa.Table:
            records, _ = unpack(messages.sort_by("shard")["block"], dtype)
            merged, _ = merge_fn(records.astype(_widen_dtype(dtype)))
            return pa.table(
                _partition_requests(messages["relay"][0].as_py(), merged, fan_out**2)
            )

        def route_replies(messages: pa.Table) -> pa.Table:
            is_reply = messages["is_reply"].to_numpy()
            shard_requests = messages.filter(~is_reply).sort_by("shard")
            records, bounds = unpack(shard_requests["block"], dtype)
            merged_replies, _ = unpack(
                messages.filter(is_reply).sort_by("bucket")["block"], reply_dtype
            )
            _, expand_replies = merge_fn(records.astype(_widen_dtype(dtype)))
            senders = shard_requests.select(["shard", "bucket"])
            return senders.append_column(
                "block", pack(expand_replies(merged_replies), bounds)
            )

        relay_expr = f"bucket * {fan_out} + pmod(xxhash64(shard), {fan_out}) AS relay"
        requests = checkpoint(requests.selectExpr("*", relay_expr, "false AS is_reply"))
        replies = compute_replies(
            self._group(requests, "relay").applyInArrow(
                forward_requests, _MESSAGE_SCHEMA
            )
        )
        combined = requests.union(
            replies.selectExpr("*", "shard AS relay", "true AS is_reply")
        )
        return self._group(combined, "relay").applyInArrow(
            route_replies, _MESSAGE_SCHEMA
        )

    def _group(self, messages: DataFrame, key: str) -> GroupedData:
        cores = messages.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(min(self.count, 8 * cores), self.count // 4)
        return messages.repartition(n_partitions, key).groupBy(key)

    def _apply(self, func: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
        dtypes = [dtype for _, dtype in self.replies]

        def apply_to_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, block in zip(batch["shard"].to_pylist(), batch["block"]):
                    yield func(shard_id, _deserialize_batch(block))

        def apply_with_replies(messages: pa.Table) -> pa.Table:
            messages = messages.sort_by(
                [("step", "ascending"), ("bucket", "ascending")]
            )
            blocks = messages["block"]
            bounds = np.searchsorted(
                messages["step"].to_numpy(), np.arange(1, len(dtypes) + 2)
            )
            replies = [
                unpack(blocks[start:stop], dtype)[0]
                for start, stop, dtype in zip(bounds, bounds[1:], dtypes)
            ]
            return pa.table(
                func(
                    messages["shard"][0].as_py(),
                    _deserialize_batch(blocks[0][0]),
                    *replies,
                )
            )

        if not self.replies:
            return self.blocks.mapInArrow(apply_to_partition, schema)
        blocks_df = self.blocks.selectExpr(
            "shard", "0L AS bucket", "array(block) AS block"
        )
        frames = [blocks_df, *(messages for messages, _ in self.replies)]
        messages = union_all(
            df.selectExpr("*", f"{step} AS step") for step, df in enumerate(frames)
        )
        return self._group(messages, "shard").applyInArrow(apply_with_replies, schema)
