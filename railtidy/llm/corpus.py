"""Helpers for reading documents and labels, batching texts for tasks, and filtering rows by key."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtidy.functions.sql import quoted
from railtidy.llm.arrays import lengths_to_bounds, row_sums
from railtidy.operators.frames import aggregate, project
from railtidy.operators.lookup import Lookup, hint_shuffle_join
from railtidy.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

BATCH_BYTES = 1 << 20

# Added to each row's string bytes so that batches of empty texts are also bounded in size.
_ROW_OVERHEAD_BYTES = 64

_ARROW_BATCH_BYTES = 2 << 20
_BROADCAST_THRESHOLD_BYTES = 8 << 20


def sanitize_text(column: str) -> str:
    """Return a SQL expression that converts a column to a non-null, valid UTF-8 string."""
    return f"make_valid_utf8(coalesce(string({quoted(column)}), ''))"


def select_texts(docs: DataFrame, **extra_exprs: str) -> DataFrame:
    """Select only ``doc_id``, the sanitized ``text`` and any extra expressions."""
    return project(
        docs,
        [],
        {"doc_id": "bigint(doc_id)", "text": sanitize_text("text"), **extra_exprs},
    )


def fingerprint(*columns: str) -> str:
    """Return a SQL hash expression that distinguishes rows with duplicate or null ids."""
    return f"xxhash64({', '.join(f'{quoted(c)} IS NULL, string({quoted(c)})' for c in columns)})"


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, invalid and conflicting labels."""
    typed_df = project(
        labels, [], {"doc_id": "bigint(doc_id)", "label": f"int({quoted(column)})"}
    )
    valid_df = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    grouped_df = aggregate(
        valid_df, ["doc_id"], {"label": "min(label)", "greatest": "max(label)"}
    )
    return grouped_df.filter("label = greatest").drop("greatest")


def sample_by_id_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by the hash of ``doc_id``."""
    stride = max(math.floor(df.count() / max_rows), 1)
    sampled_df = df.filter(f"pmod(xxhash64(doc_id), {stride}) = 0")
    return sampled_df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)


def sample_labels(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of the :func:`clean_labels` for ``docs``, with a broadcast hint.

    Labels for other documents are dropped first, so they do not count toward the limit.
    """
    doc_ids_df = hint_shuffle_join(
        project(docs, [], {"doc_id": "bigint(doc_id)"}).distinct()
    )
    matched_df = checkpoint(
        clean_labels(labels, column).join(doc_ids_df, "doc_id", "semi")
    )
    return F.broadcast(sample_by_id_hash(matched_df, max_rows))


def has_both_classes(labels: np.ndarray, column: str) -> bool:
    """Return whether both classes are present to fit a classifier, logging a warning if not."""
    if len(set(labels)) < 2:
        logger.warning(
            "The documents lack %s labels of 0 or of 1; all texts score alike", column
        )
    return len(set(labels)) == 2


def build_lookup(df: DataFrame) -> Lookup:
    """Build a size-aware join lookup, broadcast only if small since texts fill executor memory."""
    return Lookup.of(df, max_bytes=_BROADCAST_THRESHOLD_BYTES)


def filter_by_keys(
    docs: DataFrame, keys_df: DataFrame, how: str, *columns: str
) -> DataFrame:
    """Keep (``how="semi"``) or drop (``"anti"``) the rows of ``docs`` that match ``keys_df``.

    The join key is ``doc_id`` and the ``fingerprint`` of ``columns``. Rows are returned unchanged.
    """
    key_lookup = build_lookup(
        keys_df.selectExpr("struct(doc_id, fingerprint) AS key").distinct()
    )
    key_expr = (
        f"struct(bigint(doc_id) AS doc_id, {fingerprint(*columns)} AS fingerprint)"
    )
    keyed_df = project(docs, [], {"key": key_expr, "whole": "struct(*)"})
    return key_lookup.join_to(keyed_df, ["key"], how).select("whole.*")


def _string_bytes_per_row(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        bounds = lengths_to_bounds(column.value_lengths().fill_null(0).to_numpy())
        return row_sums(_string_bytes_per_row(column.flatten()), bounds)
    if column.type in (pa.string(), pa.large_string()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return np.zeros(len(column), np.int64)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_bytes`` of string data, plus at most one row."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        bounds = lengths_to_bounds(
            sum(map(_string_bytes_per_row, batch.columns)) + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(bounds, bounds[start] + remaining_bytes)),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= bounds[stop] - bounds[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], max_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets a limit."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(_ARROW_BATCH_BYTES))


def _release_memory() -> None:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory to the OS.

    Python workers are reused across tasks, and separate allocators would each retain their peak
    memory.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on non-empty batches of about ``batch_bytes`` to bound task memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from func(rebatch_by_bytes(batches, batch_bytes))
        _release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
