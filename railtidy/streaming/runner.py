"""Helpers for starting micro-batch queries and appending their batches exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from railtidy.sources.filesystem import HadoopPath
from railtidy.sources.scratch import store
from railtidy.sources.tables import create_empty_df

Trigger = Mapping[str, Any]

# Process all available data, then stop. Use {"processingTime": "1 minute"} to keep a query running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# A backlog is processed in chunks of this size, which bounds the load on any single task or key.
BATCH_BYTES = 8 * 1024**3
BATCH_FILES = 10_000

# By default, Spark skips files that are more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"

# State grows with the feed, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size."""
    return spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge=_MAX_FILE_AGE
    )


def stream_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each new file without reading its contents.

    The files in a batch total at most ``BATCH_BYTES``, unless a single file exceeds that limit.
    """
    schema_ddl = (
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    )
    return (
        create_file_stream_reader(spark)
        .load(folder, "binaryFile", schema_ddl)
        .select("path")
    )


def iter_path_chunks(paths_df: DataFrame) -> Iterator[tuple[str, ...]]:
    """Iterate over a batch's paths in chunks of ``BATCH_FILES`` that are identical on replay."""
    # Deduplicate: Spark lists a batch's files repeatedly if any file name looks like a glob.
    sorted_rows = paths_df.distinct().orderBy("path").toLocalIterator()
    return batched((row.path for row in sorted_rows), BATCH_FILES)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_query(
    stream: DataFrame,
    folder: str,
    write: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start an update-mode query that passes batches to ``write`` and checkpoints in ``folder``."""
    writer = (
        stream.writeStream.outputMode("update").foreachBatch(write).trigger(**trigger)
    )
    with _QUERY_START_LOCK, _apply_state_store_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def append_batch(rows: DataFrame, table: str, batch_id: int | str) -> DataFrame:
    """Write a batch to its own partition of ``table`` and return it. A replay overwrites it."""
    return store(rows, f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read all batches written by :func:`append_batch`, or an empty DataFrame if there are none."""
    if not HadoopPath(spark, table).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(table).drop("batch_id")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across multiple writes, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
