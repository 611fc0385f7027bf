"""Write packed sequences to Parquet and read them back as padded training batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from railtidy.llm.arrays import flatten_binary, concat_ranges
from railtidy.sources.scratch import store


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the sequences and return the stored data. Padding is not stored."""
    return store(sequences, path, compression="zstd")


def _pad_batch(
    batch: pa.RecordBatch, seq_length: int, pad_id: int
) -> dict[str, np.ndarray]:
    n_tokens = batch["n_tokens"].to_numpy()
    if n_tokens.max() > seq_length:
        raise ValueError(
            f"A stored sequence has {n_tokens.max()} tokens, more than {seq_length}"
        )
    n_segments = batch["pieces"].value_lengths().to_numpy()
    segment_lengths = batch["pieces"].flatten().field("length").to_numpy()
    flat_arrays = {
        "input_ids": flatten_binary(batch["ids"])[0].view("<u4"),
        "loss_mask": flatten_binary(batch["loss_mask"])[0].view(bool),
        "segment_ids": np.repeat(concat_ranges(1, n_segments), segment_lengths),
        "position_ids": concat_ranges(0, segment_lengths),
    }
    padded = {
        name: np.zeros((len(batch), seq_length), values.dtype)
        for name, values in flat_arrays.items()
    }
    padded["input_ids"][:] = pad_id
    for name, values in flat_arrays.items():
        padded[name][np.arange(seq_length) < n_tokens[:, None]] = values
    return padded


def iter_training_batches(
    files: str | list[str], seq_length: int, pad_id: int, batch_size: int = 64
) -> Iterator[dict[str, np.ndarray]]:
    """Yield padded batches from a sequence directory, or one worker's files, without Spark.

    Each batch has up to ``batch_size`` rows of length ``seq_length`` in ``input_ids``, ``loss_mask``,
    ``segment_ids`` (1-based; 0 is padding) and ``position_ids`` (relative to the segment).
    """
    for batch in filter(len, ds.dataset(files).to_batches(batch_size=batch_size)):
        yield _pad_batch(batch, seq_length, pad_id)
