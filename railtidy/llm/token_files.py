"""Store a corpus as binary token id files that a trainer can memory-map.

A folder contains file pairs and the Parquet table ``manifest``, which lists them in order. Files
missing from the manifest are orphans from failed tasks and should be ignored.

- ``<name>.ids``: the concatenated token ids of consecutive documents, as little-endian unsigned
  integers of two bytes, or four if the vocabulary requires it.
- ``<name>.index``: a header followed by two Elias-Fano sequences: the document boundaries in the id
  array, and each ``doc_id`` minus the minimum. This takes about two bytes per document, compared
  with sixteen for plain 64-bit arrays.
"""

from __future__ import annotations

import itertools
import math
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtidy.llm.arrays import to_binary_array, lengths_to_bounds, run_start_mask
from railtidy.llm.corpus import map_batches, select_texts
from railtidy.llm.elias_fano import EliasFano
from railtidy.llm.tokenizing import Encoder, read_tokenizer_definition
from railtidy.sources.filesystem import HadoopPath

FILE_TEXT_BYTES = 48 << 20

_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20

# Magic bytes, bytes per token id, number of leading documents with a null doc_id, minimum doc_id.
_HEADER_FORMAT = "<4sBIq"
_MAGIC = b"TEF1"

_MANIFEST_SCHEMA = "task INT, place INT, name STRING, n_docs BIGINT, n_tokens BIGINT"
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


class TokenFile:
    """Random-access reader for the documents in one ``.ids``/``.index`` file pair."""

    def __init__(self, folder_uri: str, name: str) -> None:
        self._system, folder = FileSystem.from_uri(folder_uri)
        self._ids_path = f"{folder}/{name}.ids"
        with self._system.open_input_file(f"{folder}/{name}.index") as index_file:
            header = struct.unpack(
                _HEADER_FORMAT, index_file.read(struct.calcsize(_HEADER_FORMAT))
            )
            magic, self._width, self._n_unnamed, self._smallest_id = header
            if magic != _MAGIC:
                raise ValueError(f"{name}.index is not a token index")
            self._boundaries = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the token offsets, within this file, of the documents at the given positions."""
        return self._boundaries.take(positions).astype(np.int64)

    def read(self, start: int, stop: int, file_offset: int = 0) -> pa.RecordBatch:
        """Return the documents at positions ``[start, stop)``, using one read of the id array."""
        bounds = self.offsets(np.arange(start, stop + 1))
        n_ids = int(bounds[-1] - bounds[0])
        with self._system.open_input_file(self._ids_path) as source:
            raw_bytes = source.read_at(
                n_ids * self._width, int(bounds[0]) * self._width
            )
        ids = np.frombuffer(raw_bytes, f"<u{self._width}", n_ids).astype("<u4")
        non_null_indices = (
            np.arange(max(start, self._n_unnamed), stop) - self._n_unnamed
        )
        doc_ids = pa.array(
            self._doc_ids.take(non_null_indices).view(np.int64) + self._smallest_id
        )
        null_ids = pa.nulls(stop - start - len(non_null_indices), pa.int64())
        return pa.record_batch(
            {
                "doc_id": pa.concat_arrays([null_ids, doc_ids]),
                "start": file_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_array(ids, bounds - bounds[0]),
            }
        )


def _write_file_pair(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    folder_uri: str,
    name: str,
) -> dict[str, int]:
    """Stream token ids to one file, write its index, and return the counts for the manifest."""
    fs, folder = FileSystem.from_uri(folder_uri)
    width = 2 if max(encoder.n_ids - 1, end_id) < 1 << 16 else 4
    lengths, doc_ids = [], []
    with fs.open_output_stream(f"{folder}/{name}.ids") as sink:
        for batch in batches:
            ids, bounds = encoder.encode(batch["text"], end_id)
            sink.write(ids.astype(f"<u{width}"))
            lengths.append(np.diff(bounds))
            doc_ids.append(batch["doc_id"].drop_null().to_numpy())
    boundaries = lengths_to_bounds(np.concatenate(lengths))
    non_null_ids = np.concatenate(doc_ids)
    n_docs = len(boundaries) - 1
    min_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with fs.open_output_stream(f"{folder}/{name}.index") as sink:
        sink.write(
            struct.pack(
                _HEADER_FORMAT, _MAGIC, width, n_docs - len(non_null_ids), min_doc_id
            )
        )
        sink.write(EliasFano.of(boundaries).to_bytes())
        sink.write(EliasFano.of((non_null_ids - min_doc_id).view(np.uint64)).to_bytes())
    return {"n_docs": n_docs, "n_tokens": int(boundaries[-1])}


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Each file covers about ``file_text_bytes`` of text. Every task attempt uses unique file names
    and the manifest is written last, so losing an executor cannot leave a partially written corpus.
    The write fails if the folder already contains a manifest.

    Every row is written, including duplicates. A null or empty text is encoded as just ``end_id``.
    Null ids sort first, and ties on ``doc_id`` are broken by a hash of the text. Empty input gives
    an empty manifest. Texts are never truncated or split across files, and extra columns are
    ignored regardless of their names.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    output_path = HadoopPath(docs.sparkSession, folder)
    output_path.make_folder()
    folder_uri = output_path.uri
    batch_bytes = min(_BATCH_BYTES, file_text_bytes)
    max_batches = 2 * file_text_bytes // batch_bytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_batch in enumerate(batches):
            file_batches = itertools.chain(
                [first_batch], itertools.islice(batches, max_batches)
            )
            name = f"tokens-{partition_id:06d}-{file_index:03d}-{uuid.uuid4().hex}"
            counts = _write_file_pair(file_batches, encoder, end_id, folder_uri, name)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": np.int32(partition_id),
                        "place": np.int32(file_index),
                        "name": name,
                        **counts,
                    }
                ]
            )

    texts = select_texts(docs)
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text) + 1), 1)").first()
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = texts.repartitionByRange(
        math.ceil(n_bytes / file_text_bytes), *sort_keys
    )
    files = map_batches(
        partitioned.sortWithinPartitions(*sort_keys),
        write_partition,
        _MANIFEST_SCHEMA,
        batch_bytes,
    )
    start_expr = "sum(n_tokens) OVER (ORDER BY task, place) - n_tokens"
    files.selectExpr(
        "name", "n_docs", "n_tokens", f"{start_expr} AS start"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    folder_uri = HadoopPath(spark, folder).uri

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            file = TokenFile(folder_uri, entry["name"])
            batch_starts = np.flatnonzero(
                run_start_mask(file.offsets(np.arange(len(file))) // _BATCH_TOKENS)
            )
            for start, stop in itertools.pairwise([*batch_starts.tolist(), len(file)]):
                yield file.read(start, stop, entry["start"])

    manifest = spark.read.schema("name STRING, start BIGINT").parquet(
        f"{folder}/manifest"
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
