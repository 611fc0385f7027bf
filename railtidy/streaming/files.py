"""Streaming ingestion of export files as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railtidy import schema
from railtidy.functions.sql import all_not_null
from railtidy.operators.frames import aggregate, project
from railtidy.operators.profiling import total_nulls_expr
from railtidy.sources.delimited import rejected_lines, filter_valid_records, verbatim
from railtidy.sources.exports import land_archived_exports, scan_exports, with_file_id
from railtidy.sources.scratch import resolve_output_dir
from railtidy.streaming import runner
from railtidy.streaming.runner import AVAILABLE_NOW, Trigger

_QUALITY_AGGREGATES = {
    "n_records": "count(*)",
    "n_null_cells": total_nulls_expr(schema.RAW_COLUMNS),
    "n_unusable": f"count_if(NOT {all_not_null(schema.REQUIRED_COLUMNS)})",
}


def _ingest_files(
    spark: SparkSession, paths: Sequence[str], folder: str, chunk_id: str
) -> None:
    with runner.cached(scan_exports(spark, list(map(verbatim, paths)))) as scanned_df:
        records = project(
            filter_valid_records(scanned_df), ["file_id", *schema.RAW_COLUMNS]
        )
        stored_df = runner.append_batch(records, f"{folder}/raw_reports", chunk_id)
        runner.append_batch(
            with_file_id(rejected_lines(scanned_df)),
            f"{folder}/rejected_lines",
            chunk_id,
        )
    runner.append_batch(
        aggregate(stored_df, ["file_id"], _QUALITY_AGGREGATES),
        f"{folder}/file_quality",
        chunk_id,
    )


def start_file_ingestion(
    spark: SparkSession, input_dir: str, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append the records to ``<folder>/raw_reports`` and a line per file to ``file_quality``.

    The stream only names the new files of ``inbox``, and the batch reader takes them in, so a large
    file is shared among many tasks. No file is divided between batches, so its line needs no state.
    Lines with broken quoting go to ``rejected_lines``. A backlog is taken in steps that are bounded
    both in bytes and in files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for chunk_index, paths in enumerate(runner.iter_path_chunks(batch)):
            _ingest_files(
                batch.sparkSession, paths, folder, f"{batch_id}_{chunk_index}"
            )

    return runner.start_query(
        runner.stream_file_paths(spark, input_dir), folder, write_batch, trigger
    )


def read_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    schema_ddl = ", ".join(
        f"{column} BIGINT" for column in ("file_id", *_QUALITY_AGGREGATES)
    )
    return runner.read_batches(spark, f"{folder}/file_quality", schema_ddl)


def stream_export_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Land archived files in ``<output_dir>/inbox``, ingest them and return quality metrics."""
    folder = resolve_output_dir(spark, output_dir, "intake")
    input_dir = land_archived_exports(spark, data_dir, f"{folder}/inbox")
    start_file_ingestion(spark, input_dir, folder).awaitTermination()
    return read_file_quality(spark, folder)
