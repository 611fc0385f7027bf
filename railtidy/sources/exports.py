"""Read export files and write archived exports to a landing directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from railtidy.functions.sql import literal
from railtidy.operators.frames import project
from railtidy.schema import CAUSE_HEADER_PREFIX, CAUSE_PREFIX, EXPORT_HEADERS
from railtidy.sources.delimited import LINE_METADATA_COLUMNS, CsvLayout, read_delimited
from railtidy.sources.filesystem import HadoopPath
from railtidy.sources.scratch import make_scratch_path
from railtidy.sources.tables import read_table

EXPORT_LAYOUT = CsvLayout(EXPORT_HEADERS, sep=";")

_FILE_ID_PATTERN = literal(r"[_/](-?[0-9]+)\.csv$")


def _header_to_column_name(header: str) -> str:
    """Map a known header to its standard column name, and convert any other to snake_case."""
    column_by_header = {text: column for column, text in EXPORT_HEADERS.items()}
    words = re.findall(
        r"\w+", header.replace(CAUSE_HEADER_PREFIX, CAUSE_PREFIX).lower()
    )
    name = column_by_header.get(header, "_".join(words))
    return f"{name}_" if name in ("file_id", *LINE_METADATA_COLUMNS) else name


def infer_layout_from_header(spark: SparkSession, directory: str) -> CsvLayout:
    """Infer the layout from the exports' shared header, allowing reordered or extra columns."""
    headers = spark.read.csv(
        directory, sep=EXPORT_LAYOUT.sep, header=True, escape='"'
    ).columns
    columns = {_header_to_column_name(header): header for header in headers}
    if len(columns) < len(headers):
        raise ValueError(
            f"Some of these headers would get the same column name: {headers}"
        )
    return replace(EXPORT_LAYOUT, headers=columns)


def with_file_id(df: DataFrame) -> DataFrame:
    """Prepend a ``file_id`` column: the numeric suffix of the file name in ``file_path``, or null."""
    file_id_expr = (
        f"try_cast(regexp_extract(file_path, {_FILE_ID_PATTERN}, 1) AS BIGINT)"
    )
    return df.selectExpr(f"{file_id_expr} AS file_id", "*")


def scan_exports(
    spark: SparkSession, paths: str | list[str], layout: CsvLayout = EXPORT_LAYOUT
) -> DataFrame:
    """Read records and malformed lines with :func:`read_delimited` and add their ``file_id``."""
    return with_file_id(read_delimited(spark, paths, layout))


def read_exports(
    spark: SparkSession, paths: str | list[str], layout: CsvLayout = EXPORT_LAYOUT
) -> DataFrame:
    """Read ``file_id`` and the report columns from a directory or list of export files.

    No rows are quarantined here, so a line with malformed quoting is read as its own record.
    """
    return project(scan_exports(spark, paths, layout), ["file_id", *layout.headers])


def land_files(files: DataFrame, directory: str) -> None:
    """Write each ``file_text`` unchanged to ``export_<file_id>.csv`` in a shared directory.

    Executors write each file to a temporary path and rename it once complete, so a streaming query
    can safely watch the directory. Task retries are idempotent, as they rewrite the same bytes.
    """
    target_path = HadoopPath(files.sparkSession, directory)
    target_path.make_folder()
    uri = target_path.uri

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.attempt_{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_id, text in zip(batch["file_id"].to_pylist(), batch["file_text"]):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/export_{file_id}.csv")
            yield batch.select(["file_id"])

    written_ids = files.select("file_id", "file_text").mapInArrow(
        write_batches, "file_id BIGINT"
    )
    written_ids.write.format("noop").mode("append").save()


def land_exports(files: DataFrame, directory: str | None = None) -> str:
    """Write the files to a landing directory and return its path.

    If ``directory`` is omitted, a shared scratch directory is created and deleted on application exit.
    """
    target_dir = directory or make_scratch_path(files.sparkSession, "exports")
    land_files(files, target_dir)
    if not directory:
        HadoopPath(files.sparkSession, target_dir).remove_at_exit()
    return target_dir


def land_archived_exports(
    spark: SparkSession, data_dir: str, directory: str | None = None
) -> str:
    """Run :func:`land_exports` on the ``export_files`` table."""
    return land_exports(read_table(spark, data_dir, "export_files"), directory)
