"""Load export files with malformed quoting, keeping valid records and quarantining malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from railtidy.functions.sql import quoted
from railtidy.operators.frames import project
from railtidy.sources.delimited import (
    CsvLayout,
    count_lines,
    split_records,
    find_multiline_records,
    parse_records,
    rejected_lines,
    filter_valid_records,
)
from railtidy.sources.exports import (
    EXPORT_LAYOUT,
    land_archived_exports,
    land_exports,
    with_file_id,
)
from railtidy.sources.filesystem import require_disjoint_paths
from railtidy.sources.scratch import resolve_output_dir, stage, store
from railtidy.sources.tables import read_table

logger = logging.getLogger(__name__)

RECORDS = "records"
REJECTED_LINES = "rejected_lines"
FILE_COUNTS = "file_counts"
FUSED_RECORDS = "fused_records"


def quarantine_rejected_lines(parsed_records: DataFrame, output_dir: str) -> None:
    """Overwrite ``<output_dir>/rejected_lines`` with the malformed lines, and warn if there are any."""
    path = f"{output_dir}/{REJECTED_LINES}"
    if n_rejected := store(with_file_id(rejected_lines(parsed_records)), path).count():
        logger.warning(
            "%d lines have broken quoting; they are set aside in %s", n_rejected, path
        )


def _report_fused_records(
    records: DataFrame, layout: CsvLayout, output_dir: str
) -> None:
    path = f"{output_dir}/{FUSED_RECORDS}"
    fused_records = (
        find_multiline_records(records, layout).filter("is_fused").drop("is_fused")
    )
    if n_fused := store(with_file_id(fused_records), path).count():
        logger.warning(
            "%d records seem to enclose others in stray quotes; see %s", n_fused, path
        )


def salvage_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layout: CsvLayout = EXPORT_LAYOUT,
) -> DataFrame:
    """Parse ``input_dir`` and overwrite ``records``, ``rejected_lines`` and ``file_counts`` in ``output_dir``.

    Returns one row per record or rejected line, with its ``file_id`` and starting ``line_no``.
    Valid records have their parsed fields; rejected lines have only ``rejected_text``. Records that
    appear to be merged by stray quotes are left unchanged unless the layout splits them, and are
    listed for review in ``fused_records``.
    """
    require_disjoint_paths(spark, input_dir, output_dir)
    records = split_records(spark, input_dir, layout)
    parsed_records = stage(with_file_id(parse_records(records, layout)), "records")
    store(filter_valid_records(parsed_records), f"{output_dir}/{RECORDS}")
    quarantine_rejected_lines(parsed_records, output_dir)
    _report_fused_records(records, layout, output_dir)
    store(
        with_file_id(count_lines(parsed_records, input_dir)),
        f"{output_dir}/{FILE_COUNTS}",
    )
    field_exprs = {
        column: f"if(reason IS NULL, {quoted(column)}, NULL)"
        for column in layout.headers
    }
    return project(parsed_records, ["file_id", "line_no", "rejected_text"], field_exprs)


def salvage_files(files: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write each ``(file_id, file_text)`` row to a file and run :func:`salvage_folder` on the files."""
    spark = files.sparkSession
    return salvage_folder(
        spark, land_exports(files), resolve_output_dir(spark, output_dir, "salvage")
    )


def salvage_export_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the archived exports into records with line numbers, quarantining malformed lines."""
    return salvage_files(read_table(spark, data_dir, "export_files"), output_dir)


def review_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived multiline records, flagging those that appear to be merged by stray quotes."""
    records = split_records(
        spark, land_archived_exports(spark, data_dir), EXPORT_LAYOUT
    )
    return with_file_id(find_multiline_records(records, EXPORT_LAYOUT)).drop(
        "file_path"
    )
