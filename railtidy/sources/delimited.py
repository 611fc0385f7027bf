"""A reader for delimited files of any size whose quoted fields may contain line breaks.

Spark's CSV reader assigns each multiline file to a single task, because whether a line break ends
a record depends on all preceding quotes. This reader loads only small files whole and splits large
ones into blocks. File size affects only the execution plan: both code paths use the grammar in
:mod:`railtidy.sources.records`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railtidy.functions.sql import literal_list
from railtidy.operators.frames import (
    aggregate,
    assign,
    assign_without_pushdown,
    project,
)
from railtidy.sources.records import (
    CsvGrammar,
    assemble_records_from_lines,
    split_whole_files,
    split_fused,
    strip_trailing_cr,
)

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maximum size of a file that is read whole by a single task.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

LINE_METADATA_COLUMNS = ("file_path", "line_no", "rejected_text", "reason")


@dataclass(frozen=True)
class CsvLayout:
    """Layout of CSV files with a header row, LF or CRLF line endings, and quotes escaped by doubling.

    ``headers`` maps each column name to its header. Fields are read by position. With
    ``splits_fused``, a field containing lines as wide as complete records is assumed to result from
    stray quotes and is split. Records with missing trailing fields do not trigger this heuristic.
    """

    headers: Mapping[str, str]
    sep: str = ";"
    null_tokens: Sequence[str] = NULL_TOKENS
    splits_fused: bool = False


def verbatim(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_delimited(
    spark: SparkSession, paths: str | list[str], layout: CsvLayout
) -> DataFrame:
    """Read each record or malformed line as ``file_path``, ``line_no`` and its untrimmed fields.

    Well-formed headers and empty lines are skipped, short records are padded with nulls, and extra
    fields are ignored. ``rejected_text`` and ``reason`` are set only for malformed lines, whose
    fields are parsed from that line alone. Use :func:`filter_valid_records` and
    :func:`rejected_lines` to separate valid records from malformed lines.
    """
    return parse_records(split_records(spark, paths, layout), layout)


def split_records(
    spark: SparkSession, paths: str | list[str], layout: CsvLayout
) -> DataFrame:
    """Return ``file_path``, ``line_no``, ``text`` and ``is_header`` per record or malformed line."""
    grammar = CsvGrammar(layout.sep)
    is_large = f"_metadata.file_size > {WHOLE_FILE_BYTES}"
    small_files = spark.read.text(paths, wholetext=True).filter(f"NOT {is_large}")
    records = split_whole_files(small_files, grammar)
    large_files = spark.read.text(paths, lineSep="\n").filter(is_large)
    if not large_files.isEmpty():
        records = records.union(assemble_records_from_lines(large_files, grammar))
    return (
        split_fused(records, grammar, len(layout.headers))
        if layout.splits_fused
        else records
    )


def parse_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the output of :func:`split_records` into the schema of :func:`read_delimited`."""
    grammar = CsvGrammar(layout.sep)
    validated = assign_without_pushdown(records, "reason", grammar.fault("text"))
    nullify_tokens = (
        f"cell -> if(cell IN ({literal_list(layout.null_tokens)}), NULL, cell)"
    )
    cells_expr = f"transform({grammar.fields('text')}, {nullify_tokens})"
    return project(
        assign_without_pushdown(
            validated.filter("NOT is_header OR reason IS NOT NULL"),
            "_cells",
            cells_expr,
        ),
        ["file_path", "line_no"],
        {
            "rejected_text": f"if(reason IS NULL, NULL, {strip_trailing_cr('text')})",
            "reason": "reason",
            **{
                column: f"get(_cells, {index})"
                for index, column in enumerate(layout.headers)
            },
        },
    )


def find_multiline_records(records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Find the multiline records in the output of :func:`split_records`, including headers.

    Of a record's ``n_lines``, ``n_full_lines`` are as wide as a complete record. ``is_fused`` is
    true if more than one is, which usually means that two stray quotes enclose other records.
    """
    count_exprs = {
        "n_lines": r"bigint(size(split(text, '\n')))",
        "n_full_lines": f"bigint({CsvGrammar(layout.sep).n_full_lines('text', len(layout.headers))})",
    }
    line_counts = project(
        records.filter(r"contains(text, '\n')"), ["file_path", "line_no"], count_exprs
    )
    return assign(line_counts, {"is_fused": "n_full_lines > 1"})


def filter_valid_records(parsed_records: DataFrame) -> DataFrame:
    """Drop malformed lines from the output of :func:`read_delimited`."""
    return parsed_records.filter("reason IS NULL").drop("rejected_text", "reason")


def rejected_lines(parsed_records: DataFrame) -> DataFrame:
    """Return the location, raw text and rejection reason of each malformed line."""
    return project(parsed_records.filter("reason IS NOT NULL"), LINE_METADATA_COLUMNS)


def count_lines(parsed_records: DataFrame, paths: str | list[str]) -> DataFrame:
    """Return ``n_records`` and ``n_rejected`` per non-empty file, including header-only files."""
    all_files = parsed_records.sparkSession.read.format("binaryFile").load(paths)
    validity_flags = parsed_records.selectExpr(
        "file_path", "reason IS NULL AS is_sound"
    ).union(all_files.selectExpr("_metadata.file_path", "NULL"))
    count_exprs = {
        "n_records": "count_if(is_sound)",
        "n_rejected": "count_if(NOT is_sound)",
    }
    return aggregate(validity_flags, ["file_path"], count_exprs)
