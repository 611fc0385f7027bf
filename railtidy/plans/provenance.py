"""Record-level lineage for the export files, so that every dropped record can be audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.dates import parse_date
from railtidy.functions.sql import all_not_null, case_when
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.lookup import Lookup
from railtidy.operators.ordering import with_row_number
from railtidy.plans.salvage import quarantine_rejected_lines
from railtidy.sources.delimited import filter_valid_records
from railtidy.sources.exports import land_archived_exports, scan_exports
from railtidy.sources.scratch import resolve_output_dir, stage, store
from railtidy.sources.tables import read_table

_RECORD_STATUS = case_when(
    [
        ("file_id != first_file_id OR record_no != first_record_no", "'duplicate'"),
        (f"NOT {all_not_null(schema.REQUIRED_COLUMNS)}", "'incomplete'"),
        (f"{parse_date('report_date')} IS NULL", "'unreadable_date'"),
        ("true", "'kept'"),
    ]
)


def add_record_lineage(records_df: DataFrame) -> DataFrame:
    """Add ``fate``, and the ``first_file_id`` and ``first_record_no`` of the first occurrence.

    ``records_df`` must have the export columns, ``delivered_at``, ``file_id`` and ``record_no``.
    Records are duplicates if they match on all non-comment export columns. They are grouped by a
    content hash to avoid aggregating full rows.
    """
    hash_expr = f"unhex(sha2(to_json(struct({', '.join(schema.REPORT_COLUMNS)})), 256))"
    records_df = stage(assign(records_df, {"content": hash_expr}), "numbered")
    agg_exprs = {
        "first": "min(struct(delivered_at, file_id, record_no))",
        "n_copies": "count(*)",
    }
    duplicate_lookup = Lookup.of(
        aggregate(records_df, ["content"], agg_exprs).filter("n_copies > 1")
    )
    first_occurrence_exprs = {
        f"first_{c}": f"coalesce(first.{c}, {c})" for c in ("file_id", "record_no")
    }
    joined_df = duplicate_lookup.join_to(records_df, ["content"])
    lineage_df = project(
        joined_df, records_df.drop("content").columns, first_occurrence_exprs
    )
    return assign(lineage_df, {"fate": _RECORD_STATUS})


def trace_export_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each archived record's status (kept, or why it is dropped) and first occurrence.

    Dropped records are written with all their fields to ``<output_dir>/records_for_review``,
    and malformed lines to ``rejected_lines``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "trace")
    scanned_df = stage(
        scan_exports(spark, land_archived_exports(spark, data_dir)), "records"
    )
    quarantine_rejected_lines(scanned_df, output_dir)
    numbered_df = with_row_number(
        filter_valid_records(scanned_df), ["file_id"], "line_no", "record_no"
    )
    deliveries = read_table(spark, data_dir, "export_files").select(
        "file_id", "delivered_at"
    )
    lineage_df = add_record_lineage(
        Lookup.of(deliveries).join_to(numbered_df, ["file_id"])
    )
    lineage_columns = [
        "file_id",
        "record_no",
        "fate",
        "first_file_id",
        "first_record_no",
    ]
    dropped_df = project(
        lineage_df.filter("fate != 'kept'"), [*lineage_columns, *schema.RAW_COLUMNS]
    )
    store(dropped_df, f"{output_dir}/records_for_review")
    return project(lineage_df, lineage_columns)
