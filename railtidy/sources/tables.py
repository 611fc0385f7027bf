"""Readers for input tables, each a ``<table>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.numbers import finite_or_null
from railtidy.operators.frames import project

# Tables with a fixed schema. The raw export and the timetable may gain columns, so their schemas
# are inferred from the files.
_TABLE_SCHEMAS = {
    "route_months": f"report_id BIGINT, {schema.REPORT_SCHEMA}",
    "route_month_feed": schema.FEED_SCHEMA,
    "export_files": "file_id BIGINT, delivered_at TIMESTAMP_NTZ, file_text STRING",
    "audit_runs": "run_id BIGINT, dataset_name STRING, finished_at TIMESTAMP_NTZ",
    "audit_entries": (
        "run_id BIGINT, entry_no INT, metric STRING, metric_value STRING, category STRING"
    ),
}


def get_table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as stored, using its fixed schema if it has one."""
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[table])
        if table in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(get_table_path(data_dir, table))


def create_empty_df(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune downstream operations."""
    return spark.createDataFrame([], columns).limit(0)


def read_raw_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export, in which every column is a string."""
    return read_table(spark, data_dir, "route_months_raw")


def read_typed_reports(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = schema.MEASURE_COLUMNS
) -> DataFrame:
    """Read the typed reports' ID, identifiers and ``measures``, with NaN and infinity as null."""
    return project(
        read_table(spark, data_dir, "route_months"),
        ["report_id", *schema.IDENTIFIER_COLUMNS],
        {column: finite_or_null(column) for column in measures},
    )
