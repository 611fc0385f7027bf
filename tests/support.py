"""Test helpers for comparing results and writing small input tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLES = (
    "route_months_raw",
    "export_files",
    "route_month_feed",
    "route_months",
    "timetable_legs",
    "audit_runs",
    "audit_entries",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def frame(
    spark: SparkSession, columns: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), columns)


def make_single_column_df(
    spark: SparkSession, column: str, values: Iterable
) -> DataFrame:
    return frame(spark, column, [(value,) for value in values])


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot reorder rows."""
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return (
        non_floats,
        [float(f"{cell:.9g}") for cell in row if isinstance(cell, float)],
        repr(row),
    )


def _cells_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_cells_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = conn.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.dtypes == columns
    assert_same_rows(df, rows)


def read_rows(data_dir: str, table: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{table}.parquet"))


def write_rows(data_dir: Path, table: str, rows: pa.Table) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, data_dir / f"{table}.parquet")
    return str(data_dir)
