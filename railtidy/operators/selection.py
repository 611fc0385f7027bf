"""Column selection, row filtering and deduplication."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from railtidy.functions.sql import all_not_null, quoted
from railtidy.operators.frames import aggregate, assign, project

_SALTS_PER_ID = 64


def find_columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a case-sensitive match for the regex."""
    return [column for column in df.columns if re.search(pattern, column)]


def drop_columns_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop columns by name pattern, which also covers columns added to the schema later."""
    return df.drop(*find_columns_matching(df, pattern))


def find_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    *,
    prefix: str = "",
    numeric: bool = False,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the columns that meet all given criteria, skipping ``names`` not in the schema."""
    types = {field.name: field.dataType for field in df.schema}
    return [
        name
        for name in (types if names is None else names)
        if name in types
        and name.startswith(prefix)
        and name not in exclude
        and (not numeric or isinstance(types[name], NumericType))
    ]


def select_columns(
    df: DataFrame, names: Sequence[str] | None = None, **criteria
) -> DataFrame:
    """Select the columns returned by :func:`find_columns`."""
    return project(df, find_columns(df, names, **criteria))


def drop_exact_duplicates(df: DataFrame, flag_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    Partial aggregation removes duplicates before the shuffle, so a heavily repeated row does not
    become a hot key. The boolean ``flag_columns`` are not compared; they are ORed across duplicates.
    """
    if not flag_columns:
        return df.distinct()
    flag_aggs = {flag: f"bool_or({quoted(flag)})" for flag in flag_columns}
    return project(
        aggregate(df, find_columns(df, exclude=flag_columns), flag_aggs), df.columns
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per numeric, non-null ID. On a stream, deduplication state never expires.

    Spark's streaming deduplication sends all duplicates of an ID to the same task. To avoid skew,
    rows are first salted by input partition and deduplicated per salt, then deduplicated by ID.
    """
    salted = assign(df, {"_salt": f"spark_partition_id() % {_SALTS_PER_ID}"})
    return (
        salted.dropDuplicates([id_column, "_salt"])
        .drop("_salt")
        .dropDuplicates([id_column])
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null."""
    return df.filter(all_not_null(columns))
