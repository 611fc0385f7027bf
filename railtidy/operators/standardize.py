"""Type casting and label normalisation for string columns."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from railtidy.functions.dates import DATE_FORMATS, DateFormat, parse_date
from railtidy.functions.numbers import finite_or_null, parse_number
from railtidy.functions.sql import literal, quoted
from railtidy.functions.text import normalize_label
from railtidy.operators.frames import (
    aggregate,
    assign,
    assign_without_pushdown,
    unpivot_columns,
)
from railtidy.operators.selection import find_columns


def parse_mixed_dates(
    df: DataFrame,
    column: str,
    formats: Sequence[DateFormat] = DATE_FORMATS,
    on_error: Literal["raise", "null"] = "raise",
) -> DataFrame:
    """Parse a string column as dates. Invalid values raise or become null, per ``on_error``."""
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    raw_value = quoted(column)
    date_expr = parse_date(raw_value, formats)
    if on_error == "raise":
        message = f"concat({literal(f'Unreadable date in {column}: ')}, {raw_value})"
        date_expr = f"coalesce({date_expr}, if({raw_value} IS NULL, NULL, raise_error({message})))"
    return assign(df, {column: date_expr})


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to finite doubles. Unparseable strings, NaN and infinities become null."""
    numeric_columns = find_columns(df, columns, numeric=True)
    return assign(
        df,
        {
            c: (
                finite_or_null(f"double({quoted(c)})")
                if c in numeric_columns
                else parse_number(quoted(c))
            )
            for c in columns
        },
    )


def find_unparseable_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values that :func:`coerce_numeric` cannot parse.

    The result has ``column_name``, ``cell_text`` and ``n_cells``.
    """
    cells = (
        unpivot_columns(df, columns)
        .toDF("column_name", "cell_text")
        .filter("cell_text IS NOT NULL")
    )
    unparseable = assign_without_pushdown(
        cells, "number", parse_number("cell_text")
    ).filter("number IS NULL")
    return aggregate(unparseable, ["column_name", "cell_text"], {"n_cells": "count(*)"})


def normalize_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and upper-case labels. Blank values become empty strings, not null."""
    return assign(df, {c: normalize_label(f"string({quoted(c)})") for c in columns})
