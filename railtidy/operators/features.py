"""Row-level calendar, severity and rate features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtidy.functions.dates import month_to_season
from railtidy.functions.numbers import safe_divide
from railtidy.functions.sql import case_when, literal, quoted
from railtidy.operators.frames import assign


def add_year_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``year`` and ``month`` as integers."""
    return assign(
        df, {"year": f"year({quoted(date_col)})", "month": f"month({quoted(date_col)})"}
    )


def add_season(df: DataFrame, month_col: str) -> DataFrame:
    """Add the meteorological ``season`` of a month number."""
    return assign(df, {"season": month_to_season(quoted(month_col))})


def add_delay_category(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    labels: Sequence[str],
    output_col: str = "delay_category",
) -> DataFrame:
    """Bin ``column`` into labelled intervals, each including its upper edge."""
    value = quoted(column)
    conditions = [f"{value} <= {literal(edge)}" for edge in edges] + [
        f"{value} IS NOT NULL"
    ]
    return assign(
        df, {output_col: case_when(zip(conditions, map(literal, labels), strict=True))}
    )


def add_cancellation_rate(
    df: DataFrame, cancelled_col: str, scheduled_col: str
) -> DataFrame:
    """Add the fraction cancelled. It is null where nothing was scheduled, and is not clamped."""
    return assign(
        df,
        {
            "cancellation_rate": safe_divide(
                quoted(cancelled_col), quoted(scheduled_col)
            )
        },
    )


def add_punctuality_rate(
    df: DataFrame, delayed_col: str, scheduled_col: str
) -> DataFrame:
    """Add the fraction not delayed. It is null where nothing was scheduled, and is not clamped."""
    return assign(
        df,
        {
            "punctuality_rate": f"1 - {safe_divide(quoted(delayed_col), quoted(scheduled_col))}"
        },
    )
