"""Winsorization: clipping outliers to limits that are fitted once and can be stored as a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtidy.functions.sql import literal, quoted
from railtidy.operators.frames import assign, aggregate_per_column
from railtidy.operators.profiling import column_moments


def _out_of_range_expr(column: str, lower: float | None, upper: float | None) -> str:
    return (
        f"({quoted(column)} < {literal(lower)} OR {quoted(column)} > {literal(upper)})"
    )


def fit_limits(
    df: DataFrame,
    columns: Sequence[str],
    z: float = 3.0,
    min_n: int = 10,
    percent: float = 1,
) -> DataFrame:
    """Compute each column's ``lower`` and ``upper`` limits, outlier stats and ``treated`` flag.

    The limits are ``z`` sample standard deviations from the mean. A column is marked ``treated`` if
    more than ``percent`` percent of all rows fall outside them. The limits are null if the column is
    constant, has fewer than ``min_n`` values or has a standard deviation that overflows a double.
    """
    is_eligible = f"n >= {min_n} AND min_value < max_value AND std < double('inf')"
    limits = {
        row.column_name: (row.mean - z * row.std, row.mean + z * row.std)
        for row in column_moments(df, columns).filter(is_eligible).collect()
    }

    def build_agg_exprs(column: str) -> dict[str, str]:
        lower, upper = limits.get(column, (None, None))
        n_outliers = f"count_if({_out_of_range_expr(column, lower, upper)})"
        return {
            "lower": f"double({literal(lower)})",
            "upper": f"double({literal(upper)})",
            "n_outliers": n_outliers,
            "outlier_rate": f"try_divide({n_outliers}, count(*))",
            "treated": f"100 * {n_outliers} > {literal(percent)} * count(*)",
        }

    return aggregate_per_column(df, columns, build_agg_exprs)


def winsorize(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Clip the columns marked ``treated`` by :func:`fit_limits` to their limits, preserving nulls.

    Adds ``clipped_columns``, a sorted, comma-separated list of the columns changed in each row.
    """
    clip_exprs, name_exprs = {}, []
    treated_limits = limits.filter("treated").select("column_name", "lower", "upper")
    for column, lower, upper in sorted(treated_limits.collect()):
        value = quoted(column)
        is_outlier = _out_of_range_expr(column, lower, upper)
        clipped_value = f"greatest(least({value}, {literal(upper)}), {literal(lower)})"
        clip_exprs[column] = f"if({is_outlier}, {clipped_value}, {value})"
        name_exprs.append(f"if({is_outlier}, {literal(column)}, NULL)")
    return assign(
        df,
        {
            **clip_exprs,
            "clipped_columns": f"concat_ws(',', array({', '.join(name_exprs)}))",
        },
    )
