"""Rankings, category shares and monthly time series.

The unpartitioned windows here run on one row per category or calendar month, never on fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtidy.functions.dates import month_start
from railtidy.functions.sql import quoted
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.ordering import top_rows
from railtidy.operators.profiling import value_counts
from railtidy.operators.selection import drop_null_rows


def top_groups_by_mean(
    df: DataFrame, by: str, column: str, k: int = 10, **extra_aggs: str
) -> DataFrame:
    """Return the top ``k`` groups by unweighted ``mean``, with ``n_values`` and ``place``.

    Null keys are excluded, null means sort last and ties are broken by the smallest key.
    ``extra_aggs`` specifies additional aggregates to include.
    """
    agg_exprs = {
        "mean": f"avg({quoted(column)})",
        "n_values": f"count({quoted(column)})",
        **extra_aggs,
    }
    groups = aggregate(drop_null_rows(df, [by]), [by], agg_exprs)
    return top_rows(groups, [F.desc_nulls_last("mean"), quoted(by)], k)


def category_shares(df: DataFrame, column: str, domain: Sequence[str]) -> DataFrame:
    """Return each category's ``position``, ``n_rows`` and ``share`` of the categorised rows."""
    counts = value_counts(df, column, domain)
    return assign(counts, {"share": "try_divide(n_rows, sum(n_rows) OVER ())"})


def monthly_means(df: DataFrame, date_column: str, column: str) -> DataFrame:
    """Return ``n_rows``, ``n_values`` and ``mean`` for each ``month`` present in the data."""
    values_by_month = project(
        drop_null_rows(df, [date_column]),
        [],
        {"month": month_start(quoted(date_column)), "value": quoted(column)},
    )
    agg_exprs = {"n_rows": "count(*)", "n_values": "count(value)", "mean": "avg(value)"}
    return aggregate(values_by_month, ["month"], agg_exprs)


def add_baseline(monthly_df: DataFrame) -> DataFrame:
    """Add ``baseline``, the mean of the monthly means, so that all months have equal weight."""
    return assign(monthly_df, {"baseline": "avg(mean) OVER ()"})


def monthly_trend(df: DataFrame, date_column: str, column: str) -> DataFrame:
    """Return the monthly means with their baseline. Missing months are not filled."""
    return add_baseline(monthly_means(df, date_column, column))


def periods_above_baseline(trend: DataFrame, min_months: int) -> DataFrame:
    """Return periods of at least ``min_months`` consecutive months with means above the baseline."""
    # Gaps and islands: month number minus row number is constant across consecutive months.
    period_id = "year(month) * 12 + month(month) - row_number() OVER (ORDER BY month)"
    agg_exprs = {
        "first_month": "min(month)",
        "last_month": "max(month)",
        "n_months": "int(count(*))",
        "mean": "avg(mean)",
        "peak": "max(mean)",
        "baseline": "max(baseline)",
    }
    periods = aggregate(
        assign(trend.filter("mean > baseline"), {"run": period_id}), ["run"], agg_exprs
    )
    return periods.filter(f"n_months >= {min_months}").drop("run")
