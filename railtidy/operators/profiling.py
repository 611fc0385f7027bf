"""Data quality profiling. The number of scans is independent of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtidy.functions.sql import (
    all_not_null,
    count_true,
    literal,
    literal_list,
    quoted,
    sum_of,
)
from railtidy.operators.frames import (
    aggregate,
    aggregate_per_column,
    project,
    unpivot_columns,
    union_all,
)
from railtidy.operators.ordering import top_rows
from railtidy.operators.quantiles import QUARTILES, exact_quantiles


def null_count_expr(column: str) -> str:
    """Return an aggregate expression that counts the nulls in a column."""
    return f"count(*) - count({quoted(column)})"


def total_nulls_expr(columns: Sequence[str]) -> str:
    """Return an aggregate expression that counts the nulls across all given columns.

    This deliberately avoids summing :func:`null_count_expr` terms. When a projection aliases both a
    sum and each of its terms, the optimizer's constraint inference is exponential in the term count.
    """
    return (
        f"count(*) * {len(columns)} - {sum_of(f'count({quoted(c)})' for c in columns)}"
    )


def missingness_aggregates(columns: Sequence[str]) -> dict[str, str]:
    """Return the :func:`missingness_summary` aggregates, so they can share a scan with others."""
    complete_rows = f"count_if({all_not_null(columns)})"
    complete_columns = (
        f"bigint({count_true(f'count({quoted(c)}) = count(*)' for c in columns)})"
    )
    return {
        "initial_rows": "count(*)",
        "initial_columns": f"{len(columns)}L",
        "initial_null_total": total_nulls_expr(columns),
        "perfect_rows": complete_rows,
        "rows_lost_if_strict_dropna": f"count(*) - {complete_rows}",
        "perfect_columns": complete_columns,
        "cols_lost_if_strict_dropna": f"{len(columns)} - {complete_columns}",
    }


def missingness_summary(df: DataFrame) -> DataFrame:
    """Return one row with the shape, null count, and rows or columns lost to a strict dropna."""
    return aggregate(df, [], missingness_aggregates(df.columns))


def null_counts(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """Return ``column_name`` and ``n_null`` per column, optionally only for columns with nulls."""
    counts_df = aggregate_per_column(
        df, df.columns, lambda column: {"n_null": null_count_expr(column)}
    )
    return counts_df.filter("n_null > 0") if only_nonzero else counts_df


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``n_copies``."""
    return aggregate(df, df.columns, {"n_copies": "count(*)"})


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts and the duplicate rate."""
    n_rows = "coalesce(sum(n_copies), 0)"
    return aggregate(
        count_row_occurrences(df),
        [],
        {
            "n_rows": n_rows,
            "n_distinct": "count(*)",
            "n_duplicates": f"{n_rows} - count(*)",
            "duplicate_share": f"try_divide({n_rows} - count(*), {n_rows})",
        },
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` (as a string) and ``n_rows`` per distinct non-null value."""
    unpivoted_df = unpivot_columns(
        project(df, [], {c: f"string({quoted(c)})" for c in columns}), columns
    )
    non_null_df = unpivoted_df.filter("value IS NOT NULL")
    return aggregate(non_null_df, ["column_name", "value"], {"n_rows": "count(*)"})


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and the exact ``n_distinct`` of each column, excluding nulls."""
    return aggregate_per_column(
        distinct_values(df, columns),
        columns,
        lambda column: {"n_distinct": f"count_if(column_name = {literal(column)})"},
    )


def approximate_distinct_counts(df: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Return ``n_filled`` and a HyperLogLog distinct count for each column, in a single scan.

    The default precision has a standard error of 0.8%. Values are hashed first because the sketch
    ignores empty strings.
    """

    def build_aggs(column: str) -> dict[str, str]:
        hash_expr = f"if({quoted(column)} IS NULL, NULL, xxhash64({quoted(column)}))"
        return {
            "n_filled": f"count({quoted(column)})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {log2_buckets}))",
        }

    return aggregate_per_column(df, df.columns, build_aggs)


def value_counts(
    df: DataFrame, column: str, domain: Sequence[str] | None = None
) -> DataFrame:
    """Return ``n_rows`` for each non-null value.

    If ``domain`` is given, return exactly those values, including any with a zero count, each with
    its 1-based ``position`` in the domain.
    """
    if domain is None:
        return aggregate(
            df.filter(all_not_null([column])), [column], {"n_rows": "count(*)"}
        )
    counts_df = aggregate_per_column(
        df,
        domain,
        lambda value: {
            "position": str(domain.index(value) + 1),
            "n_rows": f"count_if({quoted(column)} = {literal(value)})",
        },
    )
    return counts_df.withColumnRenamed("column_name", column)


def completeness(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and ratio, and the table's ``overall_completeness``."""
    counts_df = aggregate_per_column(
        df,
        df.columns,
        lambda column: {"n_filled": f"count({quoted(column)})", "n": "count(*)"},
    )
    ratio_exprs = {
        "completeness": "try_divide(n_filled, n)",
        "overall_completeness": "try_divide(sum(n_filled) OVER (), sum(n) OVER ())",
    }
    return project(counts_df, ["column_name", "n_filled"], ratio_exprs)


def completeness_extremes(df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` least and ``k`` most complete columns, breaking ties by ascending name."""
    completeness_df = completeness(df)
    return union_all(
        top_rows(completeness_df, [sort_order, "column_name"], k).selectExpr(
            f"{literal(side)} AS side", "place", "column_name", "completeness"
        )
        for side, sort_order in (
            ("least", F.asc("n_filled")),
            ("most", F.desc("n_filled")),
        )
    )


def column_ranges(
    df: DataFrame, columns: Sequence[str], mean_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row with ``<column>_min``, ``_mean`` (``mean_columns`` only) and ``_max``."""
    aggs = {}
    for column in columns:
        functions = ("min", "mean", "max") if column in mean_columns else ("min", "max")
        aggs |= {f"{column}_{name}": f"{name}({quoted(column)})" for name in functions}
    return aggregate(df, [], aggs)


def _unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    numeric_df = project(
        df, [], {column: f"double({quoted(column)})" for column in columns}
    )
    return unpivot_columns(numeric_df, columns).filter("value IS NOT NULL")


def moment_measures(column: str) -> dict[str, str]:
    """Return one column's :func:`column_moments` aggregates, so they can share a scan with others."""
    value = f"double({quoted(column)})"
    return {
        "n": f"count({quoted(column)})",
        "mean": f"avg({value})",
        "std": f"stddev_samp({value})",
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``mean``, sample ``std``, ``min_value`` and ``max_value`` per non-empty column."""
    return aggregate_per_column(df, columns, moment_measures).filter("n > 0")


def describe_numeric(
    df: DataFrame, columns: Sequence[str], moments: DataFrame | None = None
) -> DataFrame:
    """Return summary statistics and exact quartiles, skipping missing and all-null columns.

    Pass ``moments`` to reuse a :func:`column_moments` result across profiles.
    """
    columns = [column for column in columns if column in df.columns]
    if moments is None:
        moments = column_moments(df, columns)
    quartiles_df = exact_quantiles(
        _unpivot_numeric(df, columns), "value", ["column_name"]
    )
    stats_df = quartiles_df.join(F.broadcast(moments), "column_name")
    return project(
        stats_df,
        ["column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"],
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Compute exact count, min and max, and quartiles with 1/accuracy rank error, in one scan."""
    sketch = f"percentile_approx(value, array({literal_list(QUARTILES.values())}), {accuracy})"
    aggs = {
        "n": "count(*)",
        "min_value": "min(value)",
        **{name: f"{sketch}[{index}]" for index, name in enumerate(QUARTILES)},
        "max_value": "max(value)",
    }
    return aggregate(_unpivot_numeric(df, columns), ["column_name"], aggs)


def zscore_outlier_rates(
    df: DataFrame,
    columns: Sequence[str],
    z: float = 3.0,
    min_n: int = 10,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_outliers`` (beyond ``z`` standard deviations) and their rate over *all* rows.

    Columns that are constant or have fewer than ``min_n`` values are skipped. The moments (one row
    per column) are collected to the driver and inlined as literals in the second scan.
    """
    if moments is None:
        moments = column_moments(df, columns)
    outlier_conditions = {
        row.column_name: (
            f"abs({quoted(row.column_name)} - {literal(row.mean)}) > {literal(z * row.std)}"
        )
        for row in moments.filter(f"n >= {min_n} AND min_value < max_value").collect()
    }

    def build_aggs(column: str) -> dict[str, str]:
        count = (
            f"count_if({outlier_conditions[column]})"
            if column in outlier_conditions
            else "bigint(NULL)"
        )
        return {"n_outliers": count, "outlier_rate": f"try_divide({count}, count(*))"}

    return aggregate_per_column(df, columns, build_aggs).filter(
        "n_outliers IS NOT NULL"
    )
