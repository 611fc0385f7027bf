"""Compute the data for histograms, density curves and box plots.

The column must contain finite numbers or nulls. Summary statistics are collected first and inlined
as literals in the next scan, which aggregates map-side, so raw values are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from railtidy.functions.sql import literal, quoted
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.lookup import Lookup
from railtidy.operators.quantiles import exact_quantiles

_BOX_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_LOWER_FENCE = "(q1 - 1.5D * (q3 - q1))"
_UPPER_FENCE = "(q3 + 1.5D * (q3 - q1))"

# Smaller densities are reported as 0: their terms are too close to underflow to be reliable.
_MIN_DENSITY = 1e-290
_LOG_UNDERFLOW = 746


def _select_non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(f"double({quoted(column)}) AS value").filter(
        "value IS NOT NULL"
    )


def _build_empty_result(df: DataFrame, **types: str) -> DataFrame:
    return project(
        df.limit(0),
        [],
        {name: f"{data_type}(NULL)" for name, data_type in types.items()},
    )


def _compute_bin_count(summary: Row) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    span = summary.hi - summary.lo
    width = span / (math.log2(summary.n_values) + 1)
    if summary.q3 > summary.q1:
        width = min(width, 2 * (summary.q3 - summary.q1) / summary.n_values ** (1 / 3))
    if not span / width < 2**31:
        raise ValueError(
            "Far outliers would need over two billion bins; pass the number of bins"
        )
    return math.ceil(span / width)


def histogram(df: DataFrame, column: str, bins: int | None = None) -> DataFrame:
    """Return ``bin_no``, ``lo``, ``hi`` and ``n_values`` per equal-width bin, including empty bins.

    Every bin except the last excludes its upper edge. If ``bins`` is omitted, the bin count is
    derived from the data. A constant column gets one bin of width 1.
    """
    values = _select_non_null_values(df, column)
    if bins is None:
        summary = exact_quantiles(
            values, "value", [], {"lo": 0, **_BOX_QUARTILES, "hi": 1}
        ).first()
    else:
        summary = (
            aggregate(values, [], {"lo": "min(value)", "hi": "max(value)"})
            .dropna()
            .first()
        )
    if summary is None:
        return _build_empty_result(
            values, bin_no="int", lo="double", hi="double", n_values="bigint"
        )
    if summary.lo == summary.hi:
        lo, hi, bins = summary.lo - 0.5, summary.hi + 0.5, 1
    else:
        lo, hi, bins = summary.lo, summary.hi, bins or _compute_bin_count(summary)
    width = literal((hi - lo) / bins)

    def edge_expr(index: str) -> str:
        return f"({literal(lo)} + ({index}) * {width})"

    # Division can round a value into an adjacent bin, so check the estimate against the bin edges.
    estimate = f"coalesce(floor(try_divide(value - {literal(lo)}, {width})), 0)"
    index = f"{estimate} - int(value < {edge_expr(estimate)}) + int(value >= {edge_expr(f'{estimate} + 1')})"
    binned_df = values.selectExpr(f"least({index}, {bins - 1}) AS id", "1L AS n")
    all_bins_df = df.sparkSession.range(bins).selectExpr("id", "0L AS n")
    return aggregate(
        binned_df.union(all_bins_df), ["id"], {"n_values": "sum(n)"}
    ).selectExpr(
        "int(id + 1) AS bin_no",
        f"{edge_expr('id')} AS lo",
        f"if(id = {bins - 1}, {literal(hi)}, {edge_expr('id + 1')}) AS hi",
        "n_values",
    )


@dataclass(frozen=True)
class _KdeParams:
    """The grid and bandwidth of a Gaussian kernel density estimate."""

    n: int
    lo: float
    hi: float
    bandwidth: float
    points: int

    @property
    def log_scale(self) -> float:
        return math.log(self.n * self.bandwidth * math.sqrt(2 * math.pi))

    def evaluate(self, weighted_df: DataFrame, cutoff: float) -> DataFrame:
        """Sum the kernel of each (value, weight) at grid points within ``cutoff`` bandwidths."""
        last_index = self.points - 1
        lo = literal(self.lo)
        step = literal((self.hi - self.lo) / last_index)
        radius = literal(cutoff * self.bandwidth)
        x = f"if(id = {last_index}, {literal(self.hi)}, {lo} + id * {step})"
        nearby_ids = (
            f"sequence(greatest(floor((value - {radius} - {lo}) / {step}), 0), "
            f"least(ceil((value + {radius} - {lo}) / {step}), {last_index}))"
        )
        z = f"(({x} - value) / {literal(self.bandwidth)})"
        terms = weighted_df.selectExpr(
            "value", "weight", f"explode({nearby_ids}) AS id"
        ).selectExpr(
            "id", f"weight * exp(-{z} * {z} / 2 - {literal(self.log_scale)}) AS term"
        )
        grid = weighted_df.sparkSession.range(self.points).selectExpr(
            "id", "0D AS term"
        )
        return aggregate(terms.union(grid), ["id"], {"total": "sum(term)"}).selectExpr(
            "int(id + 1) AS point_no",
            f"{x} AS x",
            f"if(total < {literal(_MIN_DENSITY)}, 0, total) AS density",
        )


def kernel_density(
    df: DataFrame, column: str, points: int = 200, tolerance: float | None = None
) -> DataFrame:
    """Return ``point_no``, ``x`` and ``density`` of a Gaussian KDE with Scott's bandwidth.

    Grid points are evenly spaced from the minimum to the maximum; a constant column yields no rows.
    Each value contributes only to the points where its kernel is non-zero in double precision.

    ``tolerance`` is the allowed error as a fraction of the peak density. If set, nearby values are
    first binned at their mean, so the kernel is evaluated per bin rather than per row.
    """
    values = _select_non_null_values(df, column)
    agg_exprs = {
        "n": "count(*)",
        "lo": "min(value)",
        "hi": "max(value)",
        "std": "stddev_samp(value)",
    }
    ((n, lo, hi, std),) = aggregate(values, [], agg_exprs).collect()
    if lo == hi:
        return _build_empty_result(values, point_no="int", x="double", density="double")
    kde = _KdeParams(n, lo, hi, std * n**-0.2, points)
    if tolerance is None:
        cutoff = math.sqrt(2 * (_LOG_UNDERFLOW - kde.log_scale))
        return kde.evaluate(assign(values, {"weight": "1D"}), cutoff)

    # The peak is at least one kernel's height, so truncating all n tails here uses a tenth of the
    # tolerance. Bins w bandwidths wide add at most (w * cutoff)^2 / 8, here half the tolerance.
    cutoff = math.sqrt(2 * math.log(10 * n / tolerance))
    bin_width = 2 * math.sqrt(tolerance) / cutoff * kde.bandwidth
    binned_df = assign(
        values, {"pool": f"floor((value - {literal(lo)}) / {literal(bin_width)})"}
    )
    weighted_df = aggregate(
        binned_df, ["pool"], {"value": "avg(value)", "weight": "count(*)"}
    )
    return kde.evaluate(weighted_df, cutoff)


def _add_group_quartiles(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Add each group's quartiles to its rows, dropping rows with a null value or key."""
    non_null_df = df.filter(f"{quoted(column)} IS NOT NULL")
    quartiles = exact_quantiles(non_null_df, column, by, _BOX_QUARTILES).drop(
        "n_values"
    )
    if by:
        return Lookup.of(quartiles).join_to(non_null_df, by, "inner")
    quartile_row = next(iter(quartiles.collect()), dict.fromkeys(_BOX_QUARTILES))
    return assign(
        non_null_df,
        {name: f"double({literal(quartile_row[name])})" for name in _BOX_QUARTILES},
    )


def box_stats(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return exact quartiles, whiskers (extremes within 1.5 IQR) and outlier counts per group."""
    values = project(df, by, {"value": f"double({quoted(column)})"})
    measures = {
        "n_values": "count(*)",
        **{name: f"max({name})" for name in _BOX_QUARTILES},
        "whisker_low": f"least(min(value) FILTER (WHERE value >= {_LOWER_FENCE}), max(q1))",
        "whisker_high": f"greatest(max(value) FILTER (WHERE value <= {_UPPER_FENCE}), max(q3))",
        "n_outliers": f"count_if(value < {_LOWER_FENCE} OR value > {_UPPER_FENCE})",
    }
    return aggregate(_add_group_quartiles(values, "value", by), by, measures).filter(
        "n_values > 0"
    )


def find_box_outliers(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows beyond the whiskers of :func:`box_stats`, with ``side`` low or high."""
    value = quoted(column)
    outliers_df = _add_group_quartiles(df, column, by).filter(
        f"{value} < {_LOWER_FENCE} OR {value} > {_UPPER_FENCE}"
    )
    return project(
        outliers_df,
        df.columns,
        {"side": f"if({value} < {_LOWER_FENCE}, 'low', 'high')"},
    )
