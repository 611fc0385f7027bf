"""Compute the data tables for the exploratory charts. Rendering is left to any plotting tool."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtidy import schema
from railtidy.functions.sql import literal
from railtidy.operators import distributions, trends
from railtidy.operators.correlation import correlation_matrix, pairwise_correlations
from railtidy.operators.frames import explode_rows, project, union_all
from railtidy.operators.ordering import top_rows
from railtidy.plans.cleaning import start_cleaning
from railtidy.plans.quality import read_featured_reports
from railtidy.plans.standardization import with_features
from railtidy.schema import ARRIVAL_DELAY
from railtidy.session import run_concurrently
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.scratch import resolve_output_dir, stage, store
from railtidy.sources.sinks import mark_finished
from railtidy.sources.tables import read_raw_reports, read_typed_reports

# Measures included in the correlation matrix.
CORRELATED_MEASURES = (
    "arr_all",
    "dep_all",
    "arr_late",
    "gt15",
    "gt30",
    "gt60",
    "cancellation_rate",
    "punctuality_rate",
    "journey_time",
)

MIN_CRISIS_MONTHS = 3
DENSITY_TOLERANCE = 0.01


class ChartSpec(NamedTuple):
    """A function that computes a chart table from reports with features, and the table's key."""

    compute: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]


def _rank_worst_stations(reports: DataFrame) -> DataFrame:
    ranked_df = trends.top_groups_by_mean(reports, "dep_station", ARRIVAL_DELAY)
    return ranked_df.selectExpr(
        "dep_station", "place", "mean AS mean_delay", "n_values"
    )


def _compute_delay_trend(reports: DataFrame) -> DataFrame:
    return trends.monthly_trend(reports, "report_date", ARRIVAL_DELAY).selectExpr(
        "month AS report_month", "n_values", "mean AS mean_delay", "baseline"
    )


def _compute_severity_shares(reports: DataFrame) -> DataFrame:
    shares_df = trends.category_shares(
        reports, "delay_category", schema.DELAY_CATEGORIES
    )
    return shares_df.withColumnRenamed("position", "severity")


def _build_box_chart(column: str, *by: str) -> ChartSpec:
    return ChartSpec(partial(distributions.box_stats, column=column, by=by), by)


CHARTS = {
    "delay_histogram": ChartSpec(
        partial(distributions.histogram, column=ARRIVAL_DELAY), ("bin_no",)
    ),
    "delay_density": ChartSpec(
        partial(distributions.kernel_density, column=ARRIVAL_DELAY), ("point_no",)
    ),
    "delay_box_stats": _build_box_chart(ARRIVAL_DELAY),
    "delay_by_season": _build_box_chart(ARRIVAL_DELAY, "season"),
    "top_delay_stations": ChartSpec(_rank_worst_stations, ("dep_station",)),
    "monthly_delay_trend": ChartSpec(_compute_delay_trend, ("report_month",)),
    "delay_category_shares": ChartSpec(_compute_severity_shares, ("delay_category",)),
    "measure_correlations": ChartSpec(
        partial(correlation_matrix, columns=CORRELATED_MEASURES), ("col_a", "col_b")
    ),
    "cancellation_by_service": _build_box_chart("cancellation_rate", "service"),
}

_CHARTED_COLUMNS = (
    "report_date",
    "service",
    "dep_station",
    "season",
    "delay_category",
    *CORRELATED_MEASURES,
)


def write_charts(
    reports: DataFrame, output_dir: str, chart_names: Iterable[str] = CHARTS
) -> dict[str, DataFrame]:
    """Compute the given charts concurrently from materialized reports and write one table each."""
    spark = reports.sparkSession

    def write_chart(name: str) -> tuple[str, DataFrame]:
        chart_df = store(CHARTS[name].compute(reports), f"{output_dir}/{name}")
        mark_finished(spark, f"{output_dir}/{name}")
        return name, chart_df

    return dict(
        run_concurrently(spark, [partial(write_chart, name) for name in chart_names])
    )


def _unpivot_chart(name: str, chart_df: DataFrame) -> DataFrame:
    key_columns = CHARTS[name].key
    concat_args = [literal("|"), *(f"string({column})" for column in key_columns)]
    id_exprs = {"chart": literal(name), "item": f"concat_ws({', '.join(concat_args)})"}
    value_columns = [column for column in chart_df.columns if column not in key_columns]
    return explode_rows(
        chart_df,
        (
            id_exprs | {"statistic": literal(c), "amount": f"double({c})"}
            for c in value_columns
        ),
    )


def exploratory_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the export, write all nine chart tables to ``output_dir`` and return them unpivoted."""
    run = start_cleaning(read_raw_reports(spark, data_dir), settings)
    reports = stage(project(run.traced, _CHARTED_COLUMNS), "charted")
    chart_dfs = write_charts(reports, resolve_output_dir(spark, output_dir, "charts"))
    return union_all(
        _unpivot_chart(name, chart_df) for name, chart_df in chart_dfs.items()
    )


def _read_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed_reports(spark, data_dir, [ARRIVAL_DELAY])


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-width histogram of arrival delays, with a data-dependent bin count."""
    return CHARTS["delay_histogram"].compute(_read_delays(spark, data_dir))


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kernel density estimate of the arrival delay, evaluated at 200 points."""
    return CHARTS["delay_density"].compute(_read_delays(spark, data_dir))


def approx_delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the delay density to within 1% of its peak, which is sufficient for plotting."""
    delays_df = _read_delays(spark, data_dir)
    return distributions.kernel_density(
        delays_df, ARRIVAL_DELAY, tolerance=DENSITY_TOLERANCE
    )


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the arrival delay: quartiles, whiskers and outlier count."""
    return CHARTS["delay_box_stats"].compute(_read_delays(spark, data_dir))


def delay_outlier_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose arrival delay is outside the box plot whiskers."""
    return distributions.find_box_outliers(
        _read_delays(spark, data_dir).drop("service"), ARRIVAL_DELAY
    )


def delay_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the arrival delay by season."""
    return CHARTS["delay_by_season"].compute(read_featured_reports(spark, data_dir))


def top_delay_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departure stations by mean arrival delay, not weighted by train count."""
    return _rank_worst_stations(_read_delays(spark, data_dir))


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per month, with the mean of all months as a baseline."""
    return _compute_delay_trend(_read_delays(spark, data_dir))


def delay_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of reports in each of the five severity categories."""
    return _compute_severity_shares(read_featured_reports(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of nine delay, rate and journey measures."""
    return CHARTS["measure_correlations"].compute(
        read_featured_reports(spark, data_dir)
    )


def cancellation_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the cancellation rate by service."""
    return CHARTS["cancellation_by_service"].compute(
        read_featured_reports(spark, data_dir)
    )


def grouped_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports outside their group's whiskers in the season and service box plots."""
    reports = with_features(read_typed_reports(spark, data_dir))

    def find_outliers(chart_name: str, value_column: str) -> DataFrame:
        (group_column,) = CHARTS[chart_name].key
        values_df = project(
            reports, ["report_id"], {"group_name": group_column, "amount": value_column}
        )
        outliers_df = distributions.find_box_outliers(
            values_df, "amount", ["group_name"]
        )
        return outliers_df.selectExpr(f"{literal(chart_name)} AS chart", "*")

    column_by_chart = {
        "delay_by_season": ARRIVAL_DELAY,
        "cancellation_by_service": "cancellation_rate",
    }
    return union_all(
        run_concurrently(
            spark, [partial(find_outliers, *item) for item in column_by_chart.items()]
        )
    )


def crisis_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of three or more consecutive months with a mean delay above the baseline."""
    trend_df = trends.monthly_trend(
        _read_delays(spark, data_dir), "report_date", ARRIVAL_DELAY
    )
    periods_df = trends.periods_above_baseline(trend_df, MIN_CRISIS_MONTHS)
    return periods_df.withColumnsRenamed({"mean": "mean_delay", "peak": "peak_delay"})


def delay_cause_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six reported causes by the correlation of their share with the arrival delay."""
    column_pairs = [(cause, ARRIVAL_DELAY) for cause in schema.CAUSE_COLUMNS]
    correlations_df = pairwise_correlations(
        read_typed_reports(spark, data_dir), column_pairs
    ).selectExpr("col_a AS cause", "n_pairs", "mean_a AS mean_pct", "r")
    return top_rows(
        correlations_df, [F.desc_nulls_last("r"), "cause"], len(column_pairs)
    )
