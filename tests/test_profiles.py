"""Tests for profiling, validation rules and chart tables on small, hand-checkable inputs."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from railtidy import schema
from railtidy.operators import distributions, profiling, trends, validation
from railtidy.operators.correlation import correlation_matrix
from railtidy.plans import exploration, exploration_sql, quality, quality_sql
from tests.support import (
    assert_same_rows,
    make_single_column_df,
    frame,
    read_rows,
    collect_rows,
    run_sql,
)

COLUMN = "mean delay (min.)"


def make_numeric_df(spark, values):
    return make_single_column_df(spark, f"`{COLUMN}` DOUBLE", values)


def test_describe_numeric_skips_missing_and_all_null_columns(spark):
    df = frame(spark, "a INT, one DOUBLE, none DOUBLE", [(1, 7), (2,), (3,), (4,), ()])
    expected = [
        ("a", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("one", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
    ]
    assert_same_rows(
        profiling.describe_numeric(df, ["a", "one", "none", "absent"]), expected
    )


def test_outlier_rates_use_total_row_count_and_skip_constant_or_sparse_columns(spark):
    rows = [(0, 0.1, None)] * 10 + [(100, 0.1, 1), (None, 0.1, 2)]
    df = frame(spark, "a DOUBLE, constant DOUBLE, sparse DOUBLE", rows)
    assert_same_rows(profiling.zscore_outlier_rates(df, df.columns), [("a", 1, 1 / 12)])


def test_null_distinct_and_value_counts(spark):
    df = frame(spark, "a STRING, b INT", [("", 1), ("x", 1), ("x", 1), (None, 2)])
    assert collect_rows(profiling.null_counts(df, only_nonzero=True)) == [("a", 1)]
    assert collect_rows(profiling.distinct_counts(df, df.columns)) == [
        ("a", 2),
        ("b", 2),
    ]
    assert_same_rows(profiling.value_counts(df, "a"), [("", 1), ("x", 2)])
    assert collect_rows(profiling.value_counts(df, "a", ["y", "x"])) == [
        ("y", 1, 0),
        ("x", 2, 2),
    ]


def test_only_date_rule_rejects_null_values(spark):
    rows = [(100, 5, date(2026, 12, 31), "A"), (100, 5.5, date(2027, 1, 1), "a"), ()]
    df = frame(spark, "x DOUBLE, y DOUBLE, day DATE, kind STRING", rows)
    rules = [
        validation.check_range("range", "y", 5, 5.5),
        validation.check_hierarchy("hierarchy", "x", "y"),
        validation.check_row_sum("sum", ["x", "y"], 105),
        validation.check_date_range(
            "date", "day", date(2015, 1, 1), date(2026, 12, 31)
        ),
        validation.check_domain("domain", "kind", ["A"]),
        validation.check_no_empty_rows("empty", df.columns),
    ]
    results = validation.validate(df, rules)
    violations = {row.rule_name: row.violations for row in results.collect()}
    assert violations == {
        "range": 0,
        "hierarchy": 0,
        "sum": 1,
        "date": 2,
        "domain": 1,
        "empty": 1,
    }
    assert collect_rows(validation.summarize_validation(results)) == [(2, 6)]


def test_validity_checks_log_failures_and_skip_missing_causes(
    spark, tables, caplog, monkeypatch
):
    reports = quality.read_typed_reports(spark, tables).drop(*schema.CAUSE_COLUMNS)
    monkeypatch.setattr(quality, "read_typed_reports", lambda *_: reports)
    assert quality.validity_checks(spark, tables).count() == 8
    assert "of 8 validity rules passed" in caplog.text


@pytest.mark.parametrize("bins", [None, 30])
def test_histogram_matches_numpy_including_bin_edges(spark, bins):
    values = [i / 10 for i in range(1, 92)]
    counts, edges = np.histogram(values, bins or "auto")
    expected = [
        (i + 1, edges[i], edges[i + 1], int(counts[i])) for i in range(len(counts))
    ]
    histogram_df = distributions.histogram(make_numeric_df(spark, values), COLUMN, bins)
    assert sorted(collect_rows(histogram_df)) == expected


def test_histogram_with_extreme_outlier_keeps_all_bins_and_values(spark):
    values = [*range(1, 100), 2e7]
    histogram_df = distributions.histogram(make_numeric_df(spark, values), COLUMN)
    expected_bins = len(np.histogram_bin_edges(values, "fd")) - 1
    totals = histogram_df.selectExpr(
        "count(*)", "max(bin_no)", "sum(n_values)", "max(hi)"
    )
    assert collect_rows(totals) == [(expected_bins, expected_bins, 100, 2e7)]


def test_constant_column_has_one_bin_and_no_density_curve(spark):
    df = make_numeric_df(spark, [3, 3, None])
    assert collect_rows(distributions.histogram(df, COLUMN)) == [(1, 2.5, 3.5, 2)]
    assert collect_rows(distributions.kernel_density(df, COLUMN)) == []


def test_kernel_density_of_two_values(spark):
    curve = sorted(
        collect_rows(
            distributions.kernel_density(make_numeric_df(spark, [0, 1]), COLUMN)
        )
    )
    assert curve[0] == pytest.approx((1, 0, 0.4106), abs=1e-4)
    assert curve[-1] == pytest.approx((200, 1, 0.4106), abs=1e-4)


def assert_within_one_percent_of_peak(approx_curve, exact_curve):
    tolerance = max((density for *_, density in exact_curve), default=0) / 100
    for actual, expected in zip(sorted(approx_curve), sorted(exact_curve), strict=True):
        assert actual[:2] == pytest.approx(expected[:2])
        assert actual[2] >= 0 and abs(actual[2] - expected[2]) <= tolerance


def test_approx_density_is_within_tolerance(spark, any_tables):
    assert_within_one_percent_of_peak(
        collect_rows(exploration.approx_delay_density(spark, any_tables)),
        run_sql(exploration_sql.DELAY_DENSITY, any_tables)[1],
    )


def test_approx_density_is_within_tolerance_with_peak_between_grid_points(spark):
    peak_df = spark.range(200_000).selectExpr("2.5 + id % 1000 / 250D AS x")
    df = peak_df.union(spark.range(2).selectExpr("id * 1500D"))
    assert_within_one_percent_of_peak(
        collect_rows(distributions.kernel_density(df, "x", tolerance=0.01)),
        collect_rows(distributions.kernel_density(df, "x")),
    )


def test_box_plot_whiskers_end_at_observed_values(spark):
    df = make_numeric_df(spark, [1, 2, 3, 4, 100, None])
    assert collect_rows(distributions.box_stats(df, COLUMN)) == [(5, 2, 3, 4, 1, 4, 1)]
    assert collect_rows(distributions.find_box_outliers(df, COLUMN)) == [(100, "high")]


def test_ranking_puts_null_means_last_and_breaks_ties_by_name(spark):
    df = frame(
        spark, "name STRING, x DOUBLE", [("b", 1), ("a", 1), ("", None), (None, 9)]
    )
    expected = [("a", 1, 1, 1), ("b", 1, 1, 2), ("", None, 0, 3)]
    assert collect_rows(trends.top_groups_by_mean(df, "name", "x")) == expected


def test_baseline_weights_months_equally_and_missing_month_ends_period(spark):
    low_delay = [(date(2019, 1, day), 0) for day in (1, 2, 3)]
    high_delay = [
        (date(2019, 11, 5), 7),
        (date(2019, 12, 1), 7),
        (date(2020, 1, 1), 10),
    ]
    after_gap = [(date(2020, 3, 1), 6), (date(2020, 4, 1), 6), (date(2020, 5, 1), None)]
    df = frame(
        spark,
        "day DATE, x DOUBLE",
        [*low_delay, *high_delay, *after_gap, (date(2020, 6, 1), -1)],
    )
    periods = trends.periods_above_baseline(trends.monthly_trend(df, "day", "x"), 3)
    assert collect_rows(periods) == [(date(2019, 11, 1), date(2020, 1, 1), 3, 8, 10, 5)]


def test_correlation_uses_pairwise_complete_rows(spark):
    df = frame(spark, "a INT, b INT", [(1, 1), (2, 3), (3, 2), (9, None), (None, 7)])
    expected = [
        ("a", "a", 1.0, 4),
        ("a", "b", 0.5, 3),
        ("b", "a", 0.5, 3),
        ("b", "b", 1.0, 4),
    ]
    assert_same_rows(correlation_matrix(df, ["a", "b", "absent"]), expected)


@pytest.mark.parametrize("columns_per_scan", [16, 3])
def test_correlations_match_numpy_when_values_are_missing_not_at_random(
    spark, monkeypatch, columns_per_scan
):
    monkeypatch.setattr(
        "railtidy.operators.correlation.COLUMNS_PER_SCAN", columns_per_scan
    )
    rng = np.random.default_rng(4)
    latent_factor = rng.normal(size=(400, 1))
    data = 1e4 + latent_factor * [1, -2, 0.1, 3] + rng.normal(size=(400, 4))
    data[latent_factor + rng.normal(size=data.shape) > 1] = np.nan
    rows = [
        [None if np.isnan(v) and i % 2 else v for v in row]
        for i, row in enumerate(data)
    ]
    df = frame(spark, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", rows).repartition(3)
    expected = []
    for a, x in zip("abcd", data.T):
        for b, y in zip("abcd", data.T):
            mask = ~np.isnan(x + y)
            expected.append(
                (a, b, float(np.corrcoef(x[mask], y[mask])[0, 1]), int(mask.sum()))
            )
    assert_same_rows(correlation_matrix(df, df.columns), expected)


def test_correlation_is_null_without_pairwise_complete_rows(spark):
    df = frame(spark, "a INT, b INT", [(1, None), (2, None), (None, 7)])
    expected = [
        ("a", "a", 1.0, 2),
        ("a", "b", None, 0),
        ("b", "a", None, 0),
        ("b", "b", None, 1),
    ]
    assert_same_rows(correlation_matrix(df, ["a", "b"]), expected)


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    rng = random.Random(5)
    rows = [(0.1, rng.random()) for _ in range(999)] + [(5.0, None)]
    matrix = correlation_matrix(
        frame(spark, "a DOUBLE, b DOUBLE", rows).repartition(7), ["a", "b"]
    )
    assert ("a", "b", None, 999) in collect_rows(matrix)


def test_approx_quartiles_are_within_rank_tolerance(spark, any_tables):
    table = read_rows(any_tables, "route_months")
    stats = {
        row[0]: row
        for row in quality.approx_measure_quartiles(spark, any_tables).collect()
    }
    assert len(stats) == (len(schema.MEASURE_COLUMNS) if len(table) else 0)
    for column, row in stats.items():
        values = table[column].to_numpy()
        values = values[np.isfinite(values)]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, p in ((row.p25, 0.25), (row.median, 0.5), (row.p75, 0.75)):
            assert (values < estimate).sum() <= (p + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * row.n - 1


def test_approx_distinct_counts_are_within_tolerance(spark, any_tables):
    exact_counts = dict(run_sql(quality_sql.DISTINCT_COUNTS, any_tables)[1])
    estimates = quality.approx_distinct_counts(spark, any_tables)
    assert {row[0]: row[2] for row in collect_rows(estimates)} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_empty_string_counts_as_distinct_value(spark):
    df = make_single_column_df(spark, "a STRING", ["", "", None])
    assert collect_rows(profiling.approximate_distinct_counts(df)) == [("a", 2, 1)]
