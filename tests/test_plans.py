"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from railtidy import schema
from railtidy.operators import profiling, repair
from railtidy.plans import (
    cleaning,
    exploration,
    feed,
    quality,
    repairs,
    standardization,
    stations,
)
from railtidy.sources.exports import read_exports
from railtidy.sources.tables import read_raw_reports, read_table, read_typed_reports

# The JVM does not JIT-compile larger methods; they run interpreted, several times slower.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        exploration.delay_box_stats,
        exploration.delay_density,
        exploration.delay_histogram,
        quality.zscore_outlier_rates,
        stations.similar_station_pairs,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tiny_tables, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(job(spark, tiny_tables))
    )


@pytest.mark.parametrize(
    "job",
    [
        exploration.measure_correlations,
        quality.approx_measure_quartiles,
        quality.column_completeness,
        quality.column_distinct_counts,
        quality.missingness_summary,
    ],
)
def test_multi_column_profiles_use_single_scan(spark, tiny_tables, plan_of, job):
    assert plan_of(job(spark, tiny_tables)).count("FileScan") == 1


def test_ranking_prunes_columns_and_avoids_global_sort(spark, tiny_tables, plan_of):
    plan = plan_of(exploration.top_delay_stations(spark, tiny_tables), "formatted")
    assert "ReadSchema: struct<dep_station:string,arr_all:double>" in plan
    assert "PushedFilters: [IsNotNull(dep_station)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_repairs_use_broadcast_join_without_shuffle_or_sort(
    spark, tiny_tables, plan_of
):
    plan = plan_of(repairs.repair_counts(read_typed_reports(spark, tiny_tables)))
    assert plan.count("BroadcastHashJoin") == 1 and not re.search(
        r" Exchange |Sort \[", plan
    )


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts its scans."""
    scan_count = df.sparkSession.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return df.coalesce(1).mapInArrow(count_scan, df.schema), scan_count


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_route_repair_scans_three_times_without_broadcast(
    spark, tiny_tables, monkeypatch
):
    monkeypatch.setattr(repair, "WINDOW_ROWS", 40)
    reports, scan_count = with_read_counter(
        read_typed_reports(spark, tiny_tables, ["gt15", "gt30"])
    )
    repairs.repair_counts(reports).collect()
    assert scan_count.value == 3


def test_quality_audit_scans_four_times(spark, tiny_tables, monkeypatch):
    reports, scan_count = with_read_counter(
        quality.read_featured_reports(spark, tiny_tables)
    )
    monkeypatch.setattr(quality, "read_featured_reports", lambda *_: reports)
    quality.quality_audit(spark, tiny_tables).collect()
    assert scan_count.value == 4


def test_station_keys_are_computed_after_aggregating_spellings(
    spark, tiny_tables, plan_of
):
    plan = plan_of(stations.station_vocabulary(spark, tiny_tables))
    assert "translate" in plan and "translate" not in plan[plan.rindex("Exchange") :]


def test_stale_deliveries_are_dropped_before_shuffle(spark, tiny_tables, plan_of):
    deliveries = feed.get_valid_deliveries(
        read_table(spark, tiny_tables, "route_month_feed")
    )
    plan = plan_of(feed.get_latest_deliveries(feed.add_report_month(deliveries)))
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange") :]


def test_widest_projections_stay_within_jit_limit(
    spark, tiny_tables, tmp_path, plan_of
):
    for df in (
        standardization.coerce_measures(spark, tiny_tables),
        feed.get_valid_deliveries(read_table(spark, tiny_tables, "route_month_feed")),
        read_exports(spark, str(tmp_path)),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert method_sizes and max(map(int, method_sizes)) <= JIT_LIMIT


def test_deduplication_parses_each_measure_once(
    spark, tiny_tables, plan_of, settings_of
):
    settings_of({"spark.sql.adaptive.enabled": "false"})
    code = plan_of(
        cleaning.prepare_reports(read_raw_reports(spark, tiny_tables)), "codegen"
    )
    assert code.count("Double.valueOf") == len(schema.MEASURE_COLUMNS)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= JIT_LIMIT


def test_column_moments_plan_has_no_expand(spark, tiny_tables, plan_of):
    reports = read_typed_reports(spark, tiny_tables)
    assert "Expand" not in plan_of(
        profiling.column_moments(reports, schema.MEASURE_COLUMNS)
    )
