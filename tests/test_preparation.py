"""Tests for consolidation and winsorization of synthetic reports, and streaming feed scoring."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railtidy import schema
from railtidy.operators import groups
from railtidy.operators.reconciling import reconcile
from railtidy.plans import preparation
from railtidy.settings import Settings
from railtidy.streaming import scoring, scoring_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    read_rows,
    collect_rows,
    write_rows,
)
from tests.test_streaming import run_and_fail_before_commit


@pytest.mark.parametrize(
    "limits", [[], ["small_tasks", "no_broadcast"]], ids=["usual", "huge"]
)
def test_consolidate_merges_conflicting_reports(spark, tmp_path, request, limits):
    for fixture_name in limits:
        request.getfixturevalue(fixture_name)
    columns = "dep_station arr_station report_date service scheduled cancelled arr_all".split()
    rows = [
        ("A", "B", date(2020, 3, 1), "NATIONAL", 10, 1, 40),
        ("A", "B", date(2020, 3, 1), "NATIONAL", 10, 1, 40),
        ("A", "B", date(2020, 3, 28), "INTERNATIONAL", 30, None, 2),
        ("A", "B", date(2020, 3, 9), "INTERNATIONAL", 90, 7, -1),
        ("B", "A", date(2020, 3, 1), "NATIONAL", 0, 0, None),
        (None, "A", date(2020, 3, 1), "NATIONAL", 5, 0, 1),
    ]
    clean_df = frame(
        spark, schema.CLEAN_SCHEMA, [dict(zip(columns, row)) for row in rows]
    )
    spark.range(3).write.parquet(str(tmp_path / "route_months"))
    merged_df = preparation.consolidate(clean_df, str(tmp_path))
    checked_columns = [
        "n_reports",
        *columns[3:],
        "gt15",
        "delay_category",
        "cancellation_rate",
    ]
    assert_same_rows(
        merged_df.where("report_month = '2020-03-01'").select(
            "dep_station", *checked_columns
        ),
        [
            ("A", 4, "INTERNATIONAL", 20.0, 1.0, 21.0, None, "moderate", 0.05),
            ("B", 1, "NATIONAL", 0.0, 0.0, None, None, None, None),
        ],
    )
    no_route_df = spark.read.parquet(str(tmp_path / "reports_without_route"))
    assert (
        merged_df.count() == 2
        and collect_rows(no_route_df.select(*columns)) == rows[-1:]
    )


def test_reconcile_computes_modes_and_medians_without_collect_list(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    rng = random.Random(1)
    choices = (
        range(120),
        ["b", "B", "é", "", None],
        [-1.5, 0.0, 2.0, 7.25, None],
        [None],
        [None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(300)]
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        labels, values = (
            [row[i] for row in group_rows if row[i] is not None] for i in (1, 2)
        )
        mode = min(statistics.multimode(labels), default=None)
        median = statistics.median(values) if values else None
        expected.append((key, len(group_rows), mode, None, median, None))
    df = frame(
        spark, "key INT, label STRING, x DOUBLE, no_label STRING, no_x DOUBLE", rows
    )
    merged_df = reconcile(df, ["key"], ["label", "no_label"], ["x", "no_x"])
    merged_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert_same_rows(merged_df, expected)


def test_winsorizes_only_columns_with_high_training_outlier_rate(spark, tmp_path):
    base_row = {
        "report_date": date(2024, 12, 1),
        "arr_all": 0,
        "gt15": 0,
        "gt30": 0,
        "gt60": 1,
    }
    # Of 100 training reports, two are outliers in arr_all and gt15, and only one in gt30.
    train_rows = [base_row] * 98 + [
        base_row | {"arr_all": 99, "gt15": 99, "gt30": 50},
        base_row | {"arr_all": -99, "gt15": -99},
    ]
    test_rows = [
        {"report_date": date(2025, 1, 1), "arr_all": 1000, "gt30": 1000, "gt60": 1000}
    ]
    clean_df = frame(spark, schema.CLEAN_SCHEMA, train_rows + test_rows)
    clipped_df = preparation.split_and_winsorize(clean_df, str(tmp_path))
    limit = 3 * math.sqrt(2 * 99)
    assert_same_rows(
        clipped_df.select(
            "split", "arr_all", "gt15", "gt30", "gt60", "clipped_columns"
        ),
        [
            *[("train", 0.0, 0.0, 0.0, 1.0, "")] * 98,
            ("train", limit, limit, 50.0, 1.0, "arr_all,gt15"),
            ("train", -limit, -limit, 0.0, 1.0, "arr_all,gt15"),
            ("test", limit, None, 1000.0, 1000.0, "arr_all"),
        ],
    )
    limits = {
        row[0]: row[1:]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "limits")))
    }
    assert len(limits) == 21 and limits["gt60"] == (None, None, 0, 0.0, False)
    assert limits["gt30"] == pytest.approx((-14.5, 15.5, 1, 0.01, False))
    assert spark.read.parquet(str(tmp_path / "test")).count() == 1


def test_streaming_predictions_beat_training_mean_baseline(spark, tables, tmp_path):
    scored_df = scoring.clean_train_score(spark, tables, output_dir=str(tmp_path))
    assert_matches_sql(
        scored_df.drop("predicted"), scoring_sql.RESOLVED_DELIVERIES, tables
    )
    result = scored_df.toPandas()
    model_errors, baseline_errors = (
        (result[name] - result.actual).abs() for name in ("predicted", "baseline")
    )
    assert model_errors.median() <= 0.8 * baseline_errors.median()
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert (metrics.model_mae, metrics.baseline_mae) == pytest.approx(
        (model_errors.mean(), baseline_errors.mean())
    )


def test_scoring_resumes_without_training_data_and_ignores_outcomes(
    spark, awkward_tables, tmp_path
):
    raw, feed = (
        read_rows(awkward_tables, t) for t in ("route_months_raw", "route_month_feed")
    )
    outcomes = dict.fromkeys(
        set(schema.MEASURE_COLUMNS) - {"journey_time", "scheduled"}, "77"
    )
    perturbed_rows = [
        row | outcomes | {"delivery_id": ~row["delivery_id"]}
        for row in feed.to_pylist()
    ]
    data_dir = write_rows(tmp_path, "route_months_raw", raw)
    source = "route_month_feed.parquet"
    (tmp_path / source).mkdir()
    output_dir = str(tmp_path / "out")

    pq.write_table(feed[100:], tmp_path / source / "first.parquet")
    run_and_fail_before_commit(scoring.clean_train_score, spark, data_dir, output_dir)
    pq.write_table(feed[:-100], tmp_path / source / "overlapping.parquet")
    pq.write_table(
        pa.Table.from_pylist(perturbed_rows, feed.schema),
        tmp_path / source / "twins.parquet",
    )
    write_rows(tmp_path, "route_months_raw", raw[:0])
    scored_df = scoring.clean_train_score(spark, data_dir, output_dir=output_dir)

    write_rows(tmp_path, "route_months_raw", raw)
    assert_matches_sql(
        scored_df.drop("predicted"), scoring_sql.RESOLVED_DELIVERIES, data_dir
    )
    predictions = dict(collect_rows(scored_df.select("delivery_id", "predicted")))
    assert np.isfinite(list(predictions.values())).all()
    assert all(
        value == predictions[~delivery_id] for delivery_id, value in predictions.items()
    )
    with pytest.raises(ValueError, match="other settings"):
        scoring.Scorer.load(spark, output_dir, Settings(threshold=90))


def test_scoring_returns_no_rows_for_empty_training_set(spark, empty_tables):
    assert scoring.clean_train_score(spark, empty_tables).collect() == []
