"""Tests that models beat their baselines on holdout months without data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from railtidy import schema
from railtidy.models import comparison, forecasting
from railtidy.models.delay_model import DelayModel
from railtidy.models.predictors import FeatureEncoding
from tests.support import assert_same_rows, read_rows, collect_rows, write_rows


def load_observed_reports(data_dir: str) -> pd.DataFrame:
    reports = read_rows(data_dir, "route_months").to_pandas()
    reports = reports[reports.report_date.notna() & np.isfinite(reports.arr_all)]
    return reports.assign(year=[day.year for day in reports.report_date]).set_index(
        "report_id"
    )


def classify_severity(minutes) -> np.ndarray:
    return np.array(schema.DELAY_CATEGORIES)[
        np.searchsorted(schema.DELAY_CATEGORY_EDGES, minutes)
    ]


def test_regression_beats_training_mean_baseline(spark, tables, tmp_path):
    result = forecasting.predict_arrival_delay(
        spark, tables, output_dir=str(tmp_path)
    ).toPandas()
    reports = load_observed_reports(tables)
    assert dict(zip(result.report_id, result.actual)) == dict(
        reports.arr_all[reports.year >= 2025]
    )
    assert np.allclose(result.baseline, reports.arr_all[reports.year < 2025].mean())
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert metrics.model_mae == pytest.approx(
        (result.predicted - result.actual).abs().mean()
    )
    assert metrics.model_mae <= 0.9 * metrics.baseline_mae


def test_holdout_outcomes_do_not_leak_into_predictions(spark, awkward_tables, tmp_path):
    table = read_rows(awkward_tables, "route_months")
    rows = table.to_pylist()
    for row in rows:
        if row["report_date"] and row["report_date"].year >= 2025:
            outcomes = set(schema.MEASURE_COLUMNS) - {"journey_time", "scheduled"}
            row.update(
                {
                    column: row[column] + 50
                    for column in outcomes
                    if row[column] is not None
                }
            )
    perturbed_dir = write_rows(
        tmp_path, "route_months", pa.Table.from_pylist(rows, table.schema)
    )
    before, after = (
        dict(
            collect_rows(
                forecasting.predict_arrival_delay(spark, data_dir).drop(
                    "actual", "baseline"
                )
            )
        )
        for data_dir in (awkward_tables, perturbed_dir)
    )
    assert np.isfinite(list(before.values())).all()
    assert after == pytest.approx(before, rel=1e-9)


def test_feature_encoding_is_unchanged_without_broadcast(spark, tiny_tables, request):
    reports = forecasting.read_observed_delays(spark, tiny_tables)
    encoding = FeatureEncoding.learn(reports)
    expected = collect_rows(encoding.encode(reports))
    request.getfixturevalue("no_broadcast")
    assert_same_rows(encoding.encode(reports), expected)


def test_classifier_beats_majority_class_baseline(spark, tables, tmp_path):
    result = forecasting.classify_delay_category(
        spark, tables, output_dir=str(tmp_path)
    ).toPandas()
    reports = load_observed_reports(tables)
    assert (result.actual == classify_severity(reports.arr_all[result.report_id])).all()
    assert {*result.baseline} == {
        *pd.Series(classify_severity(reports.arr_all[reports.year < 2025])).mode()
    }
    gain = (result.predicted == result.actual).mean() - (
        result.baseline == result.actual
    ).mean()
    assert gain >= 0.03
    confusion_matrix = spark.read.parquet(str(tmp_path / "confusion")).toPandas()
    assert confusion_matrix.n_reports.sum() == (reports.year >= 2025).sum()


def test_backtest_metrics_match_saved_predictions(spark, tables, tmp_path):
    folds = forecasting.backtest_delay_model(
        spark, tables, output_dir=str(tmp_path)
    ).collect()
    saved_df = spark.read.parquet(str(tmp_path / "predictions")).toPandas()
    reports = load_observed_reports(tables)
    assert sorted(fold.test_year for fold in folds) == [2023, 2024, 2025]
    for fold in folds:
        train_delays = reports.arr_all[reports.year < fold.test_year]
        actual = reports.arr_all[reports.year == fold.test_year]
        predicted = (
            saved_df[saved_df.test_year == fold.test_year]
            .set_index("report_id")
            .predicted
        )
        assert (fold.n_train, fold.n_test) == (len(train_delays), len(actual))
        assert fold.baseline_mae == pytest.approx(
            (actual - train_delays.mean()).abs().mean()
        )
        assert fold.model_rmse == pytest.approx(
            ((actual - predicted) ** 2).mean() ** 0.5
        )
        assert fold.model_mae < min(fold.baseline_mae, fold.model_rmse)


def test_forecasts_cover_active_routes_and_track_historical_medians(spark, tables):
    result = forecasting.forecast_route_delays(spark, tables).toPandas()
    history = (
        load_observed_reports(tables)
        .query("year < 2026")
        .groupby(list(schema.ROUTE_COLUMNS))
    )
    active_routes = history.arr_all.agg(["size", "median"])[history.year.max() == 2025]
    routes = result.groupby(list(schema.ROUTE_COLUMNS))
    assert (
        len(result) == 12 * len(active_routes)
        and (routes.forecast_month.nunique() == 12).all()
    )
    assert np.allclose(routes[["n_history", "history_median"]].first(), active_routes)
    assert (result.predicted_category == classify_severity(result.predicted)).all()
    with_history = result[result.n_history >= 12]
    assert with_history.predicted.corr(with_history.history_median) >= 0.6
    assert abs(with_history.predicted.mean() - with_history.history_median.mean()) <= 3


def test_saved_model_is_best_candidate(spark, tables, tmp_path):
    result = comparison.select_and_explain_delay_model(
        spark, tables, output_dir=str(tmp_path)
    )
    ranking = result.toPandas().sort_values("place").groupby("section")
    candidates = ranking.get_group("candidate")
    predictors = ranking.get_group("predictor")
    assert candidates.validation_mae.is_monotonic_increasing
    assert predictors.name.iloc[0] == "route" and predictors.added_error.iloc[0] > 0

    holdout_df = forecasting.read_observed_delays(spark, tables).where(
        "year(report_date) >= 2025"
    )
    predictions = DelayModel.load(spark, str(tmp_path / "model")).predict_minutes(
        holdout_df
    )
    (mae,) = predictions.selectExpr("avg(abs(predicted - arr_all))").first()
    assert mae == pytest.approx(candidates.holdout_mae.iloc[0])


MODEL_JOBS = [
    forecasting.predict_arrival_delay,
    forecasting.classify_delay_category,
    forecasting.backtest_delay_model,
    forecasting.forecast_route_delays,
    comparison.select_and_explain_delay_model,
]


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_training_set_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_trains_on_single_row_with_null_features(spark, empty_tables, tmp_path, job):
    rows = [
        {
            "report_id": 1,
            "report_date": pd.Timestamp("2020-01-01").date(),
            "arr_all": 0.0,
        },
        {
            "report_id": 2,
            "report_date": pd.Timestamp("2025-01-01").date(),
            "arr_all": 9.0,
        },
    ]
    rows[1] |= {"dep_station": "A", "arr_station": "B", "journey_time": 1e300}
    table = pa.Table.from_pylist(rows, read_rows(empty_tables, "route_months").schema)
    result = job(spark, write_rows(tmp_path, "route_months", table)).collect()
    # No rows are left for a validation set, so model selection must return nothing.
    assert bool(result) == (job is not comparison.select_and_explain_delay_model)


def test_model_selection_validates_on_available_months(spark, tiny_tables, tmp_path):
    reports = read_rows(tiny_tables, "route_months")
    reports_with_gap = reports.filter(
        pc.not_equal(pc.year(reports["report_date"]), 2024)
    )
    data_dir = write_rows(tmp_path, "route_months", reports_with_gap)
    ranking = comparison.select_and_explain_delay_model(spark, data_dir).collect()
    assert ranking and all(row.validation_mae > 0 for row in ranking)
