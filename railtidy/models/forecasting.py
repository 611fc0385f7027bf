"""Train, evaluate and apply the delay models.

Train/test splits are always chronological, because models predict months after their training data.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.sql import literal, literal_list
from railtidy.models.delay_model import DelayModel, TrainingSet
from railtidy.models.predictors import NUMERIC_FEATURES
from railtidy.operators.frames import aggregate, assign, project, union_all
from railtidy.operators.lookup import hint_shuffle_join
from railtidy.operators.profiling import value_counts
from railtidy.operators.quantiles import exact_quantiles
from railtidy.operators.selection import drop_null_rows
from railtidy.plans.standardization import with_severity
from railtidy.schema import ARRIVAL_DELAY, HOLDOUT_START
from railtidy.session import run_concurrently
from railtidy.sources.scratch import resolve_output_dir, store
from railtidy.sources.tables import create_empty_df, read_typed_reports

BACKTEST_YEARS = (2023, 2024, 2025)
FORECAST_YEAR = 2026

ERROR_METRICS = {
    "baseline_mae": "avg(abs(baseline - actual))",
    "baseline_rmse": "sqrt(avg(pow(baseline - actual, 2)))",
    "model_mae": "avg(abs(predicted - actual))",
    "model_rmse": "sqrt(avg(pow(predicted - actual, 2)))",
}
_REGRESSION_SCHEMA = (
    "report_id BIGINT, actual DOUBLE, baseline DOUBLE, predicted DOUBLE"
)
_CLASSIFICATION_SCHEMA = (
    "report_id BIGINT, actual STRING, baseline STRING, predicted STRING"
)
_BACKTEST_SCHEMA = ", ".join(
    [
        "test_year INT",
        "n_train BIGINT",
        "n_test BIGINT",
        *(f"{name} DOUBLE" for name in ERROR_METRICS),
    ]
)
_CATEGORIES_SQL = f"array({literal_list(schema.DELAY_CATEGORIES)})"


def read_observed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed reports with a non-null date and delay, limited to the columns models may use."""
    reports_df = read_typed_reports(spark, data_dir, [*NUMERIC_FEATURES, ARRIVAL_DELAY])
    return drop_null_rows(reports_df, ["report_date", ARRIVAL_DELAY])


def split_by_date(
    reports_df: DataFrame, cutoff_date: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split reports into those before ``cutoff_date`` and those on or after it."""
    return tuple(
        reports_df.filter(f"report_date {op} {literal(cutoff_date)}")
        for op in ("<", ">=")
    )


def build_default_regressor() -> Estimator:
    """Return a lightly regularised linear regression, solved exactly in one pass over the data."""
    return LinearRegression(solver="normal", regParam=0.001)


def _train_and_reload(
    training_set: TrainingSet, estimator: Estimator, path: str
) -> DelayModel:
    """Fit, save and reload a model, so that evaluation uses the persisted version."""
    training_set.fit(estimator).save(path)
    return DelayModel.load(training_set.rows.sparkSession, path)


def _predict_with_baseline(model: DelayModel, reports_df: DataFrame) -> DataFrame:
    """Return each report's actual delay, the training-mean baseline and the model's prediction."""
    return model.predict_minutes(reports_df).selectExpr(
        "report_id",
        f"{ARRIVAL_DELAY} AS actual",
        f"{literal(model.encoding.scales.mean_delay)} AS baseline",
        "predicted",
    )


def predict_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Train on reports before ``holdout_start`` and predict the arrival delay of the rest.

    Writes ``model``, ``predictions`` and ``errors`` to ``output_dir``. The error metrics cover both
    the model and a baseline that always predicts the training mean.
    """
    output_dir = resolve_output_dir(spark, output_dir, "regression")
    train_df, holdout_df = split_by_date(
        read_observed_delays(spark, data_dir), holdout_start
    )
    training_set = TrainingSet.of(train_df)
    if training_set is None:
        return create_empty_df(spark, _REGRESSION_SCHEMA)
    model = _train_and_reload(
        training_set, build_default_regressor(), f"{output_dir}/model"
    )
    predictions_df = store(
        _predict_with_baseline(model, holdout_df), f"{output_dir}/predictions"
    )
    store(
        aggregate(predictions_df, [], {"n_test": "count(*)", **ERROR_METRICS}),
        f"{output_dir}/errors",
    )
    return predictions_df


def classify_delay_category(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Train on reports before ``holdout_start`` and predict the delay severity of the rest.

    The baseline is the majority class in the training data, with ties going to the less severe
    category. Writes ``model``, ``predictions`` and ``confusion`` (counts by actual and predicted
    label) to ``output_dir``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "classifier")
    reports_df = with_severity(read_observed_delays(spark, data_dir))
    train_df, holdout_df = split_by_date(reports_df, holdout_start)
    training_set = TrainingSet.of(
        train_df, f"double(array_position({_CATEGORIES_SQL}, delay_category) - 1)"
    )
    if training_set is None:
        return create_empty_df(spark, _CLASSIFICATION_SCHEMA)
    class_counts = value_counts(
        train_df, "delay_category", schema.DELAY_CATEGORIES
    ).collect()
    majority_class = min(
        class_counts, key=lambda row: (-row.n_rows, row.position)
    ).delay_category

    classifier = LogisticRegression(
        family="multinomial", regParam=0.001, maxIter=20, tol=1e-4
    )
    model = _train_and_reload(training_set, classifier, f"{output_dir}/model")
    label_exprs = {
        "actual": "delay_category",
        "baseline": literal(majority_class),
        "predicted": f"{_CATEGORIES_SQL}[int(prediction)]",
    }
    predictions_df = store(
        project(model.predict(holdout_df), ["report_id"], label_exprs),
        f"{output_dir}/predictions",
    )
    confusion_df = aggregate(
        predictions_df, ["actual", "predicted"], {"n_reports": "count(*)"}
    )
    store(confusion_df, f"{output_dir}/confusion")
    return predictions_df


def backtest_delay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    years: Sequence[int] = BACKTEST_YEARS,
) -> DataFrame:
    """Return error metrics for each year, using a model trained only on the preceding years.

    Predictions are written to ``<output_dir>/predictions``, partitioned by ``test_year``. Years
    with no training or test data are omitted from the result.
    """
    output_dir = resolve_output_dir(spark, output_dir, "backtest")
    reports_df = read_observed_delays(spark, data_dir)

    def evaluate_year(year: int) -> DataFrame:
        fold_df, _ = split_by_date(reports_df, datetime.date(year + 1, 1, 1))
        train_df, test_df = split_by_date(fold_df, datetime.date(year, 1, 1))
        training_set = TrainingSet.of(train_df)
        if training_set is None:
            return create_empty_df(spark, _BACKTEST_SCHEMA)
        predictions_df = store(
            _predict_with_baseline(
                training_set.fit(build_default_regressor()), test_df
            ),
            f"{output_dir}/predictions/test_year={year}",
        )
        count_exprs = {
            "n_train": f"{training_set.encoding.scales.n_train}L",
            "n_test": "count(*)",
        }
        return aggregate(
            predictions_df, [], {"test_year": str(year), **count_exprs, **ERROR_METRICS}
        )

    results = run_concurrently(spark, [partial(evaluate_year, year) for year in years])
    return union_all(results).filter("n_test > 0")


def _get_active_routes(history: DataFrame, last_year: int) -> DataFrame:
    """Return routes reported in ``last_year``, with that year's timetable and historical stats."""
    last_year_df = drop_null_rows(history, schema.ROUTE_COLUMNS).filter(
        f"year(report_date) = {last_year}"
    )
    timetable_exprs = {
        "service": "max_by(service, struct(report_date, report_id)) FILTER (WHERE service != '')",
        **{name: f"avg({name}) FILTER (WHERE {name} > 0)" for name in NUMERIC_FEATURES},
    }
    medians_df = exact_quantiles(
        history, ARRIVAL_DELAY, schema.ROUTE_COLUMNS, {"history_median": 0.5}
    )
    medians_df = medians_df.withColumnRenamed("n_values", "n_history")
    return aggregate(last_year_df, schema.ROUTE_COLUMNS, timetable_exprs).join(
        hint_shuffle_join(medians_df), list(schema.ROUTE_COLUMNS)
    )


def forecast_route_delays(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Forecast monthly delay and severity in ``year`` for every route active the year before.

    Assumes each route keeps its latest timetable. Writes ``model`` and ``forecasts`` to
    ``output_dir``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "forecast")
    history_df, _ = split_by_date(
        read_observed_delays(spark, data_dir), datetime.date(year, 1, 1)
    )
    output_columns = [
        *schema.ROUTE_COLUMNS,
        "forecast_month",
        "n_history",
        "history_median",
        "predicted",
    ]
    training_set, routes_df = run_concurrently(
        spark,
        [
            partial(TrainingSet.of, history_df),
            partial(_get_active_routes, history_df, year - 1),
        ],
    )
    months_expr = f"sequence(DATE'{year}-01-01', DATE'{year}-12-01', INTERVAL 1 MONTH)"
    route_months_df = routes_df.selectExpr(
        "*", f"explode({months_expr}) AS report_date"
    )
    if training_set is None:
        predictions_df = assign(route_months_df, {"predicted": "double(NULL)"})
    else:
        model = _train_and_reload(
            training_set, build_default_regressor(), f"{output_dir}/model"
        )
        predictions_df = model.predict_minutes(route_months_df)
    forecasts_df = project(
        predictions_df.withColumnRenamed("report_date", "forecast_month"),
        output_columns,
    )
    categorized_df = with_severity(forecasts_df, "predicted", "predicted_category")
    return store(categorized_df, f"{output_dir}/forecasts")
