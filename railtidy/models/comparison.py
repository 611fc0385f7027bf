"""Model selection and feature importance for the delay models."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtidy.functions.dates import month_start
from railtidy.functions.sql import literal, literal_list
from railtidy.models.delay_model import DelayModel, TrainingSet
from railtidy.models.forecasting import (
    build_default_regressor,
    read_observed_delays,
    split_by_date,
)
from railtidy.models.predictors import FEATURE_COLUMNS
from railtidy.operators.frames import aggregate, assign, project, union_all
from railtidy.operators.ordering import top_rows
from railtidy.schema import ARRIVAL_DELAY
from railtidy.schema import HOLDOUT_START
from railtidy.session import run_concurrently
from railtidy.sources.scratch import checkpoint, resolve_output_dir, store
from railtidy.sources.tables import create_empty_df

VALIDATION_MONTHS = 12

_RESULT_SCHEMA = (
    "section STRING, name STRING, place INT, validation_mae DOUBLE, holdout_mae DOUBLE, "
    "added_error DOUBLE"
)


def build_candidate_models() -> dict[str, Estimator]:
    """Return the candidate estimators: two linear models, two decision trees and a random forest."""
    return {
        "linear": build_default_regressor(),
        "linear_shrunk": LinearRegression(solver="normal", regParam=0.1),
        "tree_depth_4": DecisionTreeRegressor(
            maxDepth=4, minInstancesPerNode=20, seed=1
        ),
        "tree_depth_7": DecisionTreeRegressor(
            maxDepth=7, minInstancesPerNode=20, seed=1
        ),
        "forest": RandomForestRegressor(
            numTrees=12,
            maxDepth=6,
            featureSubsetStrategy="0.6",
            minInstancesPerNode=10,
            seed=1,
        ),
    }


def _compute_mae(model: DelayModel, eval_df: DataFrame) -> DataFrame:
    """Compute the validation and holdout mean absolute error, in minutes, for each ``name``."""
    mae_expr = f"avg(abs({model.encoding.minutes('prediction')} - {ARRIVAL_DELAY}))"
    metrics = {
        "validation_mae": f"{mae_expr} FILTER (WHERE NOT held_out)",
        "holdout_mae": f"{mae_expr} FILTER (WHERE held_out)",
    }
    return aggregate(model.apply(eval_df), ["name"], metrics)


def _rank_candidates(
    models: Mapping[str, DelayModel], encoded_df: DataFrame
) -> DataFrame:
    errors_df = union_all(
        _compute_mae(model, assign(encoded_df, {"name": literal(name)}))
        for name, model in models.items()
    )
    return top_rows(
        errors_df, [F.asc_nulls_last("validation_mae"), "name"], len(models)
    )


def _rank_feature_importance(model: DelayModel, encoded_df: DataFrame) -> DataFrame:
    """Rank features by the validation MAE when each is treated as unknown, highest first."""
    exploded_df = encoded_df.selectExpr(
        "*", f"explode(array({literal_list(FEATURE_COLUMNS)})) AS name"
    )
    ablated_df = assign(
        exploded_df,
        {
            column: f"if(name = '{name}', 0, {column})"
            for name, column in FEATURE_COLUMNS.items()
        },
    )
    return top_rows(
        _compute_mae(model, ablated_df),
        [F.desc("validation_mae"), "name"],
        len(FEATURE_COLUMNS),
    )


def _find_validation_start(
    reports_df: DataFrame, n_months: int
) -> datetime.date | None:
    """Return the start of the last ``n_months`` months with reports, capped at half of all months."""
    months_df = project(
        reports_df, [], {"month": month_start("report_date")}
    ).distinct()
    latest_months = months_df.orderBy(F.desc("month")).take(2 * n_months)
    return (
        latest_months[len(latest_months) // 2 - 1].month
        if len(latest_months) > 1
        else None
    )


def select_and_explain_delay_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    validation_months: int = VALIDATION_MONTHS,
    holdout_start: datetime.date = HOLDOUT_START,
) -> DataFrame:
    """Rank the candidate models, save the best to ``<output_dir>/model`` and rank its features.

    Candidates are validated on the last ``validation_months`` with reports before ``holdout_start``
    and trained on the earlier months. Holdout months do not affect selection, so ``holdout_mae`` is
    an unbiased estimate. In the ``candidate`` section, ``place`` 1 is the selected model. The
    ``predictor`` section reports that model's errors with each feature ablated. ``added_error`` is
    the increase in validation MAE over the selected model. If fewer than two months are available
    for training and validation, no model is selected and the result is empty.
    """
    output_dir = resolve_output_dir(spark, output_dir, "selection")
    reports_df = read_observed_delays(spark, data_dir)
    validation_start = _find_validation_start(
        split_by_date(reports_df, holdout_start)[0], validation_months
    )
    if validation_start is None:
        return create_empty_df(spark, _RESULT_SCHEMA)
    train_df, eval_df = split_by_date(reports_df, validation_start)
    training_set = TrainingSet.of(train_df)

    estimators = build_candidate_models()
    fitted_models = run_concurrently(
        spark,
        [partial(training_set.fit, estimator) for estimator in estimators.values()],
    )
    models = dict(zip(estimators, fitted_models))
    encoded_df = checkpoint(
        project(
            training_set.encoding.encode(eval_df),
            [ARRIVAL_DELAY, *FEATURE_COLUMNS.values()],
            {"held_out": f"report_date >= {literal(holdout_start)}"},
        )
    )
    candidates_df = checkpoint(_rank_candidates(models, encoded_df))
    (best,) = candidates_df.filter("place = 1").collect()
    models[best.name].save(f"{output_dir}/model")

    sections = {
        "candidate": candidates_df,
        "predictor": _rank_feature_importance(models[best.name], encoded_df),
    }
    comparison_df = union_all(
        ranking_df.selectExpr(
            f"'{section}' AS section",
            *("name", "place", "validation_mae", "holdout_mae"),
            f"validation_mae - {literal(best.validation_mae)} AS added_error",
        )
        for section, ranking_df in sections.items()
    )
    return store(comparison_df, f"{output_dir}/comparison")
