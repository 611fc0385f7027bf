"""End-to-end pipeline from the raw export to streaming arrival delay predictions.

A model identifies stations by the canonical names assigned when its training data was cleaned. That
mapping is saved with the model and reused for scoring, because rerunning entity resolution would
let other deliveries affect the names.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railtidy import schema
from railtidy.functions.sql import literal
from railtidy.functions.text import KeyRules, match_key
from railtidy.models.delay_model import DelayModel, TrainingSet
from railtidy.models.forecasting import (
    ERROR_METRICS,
    build_default_regressor,
    split_by_date,
)
from railtidy.models.predictors import NUMERIC_FEATURES
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.lookup import Lookup
from railtidy.operators.resolution import select_canonical_keys
from railtidy.operators.selection import deduplicate_by_id, drop_null_rows
from railtidy.plans import feed
from railtidy.plans.cleaning import (
    CLEANED_DATASET,
    resolve_cleaning_dir,
    start_cleaning,
)
from railtidy.schema import ARRIVAL_DELAY, HOLDOUT_START
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.filesystem import HadoopPath
from railtidy.sources.scratch import stage, store
from railtidy.sources.sinks import (
    is_finished,
    mark_finished,
    read_output,
    write_cleaned,
)
from railtidy.sources.tables import create_empty_df, read_raw_reports
from railtidy.streaming import runner
from railtidy.streaming.reports import read_feed
from railtidy.streaming.runner import AVAILABLE_NOW, Trigger

_MODEL_INPUT_COLUMNS = (*schema.IDENTIFIER_COLUMNS, *NUMERIC_FEATURES, ARRIVAL_DELAY)
_PREDICTION_SCHEMA = (
    "delivery_id BIGINT, report_date DATE, dep_station STRING, arr_station STRING, "
    "actual DOUBLE, baseline DOUBLE, predicted DOUBLE"
)


def _get_settings_marker(
    spark: SparkSession, folder: str, settings: Settings
) -> HadoopPath:
    return HadoopPath(
        spark, f"{folder}/model/station_names/_SETTINGS_{settings.digest}"
    )


def train_scorer(
    raw_df: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    cutoff_date: datetime.date = HOLDOUT_START,
) -> None:
    """Write ``<folder>/cleaned_dataset`` and train a model on its reports before ``cutoff_date``.

    The model is saved to ``<folder>/model``, unless none of those reports has an arrival delay.
    """
    spark = raw_df.sparkSession
    cleaning_run = start_cleaning(raw_df, settings)
    write_cleaned(cleaning_run.clean, f"{folder}/{CLEANED_DATASET}")
    cleaned_df = read_output(
        spark, f"{folder}/{CLEANED_DATASET}", cleaning_run.clean.schema
    )
    train_df, _ = split_by_date(
        drop_null_rows(cleaned_df, [ARRIVAL_DELAY]), cutoff_date
    )
    # Identical reports get the same ID, to prevent target leakage between duplicates.
    model_input_df = project(
        train_df,
        _MODEL_INPUT_COLUMNS,
        {"report_id": f"hash({', '.join(_MODEL_INPUT_COLUMNS)})"},
    )
    if training_set := TrainingSet.of(stage(model_input_df, "training")):
        training_set.fit(build_default_regressor()).save(f"{folder}/model")
        station_names = select_canonical_keys(cleaning_run.stations.members).select(
            "match_key", "canonical"
        )
        store(station_names, f"{folder}/model/station_names")
        _get_settings_marker(spark, folder, settings).write_text("")
        mark_finished(spark, f"{folder}/model")


@dataclass(frozen=True)
class Scorer:
    """A saved model and the canonical name of every station key seen during cleaning."""

    model: DelayModel
    names: Lookup
    key_rules: KeyRules

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> Scorer | None:
        """Load the scorer saved by :func:`train_scorer`, or return ``None`` if it is incomplete."""
        if not is_finished(spark, f"{folder}/model"):
            return None
        if not _get_settings_marker(spark, folder, settings).exists():
            raise ValueError(f"The model in {folder} was trained under other settings")
        station_names = Lookup.of(spark.read.parquet(f"{folder}/model/station_names"))
        return cls(
            DelayModel.load(spark, f"{folder}/model"), station_names, settings.key_rules
        )

    def score(self, deliveries: DataFrame) -> DataFrame:
        """Return each typed delivery's stations, ``actual`` delay, training mean and prediction.

        Station keys not seen during cleaning pass through unchanged, and placeholders become null.
        """
        keyed_df = assign(
            deliveries, {c: match_key(c, self.key_rules) for c in schema.ROUTE_COLUMNS}
        )
        mapped_df = self.names.translate(
            keyed_df, {c: f"_known_{c}" for c in schema.ROUTE_COLUMNS}
        )
        resolved_df = assign(
            mapped_df, {c: f"coalesce(_known_{c}, {c})" for c in schema.ROUTE_COLUMNS}
        )
        baseline = literal(self.model.encoding.scales.mean_delay)
        return project(
            self.model.predict_minutes(resolved_df),
            ["delivery_id", "report_date", *schema.ROUTE_COLUMNS],
            {"actual": ARRIVAL_DELAY, "baseline": baseline, "predicted": "predicted"},
        )


def start_scoring(
    stream: DataFrame,
    scorer: Scorer,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    start_date: datetime.date = HOLDOUT_START,
) -> StreamingQuery:
    """Append one row to ``<folder>/predictions`` per valid delivery dated from ``start_date``."""
    _, holdout_df = split_by_date(feed.get_valid_deliveries(stream), start_date)
    deduplicated_df = deduplicate_by_id(
        project(holdout_df, ["delivery_id", *_MODEL_INPUT_COLUMNS]), "delivery_id"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with runner.cached(batch) as deliveries:
            runner.append_batch(
                scorer.score(deliveries), f"{folder}/predictions", batch_id
            )

    return runner.start_query(deduplicated_df, folder, write_batch, trigger)


def clean_train_score(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the export, train a delay model, and score the feed's holdout reports as they arrive.

    Rerunning with the same ``output_dir`` resumes the job, reusing the model without rereading the
    export. ``<output_dir>/errors`` compares the model with the training-mean baseline over all
    predictions so far.
    """
    folder = resolve_cleaning_dir(spark, data_dir, output_dir)
    if not is_finished(spark, f"{folder}/model"):
        train_scorer(read_raw_reports(spark, data_dir), folder, settings)
    scorer = Scorer.load(spark, folder, settings)
    if scorer is None:
        return create_empty_df(spark, _PREDICTION_SCHEMA)
    start_scoring(read_feed(spark, data_dir), scorer, folder).awaitTermination()
    predictions = runner.read_batches(
        spark, f"{folder}/predictions", _PREDICTION_SCHEMA
    )
    store(
        aggregate(predictions, [], {"n_test": "count(actual)", **ERROR_METRICS}),
        f"{folder}/errors",
    )
    return predictions
