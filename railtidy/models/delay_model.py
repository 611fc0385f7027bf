"""A trained delay model that pairs a feature encoding with a fitted Spark ML model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railtidy.models.predictors import LOG_DELAY, FEATURE_COLUMNS, FeatureEncoding
from railtidy.operators.frames import assign, project
from railtidy.session import run_concurrently
from railtidy.sources.scratch import checkpoint


def _add_feature_vector(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS.values()))
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded once and can be reused to fit multiple estimators."""

    encoding: FeatureEncoding
    rows: DataFrame

    @classmethod
    def of(cls, training: DataFrame, label: str = LOG_DELAY) -> TrainingSet | None:
        """Encode reports that have a date and a delay, or return ``None`` if there are none."""
        encoding = FeatureEncoding.learn(training)
        if encoding is None:
            return None
        encoded_df = encoding.encode(training, training=True)
        return cls(
            encoding,
            checkpoint(project(encoded_df, FEATURE_COLUMNS.values(), {"label": label})),
        )

    def fit(self, estimator: Estimator) -> DelayModel:
        return DelayModel(
            self.encoding,
            PipelineModel([estimator.fit(_add_feature_vector(self.rows))]),
        )


@dataclass(frozen=True)
class DelayModel:
    """Predicts delay from a report's date, service, stations, journey time and scheduled trains."""

    encoding: FeatureEncoding
    estimator: PipelineModel

    def apply(self, encoded_df: DataFrame) -> DataFrame:
        """Add the raw ``prediction`` column to rows that already have encoded features."""
        return self.estimator.transform(_add_feature_vector(encoded_df))

    def predict(self, reports_df: DataFrame) -> DataFrame:
        """Encode the reports and add the raw ``prediction``, on the scale of the training label."""
        return self.apply(self.encoding.encode(reports_df))

    def predict_minutes(self, reports_df: DataFrame) -> DataFrame:
        """Add ``predicted``, the delay in minutes. Applies to regression models only."""
        return assign(
            self.predict(reports_df), {"predicted": self.encoding.minutes("prediction")}
        )

    def save(self, path: str) -> None:
        tasks = [
            partial(self.encoding.save, path),
            partial(self.estimator.write().overwrite().save, f"{path}/estimator"),
        ]
        run_concurrently(self.encoding.effects.frame.sparkSession, tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayModel:
        tasks = [
            partial(FeatureEncoding.load, spark, path),
            partial(PipelineModel.load, f"{path}/estimator"),
        ]
        return cls(*run_concurrently(spark, tasks))
