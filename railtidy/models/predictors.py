"""Encode reports as seven centred numeric features that any estimator can use.

Stations and routes have too high a cardinality for one-hot encoding, so they are target encoded.
A category's *effect* is the mean deviation of its past delays from the global mean, smoothed
towards zero when it has few reports. The effects stay in a DataFrame and are joined, never
collected. Missing values and unseen categories are encoded as zero.

Minutes and counts get a signed log transform, which makes route and seasonal effects additive and
limits the influence of outliers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from railtidy import schema
from railtidy.functions.sql import all_not_null, literal
from railtidy.operators.frames import aggregate, explode_rows, assign, project
from railtidy.operators.lookup import Lookup

# Source columns of each categorical feature. Route comes last, as its join may need a shuffle.
CATEGORICAL_FEATURES = {
    "month": ("_month",),
    "service": ("service",),
    "dep_station": ("dep_station",),
    "arr_station": ("arr_station",),
    "route": schema.ROUTE_COLUMNS,
}
NUMERIC_FEATURES = ("journey_time", "scheduled")
FEATURE_COLUMNS = {
    name: f"{name}_input" for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
}

# Each effect is smoothed as if its category had this many extra reports at the global mean.
_SMOOTHING_WEIGHT = 3

# Training rows get out-of-fold encodings to prevent target leakage.
_NUM_FOLDS = 5
_NO_FOLD = -1


def to_log_scale(value: str) -> str:
    return f"(sign({value}) * log1p(abs({value})))"


LOG_DELAY = to_log_scale(schema.ARRIVAL_DELAY)


def _level_hash_expr(feature: str) -> str:
    columns = CATEGORICAL_FEATURES[feature]
    return f"if({all_not_null(columns)}, xxhash64('{feature}', {', '.join(columns)}), NULL)"


def _add_month_and_fold(reports: DataFrame, training: bool) -> DataFrame:
    fold = f"pmod(hash(report_id), {_NUM_FOLDS})" if training else str(_NO_FOLD)
    return assign(reports, {"_month": "month(report_date)", "_fold": fold})


def _compute_target_encodings(training: DataFrame, global_mean: float) -> DataFrame:
    """Return ``factor``, ``key`` and ``effect`` per category, over all folds and out-of-fold."""
    levels = ", ".join(
        f"'{feature}', {_level_hash_expr(feature)}" for feature in CATEGORICAL_FEATURES
    )
    observations = _add_month_and_fold(training, training=True).selectExpr(
        "_fold",
        f"{LOG_DELAY} - {literal(global_mean)} AS excess",
        f"stack({len(CATEGORICAL_FEATURES)}, {levels}) AS (factor, level)",
    )
    effects, rows = {}, []
    for fold in (_NO_FOLD, *range(_NUM_FOLDS)):
        name = f"effect_{fold + 1}"
        fold_filter = f"FILTER (WHERE _fold != {fold})"
        effects[name] = (
            f"sum(excess) {fold_filter} / (count(*) {fold_filter} + {_SMOOTHING_WEIGHT})"
        )
        rows.append({"key": f"xxhash64(level, {fold})", "effect": name})
    non_null_df = observations.filter("level IS NOT NULL")
    return explode_rows(
        aggregate(non_null_df, ["factor", "level"], effects), rows, keep=["factor"]
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted encoder: training statistics (``scales``) and target encodings (``effects``)."""

    scales: Row
    effects: Lookup

    @classmethod
    def learn(cls, training: DataFrame) -> FeatureEncoding | None:
        """Fit on reports that have a date and a delay. Return ``None`` if the input is empty."""
        agg_exprs = {
            "n_train": "count(*)",
            "mean_delay": f"avg({schema.ARRIVAL_DELAY})",
            "level": f"avg({LOG_DELAY})",
            "lowest": f"min({LOG_DELAY})",
            "highest": f"max({LOG_DELAY})",
            **{
                name: f"coalesce(avg({to_log_scale(name)}), 0)"
                for name in NUMERIC_FEATURES
            },
        }
        (scales,) = aggregate(training, [], agg_exprs).collect()
        return (
            cls(scales, Lookup.of(_compute_target_encodings(training, scales.level)))
            if scales.n_train
            else None
        )

    def encode(self, reports: DataFrame, training: bool = False) -> DataFrame:
        """Append the ``FEATURE_COLUMNS``, all finite. Set ``training`` for the training rows."""
        join_keys = {
            f"_{feature}_key": f"xxhash64({_level_hash_expr(feature)}, _fold)"
            for feature in CATEGORICAL_FEATURES
        }
        joined_df = assign(_add_month_and_fold(reports, training), join_keys)
        feature_exprs = {}
        for feature, key in zip(CATEGORICAL_FEATURES, join_keys):
            effects = self.effects.reduced_to(
                f"factor = '{feature}'", ["key", "effect"]
            )
            joined_df = effects.translate(joined_df, {key: f"_{feature}_effect"})
            feature_exprs[FEATURE_COLUMNS[feature]] = f"coalesce(_{feature}_effect, 0)"
        for name in NUMERIC_FEATURES:
            centred = f"{to_log_scale(name)} - {literal(self.scales[name])}"
            feature_exprs[FEATURE_COLUMNS[name]] = f"coalesce({centred}, 0)"
        return project(joined_df, reports.columns, feature_exprs)

    def minutes(self, log_delay: str) -> str:
        """Return SQL converting a log-scale delay to minutes, clamped to the training range."""
        lower_bound = literal(self.scales.lowest)
        upper_bound = literal(self.scales.highest)
        clamped = f"greatest(least({log_delay}, {upper_bound}), {lower_bound})"
        return f"sign({clamped}) * expm1(abs({clamped}))"

    def save(self, path: str) -> None:
        scales = {name: literal(value) for name, value in self.scales.asDict().items()}
        scales_df = project(
            self.effects.frame.sparkSession.range(1, numPartitions=1), [], scales
        )
        scales_df.write.parquet(f"{path}/scales", mode="overwrite")
        self.effects.frame.write.parquet(f"{path}/effects", mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoding:
        (scales,) = spark.read.parquet(f"{path}/scales").collect()
        reader = spark.read.schema("factor STRING, key BIGINT, effect DOUBLE")
        return cls(scales, Lookup.of(reader.parquet(f"{path}/effects")))
