"""Post-cleaning steps: reconcile conflicting reports and winsorize extreme but valid values."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.dates import month_start
from railtidy.functions.sql import all_not_null, literal
from railtidy.operators.frames import assign
from railtidy.operators.reconciling import reconcile
from railtidy.operators.winsorizing import fit_limits, winsorize
from railtidy.plans.cleaning import resolve_cleaning_dir, start_cleaning
from railtidy.plans.standardization import with_features
from railtidy.session import run_concurrently
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.scratch import stage, store
from railtidy.sources.tables import read_raw_reports


def _cleaned(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return stage(
        start_cleaning(read_raw_reports(spark, data_dir), settings).clean, "clean"
    )


def consolidate(clean_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/route_months`` with one row per route and month, and return it.

    Each row holds ``n_reports``, the most frequent service, the median of each measure, and the
    features derived from them. Reports without a route are written to ``reports_without_route``.
    """
    has_route = all_not_null(schema.ROUTE_COLUMNS)
    store(clean_df.filter(f"NOT {has_route}"), f"{output_dir}/reports_without_route")
    monthly_df = assign(
        clean_df.filter(has_route), {"report_date": month_start("report_date")}
    )
    reconciled_df = reconcile(
        monthly_df,
        [*schema.ROUTE_COLUMNS, "report_date"],
        ["service"],
        schema.MEASURE_COLUMNS,
    )
    column_renames = {"report_date": "report_month", "n_rows": "n_reports"}
    return store(
        with_features(reconciled_df).withColumnsRenamed(column_renames),
        f"{output_dir}/route_months",
    )


def consolidate_route_months(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the export and reconcile the reports into one row per route and month."""
    output_dir = resolve_cleaning_dir(spark, data_dir, output_dir)
    return consolidate(_cleaned(spark, data_dir, settings), output_dir)


def split_and_winsorize(
    clean_df: DataFrame,
    output_dir: str,
    holdout_start: datetime.date = schema.HOLDOUT_START,
) -> DataFrame:
    """Overwrite ``train``, ``test`` and ``limits`` in ``output_dir``; return both splits unioned.

    Winsorization limits are fitted on the training months only, to prevent data leakage from the
    test set. Features are not recomputed after clipping.
    """
    split_exprs = {
        "split": f"if(report_date < {literal(holdout_start)}, 'train', 'test')"
    }
    df = assign(clean_df, split_exprs)
    limits_df = fit_limits(
        df.filter("split = 'train'"), [*schema.MEASURE_COLUMNS, *schema.RATE_COLUMNS]
    )
    df = winsorize(df, store(limits_df, f"{output_dir}/limits"))
    write_tasks = [
        partial(store, df.filter(f"split = '{split}'"), f"{output_dir}/{split}")
        for split in ("train", "test")
    ]
    train_df, test_df = run_concurrently(clean_df.sparkSession, write_tasks)
    return train_df.union(test_df)


def winsorize_for_modelling(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the export, split it into train and test sets, and winsorize outlier-heavy columns."""
    output_dir = resolve_cleaning_dir(spark, data_dir, output_dir)
    return split_and_winsorize(_cleaned(spark, data_dir, settings), output_dir)
