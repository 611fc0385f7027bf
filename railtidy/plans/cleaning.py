"""Cleaning pipeline that turns a raw string-typed export into the 29-column cleaned dataset.

The result depends on the order of the steps:

1. Drop comment columns, exact duplicates and reports missing identifiers. No later step drops rows.
2. Cast the columns. An unparseable date fails the run here, before any output is written.
3. Resolve station spelling variants to canonical names.
4. Impute missing delay means from the original, unrepaired counts.
5. Repair invalid counts with per-route medians, grouped by canonical station names.
6. Derive the features last, so that the rates reflect the repairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.operators.frames import assign, add_projection_barrier, project
from railtidy.operators.resolution import EntityResolution
from railtidy.operators.selection import select_columns
from railtidy.operators.trends import top_groups_by_mean
from railtidy.plans.repairs import (
    COUNT_RULES,
    FILL_FLAGS,
    impute_delay_means,
    repair_counts,
)
from railtidy.plans.standardization import (
    distinct_reports,
    drop_incomplete_reports,
    cast_report_columns,
    with_features,
)
from railtidy.plans.stations import resolve_stations
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.filesystem import require_disjoint_paths
from railtidy.sources.scratch import resolve_output_dir, stage, store
from railtidy.sources.sinks import write_cleaned
from railtidy.sources.tables import read_raw_reports, get_table_path

CLEANED_DATASET = "cleaned_dataset"
TYPED_REPORTS = "typed_reports"
STRICTER_THRESHOLD = 90


def prepare_reports(raw: DataFrame, flag_columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate, drop reports missing identifiers and cast columns, ahead of station resolution.

    Each boolean column in ``flag_columns`` is true for a report if it is true for any duplicate.
    """
    return cast_report_columns(
        add_projection_barrier(
            drop_incomplete_reports(distinct_reports(raw, flag_columns))
        ),
        flag_columns,
    )


def drop_trace_columns(traced_df: DataFrame) -> DataFrame:
    """Drop the imputation flags and repair trace columns."""
    return traced_df.drop(*FILL_FLAGS, *(rule.trace for rule in COUNT_RULES))


@dataclass
class CleaningRun:
    """The lazily built stages of a cleaning run.

    ``typed`` is read several times, so it should be materialized output of :func:`prepare_reports`.
    """

    typed: DataFrame
    settings: Settings = DEFAULTS

    @cached_property
    def stations(self) -> EntityResolution:
        return resolve_stations(self.typed, self.settings)

    @cached_property
    def recovered(self) -> DataFrame:
        """The reports with canonical station names, imputed delay means and imputation flags."""
        resolved_df = self.stations.rewrite(self.typed)
        # The repairs scan these rows more than once, so stage them if recomputing needs a shuffle.
        is_broadcastable = self.stations.names.fits_broadcast
        return impute_delay_means(
            resolved_df if is_broadcastable else stage(resolved_df, "merged")
        )

    @cached_property
    def traced(self) -> DataFrame:
        """The cleaned reports, including the flag and trace columns that the audit aggregates."""
        return with_features(repair_counts(self.recovered))

    @property
    def clean(self) -> DataFrame:
        return drop_trace_columns(self.traced)


def start_cleaning(raw: DataFrame, settings: Settings = DEFAULTS) -> CleaningRun:
    """Deduplicate, cast and stage an export, and return a run over the staged reports."""
    return CleaningRun(stage(prepare_reports(raw), "typed"), settings)


def start_extended_cleaning(
    raw: DataFrame, appended_df: DataFrame, settings: Settings = DEFAULTS
) -> tuple[CleaningRun, CleaningRun]:
    """Return two cleaning runs: one for ``raw`` alone and one that includes ``appended_df``.

    Shared reports are deduplicated and cast only once. From station resolution onward, each run
    processes only its own rows.
    """
    combined_df = assign(raw, {"_in_export": "true"}).unionByName(
        assign(appended_df, {"_in_export": "false"}), allowMissingColumns=True
    )
    typed_df = stage(prepare_reports(combined_df, ["_in_export"]), "typed")
    original_df = select_columns(typed_df.filter("_in_export"), raw.columns)
    return CleaningRun(original_df, settings), CleaningRun(
        typed_df.drop("_in_export"), settings
    )


def resolve_cleaning_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Resolve the cleaning output directory and check that it does not overlap the raw export."""
    output_dir = resolve_output_dir(spark, output_dir, "cleaning")
    require_disjoint_paths(
        spark, get_table_path(data_dir, "route_months_raw"), output_dir
    )
    return output_dir


def clean_route_months(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the raw export and overwrite ``<output_dir>/cleaned_dataset`` with the result."""
    output_dir = resolve_cleaning_dir(spark, data_dir, output_dir)
    run = start_cleaning(read_raw_reports(spark, data_dir), settings)
    write_cleaned(run.clean, f"{output_dir}/{CLEANED_DATASET}")
    return run.clean


def clean_from_station_step(
    spark: SparkSession, output_dir: str, settings: Settings
) -> DataFrame:
    """Resume from the typed reports stored in ``output_dir`` and overwrite its cleaned dataset."""
    run = CleaningRun(spark.read.parquet(f"{output_dir}/{TYPED_REPORTS}"), settings)
    write_cleaned(run.clean, f"{output_dir}/{CLEANED_DATASET}")
    return run.clean


def rerun_stricter_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    stricter: int = STRICTER_THRESHOLD,
) -> DataFrame:
    """Clean with ``settings``, then rerun from station resolution with a stricter match threshold.

    Use this to undo false-positive station merges. The rerun reads only
    ``<output_dir>/typed_reports``, so it sees the original spellings and counts and avoids
    repeating deduplication.
    """
    output_dir = resolve_cleaning_dir(spark, data_dir, output_dir)
    store(
        prepare_reports(read_raw_reports(spark, data_dir)),
        f"{output_dir}/{TYPED_REPORTS}",
    )
    clean_from_station_step(spark, output_dir, settings)
    return clean_from_station_step(
        spark, output_dir, replace(settings, threshold=stricter)
    )


def worst_stations_from_raw(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten departure stations by mean arrival delay, after station resolution.

    Count repairs do not affect delays, so they are skipped, and unused columns are pruned. The date
    column is kept so that an unparseable date fails this job as it would any cleaning run.
    """
    imputed_df = impute_delay_means(prepare_reports(read_raw_reports(spark, data_dir)))
    reports_df = stage(
        project(
            imputed_df, ["report_date", *schema.ROUTE_COLUMNS, schema.ARRIVAL_DELAY]
        ),
        "delays",
    )
    resolved_df = resolve_stations(reports_df, settings).rewrite(
        assign(reports_df, {"written_as": "dep_station"})
    )
    ranked_df = top_groups_by_mean(
        resolved_df,
        "dep_station",
        schema.ARRIVAL_DELAY,
        n_spellings="count(DISTINCT written_as)",
    )
    return ranked_df.selectExpr(
        "dep_station", "place", "mean AS mean_delay", "n_values", "n_spellings"
    )
