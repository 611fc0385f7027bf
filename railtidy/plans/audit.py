"""Audit trail of a cleaning run: input metrics, changes made by each step and output metrics.

Auditing does not rerun the cleaning. The run adds flag and trace columns to its rows, which are
aggregated with the raw export's statistics into a single metrics row (``figures``). Each ledger
entry is a SQL expression over that row.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.dates import parse_date
from railtidy.functions.sql import all_not_null, literal, quoted, sum_of
from railtidy.functions.text import KeyRules
from railtidy.operators import profiling, validation
from railtidy.operators.frames import (
    aggregate,
    explode_rows,
    assign,
    project,
    merge_summaries,
    union_all,
)
from railtidy.operators.ledger import LedgerEntry, format_ledger, build_table_ledger
from railtidy.operators.recovery import filled_flag
from railtidy.operators.repair import original_value_expr
from railtidy.plans.cleaning import (
    CLEANED_DATASET,
    CleaningRun,
    resolve_cleaning_dir,
    start_cleaning,
    start_extended_cleaning,
    drop_trace_columns,
)
from railtidy.plans.quality import (
    build_profile_aggregates,
    build_quality_metrics,
    build_validation_rules,
)
from railtidy.plans.repairs import COUNT_RULES, FILL_FLAGS, impute_delay_means
from railtidy.plans.standardization import (
    distinct_reports,
    drop_incomplete_reports,
    cast_report_columns,
    drop_comment_columns,
)
from railtidy.plans.stations import summarize_clusters, resolve_stations
from railtidy.session import run_concurrently
from railtidy.settings import DEFAULTS, Settings, ValidityLimits
from railtidy.sources.scratch import checkpoint, resolve_output_dir, stage
from railtidy.sources.sinks import write_audit_report, write_cleaned
from railtidy.sources.tables import read_raw_reports, read_table

CLEANING_REPORT = "cleaning_report"

# Stricter settings that also normalize accents and hyphens, and accept regional services.
REGIONAL_SETTINGS = Settings(
    threshold=85,
    key_rules=KeyRules(
        look_alikes={
            **DEFAULTS.key_rules.look_alikes,
            **dict(zip("0ÉÈÂÔÜÎ-", "OEEAOUI ")),
        },
        ignored_characters="'`",
        abbreviations={"SAINT ": "ST "},
        placeholders=(*DEFAULTS.key_rules.placeholders, "O", "?"),
    ),
    limits=ValidityLimits(
        first_date=datetime.date(2018, 1, 1),
        last_date=datetime.date(2027, 12, 31),
        max_cause_total=101,
        services=(*DEFAULTS.limits.services, "RÉGIONAL"),
    ),
)

# Audit report categories, in pipeline order.
CATEGORIES = (
    "initial_state",
    "initial_null_per_column",
    "cleaning",
    "station_clustering",
    "data_recovery",
    "recovery_summary",
    "pipeline_summary",
    "data_correction",
    "quality_score",
    "completeness_per_column",
    "numeric_distribution",
    "outlier_analysis",
    "validity_checks",
    "pipeline_effectiveness",
    "final_state",
)

_RAW_NULLS_PREFIX = "initial_null__"

_INITIAL_REASONS = {
    "initial_rows": "Rows as loaded",
    "initial_columns": "Columns as loaded",
    "initial_null_total": "Empty cells as loaded",
    "perfect_rows": "Rows in which every cell is filled",
    "rows_lost_if_strict_dropna": "Rows that would go if only complete ones were kept",
    "perfect_columns": "Columns in which every cell is filled",
    "cols_lost_if_strict_dropna": "Columns that would go if only complete ones were kept",
}
_STATION_REASONS = {
    "stationclusters_total": "Stations left after merging similar names",
    "stationclusters_with_merge": "Stations that were written in more than one way",
    "station_variants_merged": "Keys that took the name of another key",
    "station_fuzzy_threshold": "Score from which two keys count as one station",
    "station_columns_processed": "Columns recognised as holding station names",
}
_REPAIR_REASONS = {
    "negative": "Counts below zero, set to their route's median",
    "count_vs_scheduled": "Counts above the scheduled trains, set to their route's median",
    "delay_hierarchy": "Counts above that of a shorter delay, set to their route's median",
}


def compute_run_metrics(
    raw: DataFrame, run: CleaningRun, traced_df: DataFrame
) -> DataFrame:
    """Compute a single row of all audit metrics, scanning ``raw`` and ``traced_df`` once each.

    ``traced_df`` is ``run.traced`` or a copy of it.
    """
    raw_aggs = profiling.missingness_aggregates(raw.columns) | {
        f"{_RAW_NULLS_PREFIX}{column}": profiling.null_count_expr(column)
        for column in raw.columns
    }
    # The retained rows are already distinct, so only the rejected rows need deduplicating here.
    report_struct = (
        f"struct({', '.join(map(quoted, drop_comment_columns(raw).columns))})"
    )
    rejected_expr = (
        f"if({all_not_null(schema.REQUIRED_COLUMNS)}, NULL, {report_struct})"
    )
    raw_aggs["rows_dropped_critical_nan"] = f"count(DISTINCT {rejected_expr})"

    final_columns = [*run.typed.columns, *schema.FEATURE_COLUMNS]
    clean_aggs = {
        "final_rows": "count(*)",
        "final_columns": str(len(final_columns)),
        "final_null_total": profiling.total_nulls_expr(final_columns),
        "null_post_recovery": sum_of(
            f"count(*) - count({original_value_expr(column, COUNT_RULES)})"
            for column in run.typed.columns
        ),
    }
    for column in schema.DELAY_MEAN_COLUMNS:
        clean_aggs[f"values_filled_{column}"] = f"count_if({filled_flag(column)})"
    for name in _REPAIR_REASONS:
        trace_counts = (
            f"count({rule.trace})" for rule in COUNT_RULES if rule.name == name
        )
        clean_aggs[f"values_fixed_{name}"] = sum_of(trace_counts)

    return merge_summaries(
        aggregate(raw, [], raw_aggs),
        summarize_clusters(
            run.stations.members, run.settings.threshold, len(run.stations.columns)
        ),
        aggregate(
            traced_df,
            [],
            clean_aggs
            | build_profile_aggregates(drop_trace_columns(traced_df), run.settings),
        ),
    )


def _get_raw_columns(figures: DataFrame) -> list[str]:
    return [
        c.removeprefix(_RAW_NULLS_PREFIX)
        for c in figures.columns
        if c.startswith(_RAW_NULLS_PREFIX)
    ]


def _build_metric_entry(category: str, name: str, reason: str) -> LedgerEntry:
    """Build a ledger entry that reports the metric column ``name``."""
    return LedgerEntry(category, name, quoted(name), reason)


_DUPLICATE_COUNT_EXPR = "(initial_rows - rows_dropped_critical_nan - final_rows)"
_FILLED_COUNT_EXPR = sum_of(
    f"values_filled_{column}" for column in schema.DELAY_MEAN_COLUMNS
)
_FIXED_COUNT_EXPR = sum_of(f"values_fixed_{name}" for name in _REPAIR_REASONS)


def _build_state_entries(raw_columns: Sequence[str]) -> list[LedgerEntry]:
    """Build the entries for the raw input statistics and the station clustering results."""
    return [
        *(
            _build_metric_entry("initial_state", *item)
            for item in _INITIAL_REASONS.items()
        ),
        *(
            _build_metric_entry(
                "initial_null_per_column",
                _RAW_NULLS_PREFIX + c,
                f"Empty cells of {c} as loaded",
            )
            for c in raw_columns
        ),
        *(
            _build_metric_entry("station_clustering", *item)
            for item in _STATION_REASONS.items()
        ),
    ]


def _build_change_entries(raw_columns: Sequence[str]) -> list[LedgerEntry]:
    """Build the entries for dropped columns and rows, and for imputed or repaired values."""
    comment_columns = [
        column for column in raw_columns if schema.is_comment_column(column)
    ]
    cleaning_entry = partial(LedgerEntry, "cleaning")
    return [
        *(
            cleaning_entry("column_dropped", "NULL", "Holds free text", text=c)
            for c in comment_columns
        ),
        cleaning_entry(
            "columns_dropped_total",
            str(len(comment_columns)),
            "Free-text columns left out",
        ),
        cleaning_entry(
            "rows_dropped_duplicates",
            _DUPLICATE_COUNT_EXPR,
            "Surplus copies of a report",
        ),
        _build_metric_entry(
            "cleaning", "rows_dropped_critical_nan", "Reports that lack an identifier"
        ),
        *(
            _build_metric_entry(
                "data_recovery",
                f"values_filled_{c}",
                f"Gaps in {c} worked out from their row",
            )
            for c in schema.DELAY_MEAN_COLUMNS
        ),
        *(
            _build_metric_entry("data_correction", f"values_fixed_{name}", reason)
            for name, reason in _REPAIR_REASONS.items()
        ),
    ]


def _build_summary_entries() -> list[LedgerEntry]:
    """Build the entries for null recovery, row retention, correction rate and output shape."""
    recovery_entry = partial(LedgerEntry, "recovery_summary")
    retention_entry = partial(LedgerEntry, "pipeline_summary")
    effectiveness_entry = partial(LedgerEntry, "pipeline_effectiveness")
    recovery_rate_args = (
        f"{_FILLED_COUNT_EXPR} / greatest(initial_null_total, 1)",
        "Filled per empty cell loaded",
        4,
    )
    correction_rate = f"try_divide({_FIXED_COUNT_EXPR}, final_rows * final_columns)"

    def build_ratio_entry(metric: str, count_expr: str, outcome: str) -> LedgerEntry:
        return retention_entry(
            metric,
            f"try_divide({count_expr}, initial_rows)",
            f"Share of rows {outcome}",
            4,
        )

    return [
        _build_metric_entry(
            "recovery_summary",
            "null_post_recovery",
            "Empty cells left before the repairs",
        ),
        recovery_entry(
            "null_recovered_algebraic",
            _FILLED_COUNT_EXPR,
            "Delay means worked out from their row",
        ),
        recovery_entry("algebraic_recovery_rate", *recovery_rate_args),
        build_ratio_entry("row_retention_rate", "final_rows", "kept"),
        build_ratio_entry(
            "pct_rows_lost_dedup", _DUPLICATE_COUNT_EXPR, "dropped as copies"
        ),
        build_ratio_entry(
            "pct_rows_lost_critical_nan",
            "rows_dropped_critical_nan",
            "without an identifier",
        ),
        retention_entry(
            "cols_added_feature_eng",
            str(len(schema.FEATURE_COLUMNS)),
            "Derived columns",
        ),
        effectiveness_entry(
            "total_corrections",
            _FIXED_COUNT_EXPR,
            "Cells replaced by the three repairs",
        ),
        effectiveness_entry(
            "total_recovered_cells",
            _FILLED_COUNT_EXPR,
            "Cells filled in the four delay means",
        ),
        effectiveness_entry(
            "correction_rate_per_cell", correction_rate, "Repairs per cleaned cell", 6
        ),
        effectiveness_entry("recovery_vs_initial_null", *recovery_rate_args),
        _build_metric_entry(
            "final_state", "final_rows", "Rows of the cleaned data set"
        ),
        _build_metric_entry(
            "final_state", "final_columns", "Columns of the cleaned data set"
        ),
        _build_metric_entry(
            "final_state", "final_null_total", "Empty cells that nothing could fill"
        ),
        LedgerEntry(
            "final_state",
            "total_rows_removed",
            "initial_rows - final_rows",
            "Rows dropped",
        ),
    ]


def build_audit_report(figures: DataFrame, clean: DataFrame) -> DataFrame:
    """Build the full audit ledger from a run's metrics row and its materialized cleaned rows."""
    raw_columns = _get_raw_columns(figures)
    entries = [
        *_build_state_entries(raw_columns),
        *_build_change_entries(raw_columns),
        *_build_summary_entries(),
    ]
    figures = checkpoint(figures)
    (profile,) = figures.collect()
    jobs = [
        lambda: checkpoint(build_table_ledger(figures, entries)),
        lambda: build_quality_metrics(clean, profile),
    ]
    return union_all(run_concurrently(clean.sparkSession, jobs))


def publish_report(figures: DataFrame, clean: DataFrame, path: str) -> DataFrame:
    """Write the ledger to ``path``, rounded and in pipeline order, and return it unrounded."""
    ledger = checkpoint(build_audit_report(figures, clean))
    write_audit_report(format_ledger(ledger, CATEGORIES), path)
    return ledger


def _audit_run(raw: DataFrame, run: CleaningRun, path: str) -> DataFrame:
    traced_df = stage(run.traced, "traced")
    return publish_report(
        compute_run_metrics(raw, run, traced_df), drop_trace_columns(traced_df), path
    )


def audit_cleaning(
    raw: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean an export, write only its audit report to ``path`` and return the ledger."""
    return _audit_run(raw, start_cleaning(raw, settings), path)


def _compute_export_metrics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    raw = read_raw_reports(spark, data_dir)
    run = start_cleaning(raw, settings)
    return compute_run_metrics(raw, run, run.traced)


def change_log(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the changes made by each cleaning step, including values replaced with null."""
    metrics_df = _compute_export_metrics(spark, data_dir, settings)
    return build_table_ledger(
        metrics_df, _build_change_entries(_get_raw_columns(metrics_df))
    ).selectExpr("category", "metric", "value_text", "bigint(value_num) AS value_num")


def cleaning_run_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return 15 summary metrics covering null recovery, retention, corrections and output shape."""
    ledger = build_table_ledger(
        _compute_export_metrics(spark, data_dir, settings), _build_summary_entries()
    )
    return project(ledger, ["category", "metric", "value_num"])


def cleaning_audit_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the export's full audit ledger to ``<output_dir>/cleaning_report`` and return it."""
    path = f"{resolve_output_dir(spark, output_dir, 'audit')}/{CLEANING_REPORT}"
    ledger = audit_cleaning(read_raw_reports(spark, data_dir), path, settings)
    return project(ledger, ["category", "metric", "value_text", "value_num", "reason"])


def clean_with_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = REGIONAL_SETTINGS,
) -> DataFrame:
    """Clean and audit the export with custom settings, listing the rules each report violates.

    The cleaned dataset and audit report are written to ``output_dir``. Rule violations do not fail
    the job.
    """
    output_dir = resolve_cleaning_dir(spark, data_dir, output_dir)
    raw = read_raw_reports(spark, data_dir)
    run = start_cleaning(raw, settings)
    traced_df = stage(run.traced, "traced")
    clean_df = drop_trace_columns(traced_df)
    metrics_df = compute_run_metrics(raw, run, traced_df)
    write_jobs = [
        partial(write_cleaned, clean_df, f"{output_dir}/{CLEANED_DATASET}"),
        partial(
            publish_report, metrics_df, clean_df, f"{output_dir}/{CLEANING_REPORT}"
        ),
    ]
    run_concurrently(spark, write_jobs)
    violations_expr = validation.offended_rules(
        sorted(build_validation_rules(clean_df, settings))
    )
    return assign(clean_df, {"offended_rules": f"array_join({violations_expr}, ',')"})


def retention_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's rows remaining after each step that drops rows."""
    count_aggs = {
        "loaded": "coalesce(sum(n_copies), 0)",
        "different": "count(*)",
        "kept": f"count_if({all_not_null(schema.REQUIRED_COLUMNS)})",
    }
    count_column_by_step = {
        "Raw dataset": "loaded",
        "After deduplication": "different",
        "After critical NaN drop": "kept",
        "Final (cleaned)": "kept",
    }
    rows = (
        {
            "step_no": str(step_no),
            "step_name": literal(name),
            "n_rows": count_column,
            "retained": f"try_divide({count_column}, loaded)",
        }
        for step_no, (name, count_column) in enumerate(
            count_column_by_step.items(), start=1
        )
    )
    occurrences_df = profiling.count_row_occurrences(
        drop_comment_columns(read_raw_reports(spark, data_dir))
    )
    return explode_rows(aggregate(occurrences_df, [], count_aggs), rows)


def null_counts_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column as loaded, after deduplication, and after casting and imputation."""
    raw = read_raw_reports(spark, data_dir)
    deduplicated_df = stage(distinct_reports(raw), "deduplicated")
    typed_df = cast_report_columns(drop_incomplete_reports(deduplicated_df))
    # Skip clustering: it can change a station's name, but never whether the name is null.
    keyed_df = resolve_stations(typed_df).rewrite_as_keys(typed_df)
    stages = {
        "raw": raw,
        "deduplicated": deduplicated_df,
        "recovered": impute_delay_means(keyed_df).drop(*FILL_FLAGS),
    }
    return union_all(
        profiling.null_counts(df).selectExpr(f"{literal(name)} AS stage", "*")
        for name, df in stages.items()
    )


def _compare_audits(
    spark: SparkSession,
    audit_fns: Sequence[Callable[[str], DataFrame]],
    output_dir: str,
) -> DataFrame:
    """Call the old and new audit functions with their report paths and pivot metrics by version."""

    def audit_version(version: str, audit_fn: Callable[[str], DataFrame]) -> DataFrame:
        ledger = audit_fn(f"{output_dir}/{version}/{CLEANING_REPORT}")
        return assign(ledger, {"version": literal(version)})

    versions = ("old", "new")
    ledgers = run_concurrently(
        spark, [partial(audit_version, *item) for item in zip(versions, audit_fns)]
    )
    pivot_aggs = {
        f"{v}_value": f"max(value_num) FILTER (WHERE version = '{v}')" for v in versions
    }
    numeric_df = union_all(ledgers).filter("metric != 'column_dropped'")
    return aggregate(numeric_df, ["metric", "category"], pivot_aggs)


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean two exports independently and return their audit metrics side by side.

    The audit reports are written to ``<output_dir>/old`` and ``<output_dir>/new``.
    """
    audit_fns = [
        partial(audit_cleaning, raw, settings=settings) for raw in (old_df, new_df)
    ]
    return _compare_audits(old_df.sparkSession, audit_fns, output_dir)


def compare_dataset_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the export's audit metrics before and after appending the feed.

    Feed rows with an unparseable date are excluded because they would fail the cleaning run.
    """
    export_df = read_raw_reports(spark, data_dir)
    feed_df = project(
        read_table(spark, data_dir, "route_month_feed"), schema.RAW_COLUMNS
    )
    parseable_df = feed_df.filter(
        f"report_date IS NULL OR {parse_date('report_date')} IS NOT NULL"
    )
    extended_df = export_df.unionByName(parseable_df, allowMissingColumns=True)
    output_dir = resolve_output_dir(spark, output_dir, "versions")
    runs = start_extended_cleaning(export_df, parseable_df, settings)
    audit_fns = [
        partial(_audit_run, *args) for args in zip((export_df, extended_df), runs)
    ]
    return _compare_audits(spark, audit_fns, output_dir)
