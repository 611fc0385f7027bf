"""Queries over the archive of past cleaning runs and their audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtidy.functions.numbers import parse_number
from railtidy.functions.sql import case_when
from railtidy.operators.frames import aggregate, explode_rows, assign, project
from railtidy.operators.lookup import Lookup
from railtidy.operators.ordering import with_lag
from railtidy.sources.tables import read_table

_COMPARISON_KEY = ("run_id", "dataset_name", "previous_run_id")


def count_entries(entries: DataFrame) -> DataFrame:
    """Count each run's entries by category and in total, deduplicating reloaded entries."""
    deduplicated = project(entries, ["run_id", "entry_no", "category"]).distinct()
    counts = aggregate(deduplicated, ["run_id", "category"], {"n_entries": "count(*)"})
    return assign(counts, {"run_entries": "sum(n_entries) OVER (PARTITION BY run_id)"})


def ledger_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries of each archived report by category, to identify incomplete reports."""
    return count_entries(read_table(spark, data_dir, "audit_entries"))


def compare_runs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each run's metrics with those of the previous run on the same dataset.

    Each entry is joined to the comparisons its run belongs to (at most two), and a single
    aggregation then pivots both sides into one row. If a metric repeats, its first entry is used.
    """
    run_pairs = with_lag(
        runs, ["dataset_name"], ["finished_at", "run_id"], "run_id", "previous_run_id"
    ).filter("previous_run_id IS NOT NULL")
    comparison_sides = explode_rows(
        run_pairs,
        [
            {"source_run": "run_id", "is_current": "true"},
            {"source_run": "previous_run_id", "is_current": "false"},
        ],
        _COMPARISON_KEY,
    )
    metric_values = project(
        entries.filter("metric != 'column_dropped'"),
        ["entry_no", "metric"],
        {"source_run": "run_id", "number": parse_number("metric_value")},
    )
    pivoted = aggregate(
        Lookup.of(comparison_sides).join_to(metric_values, ["source_run"], "inner"),
        [*_COMPARISON_KEY, "metric"],
        {
            "previous_value": "min_by(number, entry_no) FILTER (WHERE NOT is_current)",
            "current_value": "min_by(number, entry_no) FILTER (WHERE is_current)",
            "only_current": "bool_and(is_current)",
            "only_previous": "bool_and(NOT is_current)",
        },
    )
    status = case_when(
        [
            ("only_current", "'added'"),
            ("only_previous", "'removed'"),
            ("current_value <=> previous_value", "'same'"),
            ("true", "'changed'"),
        ]
    )
    return project(
        pivoted,
        [
            "run_id",
            "metric",
            "dataset_name",
            "previous_run_id",
            "previous_value",
            "current_value",
        ],
        {"delta": "current_value - previous_value", "status": status},
    )


def compare_audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-metric changes between consecutive archived runs of each dataset."""
    runs, entries = (
        read_table(spark, data_dir, name) for name in ("audit_runs", "audit_entries")
    )
    return compare_runs(runs, entries)
