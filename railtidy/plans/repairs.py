"""Impute missing delay means and replace invalid train counts with route medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.dates import month_start
from railtidy.functions.sql import literal_list
from railtidy.operators import repair
from railtidy.operators.frames import aggregate, assign, project
from railtidy.operators.profiling import count_row_occurrences, describe_numeric
from railtidy.operators.recovery import (
    MeanIdentity,
    filled_flag,
    recover_means,
    compute_recovery_errors,
)
from railtidy.operators.selection import drop_null_rows
from railtidy.plans.standardization import with_severity
from railtidy.sources.scratch import stage
from railtidy.sources.tables import read_typed_reports

DELAY_IDENTITIES = (
    MeanIdentity("dep_late", "dep_all", n_subset="n_dep", n_total="scheduled"),
    MeanIdentity("arr_late", "arr_all", n_subset="n_arr", n_total="scheduled"),
)
FILL_FLAGS = tuple(map(filled_flag, schema.DELAY_MEAN_COLUMNS))

NEGATIVE_RULES = repair.build_non_negative_rules(schema.COUNT_COLUMNS, "negative")
SCHEDULE_RULES = repair.build_upper_bound_rules(
    schema.COUNTS_WITHIN_SCHEDULED, "scheduled", "count_vs_scheduled"
)
HIERARCHY_RULES = repair.build_hierarchy_rules(
    schema.DELAY_HIERARCHY, "delay_hierarchy"
)
COUNT_RULES = (*NEGATIVE_RULES, *SCHEDULE_RULES, *HIERARCHY_RULES)


def impute_delay_means(reports: DataFrame) -> DataFrame:
    """Impute the four delay means from the same row where possible, and append ``FILL_FLAGS``."""
    return recover_means(reports, DELAY_IDENTITIES)


def repair_counts(reports: DataFrame) -> DataFrame:
    """Repair negative counts, then counts above ``scheduled``, then delay hierarchy violations.

    Only count columns present in ``reports`` are repaired. Each rule's audit columns are appended.
    """
    rules = [rule for rule in COUNT_RULES if rule.column in reports.columns]
    return repair.repair(reports, rules, schema.ROUTE_COLUMNS)


def recover_delay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's delay means after imputation, with flags marking the imputed values."""
    imputed = impute_delay_means(read_typed_reports(spark, data_dir))
    return project(imputed, ["report_id", *schema.DELAY_MEAN_COLUMNS, *FILL_FLAGS])


def recovery_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the imputation error, in minutes, against the reported delay means."""
    return compute_recovery_errors(
        read_typed_reports(spark, data_dir), DELAY_IDENTITIES
    )


def _run_single_repair(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[repair.RepairRule],
    count_columns: Sequence[str],
) -> DataFrame:
    repaired = repair.repair(
        read_typed_reports(spark, data_dir, count_columns), rules, schema.ROUTE_COLUMNS
    )
    return project(
        repaired,
        ["report_id", *count_columns],
        {"n_fixed": repair.repair_count_expr(rules)},
    )


def repair_negative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's seven counts, with negative values replaced by the route median."""
    return _run_single_repair(spark, data_dir, NEGATIVE_RULES, schema.COUNT_COLUMNS)


def repair_counts_over_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's cancelled and delayed counts, repairing any above ``scheduled``."""
    count_columns = ("scheduled", *schema.COUNTS_WITHIN_SCHEDULED)
    return _run_single_repair(spark, data_dir, SCHEDULE_RULES, count_columns)


def repair_delay_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's delay counts, repairing violations of ``gt15 >= gt30 >= gt60``."""
    return _run_single_repair(spark, data_dir, HIERARCHY_RULES, schema.DELAY_HIERARCHY)


def repair_cell_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of the cells replaced by the three repairs, with old and new values."""
    repaired = repair_counts(read_typed_reports(spark, data_dir, schema.COUNT_COLUMNS))
    return repair.list_repaired_cells(repaired, COUNT_RULES, ["report_id"])


def approx_median_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each negative count with its replacement: the approximate median of its route's valid counts."""
    reports = read_typed_reports(spark, data_dir, schema.COUNT_COLUMNS)
    return repair.approximate_negative_repairs(
        reports, schema.COUNT_COLUMNS, schema.ROUTE_COLUMNS, ["report_id"]
    )


def repair_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts and delay means before and after cleaning to detect distribution shift."""
    columns = (*schema.COUNT_COLUMNS, *schema.DELAY_MEAN_COLUMNS)
    before_aliases = {f"before {column}": column for column in columns}
    after_aliases = {f"after {column}": column for column in columns}
    reports = assign(read_typed_reports(spark, data_dir, columns), before_aliases)
    comparison = stage(
        project(
            repair_counts(impute_delay_means(reports)), before_aliases, after_aliases
        ),
        "shift",
    )
    column_names_df = spark.range(1).selectExpr(
        f"explode(array({literal_list(comparison.columns)})) AS column_name"
    )
    return column_names_df.join(
        describe_numeric(comparison, comparison.columns), "column_name", "left"
    ).selectExpr(
        "split_part(column_name, ' ', 1) AS stage",
        "split_part(column_name, ' ', 2) AS column_name",
        "coalesce(n, 0) AS n_values",
        *("mean", "std", "min_value", "median", "max_value"),
    )


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route-month keys with conflicting measures, which deduplication does not resolve."""
    key_columns = [*schema.ROUTE_COLUMNS, "report_month"]
    reports = project(
        read_typed_reports(spark, data_dir),
        [*schema.ROUTE_COLUMNS, *schema.MEASURE_COLUMNS],
        {"report_month": month_start("report_date")},
    )
    aggregates = {
        "n_reports": "sum(n_copies)",
        "n_versions": "count(*)",
        "min_delay": "min(arr_all)",
        "max_delay": "max(arr_all)",
    }
    versions = count_row_occurrences(drop_null_rows(reports, key_columns))
    return aggregate(versions, key_columns, aggregates).filter("n_versions > 1")


def _share_of_scheduled_expr(count_column: str) -> str:
    valid_filter = f"FILTER (WHERE {count_column} IS NOT NULL AND scheduled > 0)"
    return (
        f"try_divide(sum({count_column}) {valid_filter}, sum(scheduled) {valid_filter})"
    )


def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by route and year. Rates use repaired counts, weighted by scheduled trains."""
    input_columns = ("scheduled", "cancelled", "n_arr", schema.ARRIVAL_DELAY)
    imputed = impute_delay_means(
        drop_null_rows(read_typed_reports(spark, data_dir), schema.ROUTE_COLUMNS)
    )
    # Reports with a null date are excluded from the yearly metrics but still count towards route medians.
    repaired = repair_counts(
        project(
            imputed,
            [*schema.ROUTE_COLUMNS, *input_columns],
            {"year": "year(report_date)"},
        )
    )
    aggregates = {
        "n_reports": "count(*)",
        "cancellation_rate": _share_of_scheduled_expr("cancelled"),
        "punctuality_rate": f"1 - {_share_of_scheduled_expr('n_arr')}",
        "mean_delay": "avg(arr_all)",
        "n_severe": "count_if(delay_category = 'severe')",
    }
    dated_reports = with_severity(repaired.filter("year IS NOT NULL"))
    return aggregate(dated_reports, [*schema.ROUTE_COLUMNS, "year"], aggregates)
