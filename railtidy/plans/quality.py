"""Read-only data profiling and validation checks for report tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from railtidy import schema
from railtidy.functions.sql import literal, quoted
from railtidy.functions.text import normalize_label
from railtidy.operators import profiling, validation
from railtidy.operators.frames import (
    aggregate,
    assign,
    create_literal_df,
    aggregate_per_column,
    project,
    union_all,
)
from railtidy.operators.ledger import LedgerEntry, build_item_ledger, build_table_ledger
from railtidy.operators.selection import find_columns
from railtidy.plans.repairs import repair_counts
from railtidy.plans.standardization import (
    drop_incomplete_reports,
    with_features,
    with_rates,
    drop_comment_columns,
)
from railtidy.session import run_concurrently
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.filesystem import HadoopPath
from railtidy.sources.scratch import checkpoint, resolve_output_dir, store
from railtidy.sources.tables import read_raw_reports, read_typed_reports

logger = logging.getLogger(__name__)

# Measures included in the distribution statistics.
KEY_MEASURES = (
    "scheduled",
    "arr_all",
    "dep_all",
    "arr_late",
    "dep_late",
    "cancellation_rate",
    "punctuality_rate",
    "journey_time",
    "pct_external",
    "pct_infrastructure",
    "pct_traffic",
    "pct_rolling_stock",
)

# Columns with an outlier rate above this threshold are flagged for review.
OUTLIER_WARNING_RATE = 0.05


def _statistic_entry(
    name: str, column: str, description: str, decimals: int = 3
) -> LedgerEntry:
    return LedgerEntry(
        "numeric_distribution",
        "dist__{}__" + name,
        column,
        description + " of {}",
        decimals,
    )


_STATISTICS = (
    _statistic_entry("n", "n", "Number of values", decimals=0),
    _statistic_entry("mean", "mean", "Mean"),
    _statistic_entry("std", "std", "Sample standard deviation"),
    _statistic_entry("min", "min_value", "Least value"),
    _statistic_entry("p25", "p25", "First quartile"),
    _statistic_entry("median", "median", "Median"),
    _statistic_entry("p75", "p75", "Third quartile"),
    _statistic_entry("max", "max_value", "Greatest value"),
)
_OVERALL_COMPLETENESS = LedgerEntry(
    "quality_score",
    "overall_completeness",
    "overall_completeness",
    "Filled share of all cells",
    4,
)
_COLUMN_COMPLETENESS = LedgerEntry(
    "completeness_per_column",
    "completeness__{}",
    "completeness",
    "Filled share of {}",
    4,
)
_OUTLIER_RATE = LedgerEntry(
    "outlier_analysis",
    "outlier_rate__{}",
    "outlier_rate",
    "Share of rows whose {} lies over three standard deviations from the mean",
    4,
)
_RULE_OUTCOME = LedgerEntry(
    "validity_checks", "validity__{}", "passed", "1 if no row offends, else 0"
)
_RULE_TOTALS = (
    LedgerEntry(
        "validity_checks",
        "validity_checks_passed",
        "n_passed",
        "Rules that every row keeps",
    ),
    LedgerEntry(
        "validity_checks", "validity_checks_total", "n_rules", "Rules that were checked"
    ),
)


def build_validation_rules(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> list[validation.ValidationRule]:
    """Build the nine validation rules, or eight if there are no delay cause columns.

    ``reports`` must include both rate columns.
    """
    limits = settings.limits
    cause_columns = find_columns(reports, prefix=schema.CAUSE_PREFIX)
    cause_sum_rule = validation.check_row_sum(
        "pct_delay_sum_le_105", cause_columns, limits.max_cause_total
    )
    report_columns = find_columns(reports, schema.REPORT_COLUMNS)
    return [
        *(
            validation.check_range(f"{rate}_in_0_1", rate, 0, 1)
            for rate in schema.RATE_COLUMNS
        ),
        validation.check_range("no_negative_scheduled", "scheduled", lo=0),
        validation.check_hierarchy("hierarchy_15min_30min", "gt15", "gt30"),
        validation.check_hierarchy("hierarchy_30min_60min", "gt30", "gt60"),
        *([cause_sum_rule] if cause_columns else []),
        validation.check_date_range(
            "date_range_sane", "report_date", limits.first_date, limits.last_date
        ),
        validation.check_domain("service_only_2_values", "service", limits.services),
        validation.check_no_empty_rows("no_fully_null_rows", report_columns),
    ]


def _log_validation_summary(violations: Mapping[str, int]) -> str:
    """Log and return a summary of how many rules passed, given the violation count per rule."""
    failed = {rule: count for rule, count in violations.items() if count}
    summary = (
        f"{len(violations) - len(failed)} of {len(violations)} validity rules passed; "
        f"offending rows: {failed or 'none'}"
    )
    logger.log(logging.WARNING if failed else logging.INFO, summary)
    return summary


def _get_measure_columns(reports: DataFrame) -> list[str]:
    return find_columns(reports, numeric=True, exclude=("year", "month"))


def build_profile_aggregates(reports: DataFrame, settings: Settings) -> dict[str, str]:
    """Build aggregate expressions that compute completeness, moments and validity in one scan."""
    non_null_exprs = (f"{literal(c)}, count({quoted(c)})" for c in reports.columns)
    moment_exprs = (
        f"struct({literal(c)}, {', '.join(profiling.moment_measures(c).values())})"
        for c in _get_measure_columns(reports)
    )
    violation_exprs = (
        f"'{r.name}', count_if({r.offends})"
        for r in build_validation_rules(reports, settings)
    )
    return {
        "n_rows": "count(*)",
        "filled": f"map_entries(map({', '.join(non_null_exprs)}))",
        "moments": f"array({', '.join(moment_exprs)})",
        "violations": f"map_entries(map({', '.join(violation_exprs)}))",
    }


def _build_completeness_metrics(reports: DataFrame, profile: Row) -> DataFrame:
    spark = reports.sparkSession
    n_cells = profile.n_rows * len(profile.filled)
    overall = create_literal_df(
        spark, "n BIGINT", [(sum(n for _, n in profile.filled),)]
    )
    overall = assign(overall, {"overall_completeness": f"try_divide(n, {n_cells})"})
    per_column = create_literal_df(
        spark, "column_name STRING, n BIGINT", profile.filled
    )
    per_column = assign(
        per_column, {"completeness": f"try_divide(n, {profile.n_rows})"}
    )
    return build_table_ledger(overall, [_OVERALL_COMPLETENESS]).union(
        build_item_ledger(
            per_column, "column_name", reports.columns, [_COLUMN_COMPLETENESS]
        )
    )


def _get_moments(reports: DataFrame, profile: Row) -> DataFrame:
    stat_fields = ", ".join(
        f"{name} DOUBLE" for name in ("mean", "std", "min_value", "max_value")
    )
    schema_ddl = f"column_name STRING, n BIGINT, {stat_fields}"
    return create_literal_df(reports.sparkSession, schema_ddl, profile.moments).filter(
        "n > 0"
    )


def _build_distribution_metrics(reports: DataFrame, profile: Row) -> DataFrame:
    summary_stats = profiling.describe_numeric(
        reports, KEY_MEASURES, _get_moments(reports, profile)
    )
    return build_item_ledger(summary_stats, "column_name", KEY_MEASURES, _STATISTICS)


def _build_outlier_metrics(reports: DataFrame, profile: Row) -> DataFrame:
    measure_columns = _get_measure_columns(reports)
    rates = profiling.zscore_outlier_rates(
        reports, measure_columns, moments=_get_moments(reports, profile)
    )
    return checkpoint(
        build_item_ledger(rates, "column_name", measure_columns, [_OUTLIER_RATE])
    )


def _build_validity_metrics(reports: DataFrame, profile: Row) -> DataFrame:
    spark = reports.sparkSession
    violations = dict(profile.violations)
    _log_validation_summary(violations)
    passed = {rule: int(count == 0) for rule, count in violations.items()}
    results = create_literal_df(spark, "rule_name STRING, passed INT", passed.items())
    return build_item_ledger(results, "rule_name", list(passed), [_RULE_OUTCOME]).union(
        build_table_ledger(validation.summarize_validation(results), _RULE_TOTALS)
    )


def build_quality_metrics(reports: DataFrame, profile: Row) -> DataFrame:
    """Build completeness, distribution, outlier and validity metrics for reports with features.

    ``profile`` is the collected result of :func:`build_profile_aggregates`. Quartiles need two
    more scans and outliers need one, so ``reports`` should be a materialized table.
    """
    builders = (
        _build_completeness_metrics,
        _build_distribution_metrics,
        _build_outlier_metrics,
        _build_validity_metrics,
    )
    tasks = [partial(builder, reports, profile) for builder in builders]
    return union_all(run_concurrently(reports.sparkSession, tasks))


def read_featured_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unrepaired typed reports and add features to match the 29-column cleaned schema."""
    return with_features(read_typed_reports(spark, data_dir).drop("report_id"))


def quality_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the data quality metrics for the typed reports."""
    reports = read_featured_reports(spark, data_dir)
    (profile,) = aggregate(
        reports, [], build_profile_aggregates(reports, settings)
    ).collect()
    return project(
        build_quality_metrics(reports, profile), ["category", "metric", "value_num"]
    )


def missingness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the export and the rows or columns that a strict dropna would remove."""
    return profiling.missingness_summary(read_raw_reports(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export's duplicate row count and rate, ignoring comment columns."""
    return profiling.duplicate_summary(
        drop_comment_columns(read_raw_reports(spark, data_dir))
    )


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each column in the export."""
    raw = read_raw_reports(spark, data_dir)
    return profiling.distinct_counts(raw, raw.columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column, for quick profiling of a large export."""
    return profiling.approximate_distinct_counts(read_raw_reports(spark, data_dir))


def label_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct services and stations before and after normalization.

    Reports with a null in a required column are excluded.
    """
    reports = drop_incomplete_reports(read_raw_reports(spark, data_dir))
    raw_labels = profiling.distinct_values(reports, schema.LABEL_COLUMNS)
    label_counts = profiling.count_row_occurrences(
        project(raw_labels, ["column_name"], {"label": normalize_label("value")})
    )

    def build_aggregates(column: str) -> dict[str, str]:
        column_filter = f"FILTER (WHERE column_name = {literal(column)})"
        return {
            "n_stored": f"coalesce(sum(n_copies) {column_filter}, 0)",
            "n_normalized": f"count(*) {column_filter}",
        }

    return aggregate_per_column(label_counts, schema.LABEL_COLUMNS, build_aggregates)


def calendar_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports for each year, month and season present in the data."""
    reports = read_featured_reports(spark, data_dir)
    counts = profiling.distinct_values(reports, ["year", "month", "season"])
    return counts.toDF("feature", "feature_value", "n_rows")


def date_and_rate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report date range and the min, mean and max of each rate."""
    reports = with_rates(read_typed_reports(spark, data_dir))
    ranges = profiling.column_ranges(
        reports, ["report_date", *schema.RATE_COLUMNS], schema.RATE_COLUMNS
    )
    rate_aliases = (column.replace("_rate", "") for column in ranges.columns[2:])
    return ranges.toDF("first_date", "last_date", *rate_aliases)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null fraction of each of the 29 columns and of the whole table."""
    return profiling.completeness(read_featured_reports(spark, data_dir))


def completeness_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least complete and five most complete columns."""
    return profiling.completeness_extremes(read_featured_reports(spark, data_dir))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the key measures."""
    return profiling.describe_numeric(
        with_rates(read_typed_reports(spark, data_dir)), KEY_MEASURES
    )


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all measures in a single scan."""
    return profiling.approximate_quartiles(
        read_typed_reports(spark, data_dir), schema.MEASURE_COLUMNS
    )


def zscore_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of reports with an absolute z-score above 3 for each measure and rate."""
    reports = read_featured_reports(spark, data_dir)
    rates = profiling.zscore_outlier_rates(reports, _get_measure_columns(reports))
    return assign(
        rates, {"needs_attention": f"outlier_rate > {literal(OUTLIER_WARNING_RATE)}"}
    )


def validity_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the nine validation rules on the typed reports and count the violations of each.

    A summary of how many rules passed is logged and written to ``<output_dir>/validity.txt``.
    """
    reports = with_rates(read_typed_reports(spark, data_dir))
    results = checkpoint(
        validation.validate(reports, build_validation_rules(reports, settings))
    )
    summary = _log_validation_summary(
        {row.rule_name: row.violations for row in results.collect()}
    )
    output_dir = resolve_output_dir(spark, output_dir, "validity")
    HadoopPath(spark, f"{output_dir}/validity.txt").write_text(f"{summary}\n")
    return project(results, ["rule_name", "passed", "violations"])


def violations_after_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the rule violations present after all repairs, flagging those that existed before.

    All repaired reports are written to ``<output_dir>/repaired_reports``. Invalid reports are also
    written to ``<output_dir>/reports_for_review``, with the names of the rules they violate.
    """
    output_dir = resolve_output_dir(spark, output_dir, "violations")
    reports = with_rates(read_typed_reports(spark, data_dir))
    violated_rules = validation.offended_rules(
        build_validation_rules(reports, settings)
    )
    before = assign(reports, {"rules_before": violated_rules})
    after = project(
        with_features(repair_counts(before.drop(*schema.RATE_COLUMNS))),
        ["report_id", *schema.CLEAN_COLUMNS, "rules_before"],
        {"rule_names": violated_rules},
    )
    repaired = store(after, f"{output_dir}/repaired_reports")
    invalid_reports = store(
        repaired.filter("size(rule_names) > 0"), f"{output_dir}/reports_for_review"
    )
    violations = invalid_reports.selectExpr(
        "report_id", "rules_before", "explode(rule_names) AS rule_name"
    )
    return violations.selectExpr(
        "report_id",
        "rule_name",
        "array_contains(rules_before, rule_name) AS offended_before",
    )
