"""DuckDB SQL for data profiling and validation rules."""

from __future__ import annotations

from railtidy.plans.quality import KEY_MEASURES
from railtidy.plans.repairs_sql import repair_counts_query
from railtidy.plans.standardization_sql import (
    DISTINCT_REPORTS,
    REPORTS_WITH_FEATURES,
    REPORTS_WITH_REQUIRED_FIELDS,
    TYPED_REPORTS,
    expand_per_column,
    features_query,
    union_per_column,
    strip,
)
from railtidy.schema import (
    CAUSE_COLUMNS,
    CLEAN_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    RATE_COLUMNS,
    RAW_COLUMNS,
    REPORT_COLUMNS,
)

VIOLATION_CONDITIONS = {
    "cancellation_rate_in_0_1": "cancellation_rate NOT BETWEEN 0 AND 1",
    "punctuality_rate_in_0_1": "punctuality_rate NOT BETWEEN 0 AND 1",
    "no_negative_scheduled": "scheduled < 0",
    "hierarchy_15min_30min": "gt30 > gt15",
    "hierarchy_30min_60min": "gt60 > gt30",
    "pct_delay_sum_le_105": f"{expand_per_column('coalesce(#, 0)', CAUSE_COLUMNS, ' + ')} > 105",
    "date_range_sane": "report_date IS NULL OR year(report_date) NOT BETWEEN 2015 AND 2026",
    "service_only_2_values": "service NOT IN ('NATIONAL', 'INTERNATIONAL')",
    "no_fully_null_rows": expand_per_column("# IS NULL", REPORT_COLUMNS, " AND "),
}


def verdicts(reports_query: str) -> str:
    """Build a query with one row per report and rule, adding ``rule_name`` and ``offends``."""
    return f"""
        SELECT *, unnest({list(VIOLATION_CONDITIONS)}) AS rule_name,
            unnest([{expand_per_column("coalesce(#, false)", VIOLATION_CONDITIONS.values())}]) AS offends
        FROM ({reports_query})"""


def _rule_results_query(table: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{rule_name}' AS rule_name, (count(*) = 0)::INT AS passed, count(*) AS violations
        FROM {table} WHERE {condition}"""
        for rule_name, condition in VIOLATION_CONDITIONS.items()
    )


def missingness_query(table: str) -> str:
    return f"""
        SELECT count(*) AS initial_rows, 26::BIGINT AS initial_columns,
            {expand_per_column("count(*) FILTER (# IS NULL)", RAW_COLUMNS, " + ")} AS initial_null_total,
            count(*) FILTER ({expand_per_column("# IS NOT NULL", RAW_COLUMNS, " AND ")}) AS perfect_rows,
            initial_rows - perfect_rows AS rows_lost_if_strict_dropna,
            {expand_per_column("(count(#) = count(*))::BIGINT", RAW_COLUMNS, " + ")} AS perfect_columns,
            26 - perfect_columns AS cols_lost_if_strict_dropna
        FROM {table}"""


def _completeness_query(table: str) -> str:
    column_template = f"""
        SELECT '#' AS column_name, count(#) AS n_filled,
            n_filled / nullif(count(*), 0) AS completeness
        FROM {table}"""
    return f"""
        SELECT *, avg(completeness) OVER () AS overall_completeness
        FROM ({union_per_column(column_template, CLEAN_COLUMNS)})"""


def _summary_stats_query(table: str) -> str:
    return union_per_column(
        f"""
        SELECT '#' AS column_name, count(#) AS n, avg(#) AS mean, stddev_samp(#) AS std,
            min(#) AS min_value, quantile_cont(#, 0.25) AS p25, median(#) AS median,
            quantile_cont(#, 0.75) AS p75, max(#) AS max_value
        FROM {table} HAVING n > 0""",
        KEY_MEASURES,
    )


def _outlier_rates_query(table: str) -> str:
    return union_per_column(
        f"""
        SELECT '#' AS column_name, count(*) FILTER (abs(# - mean) > 3 * std) AS n_outliers,
            n_outliers / count(*) AS outlier_rate, outlier_rate > 0.05 AS needs_attention
        FROM (SELECT #, avg(#) OVER () AS mean, stddev_samp(#) OVER () AS std FROM {table})
        HAVING count(#) >= 10 AND count(DISTINCT #) > 1""",
        MEASURE_COLUMNS + RATE_COLUMNS,
    )


def quality_metrics_query(table: str) -> str:
    return f"""
        WITH shares AS MATERIALIZED ({_completeness_query(table)}),
            rules AS MATERIALIZED ({_rule_results_query(table)})
        SELECT 'quality_score' AS category, 'overall_completeness' AS metric,
            avg(completeness) AS value_num FROM shares
        UNION ALL
        SELECT 'completeness_per_column', 'completeness__' || column_name, completeness FROM shares
        UNION ALL
        SELECT 'numeric_distribution', 'dist__' || column_name || '__'
                || unnest(['n', 'mean', 'std', 'min', 'p25', 'median', 'p75', 'max']),
            unnest([n, mean, std, min_value, p25, median, p75, max_value])
        FROM ({_summary_stats_query(table)})
        UNION ALL
        SELECT 'outlier_analysis', 'outlier_rate__' || column_name, outlier_rate
        FROM ({_outlier_rates_query(table)})
        UNION ALL SELECT 'validity_checks', 'validity__' || rule_name, passed FROM rules
        UNION ALL SELECT 'validity_checks', 'validity_checks_passed', sum(passed) FROM rules
        UNION ALL SELECT 'validity_checks', 'validity_checks_total', 9"""


_REPORTS_CTE = f"WITH reports AS MATERIALIZED ({REPORTS_WITH_FEATURES})"

MISSINGNESS = missingness_query("route_months_raw")
RULE_RESULTS = f"{_REPORTS_CTE} {_rule_results_query('reports')}"
COLUMN_COMPLETENESS = f"{_REPORTS_CTE} {_completeness_query('reports')}"
MEASURE_SUMMARY_STATS = f"{_REPORTS_CTE} {_summary_stats_query('reports')}"
OUTLIER_RATES = f"{_REPORTS_CTE} {_outlier_rates_query('reports')}"
QUALITY_METRICS = f"{_REPORTS_CTE} FROM ({quality_metrics_query('reports')})"

DUPLICATE_RATE = f"""
    SELECT count(*) AS n_rows, (SELECT count(*) FROM ({DISTINCT_REPORTS})) AS n_distinct,
        n_rows - (SELECT count(*) FROM ({DISTINCT_REPORTS})) AS n_duplicates,
        1 - (SELECT count(*) FROM ({DISTINCT_REPORTS})) / nullif(n_rows, 0) AS duplicate_share
    FROM route_months_raw"""

DISTINCT_COUNTS = union_per_column(
    "SELECT '#' AS column_name, count(DISTINCT #) AS n_distinct FROM route_months_raw",
    RAW_COLUMNS,
)

LABEL_COUNTS = union_per_column(
    f"""
    SELECT '#' AS column_name, count(DISTINCT #) AS n_stored,
        count(DISTINCT upper({strip("#")})) AS n_normalized
    FROM ({REPORTS_WITH_REQUIRED_FIELDS})""",
    LABEL_COLUMNS,
)

CALENDAR_COUNTS = _REPORTS_CTE + union_per_column(
    """
    SELECT '#' AS feature, #::VARCHAR AS feature_value, count(*) AS n_rows
    FROM reports WHERE report_date IS NOT NULL GROUP BY #""",
    ("year", "month", "season"),
)

_RATE_RANGE_TEMPLATE = (
    "min(#_rate) AS #_min, avg(#_rate) AS #_mean, max(#_rate) AS #_max"
)

DATE_AND_RATE_RANGES = f"""
    SELECT min(report_date) AS first_date, max(report_date) AS last_date,
        {expand_per_column(_RATE_RANGE_TEMPLATE, ("cancellation", "punctuality"))}
    FROM ({REPORTS_WITH_FEATURES})"""

COMPLETENESS_EXTREMES = f"""
    SELECT side,
        row_number() OVER (PARTITION BY side ORDER BY n_filled * sign, column_name)::INT AS place,
        column_name, completeness
    FROM (
        SELECT *, unnest(['least', 'most']) AS side, unnest([1, -1]) AS sign
        FROM ({COLUMN_COMPLETENESS}))
    QUALIFY place <= 5"""

REMAINING_VIOLATIONS = f"""
    SELECT report_id, rule_name, earlier.offends AS offended_before
    FROM ({verdicts(features_query(repair_counts_query(TYPED_REPORTS)))}) later
        JOIN ({verdicts(REPORTS_WITH_FEATURES)}) earlier USING (report_id, rule_name)
    WHERE later.offends"""
