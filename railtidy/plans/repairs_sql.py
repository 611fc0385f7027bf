"""DuckDB SQL for imputing delay means and repairing counts."""

from __future__ import annotations

from collections.abc import Sequence

from railtidy.plans.standardization_sql import (
    TYPED_REPORTS,
    expand_per_column,
    finite_or_null_expr,
    union_per_column,
)
from railtidy.schema import (
    COUNT_COLUMNS,
    COUNTS_WITHIN_SCHEDULED,
    DELAY_MEAN_COLUMNS,
    MEASURE_COLUMNS,
)

# The columns that each repair may change.
REPAIRED_COLUMNS = {
    "negative": COUNT_COLUMNS,
    "count_vs_scheduled": COUNTS_WITHIN_SCHEDULED,
    "delay_hierarchy": ("gt30", "gt60"),
}


def recovered(reports_query: str) -> str:
    flag_exprs = """
        coalesce(#_late IS NULL AND #_all IS NOT NULL AND n_# > 0, false) AS #_late_filled,
        #_all IS NULL AND #_late IS NOT NULL AND n_# IS NOT NULL AS #_all_filled"""
    imputation_exprs = f"""
        if(#_late_filled, {finite_or_null_expr("#_all * scheduled / nullif(n_#, 0)")}, #_late) AS #_late,
        if(#_all_filled, {finite_or_null_expr("#_late * n_# / nullif(scheduled, 0)")}, #_all) AS #_all"""
    return f"""
        SELECT * REPLACE ({expand_per_column(imputation_exprs, ("dep", "arr"))})
        FROM (SELECT *, {expand_per_column(flag_exprs, ("dep", "arr"))} FROM ({reports_query}))"""


def _repair_pass_query(
    reports_query: str, repair_name: str, columns: Sequence[str], valid_condition: str
) -> str:
    """Build one repair pass, adding ``old_<repair_name>_<column>`` and ``new_<repair_name>_<column>``."""
    audit_exprs = f"""
        CASE WHEN NOT (# {valid_condition}) THEN # END AS old_{repair_name}_#,
        CASE WHEN dep_station IS NOT NULL AND arr_station IS NOT NULL
            THEN median(#) FILTER (# {valid_condition}) OVER (PARTITION BY dep_station, arr_station)
        END AS new_{repair_name}_#"""
    return f"""
        SELECT * REPLACE ({expand_per_column(f"if(old_{repair_name}_# IS NULL, #, new_{repair_name}_#) AS #", columns)})
        FROM (SELECT *, {expand_per_column(audit_exprs, columns)} FROM ({reports_query}))"""


def _repair_negatives_query(reports_query: str) -> str:
    return _repair_pass_query(reports_query, "negative", COUNT_COLUMNS, ">= 0")


def _repair_schedule_query(reports_query: str) -> str:
    return _repair_pass_query(
        reports_query, "count_vs_scheduled", COUNTS_WITHIN_SCHEDULED, "<= scheduled"
    )


def _repair_hierarchy_query(reports_query: str) -> str:
    first_pass = _repair_pass_query(
        reports_query, "delay_hierarchy", ["gt30"], "<= gt15"
    )
    return _repair_pass_query(first_pass, "delay_hierarchy", ["gt60"], "<= gt30")


def repair_counts_query(reports_query: str) -> str:
    return _repair_hierarchy_query(
        _repair_schedule_query(_repair_negatives_query(reports_query))
    )


def fix_count_expr(repair_name: str) -> str:
    return expand_per_column(
        f"(old_{repair_name}_# IS NOT NULL)::INT", REPAIRED_COLUMNS[repair_name], " + "
    )


IMPUTED_DELAY_MEANS = f"""
    SELECT report_id, {expand_per_column("#", DELAY_MEAN_COLUMNS)}, {expand_per_column("#_filled", DELAY_MEAN_COLUMNS)}
    FROM ({recovered(TYPED_REPORTS)})"""

_ERROR_EXPRS = """
    CASE WHEN n_# > 0 THEN #_all * scheduled / n_# - #_late END AS #_late_error,
    #_late * n_# / nullif(scheduled, 0) - #_all AS #_all_error"""

IMPUTATION_ERRORS = union_per_column(
    f"""
    SELECT '#' AS column_name, count(#_error) AS n_checked, avg(#_error) AS bias,
        avg(abs(#_error)) AS mean_abs_error, max(abs(#_error)) AS max_abs_error
    FROM (SELECT {expand_per_column(_ERROR_EXPRS, ("dep", "arr"))} FROM ({TYPED_REPORTS}))""",
    DELAY_MEAN_COLUMNS,
)

COUNTS_WITHOUT_NEGATIVES = f"""
    SELECT report_id, {expand_per_column("#", COUNT_COLUMNS)}, {fix_count_expr("negative")} AS n_fixed
    FROM ({_repair_negatives_query(TYPED_REPORTS)})"""

COUNTS_WITHIN_SCHEDULE = f"""
    SELECT report_id, scheduled, cancelled, n_dep, n_arr, {fix_count_expr("count_vs_scheduled")} AS n_fixed
    FROM ({_repair_schedule_query(TYPED_REPORTS)})"""

COUNTS_IN_HIERARCHY = f"""
    SELECT report_id, gt15, gt30, gt60, {fix_count_expr("delay_hierarchy")} AS n_fixed
    FROM ({_repair_hierarchy_query(TYPED_REPORTS)})"""

REPAIRED_CELLS = (
    f"WITH repaired AS MATERIALIZED ({repair_counts_query(TYPED_REPORTS)})"
    + " UNION ALL ".join(
        union_per_column(
            f"""
        SELECT report_id, '#' AS column_name, '{repair_name}' AS repair_name,
            old_{repair_name}_# AS old_value, new_{repair_name}_# AS new_value
        FROM repaired WHERE old_{repair_name}_# IS NOT NULL""",
            columns,
        )
        for repair_name, columns in REPAIRED_COLUMNS.items()
    )
)

_STAGE_STATISTICS_TEMPLATE = """
    SELECT '{0}' AS stage, '#' AS column_name, count(#) AS n_values, avg(#) AS mean,
        stddev_samp(#) AS std, min(#) AS min_value, median(#) AS median, max(#) AS max_value
    FROM "{0}" """

DISTRIBUTIONS_BEFORE_AND_AFTER = f"""
    WITH "before" AS ({TYPED_REPORTS}),
        "after" AS MATERIALIZED ({repair_counts_query(recovered(TYPED_REPORTS))})
    {union_per_column(_STAGE_STATISTICS_TEMPLATE.format("before"), COUNT_COLUMNS + DELAY_MEAN_COLUMNS)}
    UNION ALL {union_per_column(_STAGE_STATISTICS_TEMPLATE.format("after"), COUNT_COLUMNS + DELAY_MEAN_COLUMNS)}"""

CONFLICTING_REPORTS = f"""
    SELECT dep_station, arr_station, date_trunc('month', report_date)::DATE AS report_month,
        count(*) AS n_reports, count(DISTINCT [{expand_per_column("#", MEASURE_COLUMNS)}]) AS n_versions,
        min(arr_all) AS min_delay, max(arr_all) AS max_delay
    FROM ({TYPED_REPORTS})
    WHERE dep_station IS NOT NULL AND arr_station IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL HAVING n_versions > 1"""

_WEIGHTED_RATE_TEMPLATE = """
    sum(#) FILTER (scheduled > 0) / sum(scheduled) FILTER (scheduled > 0 AND # IS NOT NULL)"""

ROUTE_SCORECARD = f"""
    SELECT dep_station, arr_station, year(report_date)::INT AS year, count(*) AS n_reports,
        {expand_per_column(_WEIGHTED_RATE_TEMPLATE, ["cancelled"])} AS cancellation_rate,
        1 - {expand_per_column(_WEIGHTED_RATE_TEMPLATE, ["n_arr"])} AS punctuality_rate,
        avg(arr_all) AS mean_delay, count(*) FILTER (arr_all > 30) AS n_severe
    FROM ({repair_counts_query(recovered(TYPED_REPORTS))})
    WHERE dep_station IS NOT NULL AND arr_station IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL"""
