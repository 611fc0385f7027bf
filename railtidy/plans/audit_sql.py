"""DuckDB SQL for the audit trail. Each pipeline stage is a CTE whose rows are counted directly."""

from __future__ import annotations

from railtidy.plans.cleaning_sql import build_stage_ctes
from railtidy.plans.quality_sql import (
    VIOLATION_CONDITIONS,
    missingness_query,
    quality_metrics_query,
)
from railtidy.plans.repairs_sql import REPAIRED_COLUMNS, fix_count_expr
from railtidy.plans.standardization_sql import (
    DISTINCT_REPORTS,
    HAS_REQUIRED_FIELDS,
    RAW_REPORTS,
    WHITESPACE_PATTERN,
    date,
    expand_per_column,
    union_per_column,
)
from railtidy.plans.stations_sql import cluster_stats_query
from railtidy.schema import (
    CLEAN_COLUMNS,
    DELAY_MEAN_COLUMNS,
    RAW_COLUMNS,
    REPORT_COLUMNS,
)


def _row_count_sql(table: str) -> str:
    return f"(SELECT count(*) FROM {table})"


def _null_counts_sql(table: str, columns: tuple[str, ...]) -> str:
    return union_per_column(
        f"""
        SELECT '{table}' AS stage, '#' AS column_name, count(*) AS n_null
        FROM {table} WHERE # IS NULL""",
        columns,
    )


def _unpivot_metrics_sql(category: str, single_row_query: str) -> str:
    return f"""
        SELECT '{category}' AS category, metric, value_num
        FROM (SELECT COLUMNS(*)::DOUBLE FROM ({single_row_query}))
        UNPIVOT INCLUDE NULLS (value_num FOR metric IN (COLUMNS(*)))"""


_DROPPED_COLUMN_SQL = "SELECT 'cleaning', 'column_dropped', '#', NULL"
_FILL_COUNTS_SQL = (
    "SELECT 'data_recovery', 'values_filled_#', '', count(*) FROM traced WHERE #_filled"
)
_FIX_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT 'data_correction', 'values_fixed_{name}', '', coalesce(sum({fix_count_expr(name)}), 0)::BIGINT
    FROM traced""" for name in REPAIRED_COLUMNS)

_CHANGES_SQL = f"""
    SELECT 'cleaning' AS category, 'columns_dropped_total' AS metric, '' AS value_text,
        3::BIGINT AS value_num
    UNION ALL {union_per_column(_DROPPED_COLUMN_SQL, ("cancel_comments", "dep_comments", "arr_comments"))}
    UNION ALL
    SELECT 'cleaning', 'rows_dropped_duplicates', '', {_row_count_sql("raw")} - {_row_count_sql("deduplicated")}
    UNION ALL
    SELECT 'cleaning', 'rows_dropped_critical_nan', '', {_row_count_sql("deduplicated")} - {_row_count_sql("typed")}
    UNION ALL {union_per_column(_FILL_COUNTS_SQL, DELAY_MEAN_COLUMNS)}
    UNION ALL {_FIX_COUNTS_SQL}"""

_SUMMARY_METRICS = {
    "recovery_summary": """
        recovered_nulls AS null_post_recovery, filled AS null_recovered_algebraic,
        filled / raw_nulls AS algebraic_recovery_rate""",
    "pipeline_summary": """
        kept / nullif(loaded, 0) AS row_retention_rate,
        (loaded - different) / nullif(loaded, 0) AS pct_rows_lost_dedup,
        (different - kept) / nullif(loaded, 0) AS pct_rows_lost_critical_nan,
        6 AS cols_added_feature_eng""",
    "pipeline_effectiveness": """
        fixed AS total_corrections, filled AS total_recovered_cells,
        fixed / nullif(29 * kept, 0) AS correction_rate_per_cell,
        filled / raw_nulls AS recovery_vs_initial_null""",
    "final_state": """
        kept AS final_rows, 29 AS final_columns, clean_nulls AS final_null_total,
        loaded - kept AS total_rows_removed""",
}

_SUMMARY_SQL = f"""
    WITH totals AS MATERIALIZED (
        SELECT {_row_count_sql("raw")} AS loaded, {_row_count_sql("deduplicated")} AS different,
            {_row_count_sql("clean")} AS kept,
            (SELECT greatest(sum(n_null), 1) FROM ({_null_counts_sql("raw", RAW_COLUMNS)})) AS raw_nulls,
            (SELECT sum(n_null) FROM ({_null_counts_sql("recovered", REPORT_COLUMNS)})) AS recovered_nulls,
            (SELECT sum(n_null) FROM ({_null_counts_sql("clean", CLEAN_COLUMNS)})) AS clean_nulls,
            sum(value_num) FILTER (category = 'data_recovery') AS filled,
            sum(value_num) FILTER (category = 'data_correction') AS fixed
        FROM ({_CHANGES_SQL}))""" + " UNION ALL ".join(
    _unpivot_metrics_sql(category, f"SELECT {select_list} FROM totals")
    for category, select_list in _SUMMARY_METRICS.items()
)


def build_ledger_sql(raw_query: str) -> str:
    return f"""
        WITH {build_stage_ctes(raw_query)}
        SELECT category, metric, value_text, value_num::DOUBLE AS value_num FROM ({_CHANGES_SQL})
        UNION ALL
        SELECT category, metric, '', value_num FROM (
            {_unpivot_metrics_sql("initial_state", missingness_query("raw"))}
            UNION ALL
            SELECT 'initial_null_per_column', 'initial_null__' || column_name, n_null
            FROM ({_null_counts_sql("raw", RAW_COLUMNS)})
            UNION ALL {_unpivot_metrics_sql("station_clustering", cluster_stats_query(_row_count_sql("chosen")))}
            UNION ALL FROM ({_SUMMARY_SQL})
            UNION ALL FROM ({quality_metrics_query("clean")}))"""


CHANGE_LOG = f"WITH {build_stage_ctes(RAW_REPORTS)} {_CHANGES_SQL}"

RUN_SUMMARY = f"WITH {build_stage_ctes(RAW_REPORTS)} FROM ({_SUMMARY_SQL})"

# The audit ledger without the free-text reason column.
LEDGER_VALUES = build_ledger_sql(RAW_REPORTS)

NULLS_BY_STAGE = f"""
    WITH {build_stage_ctes(RAW_REPORTS)} {_null_counts_sql("raw", RAW_COLUMNS)}
    UNION ALL {_null_counts_sql("deduplicated", REPORT_COLUMNS)}
    UNION ALL {_null_counts_sql("recovered", REPORT_COLUMNS)}"""

RETENTION_FUNNEL = f"""
    WITH different AS MATERIALIZED ({DISTINCT_REPORTS}),
        kept AS (FROM different WHERE {HAS_REQUIRED_FIELDS})
    SELECT *, n_rows / nullif({_row_count_sql("route_months_raw")}, 0) AS retained
    FROM (VALUES
        (1, 'Raw dataset', {_row_count_sql("route_months_raw")}),
        (2, 'After deduplication', {_row_count_sql("different")}),
        (3, 'After critical NaN drop', {_row_count_sql("kept")}),
        (4, 'Final (cleaned)', {_row_count_sql("kept")})) steps(step_no, step_name, n_rows)"""

_EXPORT_AND_FEED = f"""
    {RAW_REPORTS} UNION ALL
    SELECT {expand_per_column("#", RAW_COLUMNS)} FROM route_month_feed
    WHERE report_date IS NULL OR {date("report_date")} IS NOT NULL"""

LEDGER_COMPARISON = f"""
    SELECT metric, category, earlier.value_num AS old_value, later.value_num AS new_value
    FROM ({LEDGER_VALUES}) earlier
        FULL JOIN ({build_ledger_sql(_EXPORT_AND_FEED)}) later USING (metric, category)
    WHERE metric != 'column_dropped'"""


def _regional_key_sql(text: str) -> str:
    translated = f"translate(upper({text}), '13458@0ÉÈÂÔÜÎ-''`', 'IEASBAOEEAOUI ')"
    normalized = f"replace(trim(regexp_replace({translated}, '{WHITESPACE_PATTERN}+', ' ', 'g')), 'SAINT ', 'ST ')"
    placeholders = "'', '0', 'NAN', 'NONE', 'NULL', 'N/A', 'NA', 'O', '?'"
    return f"CASE WHEN {normalized} NOT IN ({placeholders}) THEN {normalized} END"


_REGIONAL_VIOLATIONS = VIOLATION_CONDITIONS | {
    "pct_delay_sum_le_105": VIOLATION_CONDITIONS["pct_delay_sum_le_105"].replace(
        "105", "101"
    ),
    "date_range_sane": "report_date IS NULL OR year(report_date) NOT BETWEEN 2018 AND 2027",
    "service_only_2_values": "service NOT IN ('NATIONAL', 'INTERNATIONAL', 'RÉGIONAL')",
}
_VIOLATED_RULES_SQL = ", ".join(
    f"if({condition}, '{rule}', NULL)"
    for rule, condition in sorted(_REGIONAL_VIOLATIONS.items())
)

REGIONALLY_CLEANED_REPORTS = f"""
    WITH {build_stage_ctes(RAW_REPORTS, 85, _regional_key_sql)}
    SELECT *, concat_ws(',', {_VIOLATED_RULES_SQL}) AS offended_rules FROM clean"""
