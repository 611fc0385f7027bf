"""DuckDB SQL for the chart tables. The private queries read a table named ``reports``."""

from __future__ import annotations

from railtidy.plans.cleaning_sql import build_stage_ctes
from railtidy.plans.exploration import CORRELATED_MEASURES
from railtidy.plans.standardization_sql import (
    REPORTS_WITH_FEATURES,
    RAW_REPORTS,
    union_per_column,
)
from railtidy.schema import CAUSE_COLUMNS, DELAY_CATEGORIES

_HISTOGRAM_SQL = """
    WITH figures AS (
            SELECT count(arr_all) AS n, min(arr_all) AS low, max(arr_all) AS high,
                high - low AS span,
                quantile_cont(arr_all, 0.75) - quantile_cont(arr_all, 0.25) AS iqr
            FROM reports HAVING n > 0),
        sized AS (
            SELECT *, if(span = 0, 1, ceil(span / least(
                span / (log2(n) + 1), 2 * nullif(iqr, 0) / n ^ (1 / 3))))::INT AS k
            FROM figures),
        bins AS (
            SELECT bin_no::INT AS bin_no, k,
                if(span = 0, low - 0.5, low + (bin_no - 1) * (span / k)) AS lo,
                if(span = 0, high + 0.5, if(bin_no = k, high, low + bin_no * (span / k))) AS hi
            FROM (SELECT *, unnest(range(1, k + 1)) AS bin_no FROM sized))
    SELECT bin_no, lo, hi, count(arr_all) AS n_values
    FROM bins LEFT JOIN reports ON arr_all >= lo AND arr_all < if(bin_no = k, 'inf'::DOUBLE, hi)
    GROUP BY ALL"""

_DENSITY_SQL = """
    WITH figures AS (
            SELECT min(arr_all) AS low, max(arr_all) AS high,
                stddev_samp(arr_all) * count(arr_all) ^ -0.2 AS h
            FROM reports HAVING low < high),
        grid AS (
            SELECT point_no::INT AS point_no, h, low + (point_no - 1) * ((high - low) / 199) AS x
            FROM (SELECT *, unnest(range(1, 201)) AS point_no FROM figures)),
        curve AS (
            SELECT point_no, x, avg(exp(-(((x - arr_all) / h) ^ 2) / 2) / h / sqrt(2 * pi())) AS y
            FROM grid, reports GROUP BY ALL)
    SELECT point_no, x, if(y < 1e-290, 0, y) AS density FROM curve"""


def _outlier_flags_sql(column: str, group_by: str) -> str:
    return f"""
        SELECT *, quantile_cont({column}, 0.25) OVER own AS q1, median({column}) OVER own AS median,
            quantile_cont({column}, 0.75) OVER own AS q3,
            {column} < q1 - 1.5 * (q3 - q1) AS too_low, {column} > q3 + 1.5 * (q3 - q1) AS too_high
        FROM reports WHERE {column} IS NOT NULL AND {group_by} IS NOT NULL
        WINDOW own AS (PARTITION BY {group_by})"""


def _box_stats_sql(column: str, group_by: str | None = None) -> str:
    group_prefix = f"{group_by}, " if group_by else ""
    return f"""
        SELECT {group_prefix}count(*) AS n_values, q1, median, q3,
            least(q1, min({column}) FILTER (NOT too_low)) AS whisker_low,
            greatest(q3, max({column}) FILTER (NOT too_high)) AS whisker_high,
            count(*) FILTER (too_low OR too_high) AS n_outliers
        FROM ({_outlier_flags_sql(column, group_by or "true")}) GROUP BY {group_prefix}q1, median, q3"""


_WORST_STATIONS_SQL = """
    SELECT dep_station,
        row_number() OVER (ORDER BY avg(arr_all) DESC NULLS LAST, dep_station)::INT AS place,
        avg(arr_all) AS mean_delay, count(arr_all) AS n_values
    FROM reports WHERE dep_station IS NOT NULL GROUP BY dep_station QUALIFY place <= 10"""

_TREND_SQL = """
    SELECT date_trunc('month', report_date)::DATE AS report_month, count(arr_all) AS n_values,
        avg(arr_all) AS mean_delay, avg(avg(arr_all)) OVER () AS baseline
    FROM reports WHERE report_date IS NOT NULL GROUP BY report_month"""

_SEVERITY_SHARES_SQL = f"""
    SELECT delay_category, severity, count(arr_all) AS n_rows,
        count(arr_all) / nullif(sum(count(arr_all)) OVER (), 0) AS share
    FROM (SELECT unnest({list(DELAY_CATEGORIES)}) AS delay_category,
            unnest([1, 2, 3, 4, 5]) AS severity)
        LEFT JOIN reports USING (delay_category)
    GROUP BY delay_category, severity"""

_PEARSON_EXPR = "if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)"

_CORRELATIONS_SQL = " UNION ALL ".join(
    union_per_column(
        f"""
        SELECT '{col_a}' AS col_a, '#' AS col_b, {_PEARSON_EXPR} AS r, count(*) AS n_pairs
        FROM (SELECT {col_a} AS x, # AS y FROM reports) WHERE x IS NOT NULL AND y IS NOT NULL""",
        CORRELATED_MEASURES,
    )
    for col_a in CORRELATED_MEASURES
)

_CHART_QUERIES = {
    "delay_histogram": (_HISTOGRAM_SQL, "bin_no"),
    "delay_density": (_DENSITY_SQL, "point_no"),
    "delay_box_stats": (
        f"SELECT '' AS nothing, * FROM ({_box_stats_sql('arr_all')})",
        "nothing",
    ),
    "delay_by_season": (_box_stats_sql("arr_all", "season"), "season"),
    "top_delay_stations": (_WORST_STATIONS_SQL, "dep_station"),
    "monthly_delay_trend": (_TREND_SQL, "report_month"),
    "delay_category_shares": (_SEVERITY_SHARES_SQL, "delay_category"),
    "measure_correlations": (_CORRELATIONS_SQL, "col_a, col_b"),
    "cancellation_by_service": (
        _box_stats_sql("cancellation_rate", "service"),
        "service",
    ),
}


def build_chart_row_counts_sql() -> str:
    """Build a query that returns ``output_name`` and ``n_rows`` for every chart."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output_name, count(*) AS n_rows FROM ({query})"
        for name, (query, _) in _CHART_QUERIES.items()
    )


def _with_reports_cte(query: str) -> str:
    return f"WITH reports AS MATERIALIZED ({REPORTS_WITH_FEATURES}) FROM ({query})"


DELAY_HISTOGRAM = _with_reports_cte(_HISTOGRAM_SQL)
DELAY_DENSITY = _with_reports_cte(_DENSITY_SQL)
DELAY_BOX = _with_reports_cte(_box_stats_sql("arr_all"))
SEASONAL_DELAY_BOXES = _with_reports_cte(_box_stats_sql("arr_all", "season"))
CANCELLATION_BOXES = _with_reports_cte(_box_stats_sql("cancellation_rate", "service"))
TOP_DELAY_STATIONS = _with_reports_cte(_WORST_STATIONS_SQL)
MONTHLY_TREND = _with_reports_cte(_TREND_SQL)
SEVERITY_SHARES = _with_reports_cte(_SEVERITY_SHARES_SQL)
CORRELATION_MATRIX = _with_reports_cte(_CORRELATIONS_SQL)

OUTLYING_REPORTS = _with_reports_cte(f"""
    SELECT report_id, report_date, dep_station, arr_station, arr_all,
        if(too_low, 'low', 'high') AS side
    FROM ({_outlier_flags_sql("arr_all", "true")}) WHERE too_low OR too_high""")

GROUPED_OUTLIERS = _with_reports_cte(
    " UNION ALL ".join(
        f"""
        SELECT '{chart_name}' AS chart, report_id, {group_column} AS group_name, {value_column} AS amount,
            if(too_low, 'low', 'high') AS side
        FROM ({_outlier_flags_sql(value_column, group_column)}) WHERE too_low OR too_high"""
        for chart_name, value_column, group_column in (
            ("delay_by_season", "arr_all", "season"),
            ("cancellation_by_service", "cancellation_rate", "service"),
        )
    )
)

CRISIS_PERIODS = _with_reports_cte(f"""
    WITH above AS (
            SELECT *, report_month - INTERVAL 1 MONTH
                IS DISTINCT FROM lag(report_month) OVER (ORDER BY report_month) AS starts
            FROM ({_TREND_SQL}) WHERE mean_delay > baseline)
    SELECT min(report_month) AS first_month, max(report_month) AS last_month,
        count(*)::INT AS n_months, avg(mean_delay) AS mean_delay, max(mean_delay) AS peak_delay,
        baseline
    FROM (SELECT *, sum(starts::INT) OVER (ORDER BY report_month) AS period FROM above)
    GROUP BY period, baseline HAVING n_months >= 3""")

_CAUSE_CORRELATION_SQL = f"""
    SELECT '#' AS cause, count(*) AS n_pairs, avg(x) AS mean_pct, {_PEARSON_EXPR} AS r
    FROM (SELECT # AS x, arr_all AS y FROM reports) WHERE x IS NOT NULL AND y IS NOT NULL"""

RANKED_CAUSES = _with_reports_cte(f"""
    SELECT *, row_number() OVER (ORDER BY r DESC NULLS LAST, cause)::INT AS place
    FROM ({union_per_column(_CAUSE_CORRELATION_SQL, CAUSE_COLUMNS)})""")

CHART_CELLS = (
    f"WITH {build_stage_ctes(RAW_REPORTS)}, reports AS (FROM clean)"
    + " UNION ALL ".join(
        f"""
    SELECT '{name}' AS chart, item, statistic, amount
    FROM (SELECT concat_ws('|', {key}) AS item, COLUMNS(* EXCLUDE ({key}))::DOUBLE FROM ({query}))
    UNPIVOT INCLUDE NULLS (amount FOR statistic IN (COLUMNS(* EXCLUDE (item))))"""
        for name, (query, key) in _CHART_QUERIES.items()
    )
)
