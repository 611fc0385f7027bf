"""DuckDB SQL for row-level cleaning. Each query builder wraps a query in one more transformation."""

from __future__ import annotations

from collections.abc import Iterable

from railtidy.schema import (
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    REPORT_COLUMNS,
    REQUIRED_COLUMNS,
)

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def expand_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``#`` with its name, and join the results."""
    return separator.join(template.replace("#", column) for column in columns)


def union_per_column(template: str, columns: Iterable[str]) -> str:
    """Render the query template for each column and combine the results with ``UNION ALL``."""
    return expand_per_column(template, columns, " UNION ALL ")


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def finite_or_null_expr(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number_expr(expr: str) -> str:
    normalized = f"replace({strip(expr)}, ',', '.')"
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = finite_or_null_expr(f"TRY_CAST({normalized} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({normalized}, '{number_pattern}') THEN {value} END"


def date(expr: str) -> str:
    date_pattern = r"\d{4}[-/]\d\d?|\d{4}-\d\d?-\d\d?|(\d\d?/){1,2}\d{4}"
    formats = ("%Y-%m", "%m/%Y", "%Y/%m", "%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y")
    parse_exprs = expand_per_column(f"try_strptime({strip(expr)}, '#')", formats)
    return (
        f"CASE WHEN regexp_full_match({strip(expr)}, '{date_pattern}') AND NOT contains({expr}, '0000') "
        f"THEN coalesce({parse_exprs})::DATE END"
    )


COLUMNS = ", ".join(REPORT_COLUMNS)
HAS_REQUIRED_FIELDS = expand_per_column("# IS NOT NULL", REQUIRED_COLUMNS, " AND ")
_PARSED_MEASURE_EXPRS = expand_per_column(
    f"{parse_number_expr('#')} AS #", MEASURE_COLUMNS
)
_NORMALIZED_LABEL_EXPRS = expand_per_column(f"upper({strip('#')}) AS #", LABEL_COLUMNS)


def typed(reports_query: str) -> str:
    return f"""
        SELECT * REPLACE ({date("report_date")} AS report_date, {_NORMALIZED_LABEL_EXPRS}, {_PARSED_MEASURE_EXPRS})
        FROM ({reports_query})"""


def features_query(reports_query: str) -> str:
    return f"""
        SELECT *, year(report_date)::INT AS year, month(report_date)::INT AS month,
            ['winter', 'spring', 'summer', 'autumn'][month(report_date) % 12 // 3 + 1] AS season,
            CASE WHEN arr_all > 30 THEN 'severe' WHEN arr_all > 15 THEN 'moderate'
                WHEN arr_all > 5 THEN 'slight' WHEN arr_all > 0 THEN 'on_time'
                WHEN arr_all <= 0 THEN 'early' END AS delay_category,
            {finite_or_null_expr("cancelled / nullif(scheduled, 0)")} AS cancellation_rate,
            {finite_or_null_expr("1 - n_arr / nullif(scheduled, 0)")} AS punctuality_rate
        FROM ({reports_query})"""


RAW_REPORTS = "SELECT * FROM route_months_raw"
TYPED_REPORTS = f"SELECT * REPLACE ({expand_per_column(finite_or_null_expr('#') + ' AS #', MEASURE_COLUMNS)}) FROM route_months"
REPORTS_WITH_FEATURES = features_query(TYPED_REPORTS)

DISTINCT_REPORTS = f"SELECT DISTINCT {COLUMNS} FROM route_months_raw"
REPORTS_WITH_REQUIRED_FIELDS = (
    f"SELECT {COLUMNS} FROM route_months_raw WHERE {HAS_REQUIRED_FIELDS}"
)
NUMERIC_MEASURES = f"SELECT * REPLACE ({_PARSED_MEASURE_EXPRS}) FROM (SELECT {COLUMNS} FROM route_months_raw)"
NORMALIZED_LABELS = f"SELECT * REPLACE ({_NORMALIZED_LABEL_EXPRS}) FROM (SELECT {COLUMNS} FROM route_months_raw)"
REPORT_FEATURES = (
    f"SELECT report_id, {', '.join(FEATURE_COLUMNS)} FROM ({REPORTS_WITH_FEATURES})"
)

UNPARSEABLE_NUMBERS = union_per_column(
    f"""
    SELECT '#' AS column_name, # AS cell_text, count(*) AS n_cells
    FROM route_months_raw WHERE # IS NOT NULL AND {parse_number_expr("#")} IS NULL GROUP BY #""",
    MEASURE_COLUMNS,
)

PARSED_DATES = f"""
    SELECT report_date AS date_text, {date("report_date")} AS parsed_date, count(*) AS n_rows
    FROM (
        SELECT report_date FROM route_months_raw UNION ALL SELECT report_date FROM route_month_feed
    )
    WHERE report_date IS NOT NULL
    GROUP BY report_date"""
