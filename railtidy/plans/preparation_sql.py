"""DuckDB SQL for the consolidated and the winsorized reports."""

from __future__ import annotations

from railtidy.plans.cleaning_sql import CLEANED_REPORTS
from railtidy.plans.standardization_sql import expand_per_column, features_query
from railtidy.schema import CLEAN_COLUMNS, MEASURE_COLUMNS, RATE_COLUMNS

_MEDIANS_SQL = f"""
    SELECT dep_station, arr_station, report_date, count(*) AS n_reports,
        first(service ORDER BY n_alike DESC, service) AS service, {expand_per_column("median(#) AS #", MEASURE_COLUMNS)}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY dep_station, arr_station, report_date, service)
            AS n_alike
        FROM (SELECT * REPLACE (date_trunc('month', report_date)::DATE AS report_date)
            FROM ({CLEANED_REPORTS})))
    WHERE dep_station IS NOT NULL AND arr_station IS NOT NULL
    GROUP BY dep_station, arr_station, report_date"""

CONSOLIDATED_REPORTS = f"SELECT * RENAME (report_date AS report_month) FROM ({features_query(_MEDIANS_SQL)})"

_WINSORIZE_COLUMNS = sorted([*MEASURE_COLUMNS, *RATE_COLUMNS])
_LIMITS_SQL = "avg(#) - 3 * stddev_samp(#) AS lo_#, avg(#) + 3 * stddev_samp(#) AS hi_#"
_SHOULD_WINSORIZE_SQL = """count(#) >= 10 AND min(#) < max(#)
    AND count(*) FILTER (# NOT BETWEEN lo_# AND hi_#) * 100 > count(*) AS treat_#"""
_CLIP_TEMPLATE = """CASE WHEN treat_# AND # < lo_# THEN lo_# WHEN treat_# AND # > hi_# THEN hi_#
    ELSE # END AS #"""
_CLIPPED_COLUMN_TEMPLATE = "if(treat_# AND # NOT BETWEEN lo_# AND hi_#, '#', NULL)"

WINSORIZED_REPORTS = f"""
    WITH reports AS MATERIALIZED (
            SELECT *, if(year < 2025, 'train', 'test') AS split FROM ({CLEANED_REPORTS})),
        limits AS (SELECT {expand_per_column(_LIMITS_SQL, _WINSORIZE_COLUMNS)} FROM reports WHERE split = 'train'),
        treated AS (SELECT {expand_per_column(_SHOULD_WINSORIZE_SQL, _WINSORIZE_COLUMNS)} FROM reports, limits WHERE split = 'train'),
        marked AS (
            SELECT *, concat_ws(',', {expand_per_column(_CLIPPED_COLUMN_TEMPLATE, _WINSORIZE_COLUMNS)}) AS clipped_columns
            FROM reports, limits, treated)
    SELECT {", ".join(CLEAN_COLUMNS)}, split, clipped_columns
    FROM (SELECT * REPLACE ({expand_per_column(_CLIP_TEMPLATE, _WINSORIZE_COLUMNS)}) FROM marked)"""
