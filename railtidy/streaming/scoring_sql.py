"""DuckDB SQL for the scored deliveries, excluding the model's prediction."""

from __future__ import annotations

from railtidy.plans.cleaning_sql import build_stage_ctes
from railtidy.plans.feed_sql import VALID_DELIVERIES
from railtidy.plans.standardization_sql import RAW_REPORTS
from railtidy.plans.stations_sql import key

RESOLVED_DELIVERIES = f"""
    WITH {build_stage_ctes(RAW_REPORTS)},
        keyed AS (
            SELECT *, {key("dep_station")} AS dep_key, {key("arr_station")} AS arr_key
            FROM ({VALID_DELIVERIES}) WHERE year(report_date) >= 2025)
    SELECT delivery_id, report_date, coalesce(dep.canonical, dep_key) AS dep_station,
        coalesce(arr.canonical, arr_key) AS arr_station, arr_all AS actual, baseline
    FROM keyed LEFT JOIN clusters dep ON dep.match_key = dep_key
        LEFT JOIN clusters arr ON arr.match_key = arr_key,
        (SELECT avg(arr_all) AS baseline FROM clean WHERE year < 2025)
    WHERE baseline IS NOT NULL"""
