"""DuckDB SQL for the expected output of the streaming jobs once the feed is fully processed."""

from __future__ import annotations

from railtidy.plans.feed_sql import LATEST_DELIVERIES, VALID_DELIVERIES
from railtidy.plans.quality_sql import verdicts
from railtidy.plans.standardization_sql import features_query
from railtidy.plans.stations_sql import key

STANDARDIZED_DELIVERIES = f"SELECT * EXCLUDE (received_at) FROM ({VALID_DELIVERIES})"

REVISED_TREND = f"""
    SELECT report_month, count(*) AS n_routes, count(arr_all) AS n_values,
        avg(arr_all) AS mean_delay, avg(avg(arr_all)) OVER () AS baseline
    FROM ({LATEST_DELIVERIES}) GROUP BY report_month"""

DAILY_RULE_RESULTS = f"""
    SELECT received_at::DATE AS received_day, rule_name, count(*) AS n_reports,
        count(*) FILTER (offends) AS violations, (violations = 0)::INT AS passed
    FROM ({verdicts(features_query(VALID_DELIVERIES))}) GROUP BY received_day, rule_name"""

FEED_VOCABULARY = f"""
    SELECT {key("spelling")} AS match_key, count(*) AS freq,
        min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
    FROM (
        SELECT received_at, unnest([dep_station, arr_station]) AS spelling
        FROM (SELECT DISTINCT * FROM route_month_feed))
    WHERE match_key IS NOT NULL GROUP BY match_key"""
