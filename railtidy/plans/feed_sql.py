"""DuckDB SQL for validating and deduplicating feed deliveries."""

from __future__ import annotations

from railtidy.plans.repairs_sql import recovered
from railtidy.plans.standardization_sql import COLUMNS, HAS_REQUIRED_FIELDS, typed

_DELIVERIES_WITH_IDENTIFIERS = (
    f"SELECT DISTINCT * FROM route_month_feed WHERE {HAS_REQUIRED_FIELDS}"
)

VALID_DELIVERIES = f"""
    SELECT delivery_id, received_at, {COLUMNS}
    FROM ({recovered(typed(_DELIVERIES_WITH_IDENTIFIERS))}) WHERE report_date IS NOT NULL"""

LATEST_DELIVERIES = f"""
    SELECT DISTINCT ON (report_month, dep_station, arr_station)
        date_trunc('month', report_date)::DATE AS report_month, delivery_id, {COLUMNS}
    FROM ({VALID_DELIVERIES})
    ORDER BY received_at DESC, delivery_id DESC"""
