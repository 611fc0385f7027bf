"""DuckDB SQL for the final state of the incrementally updated tables."""

from __future__ import annotations

from railtidy.plans.feed_sql import LATEST_DELIVERIES
from railtidy.plans.repairs_sql import recovered, repair_counts_query
from railtidy.plans.standardization_sql import COLUMNS, TYPED_REPORTS, features_query
from railtidy.schema import CLEAN_COLUMNS

_MERGE_CONDITION = """
    date_trunc('month', target.report_date) = changes.report_month
    AND target.dep_station = changes.dep_station AND target.arr_station = changes.arr_station"""

MERGED_REPORTS = f"""
    WITH target AS ({TYPED_REPORTS}), changes AS MATERIALIZED ({LATEST_DELIVERIES})
    SELECT 'kept' AS action, report_id AS source_id, {COLUMNS}
    FROM target WHERE NOT EXISTS (FROM changes WHERE {_MERGE_CONDITION})
    UNION ALL
    SELECT if(EXISTS (FROM target WHERE {_MERGE_CONDITION}), 'replaced', 'inserted'),
        delivery_id, {COLUMNS}
    FROM changes"""

BATCH_REPAIRED_REPORTS = f"""
    SELECT report_id, {", ".join(CLEAN_COLUMNS)}
    FROM ({features_query(repair_counts_query(recovered(TYPED_REPORTS)))})"""
