"""DuckDB SQL for the audit archive queries."""

from __future__ import annotations

from railtidy.plans.standardization_sql import parse_number_expr

ENTRIES_BY_CATEGORY = """
    SELECT run_id, category, count(DISTINCT entry_no) AS n_entries,
        (sum(count(DISTINCT entry_no)) OVER (PARTITION BY run_id))::BIGINT AS run_entries
    FROM audit_entries GROUP BY run_id, category"""

RUN_TO_RUN_CHANGES = f"""
    WITH pairs AS (
            SELECT run_id, dataset_name, lag(run_id) OVER (
                PARTITION BY dataset_name ORDER BY finished_at, run_id) AS previous_run_id
            FROM audit_runs QUALIFY previous_run_id IS NOT NULL),
        metrics AS (
            SELECT DISTINCT ON (run_id, metric) run_id AS owner, metric,
                {parse_number_expr("metric_value")} AS amount
            FROM audit_entries WHERE metric != 'column_dropped' ORDER BY run_id, metric, entry_no),
        earlier AS (FROM pairs JOIN metrics ON owner = previous_run_id),
        later AS (FROM pairs JOIN metrics ON owner = run_id)
    SELECT run_id, metric, dataset_name, previous_run_id, earlier.amount AS previous_value,
        later.amount AS current_value, later.amount - earlier.amount AS delta,
        CASE WHEN earlier.owner IS NULL THEN 'added' WHEN later.owner IS NULL THEN 'removed'
            WHEN earlier.amount IS NOT DISTINCT FROM later.amount THEN 'same'
            ELSE 'changed' END AS status
    FROM earlier FULL JOIN later USING (run_id, metric, dataset_name, previous_run_id)"""
