"""DuckDB SQL for the record-level lineage of the export files."""

from __future__ import annotations

from railtidy.plans.publishing_sql import NUMBERED_RECORDS
from railtidy.plans.standardization_sql import COLUMNS, HAS_REQUIRED_FIELDS, date

RECORD_LINEAGE = f"""
    SELECT file_id, record_no,
        CASE WHEN row_number() OVER copies > 1 THEN 'duplicate'
            WHEN NOT ({HAS_REQUIRED_FIELDS}) THEN 'incomplete'
            WHEN {date("report_date")} IS NULL THEN 'unreadable_date' ELSE 'kept' END AS fate,
        first(file_id) OVER copies AS first_file_id, first(record_no) OVER copies AS first_record_no
    FROM ({NUMBERED_RECORDS}) JOIN (SELECT file_id, delivered_at FROM export_files) USING (file_id)
    WINDOW copies AS (PARTITION BY {COLUMNS} ORDER BY delivered_at, file_id, record_no)"""
