"""DuckDB SQL for the quality metrics of ingested files."""

from __future__ import annotations

from railtidy.plans.publishing_sql import EXPORT_RECORDS
from railtidy.plans.standardization_sql import HAS_REQUIRED_FIELDS, expand_per_column
from railtidy.schema import RAW_COLUMNS

FILE_QUALITY = f"""
    SELECT file_id, count(*) AS n_records,
        {expand_per_column("count(*) FILTER (# IS NULL)", RAW_COLUMNS, " + ")} AS n_null_cells,
        count(*) FILTER (NOT ({HAS_REQUIRED_FIELDS})) AS n_unusable
    FROM ({EXPORT_RECORDS}) GROUP BY file_id"""
