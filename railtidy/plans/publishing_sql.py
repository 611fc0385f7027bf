"""DuckDB SQL for the export files, which are parsed with regular expressions."""

from __future__ import annotations

from railtidy.plans.audit_sql import build_ledger_sql
from railtidy.plans.cleaning_sql import build_stage_ctes
from railtidy.plans.exploration_sql import build_chart_row_counts_sql
from railtidy.schema import RAW_COLUMNS
from railtidy.sources.delimited import NULL_TOKENS

_RECORD_PATTERN = r'(?:"[^"]*"|[^"\r\n])+'
_FIELD_PATTERN = r'((?:"[^"]*"|[^";])*);'
UNQUOTED_FIELD = """if(field[1] = '"', replace(field[2:-2], '""', '"'), field)"""
NAMED_FIELDS = ", ".join(
    f"if(fields[{index}] IN {NULL_TOKENS}, NULL, fields[{index}]) AS {column}"
    for index, column in enumerate(RAW_COLUMNS, start=1)
)

NUMBERED_RECORDS = f"""
    WITH records AS (
            SELECT file_id, generate_subscripts(found, 1) AS record_no, unnest(found) AS record
            FROM (SELECT file_id, regexp_extract_all(file_text, '{_RECORD_PATTERN}')[2:] AS found
                FROM export_files)),
        split AS (
            SELECT file_id, record_no,
                [{UNQUOTED_FIELD} FOR field IN regexp_extract_all(record || ';', '{_FIELD_PATTERN}', 1)]
                    AS fields
            FROM records)
    SELECT file_id, record_no, {NAMED_FIELDS} FROM split"""

EXPORT_RECORDS = f"SELECT * EXCLUDE (record_no) FROM ({NUMBERED_RECORDS})"

_COMBINED_RECORDS = f"SELECT * EXCLUDE (file_id) FROM ({EXPORT_RECORDS})"

CLEANED_EXPORTS = f"WITH {build_stage_ctes(_COMBINED_RECORDS)} FROM clean"

OUTPUT_SIZES = f"""
    WITH reports AS MATERIALIZED ({CLEANED_EXPORTS})
    {build_chart_row_counts_sql()}
    UNION ALL SELECT 'cleaned_dataset', count(*) FROM reports
    UNION ALL SELECT 'cleaning_report', count(*) FROM ({build_ledger_sql(_COMBINED_RECORDS)})"""
