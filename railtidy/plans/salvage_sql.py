"""DuckDB SQL for files with malformed quoting: each line either starts a valid record or is rejected."""

from __future__ import annotations

from railtidy.plans.publishing_sql import NAMED_FIELDS, UNQUOTED_FIELD
from railtidy.schema import RAW_COLUMNS

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^";\n][^;\n]*|)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*(?:\r?\n|$)"


def _numbered_records_cte(files_query: str) -> str:
    return rf"""
        WITH items AS (
                SELECT file_id, generate_subscripts(found, 1) AS item_no, unnest(found) AS item
                FROM (SELECT file_id, regexp_extract_all(
                        ltrim(file_text, chr(65279)), '{_RECORD_PATTERN}|[^\n]*\n?') AS found
                    FROM ({files_query}))),
            numbered AS (
                SELECT file_id, regexp_full_match(item, '{_RECORD_PATTERN}') AS is_sound,
                    regexp_replace(item, '\r?\n$', '') AS bare,
                    1 + coalesce(sum(len(string_split(item, chr(10))) - 1) OVER (
                        PARTITION BY file_id ORDER BY item_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS line_no
                FROM items)"""


def salvage_query(files_query: str) -> str:
    """Build a query that parses ``(file_id, file_text)`` rows into records and rejected lines."""
    return f"""{_numbered_records_cte(files_query)},
            split AS (
                SELECT *, [{UNQUOTED_FIELD} FOR field IN
                    regexp_extract_all(bare || ';', '({_FIELD_PATTERN});', 1) IF is_sound] AS fields
                FROM numbered WHERE bare != ''
                QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id))
        SELECT file_id, line_no::BIGINT AS line_no, if(is_sound, NULL, bare) AS rejected_text,
            {NAMED_FIELDS}
        FROM split"""


RECORDS_AND_REJECTED_LINES = salvage_query("FROM export_files")

MULTILINE_RECORDS = f"""{_numbered_records_cte("FROM export_files")}
    SELECT file_id, line_no::BIGINT AS line_no, len(lines) AS n_lines,
        len([line FOR line IN lines IF len(string_split(line, ';')) >= {len(RAW_COLUMNS)}])
            AS n_full_lines,
        n_full_lines > 1 AS is_fused
    FROM (SELECT *, string_split(bare, chr(10)) AS lines FROM numbered)
    WHERE len(lines) > 1"""
