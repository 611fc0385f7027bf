"""DuckDB SQL for the end-to-end cleaning pipeline."""

from __future__ import annotations

from collections.abc import Callable

from railtidy.plans.repairs_sql import recovered, repair_counts_query
from railtidy.plans.standardization_sql import (
    COLUMNS,
    HAS_REQUIRED_FIELDS,
    RAW_REPORTS,
    features_query,
    typed,
)
from railtidy.plans.stations_sql import key, resolution_ctes
from railtidy.schema import CLEAN_COLUMNS, ROUTE_COLUMNS


def build_stage_ctes(
    raw_query: str, threshold: int = 80, key_fn: Callable[[str], str] = key
) -> str:
    """Build the CTEs for each pipeline stage, from ``raw`` to ``clean``."""
    return f"""
        raw AS MATERIALIZED ({raw_query}),
        deduplicated AS MATERIALIZED (SELECT DISTINCT {COLUMNS} FROM raw),
        typed AS MATERIALIZED (
            SELECT *, dep_station AS written_as
            FROM ({typed(f"FROM deduplicated WHERE {HAS_REQUIRED_FIELDS}")})),
        {resolution_ctes("typed", ROUTE_COLUMNS, threshold, key_fn)},
        recovered AS MATERIALIZED ({recovered("FROM resolved")}),
        traced AS MATERIALIZED ({features_query(repair_counts_query("FROM recovered"))}),
        clean AS MATERIALIZED (SELECT {", ".join(CLEAN_COLUMNS)} FROM traced)"""


CLEANED_REPORTS = f"WITH {build_stage_ctes(RAW_REPORTS)} FROM clean"

STRICTLY_CLEANED_REPORTS = f"WITH {build_stage_ctes(RAW_REPORTS, 90)} FROM clean"

WORST_STATIONS = f"""
    WITH {build_stage_ctes(RAW_REPORTS)}
    SELECT dep_station,
        row_number() OVER (ORDER BY avg(arr_all) DESC NULLS LAST, dep_station)::INT AS place,
        avg(arr_all) AS mean_delay, count(arr_all) AS n_values,
        count(DISTINCT written_as) AS n_spellings
    FROM traced WHERE dep_station IS NOT NULL GROUP BY dep_station QUALIFY place <= 10"""
