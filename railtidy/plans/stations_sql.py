"""Brute-force DuckDB SQL for the station jobs: all-pairs scoring and recursive transitive closure."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from railtidy.plans.standardization_sql import (
    WHITESPACE_PATTERN,
    expand_per_column,
    union_per_column,
    strip,
)
from railtidy.schema import ROUTE_COLUMNS

_STATION_COLUMNS = ("gare_origine", "gare_destination", "via_station")
_CANDIDATE_STATION_COLUMNS = (
    *_STATION_COLUMNS,
    "station_code",
    "departure_time",
    "departure_notice",
    "arrival_side",
    "arrival_hall",
    "destination_ref",
)


def key(text: str) -> str:
    translated = f"translate(upper({text}), '13458@''`-', 'IEASBA')"
    normalized = f"replace(trim(regexp_replace({translated}, '{WHITESPACE_PATTERN}+', ' ', 'g')), 'ST ', 'SAINT ')"
    placeholders = "'', '0', 'NAN', 'NONE', 'NULL', 'N/A', 'NA'"
    return f"CASE WHEN {normalized} NOT IN ({placeholders}) THEN {normalized} END"


def _unpivot_query(table: str, columns: Sequence[str]) -> str:
    return union_per_column(
        f"SELECT '#' AS column_name, #::VARCHAR AS spelling FROM {table}", columns
    )


def _column_profile_query(cells_query: str) -> str:
    return rf"""
        SELECT column_name, avg(length(spelling)) AS avg_len,
            sum(len(regexp_extract_all(spelling, '\p{{Nd}}'))) / greatest(sum(length(spelling)), 1)
                AS digit_ratio,
            count(DISTINCT spelling) / count(*) AS unique_ratio,
            count(DISTINCT spelling) AS n_distinct,
            avg_len < 50 AND digit_ratio < 0.05 AND unique_ratio < 0.1 AND n_distinct >= 5
                AS selected
        FROM ({cells_query}) GROUP BY column_name HAVING n_distinct > 0"""


def _vocabulary_query(cells_query: str, key_fn: Callable[[str], str] = key) -> str:
    return f"""
        SELECT match_key, sum(n)::BIGINT AS freq
        FROM (SELECT {key_fn("spelling")} AS match_key, count(*) AS n FROM ({cells_query}) GROUP BY spelling)
        WHERE match_key IS NOT NULL GROUP BY match_key"""


def _similarity_ctes(vocabulary_query: str) -> str:
    """Build the ``vocabulary`` and ``scores`` CTEs. ``scores`` holds each pair in both orders."""
    return f"""
        vocabulary AS MATERIALIZED ({vocabulary_query}),
        letters AS (
            SELECT match_key, letter, count(*) AS n
            FROM (SELECT match_key, unnest(regexp_extract_all(match_key, '.')) AS letter
                FROM vocabulary)
            GROUP BY ALL),
        scores AS MATERIALIZED (
            SELECT a.match_key AS key_a, b.match_key AS key_b,
                (200 * sum(least(a.n, b.n)) // (length(key_a) + length(key_b)))::INT AS score
            FROM letters a JOIN letters b USING (letter) GROUP BY key_a, key_b)"""


def _clusters_query(threshold: int | str) -> str:
    return f"""
        WITH RECURSIVE reach AS (
            SELECT match_key, match_key AS other FROM vocabulary
            UNION
            SELECT match_key, key_b
            FROM reach JOIN scores ON other = key_a AND score >= {threshold})
        SELECT match_key, freq, cluster_key,
            first(match_key) OVER (PARTITION BY cluster_key ORDER BY freq DESC, match_key)
                AS canonical,
            count(*) OVER (PARTITION BY cluster_key) AS n_keys
        FROM vocabulary JOIN (SELECT match_key, min(other) AS cluster_key FROM reach GROUP BY ALL)
            USING (match_key)"""


def resolution_ctes(
    table: str,
    candidate_columns: Sequence[str],
    threshold: int,
    key_fn: Callable[[str], str] = key,
) -> str:
    """Build the ``chosen``, ``clusters`` and ``resolved`` CTEs for a table."""
    canonical_exprs = expand_per_column(
        "if('#' IN (FROM chosen), #_names.canonical, #) AS #",
        candidate_columns,
    )
    joins = expand_per_column(
        f"LEFT JOIN clusters #_names ON #_names.match_key = {key_fn('#')}",
        candidate_columns,
        " ",
    )
    return f"""
        cells AS ({_unpivot_query(table, candidate_columns)}),
        chosen AS MATERIALIZED (SELECT column_name FROM ({_column_profile_query("FROM cells")}) WHERE selected),
        {_similarity_ctes(_vocabulary_query("FROM cells SEMI JOIN chosen USING (column_name)", key_fn))},
        clusters AS MATERIALIZED ({_clusters_query(threshold)}),
        resolved AS (SELECT {table}.* REPLACE ({canonical_exprs}) FROM {table} {joins})"""


def cluster_stats_query(n_columns_expr: str) -> str:
    return f"""
        SELECT count(DISTINCT cluster_key) AS stationclusters_total,
            count(DISTINCT cluster_key) FILTER (n_keys > 1) AS stationclusters_with_merge,
            count(*) - count(DISTINCT cluster_key) AS station_variants_merged,
            80 AS station_fuzzy_threshold, ({n_columns_expr})::INT AS station_columns_processed
        FROM clusters"""


_TIMETABLE_SPELLINGS = _unpivot_query("timetable_legs", _STATION_COLUMNS)

STATION_COLUMN_PROFILE = _column_profile_query(
    _unpivot_query("timetable_legs", _CANDIDATE_STATION_COLUMNS)
)

STATION_KEYS = f"""
    SELECT DISTINCT spelling, {key("spelling")} AS match_key
    FROM ({_TIMETABLE_SPELLINGS}) WHERE spelling IS NOT NULL"""

STATION_VOCABULARY = _vocabulary_query(_TIMETABLE_SPELLINGS)

_TIMETABLE_CTES = f"{_similarity_ctes(STATION_VOCABULARY)}, clusters AS MATERIALIZED ({_clusters_query(80)})"

SIMILAR_PAIRS = f"""
    WITH {_similarity_ctes(STATION_VOCABULARY)}
    FROM scores WHERE key_a < key_b AND score >= 80"""

STATION_CLUSTERS = f"WITH {_TIMETABLE_CTES} FROM clusters"

CLUSTER_STATISTICS = f"WITH {_TIMETABLE_CTES} {cluster_stats_query('3')}"

MERGED_SPELLINGS = f"""
    WITH {_TIMETABLE_CTES}
    SELECT variant, canonical, coalesce(variant = canonical, false) AS is_canonical,
        count(*) OVER (PARTITION BY canonical) AS n_variants
    FROM (SELECT DISTINCT upper({strip("spelling")}) AS variant FROM ({_TIMETABLE_SPELLINGS}))
        LEFT JOIN clusters ON match_key = {key("variant")}
    WHERE variant IS NOT NULL QUALIFY n_variants > 1"""

VARIANT_COUNTS = f"""
    SELECT DISTINCT canonical, n_variants FROM ({MERGED_SPELLINGS}) WHERE canonical IS NOT NULL"""

RESOLVED_TIMETABLE = f"""
    WITH {resolution_ctes("timetable_legs", _CANDIDATE_STATION_COLUMNS, 80)}
    SELECT leg_id, {expand_per_column("#", _STATION_COLUMNS)} FROM resolved"""

THRESHOLD_SWEEP = f"WITH {_similarity_ctes(STATION_VOCABULARY)}" + union_per_column(
    f"""
    SELECT # AS threshold,
        (SELECT count(*) FROM scores WHERE key_a < key_b AND score >= #) AS n_pairs,
        count(DISTINCT cluster_key) AS n_clusters, coalesce(max(n_keys), 0) AS largest_cluster,
        coalesce(sum(freq) FILTER (match_key != canonical), 0)::BIGINT AS cells_renamed
    FROM ({_clusters_query("#")})""",
    ("75", "80", "85", "90", "95"),
)

TRANSITIVE_MERGES = f"""
    WITH RECURSIVE {_TIMETABLE_CTES},
        walks AS (
            SELECT match_key, n_keys, 0 AS hops FROM clusters WHERE match_key = canonical
            UNION
            SELECT key_b, n_keys, hops + 1
            FROM walks JOIN scores ON match_key = key_a AND score >= 80 WHERE hops < n_keys)
    SELECT match_key, canonical, freq, coalesce(score, 0) AS score, hops
    FROM clusters
        JOIN (SELECT match_key, min(hops) AS hops FROM walks GROUP BY ALL) USING (match_key)
        LEFT JOIN scores ON key_a = match_key AND key_b = canonical
    WHERE coalesce(score, 0) < 80"""

CLOSEST_KNOWN_KEYS = f"""
    WITH known AS ({_vocabulary_query(_unpivot_query("route_months_raw", ROUTE_COLUMNS))}),
        incoming AS ({_vocabulary_query(_unpivot_query("(SELECT DISTINCT * FROM route_month_feed)", ROUTE_COLUMNS))}),
        {_similarity_ctes("SELECT match_key FROM known UNION SELECT match_key FROM incoming")},
        best AS (
            SELECT DISTINCT ON (key_a) key_a AS match_key, key_b AS best_key, score
            FROM scores JOIN known ON key_b = known.match_key WHERE score >= 80
            ORDER BY key_a, score DESC, freq DESC, key_b)
    SELECT match_key, freq AS n_cells, best_key, score
    FROM incoming ANTI JOIN known USING (match_key) LEFT JOIN best USING (match_key)"""
