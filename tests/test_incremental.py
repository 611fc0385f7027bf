"""Test that incremental loads are idempotent and independent of how the input is batched."""

from __future__ import annotations

import pyarrow.parquet as pq

from railtidy import schema
from railtidy.plans import incremental, incremental_sql
from railtidy.sources.tables import read_typed_reports
from tests.support import assert_matches_sql, frame


def test_incremental_loads_with_replay_match_batch_result(spark, tiny_tables, tmp_path):
    table = incremental.open_repaired_table(spark, str(tmp_path))
    reports_df = read_typed_reports(spark, tiny_tables)
    for remainder in (0, 1, 2, 1):
        incremental.upsert_and_repair(
            table, reports_df.filter(f"report_id % 3 = {remainder}")
        )
    stored_df = table.read().select("report_id", *schema.CLEAN_COLUMNS)
    assert_matches_sql(stored_df, incremental_sql.BATCH_REPAIRED_REPORTS, tiny_tables)


def test_upsert_recomputes_repairs_after_inserts_and_updates(spark, tmp_path):
    table = incremental.open_repaired_table(spark, str(tmp_path))

    def upsert_and_read(*reports):
        columns = ("report_id", "dep_station", "arr_station", "cancelled")
        rows = [dict(zip(columns, report)) for report in reports]
        typed_df = frame(spark, f"report_id BIGINT, {schema.REPORT_SCHEMA}", rows)
        incremental.upsert_and_repair(table, typed_df)
        return sorted((row.report_id, row.cancelled) for row in table.read().collect())

    assert upsert_and_read((1, "A", "B", -1), (2, "A", "B", 10)) == [(1, 10), (2, 10)]
    assert upsert_and_read((3, "A", "B", 20)) == [(1, 15), (2, 10), (3, 20)]
    assert upsert_and_read((2, "A", "C", 10)) == [(1, 20), (2, 10), (3, 20)]
    assert upsert_and_read((4, "A", "B", 20)) == [(1, 20), (2, 10), (3, 20), (4, 20)]
    ids_by_version = [
        pq.read_table(tmp_path / f"v{n}")["report_id"].to_pylist() for n in range(4)
    ]
    assert list(map(sorted, ids_by_version)) == [[1, 2], [1, 3], [1, 2], [4]]


def test_merge_is_idempotent(spark, tiny_tables, tmp_path):
    for _ in range(2):
        merged_df = incremental.merge_feed_corrections(
            spark, tiny_tables, output_dir=str(tmp_path)
        )
    assert_matches_sql(merged_df, incremental_sql.MERGED_REPORTS, tiny_tables)
    reasons = {
        row.reason for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    }
    assert reasons and all(
        reason.startswith(("missing", "unreadable")) for reason in reasons
    )
