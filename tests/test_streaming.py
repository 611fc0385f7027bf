"""Test that arrival order, batch boundaries, failures and restarts do not affect stream results."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from railtidy.plans import feed_sql, publishing_sql
from railtidy.streaming import files, files_sql, reports, reports_sql, runner
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_sql,
    write_rows,
)

STREAMING_JOBS = [
    (reports.stream_standardize_feed, reports_sql.STANDARDIZED_DELIVERIES),
    (reports.stream_latest_reports, feed_sql.LATEST_DELIVERIES),
    (reports.stream_monthly_trend, reports_sql.REVISED_TREND),
    (reports.stream_quality_monitor, reports_sql.DAILY_RULE_RESULTS),
    (reports.stream_station_vocabulary, reports_sql.FEED_VOCABULARY),
]


@pytest.fixture(autouse=True)
def few_state_stores(settings_of):
    settings_of({"spark.sql.shuffle.partitions": "2"})


def run_and_fail_before_commit(job, spark, data_dir, output_dir):
    """Fail a micro-batch after it writes its output, so that it is replayed on restart."""
    start_query = runner.start_query

    def start_failing_query(stream_df, query_dir, write_batch, trigger):
        def write_and_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return start_query(stream_df, query_dir, write_and_fail, trigger)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "start_query", start_failing_query)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, data_dir, output_dir=output_dir)


@pytest.mark.parametrize(
    ("job", "sql"), STREAMING_JOBS, ids=[job.__name__ for job, _ in STREAMING_JOBS]
)
def test_out_of_order_and_replayed_batches_match_sql(
    spark, awkward_tables, tmp_path, job, sql
):
    feed = read_rows(awkward_tables, "route_month_feed")[-350:]
    feed = feed.take(random.Random(6).sample(range(len(feed)), len(feed)))
    source_dir = tmp_path / "route_month_feed.parquet"
    source_dir.mkdir()
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")

    pq.write_table(feed[:150], source_dir / "first.parquet")
    job(spark, data_dir, output_dir=output_dir)
    pq.write_table(feed[100:250], source_dir / "overlapping.parquet")
    run_and_fail_before_commit(job, spark, data_dir, output_dir)
    pq.write_table(feed[250:], source_dir / "last.parquet")
    assert_matches_sql(job(spark, data_dir, output_dir=output_dir), sql, data_dir)


def test_invalid_deliveries_are_quarantined_exactly_once(
    spark, awkward_tables, tmp_path
):
    valid_df = reports.stream_standardize_feed(
        spark, awkward_tables, output_dir=str(tmp_path)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_matches_sql(
        valid_df.select("delivery_id").union(quarantine_df.select("delivery_id")),
        "SELECT DISTINCT delivery_id FROM route_month_feed",
        awkward_tables,
    )
    assert {"unreadable report_date", "missing service"} < {
        r.reason for r in quarantine_df.collect()
    }


def test_files_are_ingested_exactly_once_across_restarts(
    spark, awkward_tables, tmp_path
):
    output_dir = str(tmp_path / "out")
    initial_data_dir = write_rows(
        tmp_path, "export_files", read_rows(awkward_tables, "export_files")[:3]
    )
    run_and_fail_before_commit(
        files.stream_export_files, spark, initial_data_dir, output_dir
    )
    quality_df = files.stream_export_files(spark, awkward_tables, output_dir=output_dir)
    assert_matches_sql(quality_df, files_sql.FILE_QUALITY, awkward_tables)
    _, records = run_sql(publishing_sql.EXPORT_RECORDS, awkward_tables)
    assert spark.read.parquet(f"{output_dir}/raw_reports").count() == len(records)


def test_backlog_batches_respect_byte_and_file_limits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES", 100)
    monkeypatch.setattr(runner, "BATCH_FILES", 2)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for file_id, n_records in enumerate([1, 2, 3, 50]):
        path = input_dir / f"export_{file_id}.csv"
        path.write_text("Date\n" + "2019-01\n" * n_records)
        os.utime(path, (10**9 + file_id,) * 2)
    files.start_file_ingestion(
        spark, str(input_dir), str(output_dir)
    ).awaitTermination()
    quality_df = spark.read.parquet(str(output_dir / "file_quality"))
    assert_same_rows(
        quality_df.select("file_id", "n_records", "batch_id"),
        [(0, 1, "0_0"), (1, 2, "0_0"), (2, 3, "0_1"), (3, 50, "1_0")],
    )
