"""Streaming jobs for the feed of individual reports and corrections.

The feed has at-least-once delivery and corrections can arrive months late, so no job sets a
watermark: each delivery is counted once and is never dropped as late data. Deduplication state
holds one ID per delivery, hash-partitioned across the state store.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railtidy import schema
from railtidy.functions.sql import literal_list
from railtidy.functions.text import match_key
from railtidy.operators.frames import (
    aggregate,
    assign,
    assign_without_pushdown,
    project,
    unpivot_columns,
)
from railtidy.operators.selection import deduplicate_by_id
from railtidy.operators.trends import add_baseline, monthly_means
from railtidy.operators.validation import validate
from railtidy.plans import feed
from railtidy.plans.quality import build_validation_rules
from railtidy.plans.standardization import with_rates, drop_comment_columns
from railtidy.settings import DEFAULTS, Settings
from railtidy.sources.keyed import KeyedTable
from railtidy.sources.scratch import resolve_output_dir
from railtidy.sources.tables import get_table_path
from railtidy.streaming import runner
from railtidy.streaming.runner import AVAILABLE_NOW, Trigger


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``route_month_feed`` table as a stream."""
    # A file stream source must be a directory or a glob; a glob also matches a single-file table.
    glob_path = get_table_path(data_dir, "{route_month_feed}")
    return (
        runner.create_file_stream_reader(spark)
        .schema(schema.FEED_SCHEMA)
        .parquet(glob_path)
    )


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    return deduplicate_by_id(deliveries, "delivery_id")


def _make_upsert_writer(table: KeyedTable) -> Callable[[DataFrame, int], None]:
    """Return a writer that upserts running totals. They are not deltas, so it is idempotent."""
    return lambda totals, _: table.upsert(totals)


def start_standardizing(
    stream: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each delivery once: cleaned to ``<folder>/deliveries``, or raw to ``quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with runner.cached(batch) as deliveries:
            runner.append_batch(
                feed.get_valid_deliveries(deliveries), f"{folder}/deliveries", batch_id
            )
            runner.append_batch(
                feed.get_rejected_deliveries(deliveries),
                f"{folder}/quarantine",
                batch_id,
            )

    return runner.start_query(
        _deduplicate_deliveries(stream), folder, write_batch, trigger
    )


def _open_latest_by_key_table(
    spark: SparkSession, path: str, columns: str
) -> KeyedTable:
    return KeyedTable(spark, path, columns, feed.ROUTE_MONTH_KEY, feed.RECENCY_ORDER)


def open_latest_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of the latest delivery for each route and month."""
    columns = f"{feed.DELIVERY_SCHEMA}, report_month DATE"
    return _open_latest_by_key_table(spark, f"{folder}/latest_reports", columns)


def start_latest_reports(
    stream: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest deliveries into the table from :func:`open_latest_table`.

    No streaming state is needed, since duplicates and replays tie with the stored row on recency.
    """
    table = open_latest_table(stream.sparkSession, folder)
    valid_df = feed.add_report_month(feed.get_valid_deliveries(stream))
    return runner.start_query(
        valid_df,
        folder,
        lambda batch, _: table.upsert(feed.get_latest_deliveries(batch)),
        trigger,
    )


def open_trend_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of the count and mean arrival delay of each month's latest deliveries."""
    columns = "month DATE, n_rows BIGINT, n_values BIGINT, mean DOUBLE"
    return KeyedTable(spark, f"{folder}/monthly_trend", columns, ["month"])


def start_monthly_trend(
    stream: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert monthly aggregates into the table from :func:`open_trend_table`.

    A correction retracts the value it replaces, so each month in a batch is recomputed from the
    latest stored deliveries. This avoids a running sum that replays or rounding could corrupt.
    """
    spark = stream.sparkSession
    delays = project(
        feed.add_report_month(feed.get_valid_deliveries(stream)),
        [*feed.DELIVERY_COLUMNS, *feed.ROUTE_MONTH_KEY, schema.ARRIVAL_DELAY],
    )
    latest_table = _open_latest_by_key_table(
        spark, f"{folder}/winners", delays.schema.toDDL()
    )
    trend_table = open_trend_table(spark, folder)

    def write_batch(batch: DataFrame, _: int) -> None:
        with runner.cached(batch) as deliveries:
            latest_table.upsert(feed.get_latest_deliveries(deliveries))
            months = [
                month
                for (month,) in deliveries.select("report_month").distinct().collect()
            ]
        if months:
            affected_df = latest_table.read().filter(
                f"report_month IN ({literal_list(months)})"
            )
            trend_table.upsert(
                monthly_means(affected_df, "report_month", schema.ARRIVAL_DELAY)
            )

    return runner.start_query(delays, folder, write_batch, trigger)


def open_quality_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of validation results by rule and day received."""
    columns = "received_day DATE, n_rows BIGINT, rule_name STRING, violations BIGINT, passed INT"
    return KeyedTable(
        spark, f"{folder}/daily_quality", columns, ["received_day", "rule_name"]
    )


def start_quality_monitor(
    stream: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert daily validation results into the table from :func:`open_quality_table`.

    A late delivery counts toward the day of its ``received_at`` timestamp.
    """
    deliveries = with_rates(
        feed.get_valid_deliveries(_deduplicate_deliveries(drop_comment_columns(stream)))
    )
    dated_df = assign(deliveries, {"received_day": "date(received_at)"})
    results = validate(
        dated_df, build_validation_rules(dated_df, settings), ["received_day"]
    )
    write_batch = _make_upsert_writer(open_quality_table(stream.sparkSession, folder))
    return runner.start_query(results, folder, write_batch, trigger)


def open_vocabulary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of station keys with their frequency and first and last delivery dates."""
    columns = "match_key STRING, freq BIGINT, first_day DATE, last_day DATE"
    return KeyedTable(spark, f"{folder}/vocabulary", columns, ["match_key"])


def start_vocabulary(
    stream: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert station key statistics into the table from :func:`open_vocabulary_table`.

    Invalid deliveries are included because they also contain station spellings.
    """
    dated_df = project(
        stream, ["delivery_id", *schema.ROUTE_COLUMNS], {"day": "date(received_at)"}
    )
    unpivoted_df = unpivot_columns(
        _deduplicate_deliveries(dated_df), schema.ROUTE_COLUMNS, keep=["day"]
    )
    keyed_df = assign_without_pushdown(
        unpivoted_df, "match_key", match_key("value", settings.key_rules)
    )
    totals = aggregate(
        keyed_df.filter("match_key IS NOT NULL"),
        ["match_key"],
        {"freq": "count(*)", "first_day": "min(day)", "last_day": "max(day)"},
    )
    write_batch = _make_upsert_writer(
        open_vocabulary_table(stream.sparkSession, folder)
    )
    return runner.start_query(totals, folder, write_batch, trigger)


def _run_available_now(
    start_fn: Callable[[DataFrame, str], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> str:
    """Run a query over all unprocessed feed data and return its output directory."""
    folder = resolve_output_dir(spark, output_dir, "stream")
    start_fn(read_feed(spark, data_dir), folder).awaitTermination()
    return folder


def stream_standardize_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the valid deliveries, deduplicated, typed and with their delays recovered."""
    folder = _run_available_now(start_standardizing, spark, data_dir, output_dir)
    deliveries = runner.read_batches(
        spark, f"{folder}/deliveries", feed.DELIVERY_SCHEMA
    )
    return deliveries.drop("received_at")


def stream_latest_reports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the latest report for each route and month, regardless of arrival order."""
    folder = _run_available_now(start_latest_reports, spark, data_dir, output_dir)
    columns = ["report_month", "delivery_id", *schema.REPORT_COLUMNS]
    return project(open_latest_table(spark, folder).read(), columns)


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the monthly delay trend, including all late reports and corrections so far."""
    folder = _run_available_now(start_monthly_trend, spark, data_dir, output_dir)
    return add_baseline(open_trend_table(spark, folder).read()).selectExpr(
        "month AS report_month",
        "n_rows AS n_routes",
        "n_values",
        "mean AS mean_delay",
        "baseline",
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the results of the nine validation rules on incoming reports, by day received."""
    start_fn = partial(start_quality_monitor, settings=settings)
    folder = _run_available_now(start_fn, spark, data_dir, output_dir)
    results = open_quality_table(spark, folder).read()
    return results.selectExpr(
        "received_day", "rule_name", "n_rows AS n_reports", "violations", "passed"
    )


def stream_station_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the feed's station keys, showing when each new spelling first appeared."""
    start_fn = partial(start_vocabulary, settings=settings)
    folder = _run_available_now(start_fn, spark, data_dir, output_dir)
    return open_vocabulary_table(spark, folder).read()
