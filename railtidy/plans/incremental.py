"""Incremental updates to stored report tables, without a full rebuild."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.sql import literal
from railtidy.operators.frames import assign, project
from railtidy.operators.lookup import Lookup
from railtidy.operators.repair import undo_repairs
from railtidy.plans import feed
from railtidy.plans.repairs import COUNT_RULES, impute_delay_means, repair_counts
from railtidy.plans.standardization import with_features
from railtidy.session import run_concurrently
from railtidy.sources.keyed import KeyedTable
from railtidy.sources.scratch import resolve_output_dir, stage, store
from railtidy.sources.tables import read_table, read_typed_reports

LATEST_MONTH = datetime.date(2025, 12, 1)

_MERGED_COLUMNS = ("action", "source_id", *schema.REPORT_COLUMNS)
# Struct of every column that a repair can change in a stored report.
_REPAIR_OUTCOME_EXPR = f"struct({', '.join([*schema.COUNT_COLUMNS, *(rule.trace for rule in COUNT_RULES)])})"


def open_report_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the report table, keyed by route and month, with ``action`` and ``source_id`` lineage."""
    schema_ddl = (
        f"action STRING, source_id BIGINT, {schema.REPORT_SCHEMA}, report_month DATE"
    )
    return KeyedTable(spark, path, schema_ddl, feed.ROUTE_MONTH_KEY)


def changes_in(delivered: DataFrame) -> DataFrame:
    """Return the latest valid delivery per route and month, staged for :func:`merge_changes`."""
    valid_df = feed.add_report_month(feed.get_valid_deliveries(delivered))
    return stage(feed.get_latest_deliveries(valid_df), "changes")


def merge_changes(table: KeyedTable, changes_df: DataFrame) -> None:
    """Upsert the changes, replacing all stored reports with the same route and month.

    Only the changes are written. The merge is idempotent, so an interrupted merge can safely be
    rerun.
    """
    change_lookup = Lookup.of(
        project(changes_df, [*feed.ROUTE_MONTH_KEY, "delivery_id"])
    )
    matched_df = change_lookup.join_to(
        table.read(), feed.ROUTE_MONTH_KEY, "inner"
    ).filter("NOT (action = 'inserted' AND source_id = delivery_id)")
    replaced_keys_df = project(
        matched_df, feed.ROUTE_MONTH_KEY, {"action": "'replaced'"}
    ).distinct()
    upserts_df = project(
        Lookup.of(replaced_keys_df).join_to(changes_df, feed.ROUTE_MONTH_KEY),
        [*schema.REPORT_COLUMNS, "report_month"],
        {"action": "coalesce(action, 'inserted')", "source_id": "delivery_id"},
    )
    table.upsert(upserts_df)


def merge_feed_corrections(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into ``<output_dir>/reports``, which is initialized from the typed reports.

    Invalid deliveries are written to ``<output_dir>/quarantine`` with their rejection reason.
    """
    output_dir = resolve_output_dir(spark, output_dir, "merge")
    table = open_report_table(spark, f"{output_dir}/reports")
    feed_df = read_table(spark, data_dir, "route_month_feed")

    def create_table_if_missing() -> None:
        if not table.exists():
            reports = feed.add_report_month(read_typed_reports(spark, data_dir))
            lineage_exprs = {"action": "'kept'", "source_id": "report_id"}
            table.upsert(assign(reports, lineage_exprs).drop("report_id"))

    def write_quarantine() -> None:
        store(
            feed.get_rejected_deliveries(feed_df).distinct(), f"{output_dir}/quarantine"
        )

    changes_df, *_ = run_concurrently(
        spark, [partial(changes_in, feed_df), create_table_if_missing, write_quarantine]
    )
    merge_changes(table, changes_df)
    return project(table.read(), _MERGED_COLUMNS)


def open_repaired_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the repaired report table, whose trace columns allow restoring the original values."""
    trace_ddl = ", ".join(f"{rule.trace} DOUBLE" for rule in COUNT_RULES)
    schema_ddl = f"report_id BIGINT, {schema.CLEAN_SCHEMA}, {trace_ddl}"
    return KeyedTable(spark, path, schema_ddl, ["report_id"])


def _get_route_history(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the other stored reports on the batch's routes, with their repairs undone.

    ``stored_outcome`` holds the stored repair result. If an update moves a report to another
    route, its previous route is included too.
    """
    id_lookup = Lookup.of(batch_df.select("report_id"))
    superseded_df = id_lookup.join_to(stored_df, ["report_id"], "semi")
    routes_df = (
        project(batch_df, schema.ROUTE_COLUMNS)
        .union(project(superseded_df, schema.ROUTE_COLUMNS))
        .distinct()
    )
    unmatched_df = id_lookup.join_to(stored_df, ["report_id"], "anti")
    history_df = Lookup.of(routes_df).join_to(
        unmatched_df, schema.ROUTE_COLUMNS, "semi"
    )
    unrepaired_df = undo_repairs(
        assign(history_df, {"stored_outcome": _REPAIR_OUTCOME_EXPR}), COUNT_RULES
    )
    return project(unrepaired_df, [*batch_df.columns, "stored_outcome"])


def upsert_and_repair(table: KeyedTable, reports: DataFrame) -> None:
    """Upsert typed reports by ``report_id`` and recompute the repairs on the affected routes.

    Medians are always computed from the original counts, so the result matches repairing all
    batches at once, and reloading a batch is idempotent. Existing reports are rewritten only if
    their repair result changes.
    """
    batch_df = project(
        impute_delay_means(reports), ["report_id", *schema.REPORT_COLUMNS]
    )
    if not table.exists():
        table.upsert(with_features(repair_counts(batch_df)))
        return
    batch_df = stage(batch_df, "load")
    affected_df = _get_route_history(batch_df, table.read()).unionByName(
        batch_df, allowMissingColumns=True
    )
    repaired_df = with_features(repair_counts(stage(affected_df, "touched")))
    table.upsert(repaired_df.filter(f"NOT stored_outcome <=> {_REPAIR_OUTCOME_EXPR}"))


def append_month_and_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    newest_month: datetime.date = LATEST_MONTH,
) -> DataFrame:
    """Load the history into ``<output_dir>/repaired_reports``, then upsert the newest month."""
    table = open_repaired_table(
        spark, f"{resolve_output_dir(spark, output_dir, 'loads')}/repaired_reports"
    )
    reports = read_typed_reports(spark, data_dir)
    is_new = f"report_date >= {literal(newest_month)}"
    upsert_and_repair(table, reports.filter(f"report_date IS NULL OR NOT {is_new}"))
    upsert_and_repair(table, reports.filter(is_new))
    return project(table.read(), ["report_id", *schema.CLEAN_COLUMNS])
