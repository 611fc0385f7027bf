"""Validation and deduplication of feed deliveries, shared by the batch merge and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtidy import schema
from railtidy.functions.dates import month_start, parse_date
from railtidy.functions.sql import case_when, literal
from railtidy.operators.frames import assign, assign_without_pushdown
from railtidy.operators.ordering import latest_per_key
from railtidy.plans.repairs import FILL_FLAGS, impute_delay_means
from railtidy.plans.standardization import (
    drop_incomplete_reports,
    standardize_labels_and_measures,
    drop_comment_columns,
)

DELIVERY_COLUMNS = ("delivery_id", "received_at")
RECENCY_ORDER = ("received_at", "delivery_id")
ROUTE_MONTH_KEY = ("report_month", *schema.ROUTE_COLUMNS)
DELIVERY_SCHEMA = (
    f"delivery_id BIGINT, received_at TIMESTAMP_NTZ, {schema.REPORT_SCHEMA}"
)

_REJECTION_REASON_EXPR = case_when(
    [
        *(
            (f"{column} IS NULL", literal(f"missing {column}"))
            for column in schema.REQUIRED_COLUMNS
        ),
        (f"{parse_date('report_date')} IS NULL", "'unreadable report_date'"),
    ]
)


def get_rejected_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the deliveries that fail validation, unmodified, with the rejection ``reason``."""
    return assign(feed_df, {"reason": _REJECTION_REASON_EXPR}).filter(
        "reason IS NOT NULL"
    )


def get_valid_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the valid deliveries, typed and with missing mean delays imputed.

    Spelling variants are not merged and counts are not repaired, since both steps depend on all
    other reports.
    """
    complete_df = drop_incomplete_reports(drop_comment_columns(feed_df))
    valid_df = assign_without_pushdown(
        complete_df, "_date", parse_date("report_date")
    ).filter("_date IS NOT NULL")
    typed_df = standardize_labels_and_measures(
        assign(valid_df, {"report_date": "_date"}).drop("_date"),
        untouched=DELIVERY_COLUMNS,
    )
    return impute_delay_means(typed_df).drop(*FILL_FLAGS)


def add_report_month(reports: DataFrame) -> DataFrame:
    return assign(reports, {"report_month": month_start("report_date")})


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery per route and ``report_month``, breaking ties by highest ID."""
    return latest_per_key(deliveries, ROUTE_MONTH_KEY, RECENCY_ORDER)
