"""Row-level cleaning steps, each also available as a standalone job on the loaded export."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from railtidy import schema
from railtidy.functions.dates import parse_date
from railtidy.operators import features, standardize
from railtidy.operators.frames import project
from railtidy.operators.profiling import value_counts
from railtidy.operators.selection import (
    drop_columns_matching,
    drop_exact_duplicates,
    find_columns,
    drop_null_rows,
    select_columns,
)
from railtidy.sources.tables import read_raw_reports, read_table, read_typed_reports


def drop_comment_columns(raw: DataFrame) -> DataFrame:
    """Drop the free-text columns."""
    return drop_columns_matching(raw, schema.COMMENT_PATTERN)


def distinct_reports(raw: DataFrame, flag_columns: Sequence[str] = ()) -> DataFrame:
    """Drop the comment columns and deduplicate. Strings are compared without normalization."""
    return drop_exact_duplicates(drop_comment_columns(raw), flag_columns)


def drop_incomplete_reports(reports: DataFrame) -> DataFrame:
    """Drop reports with a null date, service, station or scheduled train count."""
    return drop_null_rows(reports, schema.REQUIRED_COLUMNS)


def standardize_labels_and_measures(
    reports: DataFrame, untouched: Collection[str] = ()
) -> DataFrame:
    """Normalize labels and cast all columns except identifiers and ``untouched`` to numeric."""
    measure_columns = find_columns(
        reports, exclude=(*schema.IDENTIFIER_COLUMNS, *untouched)
    )
    coerced = standardize.coerce_numeric(reports, measure_columns)
    return standardize.normalize_labels(coerced, schema.LABEL_COLUMNS)


def cast_report_columns(
    reports: DataFrame, untouched: Collection[str] = ()
) -> DataFrame:
    """Cast the report columns. Unparseable numbers become null; unparseable dates fail the job."""
    return standardize_labels_and_measures(
        standardize.parse_mixed_dates(reports, "report_date"), untouched
    )


def with_rates(reports: DataFrame) -> DataFrame:
    """Add the cancellation and punctuality rates, computed from the current counts."""
    reports = features.add_cancellation_rate(reports, "cancelled", "scheduled")
    return features.add_punctuality_rate(reports, "n_arr", "scheduled")


def with_severity(
    df: DataFrame,
    delay_column: str = schema.ARRIVAL_DELAY,
    output_column: str = "delay_category",
) -> DataFrame:
    """Add a severity category by bucketing a delay given in minutes."""
    return features.add_delay_category(
        df,
        delay_column,
        schema.DELAY_CATEGORY_EDGES,
        schema.DELAY_CATEGORIES,
        output_column,
    )


def with_features(reports: DataFrame) -> DataFrame:
    """Add year, month, season, severity and the two rates."""
    with_calendar = features.add_season(
        features.add_year_month(reports, "report_date"), "month"
    )
    return with_rates(with_severity(with_calendar))


def deduplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop comment columns and exact duplicates from the export. Conflicting reports are kept."""
    return distinct_reports(read_raw_reports(spark, data_dir))


def require_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a non-null date, service, route and scheduled train count."""
    return drop_incomplete_reports(
        drop_comment_columns(read_raw_reports(spark, data_dir))
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the export and the feed with its parsed date.

    A null ``parsed_date`` identifies strings that would fail a cleaning run.
    """
    export, feed = (
        read_table(spark, data_dir, table).selectExpr("report_date AS date_text")
        for table in ("route_months_raw", "route_month_feed")
    )
    date_counts = value_counts(export.union(feed), "date_text")
    return project(
        date_counts,
        ["date_text"],
        {"parsed_date": parse_date("date_text"), "n_rows": "n_rows"},
    )


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's non-identifier columns to numeric; unparseable values become null."""
    reports = drop_comment_columns(read_raw_reports(spark, data_dir))
    return standardize.coerce_numeric(
        reports, find_columns(reports, exclude=schema.IDENTIFIER_COLUMNS)
    )


def unreadable_measure_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strings in each column that would be cast to null, to expose silent data loss."""
    reports = drop_comment_columns(read_raw_reports(spark, data_dir))
    measure_columns = find_columns(reports, exclude=schema.IDENTIFIER_COLUMNS)
    return standardize.find_unparseable_numbers(reports, measure_columns)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the export's service and station labels."""
    reports = drop_comment_columns(read_raw_reports(spark, data_dir))
    return standardize.normalize_labels(reports, schema.LABEL_COLUMNS)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the six feature columns for each typed report."""
    enriched = with_features(read_typed_reports(spark, data_dir))
    return select_columns(enriched, ["report_id", *schema.FEATURE_COLUMNS])
