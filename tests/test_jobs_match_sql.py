"""Compare each exact-result job with its DuckDB query on regular, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from railtidy.plans import (
    archive,
    archive_sql,
    audit,
    audit_sql,
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    exploration,
    exploration_sql,
    feed_sql,
    incremental,
    incremental_sql,
    preparation,
    preparation_sql,
    provenance,
    provenance_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    repairs,
    repairs_sql,
    salvage,
    salvage_sql,
    standardization,
    standardization_sql,
    stations,
    stations_sql,
)
from railtidy.streaming import files, files_sql, reports, reports_sql
from tests.support import assert_matches_sql

JOBS_AND_SQL = [
    (publishing.clean_export_files, publishing_sql.CLEANED_EXPORTS),
    (publishing.clean_audit_explore, publishing_sql.OUTPUT_SIZES),
    (publishing.read_export_files, publishing_sql.EXPORT_RECORDS),
    (salvage.salvage_export_files, salvage_sql.RECORDS_AND_REJECTED_LINES),
    (salvage.review_multiline_records, salvage_sql.MULTILINE_RECORDS),
    (provenance.trace_export_records, provenance_sql.RECORD_LINEAGE),
    (cleaning.clean_route_months, cleaning_sql.CLEANED_REPORTS),
    (cleaning.rerun_stricter_threshold, cleaning_sql.STRICTLY_CLEANED_REPORTS),
    (cleaning.worst_stations_from_raw, cleaning_sql.WORST_STATIONS),
    (preparation.consolidate_route_months, preparation_sql.CONSOLIDATED_REPORTS),
    (preparation.winsorize_for_modelling, preparation_sql.WINSORIZED_REPORTS),
    (audit.null_counts_by_stage, audit_sql.NULLS_BY_STAGE),
    (audit.change_log, audit_sql.CHANGE_LOG),
    (audit.retention_funnel, audit_sql.RETENTION_FUNNEL),
    (audit.cleaning_run_summary, audit_sql.RUN_SUMMARY),
    (audit.compare_dataset_versions, audit_sql.LEDGER_COMPARISON),
    (audit.clean_with_settings, audit_sql.REGIONALLY_CLEANED_REPORTS),
    (standardization.deduplicate_reports, standardization_sql.DISTINCT_REPORTS),
    (
        standardization.require_identifiers,
        standardization_sql.REPORTS_WITH_REQUIRED_FIELDS,
    ),
    (standardization.parse_mixed_dates, standardization_sql.PARSED_DATES),
    (standardization.coerce_measures, standardization_sql.NUMERIC_MEASURES),
    (standardization.unreadable_measure_texts, standardization_sql.UNPARSEABLE_NUMBERS),
    (standardization.normalize_labels, standardization_sql.NORMALIZED_LABELS),
    (standardization.derive_features, standardization_sql.REPORT_FEATURES),
    (stations.resolve_station_names, stations_sql.RESOLVED_TIMETABLE),
    (stations.detect_station_columns, stations_sql.STATION_COLUMN_PROFILE),
    (stations.station_match_keys, stations_sql.STATION_KEYS),
    (stations.station_vocabulary, stations_sql.STATION_VOCABULARY),
    (stations.similar_station_pairs, stations_sql.SIMILAR_PAIRS),
    (stations.station_clusters, stations_sql.STATION_CLUSTERS),
    (stations.station_merge_listing, stations_sql.MERGED_SPELLINGS),
    (stations.station_variant_counts, stations_sql.VARIANT_COUNTS),
    (stations.station_cluster_stats, stations_sql.CLUSTER_STATISTICS),
    (stations.station_threshold_sweep, stations_sql.THRESHOLD_SWEEP),
    (stations.chained_merge_review, stations_sql.TRANSITIVE_MERGES),
    (stations.match_new_spellings, stations_sql.CLOSEST_KNOWN_KEYS),
    (repairs.recover_delay_means, repairs_sql.IMPUTED_DELAY_MEANS),
    (repairs.recovery_accuracy, repairs_sql.IMPUTATION_ERRORS),
    (repairs.repair_negative_counts, repairs_sql.COUNTS_WITHOUT_NEGATIVES),
    (repairs.repair_counts_over_scheduled, repairs_sql.COUNTS_WITHIN_SCHEDULE),
    (repairs.repair_delay_hierarchy, repairs_sql.COUNTS_IN_HIERARCHY),
    (repairs.repair_cell_log, repairs_sql.REPAIRED_CELLS),
    (repairs.repair_distribution_shift, repairs_sql.DISTRIBUTIONS_BEFORE_AND_AFTER),
    (repairs.conflicting_reports, repairs_sql.CONFLICTING_REPORTS),
    (repairs.route_scorecard, repairs_sql.ROUTE_SCORECARD),
    (quality.quality_audit, quality_sql.QUALITY_METRICS),
    (quality.validity_checks, quality_sql.RULE_RESULTS),
    (quality.violations_after_repair, quality_sql.REMAINING_VIOLATIONS),
    (quality.missingness_summary, quality_sql.MISSINGNESS),
    (quality.duplicate_summary, quality_sql.DUPLICATE_RATE),
    (quality.column_distinct_counts, quality_sql.DISTINCT_COUNTS),
    (quality.label_distinct_counts, quality_sql.LABEL_COUNTS),
    (quality.calendar_value_counts, quality_sql.CALENDAR_COUNTS),
    (quality.date_and_rate_ranges, quality_sql.DATE_AND_RATE_RANGES),
    (quality.column_completeness, quality_sql.COLUMN_COMPLETENESS),
    (quality.completeness_extremes, quality_sql.COMPLETENESS_EXTREMES),
    (quality.describe_measures, quality_sql.MEASURE_SUMMARY_STATS),
    (quality.zscore_outlier_rates, quality_sql.OUTLIER_RATES),
    (archive.ledger_category_counts, archive_sql.ENTRIES_BY_CATEGORY),
    (archive.compare_audit_runs, archive_sql.RUN_TO_RUN_CHANGES),
    (incremental.merge_feed_corrections, incremental_sql.MERGED_REPORTS),
    (incremental.append_month_and_repair, incremental_sql.BATCH_REPAIRED_REPORTS),
    (exploration.exploratory_report, exploration_sql.CHART_CELLS),
    (exploration.delay_histogram, exploration_sql.DELAY_HISTOGRAM),
    (exploration.delay_density, exploration_sql.DELAY_DENSITY),
    (exploration.delay_box_stats, exploration_sql.DELAY_BOX),
    (exploration.delay_outlier_reports, exploration_sql.OUTLYING_REPORTS),
    (exploration.delay_by_season, exploration_sql.SEASONAL_DELAY_BOXES),
    (exploration.top_delay_stations, exploration_sql.TOP_DELAY_STATIONS),
    (exploration.monthly_delay_trend, exploration_sql.MONTHLY_TREND),
    (exploration.delay_category_shares, exploration_sql.SEVERITY_SHARES),
    (exploration.measure_correlations, exploration_sql.CORRELATION_MATRIX),
    (exploration.cancellation_by_service, exploration_sql.CANCELLATION_BOXES),
    (exploration.grouped_box_outliers, exploration_sql.GROUPED_OUTLIERS),
    (exploration.crisis_periods, exploration_sql.CRISIS_PERIODS),
    (exploration.delay_cause_drivers, exploration_sql.RANKED_CAUSES),
    (dashboard.dashboard_summary, dashboard_sql.DASHBOARD_CUBE),
    (files.stream_export_files, files_sql.FILE_QUALITY),
    (reports.stream_standardize_feed, reports_sql.STANDARDIZED_DELIVERIES),
    (reports.stream_latest_reports, feed_sql.LATEST_DELIVERIES),
    (reports.stream_monthly_trend, reports_sql.REVISED_TREND),
    (reports.stream_quality_monitor, reports_sql.DAILY_RULE_RESULTS),
    (reports.stream_station_vocabulary, reports_sql.FEED_VOCABULARY),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, awkward_tables, empty_tables):
    """Run all selected job comparisons concurrently, since a single job leaves most cores idle."""

    def compare(job, sql, data_dir):
        assert_matches_sql(job(spark, data_dir), sql, data_dir)

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(8)
    yield {
        case["job"]: [
            pool.submit(compare, case["job"], case["sql"], data_dir)
            for data_dir in (tables, awkward_tables, empty_tables)
        ]
        for case in (item.callspec.params for item in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "sql"), JOBS_AND_SQL, ids=[j.__name__ for j, _ in JOBS_AND_SQL]
)
def test_job_matches_sql(comparisons, job, sql):
    for future in comparisons[job]:
        future.result()


def test_audit_report_matches_sql(spark, any_tables):
    audit_df = audit.cleaning_audit_report(spark, any_tables)
    assert_matches_sql(audit_df.drop("reason"), audit_sql.LEDGER_VALUES, any_tables)
    assert audit_df.filter("coalesce(reason, '') = ''").isEmpty()


@pytest.mark.usefixtures("small_tasks", "no_broadcast")
def test_cleaning_matches_sql_on_large_table_code_paths(spark, tiny_tables):
    cleaned_df = cleaning.clean_route_months(spark, tiny_tables)
    assert_matches_sql(cleaned_df, cleaning_sql.CLEANED_REPORTS, tiny_tables)
