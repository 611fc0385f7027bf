"""Registry of the jobs that run on a directory of input tables, keyed by name."""

from __future__ import annotations

from railtidy.models import comparison, forecasting
from railtidy.plans import (
    archive,
    audit,
    cleaning,
    dashboard,
    exploration,
    incremental,
    preparation,
    provenance,
    publishing,
    quality,
    repairs,
    salvage,
    standardization,
    stations,
)
from railtidy.streaming import files, reports, scoring

_JOBS = (
    publishing.clean_export_files,
    publishing.clean_audit_explore,
    publishing.read_export_files,
    salvage.salvage_export_files,
    salvage.review_multiline_records,
    provenance.trace_export_records,
    cleaning.clean_route_months,
    cleaning.rerun_stricter_threshold,
    cleaning.worst_stations_from_raw,
    preparation.consolidate_route_months,
    preparation.winsorize_for_modelling,
    audit.cleaning_audit_report,
    audit.clean_with_settings,
    audit.null_counts_by_stage,
    audit.change_log,
    audit.retention_funnel,
    audit.cleaning_run_summary,
    audit.compare_dataset_versions,
    standardization.deduplicate_reports,
    standardization.require_identifiers,
    standardization.parse_mixed_dates,
    standardization.coerce_measures,
    standardization.unreadable_measure_texts,
    standardization.normalize_labels,
    standardization.derive_features,
    stations.resolve_station_names,
    stations.detect_station_columns,
    stations.station_match_keys,
    stations.station_vocabulary,
    stations.similar_station_pairs,
    stations.station_clusters,
    stations.station_merge_listing,
    stations.station_variant_counts,
    stations.station_cluster_stats,
    stations.station_threshold_sweep,
    stations.chained_merge_review,
    stations.match_new_spellings,
    stations.approx_similar_station_pairs,
    repairs.recover_delay_means,
    repairs.recovery_accuracy,
    repairs.repair_negative_counts,
    repairs.repair_counts_over_scheduled,
    repairs.repair_delay_hierarchy,
    repairs.repair_cell_log,
    repairs.repair_distribution_shift,
    repairs.conflicting_reports,
    repairs.route_scorecard,
    repairs.approx_median_repair,
    quality.quality_audit,
    quality.validity_checks,
    quality.violations_after_repair,
    quality.missingness_summary,
    quality.duplicate_summary,
    quality.column_distinct_counts,
    quality.label_distinct_counts,
    quality.calendar_value_counts,
    quality.date_and_rate_ranges,
    quality.column_completeness,
    quality.completeness_extremes,
    quality.describe_measures,
    quality.zscore_outlier_rates,
    quality.approx_measure_quartiles,
    quality.approx_distinct_counts,
    archive.ledger_category_counts,
    archive.compare_audit_runs,
    incremental.merge_feed_corrections,
    incremental.append_month_and_repair,
    exploration.exploratory_report,
    exploration.delay_histogram,
    exploration.delay_density,
    exploration.delay_box_stats,
    exploration.delay_outlier_reports,
    exploration.delay_by_season,
    exploration.top_delay_stations,
    exploration.monthly_delay_trend,
    exploration.delay_category_shares,
    exploration.measure_correlations,
    exploration.cancellation_by_service,
    exploration.grouped_box_outliers,
    exploration.crisis_periods,
    exploration.delay_cause_drivers,
    exploration.approx_delay_density,
    dashboard.dashboard_summary,
    files.stream_export_files,
    reports.stream_standardize_feed,
    reports.stream_latest_reports,
    reports.stream_monthly_trend,
    reports.stream_quality_monitor,
    reports.stream_station_vocabulary,
    scoring.clean_train_score,
    forecasting.predict_arrival_delay,
    forecasting.classify_delay_category,
    forecasting.backtest_delay_model,
    forecasting.forecast_route_delays,
    comparison.select_and_explain_delay_model,
)

JOBS = {job.__name__: job for job in _JOBS}
