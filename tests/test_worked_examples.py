"""Test jobs on small synthetic datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest

from railtidy import cli, schema
from railtidy.plans import (
    archive,
    audit,
    cleaning,
    dashboard,
    exploration,
    provenance,
    quality,
    repairs,
    standardization,
    stations,
)
from railtidy.settings import DEFAULTS, Settings, ValidityLimits
from tests.support import TABLES, assert_same_rows, read_rows, collect_rows, write_rows


def make_records(columns, *rows, **common):
    return [common | dict(zip(columns.split(), row)) for row in rows]


MARCH_2020 = date(2020, 3, 1)
VALID_ROW_DEFAULTS = dict.fromkeys(schema.MEASURE_COLUMNS, "1") | {
    "service": "National",
    "scheduled": "10",
}

INPUT_TABLES = {
    # Three reports to keep, one duplicate with a comment, and one report with a null date.
    "route_months_raw": make_records(
        "report_date cancelled gt30 arr_all extra_measure dep_comments",
        ("2020-01", "2", "1", "4", "n.c.", None),
        ("2020-01", "2", "1", "4", "n.c.", "again"),
        ("2020-02", "-1", "5", None, "1,5", None),
        ("2020-03", "40", "0", "4", "5 min", None),
        (None, "1", "1", "4", "1", None),
        **VALID_ROW_DEFAULTS,
        dep_station="NANTES",
        arr_station="LYON",
    ),
    "route_month_feed": make_records(
        "delivery_id report_date dep_station arr_station",
        (1, "2020-04", "VANNES", "lyon"),
        (1, "2020-04", "VANNES", "lyon"),
        (2, "unknown", "BREST", "VANNES"),
        **VALID_ROW_DEFAULTS,
        received_at=datetime(2020, 5, 1),
    ),
    "route_months": make_records(
        "report_id report_date scheduled cancelled n_arr arr_late arr_all",
        (1, MARCH_2020, 100, 30, 20, 10, 2),
        (2, MARCH_2020, 100, 30, 20, 10, 2),
        (3, date(2020, 3, 28), 10, -1, 5, 60, 32),
        (4, date(2027, 1, 1), 50, None, 10, 5, None),
        service="NATIONAL",
        dep_station="A",
        arr_station="B",
    ),
    # Similarity scores: NANTES/NANTESS 92, NANTES/VANNES 83, NANTESS/VANNES 76.
    "timetable_legs": make_records(
        "leg_id gare_origine gare_destination via_station",
        (1, "Nantes", "NANTES", "none"),
        (2, "N4NTES", "NANTESS", "0"),
        (3, "VANNES", "VANNES", "LYON"),
    ),
    # File 9 was delivered first. File 4 duplicates its report with an added comment, after a
    # blank line and a malformed line.
    "export_files": make_records(
        "file_id delivered_at file_text",
        (9, datetime(2020, 1, 1), "Date\n2020-01;N;A;B;1;10\n2020-01;N;A;;1;10\n"),
        (
            4,
            datetime(2020, 1, 2),
            f'Date\n\n"a"b\nsoon;N;A;B;1;10\n2020-01;N;A;B;1;10{";" * 18}x',
        ),
    ),
    "audit_runs": make_records(
        "run_id finished_at",
        (7, datetime(2020, 1, 1)),
        (3, datetime(2020, 1, 2)),
        dataset_name="d",
    ),
    "audit_entries": make_records(
        "run_id entry_no metric metric_value category",
        *[(7, 1, "rows", "10", "a")] * 2,
        (7, 2, "gone", "1", "a"),
        (7, 3, "rate", "nan", "b"),
        (3, 1, "rows", "12,5", "a"),
        (3, 2, "rows", "99", "a"),
        (3, 3, "rate", None, "b"),
        (3, 4, "new", "2", "b"),
        (3, 5, "column_dropped", "x", "b"),
        reason="",
    ),
}


def write_tables(data_dir, empty_tables, tables):
    for table in TABLES:
        table_schema = read_rows(empty_tables, table).schema
        write_rows(
            data_dir, table, pa.Table.from_pylist(tables.get(table, []), table_schema)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def examples(empty_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), empty_tables, INPUT_TABLES)


@pytest.fixture(scope="module")
def network(empty_tables, tmp_path_factory):
    """Write a dataset with enough rows for station column detection."""
    names = ["NANTES", "NANTES", "VANNES", "LYON", "DIJON", "BORDEAUX"] * 10
    reports = [(f"{2000 + n}-01", name) for n, name in enumerate(names)]
    tables = {
        "route_months_raw": make_records(
            "report_date dep_station", *reports, **VALID_ROW_DEFAULTS, arr_station="X"
        ),
        "timetable_legs": make_records("leg_id gare_origine", *enumerate(names)),
    }
    return write_tables(tmp_path_factory.mktemp("network"), empty_tables, tables)


EXPECTED_ROWS = {
    archive.compare_audit_runs: [
        (3, "rows", "d", 7, 10.0, 12.5, 2.5, "changed"),
        (3, "rate", "d", 7, None, None, None, "same"),
        (3, "gone", "d", 7, 1.0, None, None, "removed"),
        (3, "new", "d", 7, None, 2.0, None, "added"),
    ],
    archive.ledger_category_counts: [
        (7, "a", 2, 3),
        (7, "b", 1, 3),
        (3, "a", 2, 5),
        (3, "b", 3, 5),
    ],
    repairs.route_scorecard: [
        ("A", "B", 2020, 3, 90 / 210, 1 - 45 / 210, 12.0, 1),
        ("A", "B", 2027, 1, None, 0.8, 1.0, 0),
    ],
    repairs.conflicting_reports: [("A", "B", MARCH_2020, 3, 2, 2.0, 32.0)],
    standardization.unreadable_measure_texts: [
        ("extra_measure", "n.c.", 2),
        ("extra_measure", "5 min", 1),
    ],
    stations.station_threshold_sweep: [
        (75, 3, 2, 3, 3),
        (80, 2, 2, 3, 3),
        (85, 1, 3, 2, 1),
        (90, 1, 3, 2, 1),
        (95, 0, 4, 1, 0),
    ],
    stations.station_merge_listing: [
        ("NANTES", "NANTES", True, 4),
        *((variant, "NANTES", False, 4) for variant in ("N4NTES", "NANTESS", "VANNES")),
        *((placeholder, None, False, 2) for placeholder in ("NONE", "0")),
    ],
    stations.station_variant_counts: [("NANTES", 4)],
    stations.match_new_spellings: [
        ("VANNES", 2, "NANTES", 83),
        ("BREST", 1, None, None),
    ],
    quality.completeness_extremes: [
        ("least", 1, "dep_all", 0.0),
        ("least", 2, "dep_late", 0.0),
        ("least", 3, "extra_measure", 0.0),
        ("least", 4, "gt15", 0.0),
        ("least", 5, "gt30", 0.0),
        ("most", 1, "arr_late", 1.0),
        ("most", 2, "arr_station", 1.0),
        ("most", 3, "dep_station", 1.0),
        ("most", 4, "month", 1.0),
        ("most", 5, "n_arr", 1.0),
    ],
    # The cancelled count of -1 is imputed as 21 (the median of 2 and 40), so both 21 and 40 exceed
    # scheduled. The gt30 of 5 is replaced with 0.5, leaving two reports with gt60 (1) > gt30.
    audit.change_log: [
        *(
            ("cleaning", "column_dropped", f"{c}_comments", None)
            for c in ("cancel", "dep", "arr")
        ),
        ("cleaning", "columns_dropped_total", "", 3),
        ("cleaning", "rows_dropped_duplicates", "", 1),
        ("cleaning", "rows_dropped_critical_nan", "", 1),
        ("data_recovery", "values_filled_dep_late", "", 0),
        ("data_recovery", "values_filled_dep_all", "", 0),
        ("data_recovery", "values_filled_arr_late", "", 0),
        ("data_recovery", "values_filled_arr_all", "", 1),
        ("data_correction", "values_fixed_negative", "", 1),
        ("data_correction", "values_fixed_count_vs_scheduled", "", 2),
        ("data_correction", "values_fixed_delay_hierarchy", "", 3),
    ],
    # The export has 16 nulls: 14 comments, a date and a delay. Casting sets two extra_measure
    # values to null.
    audit.cleaning_run_summary: [
        ("recovery_summary", "null_post_recovery", 2.0),
        ("recovery_summary", "null_recovered_algebraic", 1.0),
        ("recovery_summary", "algebraic_recovery_rate", 1 / 16),
        ("pipeline_summary", "row_retention_rate", 0.6),
        ("pipeline_summary", "pct_rows_lost_dedup", 0.2),
        ("pipeline_summary", "pct_rows_lost_critical_nan", 0.2),
        ("pipeline_summary", "cols_added_feature_eng", 6.0),
        ("pipeline_effectiveness", "total_corrections", 6.0),
        ("pipeline_effectiveness", "total_recovered_cells", 1.0),
        ("pipeline_effectiveness", "correction_rate_per_cell", 6 / 87),
        ("pipeline_effectiveness", "recovery_vs_initial_null", 1 / 16),
        ("final_state", "final_rows", 3.0),
        ("final_state", "final_columns", 29.0),
        ("final_state", "final_null_total", 2.0),
        ("final_state", "total_rows_removed", 2.0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, examples, job):
    assert_same_rows(job(spark, examples), EXPECTED_ROWS[job])


def test_recovery_error_is_nonzero_only_for_inconsistent_reports(spark, examples):
    errors = {
        row[0]: row[1:]
        for row in collect_rows(repairs.recovery_accuracy(spark, examples))
    }
    assert errors["arr_all"] == pytest.approx((3, -2 / 3, 2 / 3, 2.0))
    assert errors["arr_late"] == pytest.approx((3, 4 / 3, 4 / 3, 4.0))


def test_remaining_violations_are_flagged_without_dropping_rows(
    spark, examples, tmp_path
):
    assert_same_rows(
        quality.violations_after_repair(spark, examples, output_dir=str(tmp_path)),
        [(3, "cancellation_rate_in_0_1", True), (4, "date_range_sane", True)],
    )
    review_df = spark.read.parquet(str(tmp_path / "reports_for_review"))
    assert_same_rows(
        review_df.select("report_id", "cancelled", "rule_names"),
        [(3, 30.0, ["cancellation_rate_in_0_1"]), (4, None, ["date_range_sane"])],
    )
    assert spark.read.parquet(str(tmp_path / "repaired_reports")).count() == 4


def test_version_comparison_writes_report_per_version(spark, examples, tmp_path):
    comparison_df = audit.compare_dataset_versions(
        spark, examples, output_dir=str(tmp_path)
    )
    metrics = {
        row.metric: (row.old_value, row.new_value) for row in comparison_df.collect()
    }
    assert metrics["initial_rows"] == (5, 7) and metrics["final_rows"] == (3, 4)
    assert metrics["rows_dropped_duplicates"] == (1, 2)
    # The feed report belongs to a different route, so it does not affect any median.
    assert metrics["values_fixed_count_vs_scheduled"] == (2, 2)
    for version, n_rows in (("old", 5), ("new", 7)):
        (report_path,) = (tmp_path / version / "cleaning_report").glob("*.csv")
        assert f"\ninitial_rows,{n_rows},initial_state," in report_path.read_text()


def test_station_merges_are_written_for_review(spark, network, tmp_path):
    stations.resolve_station_names(spark, network, output_dir=str(tmp_path))
    merges_df = spark.read.parquet(str(tmp_path / "station_merges"))
    assert_same_rows(
        merges_df, [("NANTES", "NANTES", True, 2), ("VANNES", "NANTES", False, 2)]
    )


def test_rerun_reverts_merge_without_rereading_raw_table(
    spark, network, tmp_path, monkeypatch
):
    raw_table = read_rows(network, "route_months_raw")
    data_dir = write_rows(tmp_path / "in", "route_months_raw", raw_table)
    original_clean = cleaning.clean_from_station_step
    vannes_counts = []

    def clean_and_corrupt_raw_table(*args):
        cleaned_df = original_clean(*args)
        vannes_counts.append(cleaned_df.filter("dep_station = 'VANNES'").count())
        (tmp_path / "in/route_months_raw.parquet").write_text(
            "deliberately corrupted for the test"
        )
        return cleaned_df

    monkeypatch.setattr(
        cleaning, "clean_from_station_step", clean_and_corrupt_raw_table
    )
    cleaning.rerun_stricter_threshold(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert vannes_counts == [0, 10]


def test_jobs_apply_settings_from_file(spark, examples, tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        '[key_rules]\nplaceholders = ["LYON"]\n[limits]\nlast_date = 2030-12-31\n'
    )
    assert Settings.from_toml("") == DEFAULTS
    settings = Settings.from_toml(path.read_text())
    keys_df = stations.station_vocabulary(spark, examples, settings=settings)
    assert dict(collect_rows(keys_df)) == {
        "NANTES": 3,
        "NANTESS": 1,
        "VANNES": 2,
        "NONE": 1,
        "0": 1,
    }
    for options, n_passed in (([], 7), (["--settings", str(path)], 8)):
        cli.main(
            [
                "run",
                "validity_checks",
                examples,
                "--output-dir",
                str(tmp_path),
                *options,
            ]
        )
        assert (tmp_path / "validity.txt").read_text().startswith(f"{n_passed} of 9 ")


def test_traces_all_records_and_writes_dropped_records_for_review(
    spark, examples, tmp_path
):
    dropped = [
        (9, 2, "incomplete", 9, 2),
        (4, 1, "unreadable_date", 4, 1),
        (4, 2, "duplicate", 9, 1),
    ]
    lineage_df = provenance.trace_export_records(
        spark, examples, output_dir=str(tmp_path)
    )
    assert_same_rows(lineage_df, [(9, 1, "kept", 9, 1), *dropped])
    review_df = spark.read.parquet(str(tmp_path / "records_for_review"))
    assert_same_rows(
        review_df.select(*lineage_df.columns, "cancel_comments"),
        [(*row, comment) for row, comment in zip(dropped, (None, None, "x"))],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines"))
    assert collect_rows(rejected_df.select("file_id", "line_no")) == [(4, 3)]


def test_dashboard_summary_overwrites_existing_output(spark, examples, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "dashboard_summary"))
    dashboard.dashboard_summary(spark, examples, output_dir=str(tmp_path))
    summary_df = spark.read.parquet(str(tmp_path / "dashboard_summary"))
    # Eight grouping sets include season and so produce two rows each. February's delay is
    # recovered as 1 * 1 / 10.
    assert summary_df.count() == 24
    assert_same_rows(
        summary_df.filter("grouped_by IN ('', 'season')").drop(
            "year", "service", "dep_station"
        ),
        [
            ("", None, 3, 1, 2.7, 4.0, 0.2, 0.9, 0),
            ("season", "winter", 2, 1, 2.05, 2.05, 0.2, 0.9, 0),
            ("season", "spring", 1, 1, 4.0, 4.0, 0.2, 0.9, 0),
        ],
    )


def test_custom_limits_apply_to_row_flags_and_cleaning_report(
    spark, examples, tmp_path
):
    settings = Settings(
        limits=ValidityLimits(last_date=date(2020, 2, 1), services=["REGIONAL"])
    )
    cleaned_df = audit.clean_with_settings(
        spark, examples, output_dir=str(tmp_path), settings=settings
    )
    assert dict(collect_rows(cleaned_df.select("month", "offended_rules"))) == {
        1: "service_only_2_values",
        # gt60 can only be imputed from January's 1, which still exceeds gt30 (0.5 and 0).
        2: "hierarchy_30min_60min,service_only_2_values",
        3: "date_range_sane,hierarchy_30min_60min,service_only_2_values",
    }
    (report_path,) = (tmp_path / "cleaning_report").glob("*.csv")
    assert "\nvalidity__date_range_sane,0," in report_path.read_text()


def test_outliers_are_detected_per_season(spark, empty_tables, tmp_path):
    delays = {1: [1, 2, 3, 4, 30], 7: [10, 20, 30, 40, 50]}
    reports = [
        (100 * m + delay, date(2020, m, 1), delay)
        for m in delays
        for delay in delays[m]
    ]
    tables = {"route_months": make_records("report_id report_date arr_all", *reports)}
    outliers_df = exploration.grouped_box_outliers(
        spark, write_tables(tmp_path, empty_tables, tables)
    )
    # Winter has Q1 = 2 and Q3 = 4, so its upper IQR fence is 7.
    actual = collect_rows(
        outliers_df.select("chart", "report_id", "group_name", "amount")
    )
    assert actual == [("delay_by_season", 130, "winter", 30.0)]
