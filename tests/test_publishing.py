"""Tests for end-to-end job outputs, including after a failure or a rerun."""

from __future__ import annotations

import csv
import re
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pytest

from railtidy import cli, schema
from railtidy.jobs import JOBS
from railtidy.plans import audit, cleaning, cleaning_sql, publishing, publishing_sql
from railtidy.settings import Settings
from railtidy.sources.exports import land_archived_exports
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_sql,
    write_rows,
)


def read_csv_records(csv_dir: Path) -> list[dict]:
    records = []
    for path in sorted(csv_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


@pytest.fixture(scope="module")
def inbox(spark, tiny_tables, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("inbox")
    # Deliberately malformed line. If it were parsed as a record, its date would fail the run.
    (landing_dir / "export_-7.csv").write_text('Date\n"?2019-01;National;A;B;1;1\n')
    return land_archived_exports(spark, tiny_tables, str(landing_dir))


@pytest.fixture(scope="module")
def cleaned(inbox, tmp_path_factory) -> Path:
    """Run the clean command over stale outputs and return the output directory."""
    output_dir = tmp_path_factory.mktemp("cleaned")
    for output_name in ("cleaned_dataset", "cleaning_report"):
        (output_dir / output_name).mkdir()
        (output_dir / output_name / "stale.csv").write_text("old\nrow\n")
    cli.main(["clean", inbox, str(output_dir)])
    return output_dir


def test_cleaned_dataset_overwrites_stale_output_and_uses_export_headers(
    cleaned, tiny_tables
):
    records = read_csv_records(cleaned / "cleaned_dataset")
    assert {tuple(record) for record in records} == {
        (
            *(schema.EXPORT_HEADERS[column] for column in schema.REPORT_COLUMNS),
            *schema.FEATURE_COLUMNS,
        )
    }
    assert len(records) == len(run_sql(publishing_sql.CLEANED_EXPORTS, tiny_tables)[1])


def test_malformed_line_is_quarantined_without_failing_run(spark, cleaned):
    (rejected,) = spark.read.parquet(str(cleaned / "rejected_lines")).collect()
    assert (rejected.file_id, rejected.line_no) == (-7, 2)


def test_cleaning_report_is_single_csv_with_rounded_metrics_in_pipeline_order(cleaned):
    assert len(list((cleaned / "cleaning_report").glob("*.csv"))) == 1
    entries = read_csv_records(cleaned / "cleaning_report")
    assert list(entries[0]) == ["metric", "value", "category", "reason"]
    assert (
        tuple(name for name, _ in groupby(e["category"] for e in entries))
        == audit.CATEGORIES
    )

    metrics = {entry["metric"]: entry["value"] for entry in entries}
    assert metrics["column_dropped"] == "arr_comments"
    decimals = {
        "dist__arr_all__mean": 3,
        "correction_rate_per_cell": 6,
        "row_retention_rate": 4,
    }
    for metric, places in decimals.items():
        assert re.fullmatch(rf"\d+\.\d{{{places}}}", metrics[metric])
    row_count_metrics = (
        "final_rows",
        "rows_dropped_duplicates",
        "rows_dropped_critical_nan",
    )
    assert int(metrics["initial_rows"]) == sum(
        int(metrics[name]) for name in row_count_metrics
    )
    assert int(metrics["dist__arr_all__n"]) <= int(metrics["final_rows"])
    validity = [
        entry["metric"] for entry in entries if entry["category"] == "validity_checks"
    ]
    assert validity[-2:] == ["validity_checks_passed", "validity_checks_total"]


def test_unparseable_date_fails_run_before_writing_output(spark, tiny_tables, tmp_path):
    raw = read_rows(tiny_tables, "route_months_raw")
    invalid = pa.Table.from_pylist(
        [dict.fromkeys(schema.REQUIRED_COLUMNS, "2021-13")], raw.schema
    )
    data_dir = write_rows(
        tmp_path / "in", "route_months_raw", pa.concat_tables([raw, invalid])
    )
    with pytest.raises(Exception, match="Unreadable date in report_date: 2021-13"):
        cleaning.clean_route_months(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_unparseable_date_in_dropped_row_is_ignored(spark, tiny_tables):
    raw_df = spark.read.parquet(f"{tiny_tables}/route_months_raw.parquet")
    invalid_df = raw_df.selectExpr(
        "if(service IS NULL, 'x', report_date) report_date", *raw_df.columns[1:]
    )
    assert (
        len(cleaning.prepare_reports(invalid_df).collect())
        == cleaning.prepare_reports(raw_df).count()
    )


def test_restart_keeps_completed_outputs_and_rewrites_incomplete_ones(
    spark, inbox, tiny_tables, tmp_path, tmp_path_factory
):
    output_dir = str(tmp_path)
    run = publishing.FolderCleaningRun(spark, inbox, output_dir)
    run.deliver(["cleaned_dataset"])
    completed_files = set((tmp_path / "cleaned_dataset").iterdir())
    spark.range(3).write.parquet(f"{output_dir}/delay_histogram")
    with pytest.raises(FileNotFoundError):
        run.read("delay_histogram")
    with pytest.raises(ValueError, match="other settings"):
        publishing.FolderCleaningRun(
            spark, inbox, output_dir, Settings(threshold=90)
        ).deliver()
    same_size_inbox = tmp_path_factory.mktemp("edited")
    for path in Path(inbox).glob("*.csv"):
        (same_size_inbox / path.name).write_bytes(
            path.read_bytes().replace(b"2019-", b"2016-")
        )
    with pytest.raises(ValueError, match="other records"):
        publishing.FolderCleaningRun(spark, str(same_size_inbox), output_dir).deliver()

    cli.main(["deliver", inbox, output_dir])
    assert set((tmp_path / "cleaned_dataset").iterdir()) == completed_files
    assert_matches_sql(run.count_outputs(), publishing_sql.OUTPUT_SIZES, tiny_tables)


def test_reordered_export_columns_are_mapped_by_header(spark, tiny_tables, tmp_path):
    headers = schema.EXPORT_HEADERS | {
        "pct_station": "Pct delay due to stations, depots",
        "extra_measure": "Trains > 15min (air route).",
        "dep_comments": "Works comments",
    }
    export = (
        read_rows(tiny_tables, "route_months_raw").to_pandas().rename(columns=headers)
    )
    path = tmp_path / "dataset.csv"
    export[sorted(export)].to_csv(path, sep=";", index=False, encoding="utf-8-sig")
    cli.main(["clean", str(path), str(tmp_path / "out"), "--by-header"])

    records = read_csv_records(tmp_path / "out/cleaned_dataset")
    assert {*records[0]} == {
        *(headers[c] for c in schema.REPORT_COLUMNS),
        *schema.FEATURE_COLUMNS,
    }
    sql = f"SELECT dep_station, delay_category FROM ({cleaning_sql.CLEANED_REPORTS})"
    actual = [
        (r["Departure station"] or None, r["delay_category"] or None) for r in records
    ]
    assert_same_rows(actual, run_sql(sql, tiny_tables)[1])


def test_cli_lists_and_runs_jobs(spark, tiny_tables, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    cli.main(
        ["run", "retention_funnel", tiny_tables, "--save", str(tmp_path / "funnel")]
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 4
    with pytest.raises(SystemExit, match="takes no threshold"):
        cli.main(["run", "retention_funnel", tiny_tables, "--threshold", "90"])
