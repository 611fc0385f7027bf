"""Test cleaning an export before and after appending rows."""

from __future__ import annotations

from railtidy import schema
from railtidy.plans import cleaning
from tests.support import assert_same_rows, frame


def test_base_and_extended_runs_share_typed_report_files(spark):
    schema_ddl = ", ".join(
        f"{column} STRING" for column in (*schema.REQUIRED_COLUMNS, "dep_comments")
    )

    def make_reports_df(*rows):
        return frame(
            spark, schema_ddl, [("2020-03", "National", "A", "B", *row) for row in rows]
        )

    base_df = make_reports_df(("1", None), ("1", "copy"), ("2", None), (None, None))
    added_df = make_reports_df(("2", "copy"), ("2.0", None), ("3", None), ("3", None))
    base_run, extended_run = cleaning.start_extended_cleaning(base_df, added_df)
    assert set(base_run.typed.inputFiles()) == set(extended_run.typed.inputFiles())
    for run, raw_df, n_rows in (
        (base_run, base_df, 2),
        (extended_run, base_df.union(added_df), 4),
    ):
        expected = cleaning.prepare_reports(raw_df)
        assert run.typed.dtypes == expected.dtypes and run.typed.count() == n_rows
        assert_same_rows(run.typed, expected)
