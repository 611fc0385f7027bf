"""Tests for mean recovery and median repairs, covering hand-computed and distributed cases."""

from __future__ import annotations

from collections import defaultdict

import pytest

from railtidy import schema
from railtidy.operators import groups, recovery, repair
from railtidy.plans import repairs, repairs_sql
from railtidy.sources.tables import read_typed_reports
from tests.support import assert_matches_sql, assert_same_rows, frame, collect_rows

IDENTITY = recovery.MeanIdentity("late", "every", "delayed", "total")
MEANS_SCHEMA = "total DOUBLE, delayed DOUBLE, late DOUBLE, every DOUBLE"


def test_subset_mean_recovery_requires_non_empty_subset(spark):
    rows = [(100, 20, None, 2), (100, 0, None, 2), (None, 20, None, 2), (100, 20, 7, 2)]
    result = recovery.recover_subset_mean(frame(spark, MEANS_SCHEMA, rows), IDENTITY)
    expected = [(10, True), (None, False), (None, True), (7, False)]
    assert collect_rows(result.select("late", "late_filled")) == expected


def test_overall_mean_is_flagged_as_filled_even_if_still_null(spark):
    rows = [(100, 20, 10), (100, 0, 10), (None, 5, 10), (0, 5, 10), (100, None, 10)]
    result = recovery.recover_overall_mean(frame(spark, MEANS_SCHEMA, rows), IDENTITY)
    expected = [(2, True), (0, True), (None, True), (None, True), (None, False)]
    assert collect_rows(result.select("every", "every_filled")) == expected


@pytest.fixture(params=[1000, 1], ids=["windows", "distributed"])
def either_method(request, monkeypatch):
    monkeypatch.setattr(repair, "WINDOW_ROWS", request.param)


@pytest.mark.usefixtures("either_method")
def test_negative_values_are_replaced_with_exact_median_or_null(spark):
    rows = [
        ("a", 10),
        ("a", 15),
        ("a", -3),
        ("a", None),
        ("b", -1),
        (None, 7),
        (None, -2),
    ]
    df = frame(spark, "`the route` STRING, `trains > 0.5` DOUBLE", rows)
    expected = [
        ("a", 10.0, None),
        ("a", 15.0, None),
        ("a", 12.5, -3.0),
        ("a", None, None),
    ]
    expected += [("b", None, -1.0), (None, 7.0, None), (None, None, -2.0)]
    assert_same_rows(
        repair.repair_negative(df, ["trains > 0.5"], ["the route"]), expected
    )


@pytest.mark.usefixtures("either_method")
def test_replacement_may_still_exceed_upper_bound(spark):
    rows = [("a", 100, 40), ("a", 100, 60), ("a", 20, 500), ("a", None, 9000)]
    df = frame(spark, "route STRING, scheduled DOUBLE, n DOUBLE", rows)
    result = repair.repair_exceeding(df, ["n"], "scheduled", ["route"])
    assert sorted(row.n for row in result.collect()) == [40, 50, 60, 9000]


@pytest.mark.usefixtures("either_method")
def test_hierarchy_repair_uses_repaired_previous_column_as_bound(spark):
    rows = [("r", 20, 10, 4), ("r", 20, 12, 6), ("r", 20, 99, 50)]
    df = frame(spark, "route STRING, a DOUBLE, b DOUBLE, c DOUBLE", rows)
    result = repair.repair_hierarchy(df, ["a", "b", "c"], ["route"])
    assert ("r", 20, 11, 5, 99, 50) in collect_rows(result)


def test_cell_repaired_twice_is_logged_twice_and_can_be_restored(spark):
    rules = [
        *repair.build_non_negative_rules(["n"]),
        *repair.build_upper_bound_rules(["n"], "cap"),
    ]
    rows = [(1, "r", 100, 40), (2, "r", 50, 60), (3, "r", 45, -1)]
    df = frame(spark, "id INT, route STRING, cap DOUBLE, n DOUBLE", rows)
    repaired_df = repair.repair(df, rules, ["route"])
    expected_log = [(3, "n", "negative", -1.0, 50.0), (3, "n", "exceeding", 50.0, 40.0)]
    expected_log.append((2, "n", "exceeding", 60.0, 40.0))
    assert_same_rows(
        repair.list_repaired_cells(repaired_df, rules, ["id"]), expected_log
    )
    assert_same_rows(repair.undo_repairs(repaired_df, rules), df)


@pytest.mark.usefixtures("small_tasks")
def test_repairs_match_sql_for_skewed_routes(spark, awkward_tables):
    repair_log = repairs.repair_cell_log(spark, awkward_tables)
    assert_matches_sql(repair_log, repairs_sql.REPAIRED_CELLS, awkward_tables)


def test_repairs_match_sql_for_routes_partitioned_across_tasks(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 300)
    repair_log = repairs.repair_cell_log(spark, awkward_tables)
    assert_matches_sql(repair_log, repairs_sql.REPAIRED_CELLS, awkward_tables)


@pytest.mark.usefixtures("no_broadcast")
def test_high_cardinality_route_medians_use_one_shuffle_and_no_join(spark, capsys):
    df = spark.range(90).selectExpr("id % 30 AS route", "double(id - 30) AS n")
    medians = repair._compute_replacements(
        df, {repair.RepairRule("negative", "n"): "median"}, ["route"]
    )
    medians.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Window" not in plan
    assert_same_rows(medians, [(route, route + 15.0) for route in range(30)])


def test_approx_medians_are_within_rank_tolerance(spark, any_tables):
    valid_values = defaultdict(list)
    negative_cells = {}
    for report in read_typed_reports(spark, any_tables).collect():
        for column in schema.COUNT_COLUMNS:
            group_key, value = (report.dep_station, report.arr_station, column), report[
                column
            ]
            if value is not None and value < 0:
                negative_cells[report.report_id, column, value] = group_key
            elif value is not None and None not in group_key:
                valid_values[group_key].append(value)

    result = repairs.approx_median_repair(spark, any_tables).collect()
    assert sorted(row[:3] for row in result) == sorted(negative_cells)
    for row in result:
        values = valid_values[negative_cells[row[:3]]]
        assert row.n_donors == len(values)
        assert row.new_value in (values or [None])
        n_below = sum(value < row.new_value for value in values)
        n_above = sum(value > row.new_value for value in values)
        assert max(n_below, n_above) <= 0.51 * len(values) + 1
