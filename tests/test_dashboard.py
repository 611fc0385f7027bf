"""Compare the dashboard cube with Spark's CUBE for groups above and below the sort threshold."""

from __future__ import annotations

import pytest

from railtidy.operators import quantiles
from railtidy.plans import dashboard
from tests.support import assert_same_rows


@pytest.fixture
def reports(spark):
    return spark.range(400).selectExpr(
        "int(2020 + id % 2) AS year",
        "if(id % 3 = 0, 'winter', 'summer') AS season",
        "array('NATIONAL', 'NATIONAL', 'NATIONAL', '', NULL)[int(id % 5)] AS service",
        "if(id < 300, 'A', nullif(string(id % 7), '0')) AS dep_station",
        "nullif(string(id % 11), '0') AS arr_station",
        "if(id % 13 = 0, 'severe', NULL) AS delay_category",
        "if(id % 7 = 3, NULL, 100 + id * 37 % 101 / 50D) AS arr_all",
        "id / 400D AS cancellation_rate",
        "double(NULL) AS punctuality_rate",
    )


def reference_cube(reports):
    grouping_exprs = ", ".join(
        f"if(grouping({d}) = 0, '{d}', NULL)" for d in dashboard.DIMENSIONS
    )
    dimensions = ", ".join(dashboard.DIMENSIONS)
    return reports.sparkSession.sql(
        f"""
        SELECT concat_ws(',', {grouping_exprs}), {dimensions}, count(*),
            count(DISTINCT dep_station, arr_station), avg(arr_all), median(arr_all),
            avg(cancellation_rate), avg(punctuality_rate), count_if(delay_category = 'severe')
        FROM {{reports}} GROUP BY CUBE ({dimensions})
        """,
        reports=reports,
    )


def test_small_groups_skip_counting_passes(reports, monkeypatch):
    monkeypatch.delattr(quantiles, "_count_spans")
    assert_same_rows(dashboard.build_dashboard_cube(reports), reference_cube(reports))


def test_cube_matches_reference_with_mixed_group_sizes(reports, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 40)
    assert_same_rows(dashboard.build_dashboard_cube(reports), reference_cube(reports))
