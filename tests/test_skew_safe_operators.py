"""Test quantile, lookup and ordering operators against reference implementations on skewed data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railtidy.operators import ordering
from railtidy.operators.lookup import Lookup
from railtidy.operators.quantiles import exact_quantiles, pooled_quantiles
from tests.support import assert_same_rows, make_single_column_df, frame, collect_rows

PROBABILITIES = {"least": 0, "p10": 0.1, "median": 0.5, "p99": 0.99, "greatest": 1}


def assert_quantiles_match_numpy(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = frame(
        spark, "name STRING, value DOUBLE", [*rows, (None, 1.0), ("all null", None)]
    )
    result = exact_quantiles(df, "value", ["name"], PROBABILITIES)
    assert {row[0]: row[1:] for row in collect_rows(result)} == {
        name: pytest.approx(
            (len(values), *np.quantile(values, list(PROBABILITIES.values()))),
            rel=1e-13,
            abs=1e-320,
        )
        for name, values in groups.items()
    }


def generate_edge_case_groups():
    rng = random.Random(1)
    return {
        "hot": [rng.lognormvariate(2, 1) for _ in range(3000)],
        "narrow": [1e9 + rng.random() for _ in range(500)],
        "nested": [1 + 2.0**-power for power in range(53)],
        "ties": [rng.choice((-0.0, 0.0, 1.0, 2.0)) for _ in range(500)],
        "extreme": [-1.7e308, -1e300, -5e-324, 5e-324, 1e-310, 1e295, 1e300, 1.7e308],
        "single": [4.0],
    }


def test_quantiles_are_exact(spark):
    assert_quantiles_match_numpy(spark, generate_edge_case_groups())


@pytest.mark.usefixtures("small_tasks")
def test_quantiles_are_exact_after_iterative_refinement(spark):
    assert_quantiles_match_numpy(spark, generate_edge_case_groups())


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.floats(0, 1e200), min_size=1), min_size=10))
def test_quantiles_of_arbitrary_doubles(spark, groups):
    assert_quantiles_match_numpy(
        spark, {str(i): values for i, values in enumerate(groups)}
    )


@pytest.mark.parametrize(
    "limits", [[], ["small_tasks", "no_broadcast"]], ids=["small", "huge"]
)
def test_pooled_quantiles_match_numpy_for_overlapping_pools(spark, request, limits):
    for fixture in limits:
        request.getfixturevalue(fixture)
    rng = random.Random(3)
    groups = {
        0: [rng.gauss(5, 0.2) for _ in range(900)],
        1: [5.0] * 40,
        2: [4.9, 5.1],
        3: [-7.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = frame(spark, "part INT, value DOUBLE", [*rows, (None, 1.0), (4, None)])
    pools_expr = "array('all', 'parity ' || part % 2, 'only ' || part, NULL)"
    members = {"all": [0, 1, 2, 3], "parity 0": [0, 2], "parity 1": [1, 3]}
    members |= {f"only {group}": [group] for group in groups}
    pool_values = {
        pool: np.concatenate([groups[g] for g in ids]) for pool, ids in members.items()
    }
    assert_same_rows(
        pooled_quantiles(df, "value", "part", pools_expr, PROBABILITIES),
        [
            (
                pool,
                len(values),
                *np.quantile(values, list(PROBABILITIES.values())).tolist(),
            )
            for pool, values in pool_values.items()
        ],
    )


def test_quantiles_are_empty_for_all_null_input(spark):
    assert (
        collect_rows(
            exact_quantiles(
                make_single_column_df(spark, "value DOUBLE", [None]), "value"
            )
        )
        == []
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_non_broadcast_lookup_matches_regular_join(spark, how):
    fact_keys = ["hub"] * 60 + [None] * 40 + [f"k{i % 30}" for i in range(80)]
    facts_df = frame(spark, "id INT, key STRING", enumerate(fact_keys))
    lookup_keys = ["hub", "hub", None, *(f"k{i}" for i in range(20))]
    lookup_df = frame(spark, "extra INT, key STRING", enumerate(lookup_keys))
    lookup = Lookup.of(lookup_df)
    assert not lookup.fits_broadcast
    assert_same_rows(
        lookup.join_to(facts_df, ["key"], how), facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_spreads_hot_key_across_partitions(spark, settings_of):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    facts_df = spark.range(3200, numPartitions=64).selectExpr(
        "if(id % 10 = 0, id, -1) AS key"
    )
    joined_df = Lookup.of(spark.range(-1, 50).toDF("key")).join_to(facts_df, ["key"])
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 3200 / 3


def test_lookup_size_includes_nested_strings(spark):
    lookup_df = spark.range(3).selectExpr("struct(repeat('x', 1000) AS text) AS nested")
    assert 3000 < Lookup.of(lookup_df).summary.n_bytes < 3300


def test_lookup_summary_requires_no_extra_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("one lookup", "Write and measure a lookup")
    try:
        lookup = Lookup.of(spark.range(100, numPartitions=3), {"largest": "max(id)"})
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert lookup.summary.asDict() == {"n_rows": 100, "n_bytes": 1600, "largest": 99}
    assert len(sc.statusTracker().getJobIdsForGroup("one lookup")) <= 1


@pytest.mark.parametrize("condition", ["false", "id < 0"], ids=["by plan", "by data"])
def test_lookup_summary_handles_empty_input(spark, condition):
    empty_df = spark.range(10).filter(condition).selectExpr("id % 3 AS id").distinct()
    assert tuple(Lookup.of(empty_df, {"largest": "max(id)"}).summary) == (0, 0, None)


def test_with_lag_matches_window_lag_across_range_partitions(spark, settings_of):
    rng = random.Random(2)
    rows = [(rng.choice("aaaabc"), rng.randrange(5), i) for i in range(200)]
    df = frame(spark, "name STRING, time INT, id INT", rows)
    expected = df.selectExpr("*", "lag(id) OVER (PARTITION BY name ORDER BY time, id)")
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        ordering.with_lag(df, ["name"], ["time", "id"], "id", "before"), expected
    )


def test_latest_per_key_returns_entire_latest_row(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
    ]
    df = frame(spark, "key STRING, time INT, id INT, text STRING", rows)
    assert collect_rows(ordering.latest_per_key(df, ["key"], ["time", "id"])) == [
        ("a", 2, 2, None)
    ]


@pytest.mark.parametrize("by", [["name"], []])
def test_with_position_matches_row_number_across_partitions_and_ties(
    spark, settings_of, by
):
    settings_of({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [("hot", n % 7 or None) for n in range(200)] + [
        (f"cold{n % 9}", n) for n in range(30)
    ]
    df = frame(spark, "name STRING, value INT", rows).repartition(4)
    partition_clause = "PARTITION BY name" * len(by)
    position_expr = f"row_number() OVER ({partition_clause} ORDER BY value, name) - 1"
    assert_same_rows(
        ordering.with_position(df, by, ["value", "name"]),
        df.selectExpr("*", position_expr, f"count(*) OVER ({partition_clause})"),
    )
