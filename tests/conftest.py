from __future__ import annotations

import os
from pathlib import Path

import pytest

from railtidy.operators import graph, lookup, quantiles, reconciling, repair, similarity
from railtidy.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import TABLES, read_rows, write_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test inputs are too small to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_rows(data_dir, table, read_rows(tiny_tables, table).slice(0, 0))
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_tables(tiny_tables, tmp_path_factory) -> str:
    return write_edge_case_tables(tiny_tables, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["tables", "awkward_tables", "empty_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings_of(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings[name] = spark.conf.get(name)
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(monkeypatch):
    """Disable lookup broadcasts and lower the salting threshold so small keys count as skewed."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower per-task size limits so small inputs exercise the large-input code paths."""
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 25)
    monkeypatch.setattr(quantiles, "SORTABLE_ROWS", 3)
    monkeypatch.setattr(reconciling, "GATHERED_ROWS", 2)
    monkeypatch.setattr(repair, "WINDOW_ROWS", 40)
    monkeypatch.setattr(similarity, "CROWD", 4)
