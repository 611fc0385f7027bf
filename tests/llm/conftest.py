from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings_of):
    settings_of({"spark.sql.shuffle.partitions": "2"})
