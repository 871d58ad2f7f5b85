from __future__ import annotations

import os
from pathlib import Path

import pytest

from foldwright.learning import training
from foldwright.session import (
    ROWS_PER_TASK,
    SMALL_TABLE_BYTES,
    VALUES_PER_BLOCK,
    build_session,
)
from foldwright.workspace import settings
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow two attempts per task, so that tests can inject a failure and have it retried as on a cluster.
    session = build_session("local[*, 2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the path to the smallest test dataset."""
    return _get_source_path("sf0.001")


@pytest.fixture(scope="session")
def larger_source() -> str:
    """Return the path to a test dataset large enough to evaluate model quality."""
    return _get_source_path("sf0.01")


def _get_source_path(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(data_dir) / name)


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    """Write small synthetic tables with injected signal, hot keys and edge-case rows, and return their path."""
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def shared_passes_only(monkeypatch):
    """Fail any job that would replicate its training data to one task per model fit."""
    monkeypatch.delattr(training, "_run_side_by_side")


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that even tiny tables use the large-scale execution plans."""
    conf_overrides = {
        ROWS_PER_TASK: 20,
        SMALL_TABLE_BYTES: 0,
        VALUES_PER_BLOCK: 400,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield
