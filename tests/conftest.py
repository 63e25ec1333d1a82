"""Shared fixtures: a Spark session, and input tables with the standard test data plus edge-case rows."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from aidloom.operators import skew
from aidloom.runtime.scratch import remove_scratch
from aidloom.runtime.session import build_session, session_settings
from aidloom.sinks.store import Store
from aidloom.sources.standard import Standard
from aidloom.sources.tables import read_table
from tests.support.odd_rows import write_with_edge_case_rows

# Disable Hypothesis timing checks: examples compete with a busy JVM, so their run times are unreliable.
settings.register_profile(
    "beside-spark",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    database=None,
)
settings.load_profile("beside-spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    yield session
    remove_scratch(session)


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(data_root)


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory) -> str:
    """Return a directory with the ``TEST_SCALE`` tables (the smallest scale by default) plus edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(
        test_data / os.environ.get("TEST_SCALE", "sf0.001"), tables_dir
    )
    return str(tables_dir)


@pytest.fixture(scope="session")
def standard(spark, data_dir) -> Standard:
    return Standard.read(read_table(spark, data_dir, "schema_nodes"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs: disable automatic broadcasts and single-task sorts, and lower the hot-key threshold."""
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
