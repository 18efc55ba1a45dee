"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from learngain.session import build_session
from tests.awkward_data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the large-data code paths: no broadcast joins, many range partitions, salted keys."""
    monkeypatch.setattr("learngain.distributed.lookup.ROWS_PER_SHARD", 3)
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in options.items():
        spark.conf.set(key, value)
    yield
    for key in options:
        spark.conf.unset(key)
