"""Shared fixtures: one local session and helpers to build landed records."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from wardflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        "local[4]", app_name="wardflow-tests", shuffle_partitions=4,
        extra_conf={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                    "spark.checkpoint.dir": str(checkpoints),
                    "spark.sql.warehouse.dir": str(warehouse)})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def record_rows(resource_type: str, resources, day: str = "2024-03-01",
                modified_at: dt.datetime | None = None, page: int = 1):
    """Landed-record tuples for a list of resources (dicts or raw text) on one page."""
    modified_at = modified_at or dt.datetime(2024, 3, 2, 5, 0, 0)
    path = f"vol/{resource_type}/date={day}/page_{page}.json"
    return [(path, i, modified_at, r if isinstance(r, str) else json.dumps(r))
            for i, r in enumerate(resources)]


def records_frame(spark, rows):
    return spark.createDataFrame(rows, "file_path string, position int, modified_at timestamp, "
                                       "record string")
