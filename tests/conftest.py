"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from windsock.session import create_session
from windsock.sources.stores import Staging, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "windsock tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # Spark's default, used as a baseline to detect leaks of stream-specific config.
            "spark.sql.inMemoryColumnarStorage.compressed": "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": f"{temp_dir}/checkpoints",
            "spark.sql.warehouse.dir": f"{temp_dir}/catalog",
            "spark.sql.shuffle.partitions": "4",
            # Has a half-hour UTC offset and a DST transition within the test data's date range.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture
def staging(spark, tmp_path) -> Staging:
    return Staging(spark, f"{tmp_path}/staging")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"{tmp_path}/warehouse")
