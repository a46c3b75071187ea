from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stagedoor.operators.sizing import LARGE_GROUP_SETTING, SMALL_INPUT_SETTING
from stagedoor.session import start_session
from tests.rough_tables import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Results must not depend on the time zone, so test in one with a UTC offset and daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), generate_edge_case_tables())


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force small test inputs to use the query plans meant for large inputs and hot keys."""
    overrides = {
        SMALL_INPUT_SETTING: "0",
        LARGE_GROUP_SETTING: "4",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
