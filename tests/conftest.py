"""Shared fixtures: the Spark session and the sample, messy and empty data directories."""

import os
from collections.abc import Iterator
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from cloudspend.session import build_session
from cloudspend.storage.warehouse import Warehouse
from tests import messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    yield build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )


@pytest.fixture(scope="session", autouse=True)
def last_day_of_the_test_data() -> Iterator[None]:
    """Freeze today's date at the last day of the test data, as the reference SQL assumes."""
    with mock.patch("cloudspend.defaults.today", return_value=date(2024, 4, 15)):
        yield


@pytest.fixture
def warehouse(spark, request) -> Warehouse:
    return Warehouse.open(spark, layout=getattr(request, "param", "account"))


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return messy.write_tables(tmp_path_factory.mktemp("messy"), messy.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return messy.write_tables(tmp_path_factory.mktemp("empty"), {})
