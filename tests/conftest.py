"""Fixtures for the shared Spark session, the sample tables and small test inputs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from duebook.session import get_session
from duebook.sources.schemas import TABLES
from duebook.sources.tables import Tables
from tests import support


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Far from both UTC and Australia, to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("duebook-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample tables with nulls, duplicates and skew (a third of the rows on one key)."""
    return support.write_dirty_dataset(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return support.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds an input DataFrame from dicts. Omitted columns are null."""

    def build(table: str, *rows: dict) -> DataFrame:
        return spark.createDataFrame(
            support.build_arrow_table(table, rows), TABLES[table]
        ).coalesce(1)

    return build


@pytest.fixture
def tables(spark, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that writes input tables from lists of dicts. Omitted tables are empty."""
    return lambda **rows: Tables(
        spark, support.write_tables(tmp_path_factory.mktemp("in"), **rows)
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
