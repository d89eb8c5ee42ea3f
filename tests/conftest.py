from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlake.sources.silver import Deliveries
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return samples.write_extracts(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return samples.write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extracts(tmp_path):
    """Return a factory that writes the given rows to a new extracts directory."""
    return lambda **rows: samples.write_extracts(tmp_path / uuid.uuid4().hex, **rows)


@pytest.fixture
def deliver(spark, extracts):
    """Return a factory that builds ``Deliveries`` from the given rows."""
    return lambda **rows: Deliveries.from_extracts(spark, extracts(**rows))
