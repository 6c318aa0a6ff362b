"""Shared fixtures for Spark sessions and input data directories."""

import os
from pathlib import Path

import pytest

from firmlink import settings
from firmlink.session import get_or_create_session
from firmlink.sources.warehouse import Warehouse
from tests.awkward_tables import (
    write_edge_case_tables,
    write_spelling_variant_tables,
    write_tables,
)
from tests.helpers import create_session


@pytest.fixture(scope="session")
def spark():
    session = get_or_create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session with a low block size limit, so small inputs exercise the code paths for skewed keys."""
    return create_session(spark, {settings.BLOCK_LIMIT: 6, settings.GRAPH_REMAINDER: 2})


@pytest.fixture(scope="session")
def no_broadcast_spark(spark):
    """Return a session with broadcast joins disabled."""
    options = {
        settings.BLOCK_LIMIT: 6,
        settings.BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_session(spark, options)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def respelled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("respelled")
    write_spelling_variant_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))
