"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tradegrain.operators.skew import HOT_GROUP_ROWS_CONF
from tradegrain.schemas import TABLE_SCHEMAS
from tradegrain.session import build_session, default_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Sample tables with a few thousand trades."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A few hundred edge-case rows per table: duplicates, conflicting records, nulls and extreme values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def mixed_dir(spark, tmp_path_factory, sample_dir):
    """Sample tables combined with the edge-case rows."""
    edge_cases = made_up.generate_edge_case_tables()
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        + edge_cases[name]
        for name in TABLE_SCHEMAS
    }
    return made_up.write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Configuration tables only, with no swaps, logs, blocks or trades."""
    edge_cases = made_up.generate_edge_case_tables()
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: edge_cases[name] for name in ("pools", "chains")},
    )


@pytest.fixture
def small_hot_limit(spark):
    """Lower the hot-group threshold so that groups of a few dozen rows trigger skew handling."""
    with default_settings(spark, {HOT_GROUP_ROWS_CONF: "20"}):
        yield
