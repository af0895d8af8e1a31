from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.slicing import MIN_SLICE_ROWS_SETTING
from tallyhouse.session import build_session
from tallyhouse.storage import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Lower the threshold so that hot keys are sliced even in small tables.
        MIN_SLICE_ROWS_SETTING: "20",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def untuned(spark: SparkSession) -> SparkSession:
    """Return a session with 16 shuffle partitions and no auto-broadcast, AQE skew handling or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small source tables with edge cases: nulls, ties, resent orders and hot keys."""
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def source(tmp_path_factory: pytest.TempPathFactory) -> Callable[[list[dict]], str]:
    """Return a function that writes records as the `raw_orders` table in a new data directory."""
    return lambda records: samples.write_orders(
        tmp_path_factory.mktemp("source"), records
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
