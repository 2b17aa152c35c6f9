import os
from datetime import datetime
from pathlib import Path

import pytest

from feedhouse.session import build_session
from feedhouse.warehouse.store import Run, Warehouse
from tests.odd_tables import EdgeCaseTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession with a non-UTC time zone to catch time zone dependencies. Failed tasks are retried once."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # Disable the JVM's optimizing JIT compiler, which does not pay off for thousands of tiny test stages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the generated datasets, sf0.001 to sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(1).tables()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path) -> Warehouse:
    """Fresh warehouse seeded with the edge-case tables."""
    return Warehouse(spark, str(tmp_path / "warehouse"), seed_dir=odd_dir)


@pytest.fixture
def run() -> Run:
    return Run(datetime(2024, 2, 1), "first")


@pytest.fixture
def spread_out(spark):
    """SparkSession with automatic broadcast joins and partition coalescing disabled to simulate a large cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
