import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bordereau.operators.skew import HOT_KEY_ROWS_SETTING
from bordereau.session import build_session
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # Use small memory pages; tiny jobs would otherwise spend their time zeroing large ones.
            "spark.buffer.pageSize": "1m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that forces small inputs to use the query plans for large, skewed data."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def book(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes rows as input tables and returns their folder. Omitted tables are empty."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("book"), **tables
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "out put")
