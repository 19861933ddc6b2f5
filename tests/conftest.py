import os
from pathlib import Path

import pytest

from newsloom.session import build_session
from newsloom.sources.tables import Tables
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[8]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_tables.build()


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory) -> str:
    return odd_tables.write(odd_rows, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return odd_tables.write({}, tmp_path_factory.mktemp("empty"))
