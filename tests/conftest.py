from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightaudit import build_session
from tests.support import awkward, extracts


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.01", help="folder in TEST_DATA_DIR to compare on"
    )
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="seed of the made-up odd rows"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to check that results are independent of the time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    # Start outside the repository so Python workers cannot import the library, as on a cluster
    # where it is not installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root: Path, pytestconfig: pytest.Config) -> extracts.Tables:
    """Return the source tables with synthetic edge-case rows appended to each."""
    source_tables = extracts.read(data_root / pytestconfig.getoption("--scale"))
    edge_cases = awkward.tables(pytestconfig.getoption("--awkward-seed"))
    return {name: source_tables[name] + edge_cases[name] for name in source_tables}


@pytest.fixture(scope="session")
def extract(tables: extracts.Tables, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write ``tables`` to a temporary directory and return its path."""
    return extracts.write(tmp_path_factory.mktemp("extract"), **tables)


@pytest.fixture
def configure(spark: SparkSession):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
