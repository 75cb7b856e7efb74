import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duebook import build_session
from duebook.sinks.folders import Folder
from tests.support.awkward import make_edge_case_dataset
from tests.support.books import write_dataset

SESSION_CONFIG = {
    "spark.sql.shuffle.partitions": "4",
    # AQE would otherwise coalesce small data into one partition, hiding bugs at partition boundaries.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # This time zone has a DST transition within the change log's date range. Results must not depend on it.
    "spark.sql.session.timeZone": "America/New_York",
    # Test jobs are too short to benefit from the JVM's slower, optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SESSION_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_books() -> str:
    """Return the path to three years of realistic, dirty accounting data (about 25,000 invoices)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small dataset made up mostly of edge cases."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_dataset(seed=1)
    )


@pytest.fixture
def books(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given rows to a temporary directory of views."""
    return lambda **rows: write_dataset(tmp_path_factory.mktemp("books"), **rows)


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder.at(spark, tmp_path / "output")
