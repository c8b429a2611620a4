"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldwise.sources.workspace import SMALL_TABLE_SETTING
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session tuned for many short jobs, allowing two attempts per task."""
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the project's tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small synthetic edge-case tables with the project's schemas and return their folder."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def size_limit(spark):
    """Yield a setter for the small-table threshold, to run large-table code paths on tiny data."""
    yield lambda n_bytes: spark.conf.set(SMALL_TABLE_SETTING, str(n_bytes))
    spark.conf.unset(SMALL_TABLE_SETTING)


@pytest.fixture(params=["small", "large"])
def either_path(request, size_limit):
    """Run a test with the default small-table threshold, then with zero to prevent broadcasts."""
    if request.param == "large":
        size_limit(0)
