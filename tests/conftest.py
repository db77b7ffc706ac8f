import os
import sys
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.builders import SCHEMA_VERSIONS, Feed
from topicmill.session import build_session
from topicmill.sources.registry import Registry, SchemaVersion
from topicmill.sources.warehouse import Warehouse

# The tests run thousands of tiny jobs, so compilation and Hadoop's chmod calls dominate runtime.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
if sys.platform == "linux":
    _JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so the tests use an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory with the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def registry() -> Registry:
    return Registry(SchemaVersion(*row) for row in SCHEMA_VERSIONS)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path / "feed")


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def configure(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_conf.items():
        spark.conf.set(key, value)
