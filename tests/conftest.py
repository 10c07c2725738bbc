import os
from pathlib import Path

import pytest

from meterlake.session import build_session
from tests import rough_fleet
from tests.building import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession whose session and JVM time zones are deliberately not UTC."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-Duser.timezone=Europe/Berlin",
        f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        "-XX:+UseParallelGC",
        "-XX:ReservedCodeCacheSize=1g",
    ]
    session = build_session(
        "meterlake-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def large(spark):
    """A session with automatic broadcast joins disabled, to simulate plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return session


class _DatasetFolders(dict):
    def __missing__(self, name: str) -> str:
        """Resolve a sample dataset under ``TEST_DATA_DIR``, or skip the test if that is unset."""
        scale = {"sample": "sf0.01", "large sample": "sf0.1"}[name]
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip(f"set TEST_DATA_DIR to the folder that holds {scale}")
        return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Input folders by dataset: fleet samples, a small edge-case fleet, and empty tables."""
    return _DatasetFolders(
        rough=write_inputs(
            tmp_path_factory.mktemp("rough"), **rough_fleet.tables(seed=1)
        ),
        empty=write_inputs(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def sample(folders) -> str:
    return folders["sample"]
