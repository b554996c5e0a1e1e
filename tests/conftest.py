import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docmirror import cli
from docmirror.operators.skew import HOT_KEY_SETTING
from docmirror.session import build_session
from docmirror.sources.partitioning import IDS_PER_PARTITION_CONFIG_KEY
from tests.support.odd_shop import make_edge_case_shop
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Start a session and JVM in a daylight saving time zone, which must not affect any result."""
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    java_options = (
        f"-Dderby.stream.error.file={derby_log} -Duser.timezone=America/New_York"
    )
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session with low thresholds, so small inputs exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, 8)
    session.conf.set(IDS_PER_PARTITION_CONFIG_KEY, 40)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def run(spark, monkeypatch) -> Callable[[str], None]:
    """Return a function that runs a CLI command in an isolated session."""

    def build_test_session(settings: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    monkeypatch.setattr(cli, "build_session", build_test_session)
    return lambda command: cli.main(command.split())


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_shop(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
