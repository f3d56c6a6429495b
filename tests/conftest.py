import os
from pathlib import Path

import pytest

from reelmart.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.small_shop import small_shop_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST transitions; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        # Some tests lose shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        # Reduce startup overhead, since the suite runs thousands of tiny Spark jobs.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Stop AQE from coalescing small test data into one partition, which would hide partition boundary bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **small_shop_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def own_shop(spark, tmp_path):
    """Create a per-test copy of the small shop dataset that the test may add files to."""
    return write_tables(tmp_path / "source", **small_shop_tables())
