import os

import pytest

from forecourt.session import local_session
from tests.support.awkward_crawl import generate_edge_case_tables
from tests.support.folders import DataFolder


@pytest.fixture(scope="session")
def spark():
    settings = {
        # A time zone with a half-hour offset and DST exposes code that implicitly assumes UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        # On data this small, the JVM's optimising JIT compiler would use half of all CPU time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Use four cores and allow one retry per task, since tasks are retried on a cluster.
    session = local_session("4,2", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the sample crawl dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return DataFolder(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a small edge-case crawl with many nulls, ties, duplicates and malformed inputs."""
    return DataFolder.holding(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path_factory):
    """Return a factory that builds a data directory from rows. Unspecified tables are empty."""
    return lambda **tables: DataFolder.holding(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
