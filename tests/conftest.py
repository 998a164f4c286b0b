import os

import pytest
from pyspark.sql import SparkSession

from stampbook.session import scoped_conf
from stampbook.storage.scratch import removing_work_folders
from stampbook.storage.staging import Staging
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_snapshot


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def work_folders():
    with removing_work_folders():
        yield


@pytest.fixture
def like_a_cluster(spark):
    """Force shuffle joins and multiple partitions so that small data is planned like large data.

    The session time zone observes daylight saving time, which must not affect `timestamp_ntz`.
    """
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with scoped_conf(spark, conf):
        yield


@pytest.fixture
def staging(spark, tmp_path):
    return Staging(spark, tmp_path / "staging")


@pytest.fixture(scope="session")
def small():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def odd(odd_folder, like_a_cluster):
    return odd_folder


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "odd", "empty"])
def snapshot(request):
    """Parametrize a test over the realistic, edge-case and empty snapshots."""
    return request.getfixturevalue(request.param)
