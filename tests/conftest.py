import os

import pytest

from stocktake import build_session
from tests.builders import make_lookups, write_tables
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset, since results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), groups=[], nodes=[])


@pytest.fixture(params=["small_data", "odd_data", "empty_data"])
def any_data(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def resized_spark(spark):
    """Create a session with different input and shuffle partitioning to simulate another cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def lookups(spark):
    return make_lookups(spark)
