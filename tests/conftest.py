import os

import pytest

from loanlens.session import build_session
from tests.building import write_input_tables
from tests.oddities import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession with a time zone far from UTC, to verify that results are time zone independent."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """SparkSession that simulates large tables: no auto-broadcast, no partition coalescing, and small input splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    return session


def _get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory containing the small sample tables."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory containing sample tables large enough to test estimates and models."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    """Edge-case rows, keyed by table name."""
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    """Directory containing the edge-case tables."""
    return write_input_tables(tmp_path_factory.mktemp("odd"), files=3, **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which all tables except products and branches are empty."""
    return write_input_tables(tmp_path_factory.mktemp("empty"))
