import contextlib
import os

import pytest

from touchline.frames.checkpoints import CHECKPOINT_DIR
from touchline.session import HOT_GROUP_ROWS_KEY, build_session

# Trigger skew handling: groups of only a few rows count as too large for one task.
HOT_GROUP_SPLIT_CONF = {
    HOT_GROUP_ROWS_KEY: "6",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16",
}


@contextlib.contextmanager
def with_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def splitting_groups(spark):
    return with_settings(spark, HOT_GROUP_SPLIT_CONF)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_DIR: str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(sample_tables):
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def large_data(sample_tables):
    return f"{sample_tables}/sf0.1"


@pytest.fixture
def hot(spark):
    with splitting_groups(spark):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_way(request):
    """Run the test twice: with default settings, then with hot group splitting forced by :func:`hot`."""
    if request.param == "split groups":
        request.getfixturevalue("hot")
