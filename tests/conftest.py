import os

import pytest

from tremolo.session import build_session

#: Folder holding sf0.001, sf0.01 and sf0.1; required, no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="tremolo-tests", **{"spark.sql.shuffle.partitions": "8"})
    yield session


@pytest.fixture
def many_partitions(spark):
    """A session set up for large batch jobs."""
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(DATA_DIR, "sf0.001")
