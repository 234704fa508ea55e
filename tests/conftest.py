"""Shared fixtures: a local Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from mailscope.session import build_session, configured
from tests import awkward_mail
from tests.builders import write_tables
from tests.support import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "mailscope-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths on small tables: disable broadcasts and treat keys as skewed."""
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_mail.build_tables()
    )


@pytest.fixture(scope="session")
def scattered_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Split each edge-case table across several files so that streams read rows out of order."""
    return write_tables(
        tmp_path_factory.mktemp("scattered"), 5, **awkward_mail.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
