import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.settings import LARGE_DATA_SETTINGS, SESSION_SETTINGS, settings
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session("local[*,2]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the typical, edge-case and empty datasets, keyed by name."""
    return {
        "ordinary": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths on small inputs."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def tiny_splits(spark):
    """Reduce the split size so that files longer than a few lines are read by multiple tasks."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")
