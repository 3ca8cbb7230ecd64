import os
import tempfile

import pytest

from tatami.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tatami-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tatami-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder per test for written tables."""
    return tempfile.mkdtemp(prefix="tatami-test-")
