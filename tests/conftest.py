import os
import tempfile

import pytest

from tagpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tagpulse-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
