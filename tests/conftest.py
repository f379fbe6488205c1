import os
import tempfile
from pathlib import Path

import pytest

from dealmeter.session import build_session


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app_name="dealmeter-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    conf = s.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
