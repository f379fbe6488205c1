import os
import tempfile

import pytest

from dealmeter.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", app_name="dealmeter-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getConf().get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component_id string, part int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, lang, source) rows, with extra columns whose names operators also use."""

    def make(rows):
        full = [(i, t, lang, source, len(t or ""), "x", 7) for i, t, lang, source in rows]
        return spark.createDataFrame(full, DOC_SCHEMA)

    return make
