import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return d


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from tagstream.session import build_session
    work = tempfile.mkdtemp(prefix="tagstream-test-")
    s = build_session("local[8]", "tagstream-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
