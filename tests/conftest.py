import os
import tempfile

import pytest

from aerocast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="aerocast-tests", shuffle_partitions=4)
    try:
        configured = session.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    if not configured:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="aerocast-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="aerocast-test-")
