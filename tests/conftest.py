import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session(scratch: str):
    from saffron.session import build_session

    return build_session(
        "local[4]",
        "saffron-tests",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": f"{scratch}/checkpoints"},
    )


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="saffron-tests-")
    session = _session(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="saffron-run-")
