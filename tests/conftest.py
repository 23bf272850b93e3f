import os
import tempfile

import pytest

from cinelytics.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # A local session has no shared folder from a cluster, so the tests name their own.
    checkpoints = tempfile.mkdtemp(prefix="cinelytics-tests-")
    session = build_session("local[4]", extra_conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": checkpoints,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA_DIR}/odd"


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
