import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from roadpulse.session import build_session
    scratch = tempfile.mkdtemp(prefix="roadpulse-tests-")
    session = build_session(
        "roadpulse-tests", master="local[8]",
        **{"spark.sql.shuffle.partitions": "8",
           "spark.ui.enabled": "false",
           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    from tests.compare import data_dir
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from tests.compare import data_dir
    return data_dir("odd")
