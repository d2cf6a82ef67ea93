import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from shopflow.session import build_session
    s = build_session("local[4]", app_name="shopflow-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-tests-"))
    yield s


@pytest.fixture()
def scratch(spark):
    from shopflow.session import scratch_folder
    return scratch_folder(spark, "test")
