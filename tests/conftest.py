import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from railfit.session import build_session
    s = build_session("railfit-tests", master="local[4]", shuffle_partitions=8,
                      driver_memory="6g")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
