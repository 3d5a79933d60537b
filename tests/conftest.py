import os
from contextlib import ExitStack

import pytest

from staymatch.cluster import BROADCAST_BYTES, GROUP_ROWS, WHOLE_FILE_BYTES
from staymatch.session import create_local_session
from tests.samples import write_edge_case_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session config for the rest of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tiny_dir, edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def nothing_fits(configure):
    """Lower the size thresholds so that small tables exercise the code paths for very large ones."""
    configure(BROADCAST_BYTES, 8000)
    configure(GROUP_ROWS, 5)
    configure(WHOLE_FILE_BYTES, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
