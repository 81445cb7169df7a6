import os
import sys
import tempfile

import pyarrow.parquet as pq
import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from paddock.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return local_session(cores=4, shuffle_partitions=8, checkpoint_dir=scratch)


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    return data_dir("odd")


def read_rows(path: str, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()
