import os

import pytest

from tarnlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="tarnlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(tables_root):
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(tables_root):
    return os.path.join(tables_root, "odd")
