import os

import pytest

from panelcast.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(4, shuffle_partitions=8, app="panelcast-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
