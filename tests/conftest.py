import os

import pytest

from tessera.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(4, shuffle_partitions=4, app="tessera-tests")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root) -> str:
    """The regular tables and a small copy with nulls, repeated rows and repeated keys."""
    return f"{data_root.rstrip('/')}/{request.param}"
