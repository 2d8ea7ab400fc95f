import os

import pytest

from ledgerlake.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("ledgerlake-tests", cores="*", shuffle_partitions=8)
    checkpoint_root(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
