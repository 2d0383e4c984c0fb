import pytest

from shelfcast.operators import lookup
from shelfcast.session import build_local_session
from shelfcast.sources.tables import create_scratch_schema
from tests import odd_data
from tests.support import sample_folder


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(cores=8, memory="8g")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def schema(spark):
    """Create a fresh catalog schema for each test."""
    return create_scratch_schema(spark, "test")


@pytest.fixture
def no_broadcast(monkeypatch):
    """Treat every lookup as too large to broadcast."""
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", -1)
