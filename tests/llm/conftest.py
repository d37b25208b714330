import pytest

from aerostar import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="aerostar-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session
