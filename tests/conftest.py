import os

import pytest

from paddock.session import build_session

RACING_TABLES = [
    "circuits",
    "races",
    "drivers",
    "constructors",
    "results",
    "qualifying",
    "pit_stops",
    "lap_times",
    "driver_standings",
    "constructor_standings",
    "seasons",
    "status_codes",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("paddock-tests", master="local[4]", shuffle_partitions=8)
    # The session has no shared folder of its own here, so the tests name one.
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck_sf01(sf01):
    import duckdb

    con = duckdb.connect()
    for name in RACING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf01}/{name}.parquet')")
    yield con
    con.close()
