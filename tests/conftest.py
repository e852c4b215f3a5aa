import os
import tempfile

import pytest


def tables_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def make_session():
    from rillet.session import build_session

    scratch = tempfile.mkdtemp(prefix="rillet-tests-")
    session = build_session(
        app_name="rillet-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Use the cluster's checkpoint folder when one is configured.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    return session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
