import os
import tempfile

import pytest

from trailkit.session import local_session

TABLES = ["taxi_trips", "track_lines", "label_lines", "tree_files", "person_names"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="trailkit-tests-")
    session = local_session(
        8,
        app="trailkit-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("trailkit.work.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")
