import os
import tempfile

import pytest

from macroseries.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "macroseries-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder under /tmp for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
