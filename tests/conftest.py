import os
import tempfile

import pytest

from ledgerwatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("ledgerwatch-tests", cores="4", shuffle_partitions=4)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
