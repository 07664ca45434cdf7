import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tokenledger.session import build_session

    checkpoint = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[8]", app_name="tokenledger-tests", shuffle_partitions=8, conf={
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": checkpoint,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    })
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(checkpoint)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    from support import data_dir

    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    from support import data_dir

    return data_dir("odd")
