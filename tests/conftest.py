import os

import pytest

from doorstep.session import build_session
from doorstep.sources.workspace import CHECKPOINT_DIR_KEY, OUTPUT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        OUTPUT_DIR_KEY: str(tmp_path_factory.mktemp("results")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
