import os
import tempfile

import pytest

from hueline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "hueline-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4",
              "spark.ui.showConsoleProgress": "false",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="case-", dir=base)
