import os

import pytest


@pytest.fixture(scope="session")
def spark():
    from desklake.session import build_session
    s = build_session("local[8]", **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8",
                                     "spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
