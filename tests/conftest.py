import os
from pathlib import Path
from uuid import uuid4

import pytest

from quartermill.operators.skew import HOT_KEY_ROWS_SETTING
from quartermill.session import build_session
from quartermill.sources.landing import LandingFolder
from quartermill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that simulates large data: no auto-broadcast or coalescing, and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    # Use Spark's default, since the jobs must also be correct in externally created sessions.
    session.conf.set("spark.sql.unionOutputPartitioning", "true")
    session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture
def reopen(warehouse):
    """Return a factory that reopens the warehouse root under a new catalog schema with no registered tables."""
    return lambda: Warehouse(warehouse.spark, f"test_{uuid4().hex}", warehouse.root)


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "landing area"
    path.mkdir()
    return path


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))
