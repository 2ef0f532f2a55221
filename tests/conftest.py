import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from ticketlake.limits import MAX_BROADCAST_BYTES, MIN_TASK_ROWS
from ticketlake.session import build_session, session_settings
from ticketlake.settings import Settings


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("ticketlake tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def small(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def deployment(tmp_path) -> Settings:
    return Settings(str(tmp_path / "data"))


@pytest.fixture
def fixed_plans(spark):
    """Disable AQE and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def tiny_slices(spark):
    """Lower the size thresholds so small inputs exercise the skew-handling code paths."""
    with session_settings(
        spark, {MIN_TASK_ROWS.setting: "5", MAX_BROADCAST_BYTES.setting: "0"}
    ):
        yield


@pytest.fixture
def paris_time(spark):
    """Use a session time zone with a DST gap inside the test data's date range."""
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        yield
