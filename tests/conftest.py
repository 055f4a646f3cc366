"""Shared pytest fixtures."""

import pytest

from quayside.operators.skew import MIN_ROWS_SETTING
from quayside.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import get_sample_folder, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "quayside-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Marquesas",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def hot_keys(spark):
    """Enable skew handling for small inputs and disable auto-broadcast so that joins shuffle."""
    with setting(spark, MIN_ROWS_SETTING, "1"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        yield


@pytest.fixture
def many_tasks(monkeypatch):
    """Force small inputs to be written by multiple tasks."""
    monkeypatch.setattr("quayside.plans.sizing.MIN_TASK_WORK", 100)
