import os
from functools import partial

import pytest

from netsieve.operators import skew, topology
from netsieve.operators.graphs import ancestry, sizing
from netsieve.session import build_session
from tests.support.concurrency import ConcurrentJobChecker
from tests.support.odd_fleet import EdgeCaseFleetGenerator
from tests.support.tables import read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results are defined in UTC and must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rule_tables(small_fleet) -> dict[str, list[dict]]:
    table_names = ["field_rules", "allowed_values", "schema_files"]
    return {name: read_rows(small_fleet, name) for name in table_names}


@pytest.fixture(scope="session")
def odd_fleet(spark, tmp_path_factory, rule_tables) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **EdgeCaseFleetGenerator(seed=1).tables(**rule_tables)
    )


@pytest.fixture(scope="session")
def empty_fleet(spark, tmp_path_factory, rule_tables) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **rule_tables)


@pytest.fixture(params=["sample_fleet", "odd_fleet", "empty_fleet"])
def any_fleet(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_limits(monkeypatch, spark):
    """Lower the single-task and broadcast thresholds so that small test data exceeds them."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(skew, "MAX_TASKS", 16)
    monkeypatch.setattr(sizing, "MAX_TASK_EDGES", 20)
    monkeypatch.setattr(ancestry, "MAX_LOCAL_GROUPS", 2)
    monkeypatch.setattr(topology, "HOSTS_PER_HAND", 2)


@pytest.fixture(scope="session")
def outcomes() -> ConcurrentJobChecker:
    return ConcurrentJobChecker()


@pytest.fixture
def side_by_side(request, outcomes):
    """Run a check on this test case's ``job`` concurrently with the test's other jobs."""
    return partial(outcomes.outcome, request.node)
