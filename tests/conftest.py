"""Spark session and data directory fixtures shared by all tests."""

import pytest

from tests import awkward
from tests.support import get_test_data_dir
from tidymill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small inputs into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", spark_conf)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {
        name: table.slice(0, 0) for name, table in awkward.generate_tables().items()
    }
    return awkward.write_data_dir(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_limits(monkeypatch):
    """Force the large-input join strategy on small inputs: disable broadcasting and split skewed keys."""
    monkeypatch.setattr("tidymill.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("tidymill.operators.joins.ROWS_PER_TASK", 10)
