"""Fixtures that make small inputs cross Arrow batch boundaries, as large inputs do."""

import pytest


@pytest.fixture
def small_batches(spark):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "7")
    yield
    spark.conf.unset(conf_key)
