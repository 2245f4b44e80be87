"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tests.helpers import check_plan, run_queries_concurrently
from threadwarden.execution import (
    MAX_BROADCAST_BYTES,
    MAX_SMALL_BYTES,
    MAX_SMALL_ROWS,
    SESSION_DEFAULTS,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session with task retries and a fractional-hour UTC offset."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as monkeypatch:
        _check_plans_before_saving(monkeypatch, type(session.range(0)))
        yield session
    session.stop()


def _check_plans_before_saving(monkeypatch, df_class):
    """Check the plan at each checkpoint and write, since the final plan omits that lineage."""
    checkpoint = df_class.checkpoint
    get_writer = df_class.write.fget
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(check_plan(df)))
    monkeypatch.setattr(
        df_class, "write", property(lambda df: get_writer(check_plan(df)))
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of generated tables containing thousands of comments."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small, handcrafted edge-case tables and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request):
    """Parametrize tests over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def outcomes(request, spark, data_dir):
    """Run the selected tests' marked queries on ``data_dir`` and return futures by query name."""
    query_names = {
        mark.args[0]
        for test in request.session.items
        for mark in test.iter_markers("query")
    }
    return run_queries_concurrently(spark, data_dir, query_names)


@pytest.fixture
def result(request, outcomes):
    """Return the result of the query named in the test's ``query`` marker as an Arrow table."""
    return outcomes[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def medium_dictionaries(spark):
    """Lower the size thresholds so tables over three rows are too large to embed in a plan."""
    spark.conf.set(MAX_SMALL_ROWS, "3")
    spark.conf.set(MAX_SMALL_BYTES, "180")
    yield
    spark.conf.unset(MAX_SMALL_ROWS)
    spark.conf.unset(MAX_SMALL_BYTES)


@pytest.fixture
def large_dictionaries(spark, medium_dictionaries):
    """Extend ``medium_dictionaries`` so the same tables also exceed the broadcast threshold."""
    spark.conf.set(MAX_BROADCAST_BYTES, "80")
    yield
    spark.conf.unset(MAX_BROADCAST_BYTES)
