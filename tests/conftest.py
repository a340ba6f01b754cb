import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from legwork.sources.storage import new_workspace, shared_folder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("legwork-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # This time zone has a DST transition in the quarter under test and a half-hour UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # Reduce per-query overhead, which dominates the runtime of small queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the raw tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def private_scratch(spark, monkeypatch):
    """Yield an isolated workspace under the shared folder for one test's intermediate data."""
    shared_dir = shared_folder(spark)
    scratch_dir = new_workspace(spark, "test")
    monkeypatch.setattr("legwork.sources.storage.shared_folder", lambda _: scratch_dir)
    spark.sparkContext.setCheckpointDir(scratch_dir)
    yield scratch_dir
    spark.sparkContext.setCheckpointDir(shared_dir)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-table code paths on small inputs: many partitions, shuffle joins and salting."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("legwork.operators.skew.ROWS_PER_TASK", 20)
    monkeypatch.setattr("legwork.operators.skew.MAX_BROADCAST_BYTES", 0)
