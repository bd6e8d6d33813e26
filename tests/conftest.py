import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillroll import Table
from tillroll.operators import joins


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffle_joins(session_settings, monkeypatch):
    """Simulate large tables: disable auto-broadcast and AQE coalescing, and set the hot key threshold to 500 rows."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 500)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes a job fail once, just before a commit to the named table is published."""

    def inject_failure(table_name: str, after: int = 0) -> None:
        original_publish = Table._publish
        attempts = count()

        def failing_publish(table, commit):
            if table.path.endswith(table_name) and next(attempts) == after:
                raise OSError("stopped on purpose")
            return original_publish(table, commit)

        monkeypatch.setattr(Table, "_publish", failing_publish)

    return inject_failure
