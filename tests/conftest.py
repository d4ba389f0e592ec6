"""Shared test fixtures: the Spark session and log data directories."""

from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from tests.odd_logs import write_empty_logs, write_dirty_logs
from tests.support import sample_folder
from trailkeep import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large inputs: disable auto-broadcast and coalescing, and lower skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture(scope="session")
def odd_logs(tmp_path_factory) -> str:
    """Return a directory of sample logs with injected nulls, duplicate rows and duplicate keys."""
    log_dir = str(tmp_path_factory.mktemp("odd"))
    write_dirty_logs(sample_folder("sf0.01"), log_dir)
    return log_dir


@pytest.fixture(scope="session")
def empty_logs(tmp_path_factory) -> str:
    """Return a directory containing empty versions of all ten log tables."""
    log_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_logs(sample_folder("sf0.001"), log_dir)
    return log_dir
