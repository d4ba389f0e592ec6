"""Checkpointing for the stages of a long job, so that it can resume after a failure."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailkeep.tables.ledger import resolve_hadoop_path


def load_or_compute(
    spark: SparkSession, stage_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the checkpoint under `stage_dir`, computing and writing it first if there is none.

    Each attempt writes to its own directory, which is valid once Spark has added the `_SUCCESS`
    marker. Partial output is therefore never read, and nothing has to be deleted.
    """
    attempt = _find_completed_attempt(spark, stage_dir)
    if attempt is None:
        attempt = f"attempt-{uuid.uuid4().hex}"
        compute().write.parquet(f"{stage_dir}/{attempt}")
    return spark.read.parquet(f"{stage_dir}/{attempt}")


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    fs, path = resolve_hadoop_path(spark, stage_dir)
    attempts = (
        [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
    )
    completed = [
        attempt.getName()
        for attempt in attempts
        if fs.exists(attempt.suffix("/_SUCCESS"))
    ]
    return min(completed, default=None)
