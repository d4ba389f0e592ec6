"""Streaming jobs that archive a log: all rows, deduplicated rows, or the latest row per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailkeep.operators.increments import project_columns
from trailkeep.plans.archive import MART, Archive, require_success
from trailkeep.plans.models import TIME_COLUMNS, Model
from trailkeep.sources.capture import VISIBLE_FROM
from trailkeep.sources.logs import LOGS
from trailkeep.streaming.batches import (
    append_batch_idempotently,
    insert_if_absent,
    get_batch_id,
    for_each_batch,
)
from trailkeep.tables import BatchTable, KeyedTable, Partitioning, Period


def archive_deliveries(stream: DataFrame, model: Model, root: str) -> DataStreamWriter:
    """Stage every delivered row exactly once, including late data, and load it into the mart.

    The checkpoint replaces the high-water mark. Each micro-batch is a run with its own timestamp.
    The staging table records the last committed batch ID in case Spark retries that batch.
    """

    def archive_batch(batch_df: DataFrame, batch_number: int) -> None:
        archive = Archive(batch_df.sparkSession, root, [model])
        staging = archive.staging(model.log)
        batch_id = get_batch_id(batch_df, batch_number)
        if staging.state.stream_batch != batch_id:
            run_at = staging.next_run_time()
            staging.append(model.stamp(batch_df, run_at), run_at, batch_id)
        require_success(archive.run(None, staging.state.run_at, [MART]))

    return for_each_batch(project_columns(stream, model.columns), archive_batch)


def keep_distinct(stream: DataFrame, log: str, path: str) -> DataStreamWriter:
    """Deduplicate an immutable log by key into the `BatchTable` at `path`.

    Key comparison is null-safe. Event keys start with an ID that increases over time, so duplicates
    are looked up in the few batches that may contain them. Tags and dependencies have no such ID,
    so they are deduplicated in Spark's state store to avoid reading stored files per micro-batch.
    """
    if not LOGS[log].immutable:
        raise ValueError(
            f"the rows of {log} change, so their order would decide which one stays"
        )
    projected_df = project_columns(stream, LOGS[log].columns)
    key = LOGS[log].key

    def insert_new_rows(batch_df: DataFrame, _batch_number: int) -> None:
        insert_if_absent(
            BatchTable(batch_df.sparkSession, path, rising_id=key[0]), batch_df, key
        )

    def append_batch(batch_df: DataFrame, batch_number: int) -> None:
        append_batch_idempotently(
            BatchTable(batch_df.sparkSession, path), batch_df, batch_number
        )

    if log in TIME_COLUMNS:
        return for_each_batch(projected_df, insert_new_rows)
    return for_each_batch(projected_df.dropDuplicates(list(key)), append_batch)


def open_latest_sessions(
    spark: SparkSession, path: str, period: Period = "day"
) -> KeyedTable:
    """Open the table that `keep_latest_sessions` maintains."""
    return KeyedTable(
        spark, path, LOGS["sessions"].key, Partitioning("created_on", period)
    )


def keep_latest_sessions(
    stream: DataFrame, path: str, period: Period = "day"
) -> DataStreamWriter:
    """Upsert the latest version of each session into `path`, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, _batch_number: int) -> None:
        open_latest_sessions(batch_df.sparkSession, path, period).upsert(
            batch_df, "version_time"
        )

    versions = stream.select(
        *LOGS["sessions"].columns, F.col(VISIBLE_FROM).alias("version_time")
    )
    return for_each_batch(versions, upsert_batch)
