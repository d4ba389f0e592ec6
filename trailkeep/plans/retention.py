"""Purge user activity that is past its retention period, except for users under legal hold."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.functions.times import moment, to_utc_ntz
from trailkeep.operators.increments import ARCHIVED_AT
from trailkeep.plans.archive import LAYERS, Archive
from trailkeep.plans.models import MODELS, TIME_COLUMNS
from trailkeep.plans.schedule import MONTHLY_RUNS, new_archive, run_schedule
from trailkeep.session import run_in_parallel, materialize, create_local_dataframe
from trailkeep.sources.capture import Capture
from trailkeep.tables.ledger import resolve_hadoop_path

USER_LOGS = ("query_history", "access_history", "login_history", "sessions")

_BATCH_KEY = ("log_name", "layer", ARCHIVED_AT)


class PurgeResult(NamedTuple):
    """Per-batch `rows_purged` and `rows_held` counts, plus the obsolete folders to delete."""

    account: DataFrame
    obsolete_folders: list[str]


def purge(
    archive: Archive, cutoff: datetime, users_on_hold: Collection[str] = ()
) -> PurgeResult:
    """Remove user activity before `cutoff` from both layers. This operation is idempotent.

    Rows with a null timestamp are retained, and a null user is not considered on hold. Watermarks
    are preserved, so later runs do not reingest purged rows. Batches are rewritten without deleting
    any files: the purge is complete only once the archive's owner deletes the `obsolete_folders`.
    """
    expired_by_batch = _read_activity_with_hold_flag(
        archive, users_on_hold, until=cutoff
    ).groupBy(*_BATCH_KEY)
    purged_count = F.count_if(~F.col("held"))
    held_count = F.count_if("held")
    summary_df = materialize(
        expired_by_batch.agg(
            purged_count.alias("rows_purged"), held_count.alias("rows_held")
        )
    )

    def purge_table(table_key: tuple[str, str]) -> list[str]:
        table = archive.table(*table_key)
        event_time = to_utc_ntz(table.state.schema[TIME_COLUMNS[table_key[0]]])
        table.remove((event_time < moment(cutoff)) & ~_is_on_hold(users_on_hold))
        return table.obsolete_folders()

    folders_by_table = run_in_parallel(
        archive.spark, purge_table, _list_existing_tables(archive), archive.threads
    )
    if archive.publish:
        archive.register()
    return PurgeResult(
        summary_df, [folder for folders in folders_by_table for folder in folders]
    )


def purge_expired_rows(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 17),
    users_on_hold: Collection[str] = ("SVC_LOADER",),
) -> DataFrame:
    """Archive user activity monthly, purge before the last run, and report per-batch counts.

    This job always creates a new archive, so it owns every folder and can safely delete those
    made obsolete by the purge.
    """
    archive = new_archive(spark, *map(MODELS.get, USER_LOGS))
    capture = Capture(spark, data_dir)
    run_schedule(archive, capture, MONTHLY_RUNS[:-1])
    summary_df, obsolete_folders = purge(archive, cutoff, users_on_hold)
    for folder in obsolete_folders:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.delete(path, True)
    run_schedule(archive, capture, MONTHLY_RUNS[-1:])

    all_batches_df = create_local_dataframe(
        spark,
        product(USER_LOGS, LAYERS, MONTHLY_RUNS),
        f"log_name string, layer string, {ARCHIVED_AT} timestamp_ntz",
    )
    combined_df = all_batches_df.unionByName(
        summary_df, allowMissingColumns=True
    ).unionByName(
        _read_activity_with_hold_flag(archive, users_on_hold), allowMissingColumns=True
    )
    return combined_df.groupBy(*_BATCH_KEY).agg(
        total("rows_purged").alias("rows_purged"),
        total("rows_held").alias("rows_held"),
        F.count("held").alias("rows_left"),
        F.min(F.when(~F.col("held"), F.col("time"))).alias("oldest_unheld"),
    )


def _list_existing_tables(archive: Archive) -> list[tuple[str, str]]:
    table_keys = product((log for log in USER_LOGS if log in archive.models), LAYERS)
    existing_keys = [
        table_key for table_key in table_keys if archive.table(*table_key).exists
    ]
    if not existing_keys:
        raise FileNotFoundError(f"{archive.root} has no table of user activity")
    return existing_keys


def _is_on_hold(users_on_hold: Collection[str]) -> Column:
    return F.col("user_name").isin(list(users_on_hold)).eqNullSafe(True)


def _read_activity_with_hold_flag(
    archive: Archive, users_on_hold: Collection[str], until: datetime | None = None
) -> DataFrame:
    """Read the batch key, event `time` and legal hold flag (`held`) for each archived row."""

    def read_table_activity(log: str, layer: str) -> DataFrame:
        df = archive.read(log, layer, until=until)
        timestamps = (
            to_utc_ntz(df.schema[name]) for name in (ARCHIVED_AT, TIME_COLUMNS[log])
        )
        activity_df = df.select(
            F.lit(log), F.lit(layer), *timestamps, _is_on_hold(users_on_hold)
        )
        return activity_df.toDF(*_BATCH_KEY, "time", "held")

    return reduce(
        DataFrame.union,
        (
            read_table_activity(*table_key)
            for table_key in _list_existing_tables(archive)
        ),
    )
