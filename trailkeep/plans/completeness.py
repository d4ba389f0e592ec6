"""Completeness reports: the rows that watermark-based loading archives, misses or leaves stale.

These jobs simulate the monthly archive with `WatermarkReplay`, which writes no tables and reads
only the columns a report needs. The functions that take DataFrames also work on stored archives.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.functions.times import moment
from trailkeep.operators.increments import ARCHIVED_AT
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.replay import WatermarkReplay
from trailkeep.plans.models import TIME_COLUMNS
from trailkeep.plans.schedule import QUARTER, TimeRange
from trailkeep.session import union_log_reports, run_in_parallel
from trailkeep.sources import Source
from trailkeep.sources.capture import Capture
from trailkeep.sources.logs import LOGS

# Foreign keys between logs, as (child log, child column, parent log, parent column).
FOREIGN_KEYS = {
    "access_to_query": ("access_history", "query_id", "query_history", "query_id"),
    "query_to_session": ("query_history", "session_id", "sessions", "session_id"),
    "session_to_login": ("sessions", "login_event_id", "login_history", "event_id"),
}


def get_watermarks_per_run(replay: WatermarkReplay) -> DataFrame:
    """Return the watermark after each run and the number of staged rows with that timestamp."""
    event_time = F.col(replay.time_column)
    run_structs = [
        F.struct(
            moment(run_at).alias("run_at"),
            F.lit(replay.time_column).alias("time_column"),
            moment(watermark).alias("high_water"),
            F.count_if(event_time == moment(watermark)).alias("rows_at_mark"),
        )
        for run_at, watermark in zip(replay.runs, replay.marks, strict=True)
    ]
    at_watermark_df = replay.archived().filter(
        event_time.isin(*map(moment, replay.marks))
    )
    return at_watermark_df.agg(F.array(*run_structs).alias("runs")).select(
        F.inline("runs")
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Report the watermark of each time-based log after every monthly run."""
    build_replay = partial(_build_monthly_replay, Capture(spark, data_dir), period)
    return union_log_reports(
        spark, TIME_COLUMNS, lambda log: get_watermarks_per_run(build_replay(log))
    )


def missed_rows(replay: WatermarkReplay) -> DataFrame:
    """Count rows that were visible to a run but never archived, by first such run and reason."""
    missed_df = replay.fates().filter(F.col("fate") != "archived")
    by_run_and_reason = missed_df.groupBy("run_at", F.col("fate").alias("reason"))
    return by_run_and_reason.agg(F.count("*").alias("missed_rows"))


def missed_rows_report(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Report how many rows per log the strict watermark filter misses on the monthly schedule."""
    build_replay = partial(_build_monthly_replay, Capture(spark, data_dir), period)
    return union_log_reports(
        spark, TIME_COLUMNS, lambda log: missed_rows(build_replay(log))
    )


def find_stale_grants(archived_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return role grants that are archived only as active but are revoked in the live source."""
    grant_key = LOGS["grants_to_users"].key
    active_df = (
        archived_df.groupBy(*grant_key)
        .agg(
            F.min(ARCHIVED_AT).alias(ARCHIVED_AT),
            F.count("deleted_on").alias("revocations"),
        )
        .filter(F.col("revocations") == 0)
    )
    revoked_df = (
        live_df.filter(F.col("deleted_on").isNotNull())
        .groupBy(*grant_key)
        .agg(F.min("deleted_on").alias("deleted_on"))
    )
    stale_df = join_by_key(active_df, revoked_df, grant_key, nulls_match=True)
    return stale_df.select(*grant_key, "deleted_on", ARCHIVED_AT)


def stale_archived_grants(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Report revoked grants that the monthly archive still shows as active at period end."""
    log = "grants_to_users"
    capture = Capture(spark, data_dir)
    return find_stale_grants(
        _build_monthly_replay(capture, period, log).archived(),
        capture.shown(log, period.end),
    )


def merge_archived_and_live_statements(
    archived_df: DataFrame, live_df: DataFrame
) -> DataFrame:
    """Union and deduplicate archived and live statements, labeling each with its `origin`."""
    columns = ["query_id", "start_time", "user_name", "query_type"]
    combined_df = archived_df.select(*columns, ARCHIVED_AT).unionByName(
        live_df.select(*columns), allowMissingColumns=True
    )
    archived_at = F.min(ARCHIVED_AT)
    in_source = F.bool_or(F.col(ARCHIVED_AT).isNull())
    origin = (
        F.when(archived_at.isNull(), "source")
        .when(in_source, "both")
        .otherwise("archive")
    )
    return combined_df.groupBy(*columns).agg(
        origin.alias("origin"), archived_at.alias(ARCHIVED_AT)
    )


def archive_with_live_source(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Return all statements in the archive or the live source just before the last run."""
    log = "query_history"
    capture = Capture(spark, data_dir)
    replay = WatermarkReplay(
        capture.history(log), TIME_COLUMNS[log], period.monthly_runs[:-1]
    )
    return merge_archived_and_live_statements(
        replay.archived(), capture.shown(log, period.end)
    )


def check_referential_integrity(read_archived: Source) -> DataFrame:
    """Count archived rows with a null or orphaned reference for each of `FOREIGN_KEYS`."""
    reports = [
        _count_missing_references(
            read_archived(child_log),
            child_column,
            read_archived(parent_log),
            parent_column,
        ).select(F.lit(name).alias("link"), "*")
        for name, (
            child_log,
            child_column,
            parent_log,
            parent_column,
        ) in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.union, reports)


def archive_link_gaps(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Check referential integrity across the monthly access, query, session and login archives."""
    capture = Capture(spark, data_dir)
    logs = ["access_history", "query_history", "sessions", "login_history"]
    archived_dfs = run_in_parallel(
        spark, lambda log: _build_monthly_replay(capture, period, log).archived(), logs
    )
    return check_referential_integrity(dict(zip(logs, archived_dfs, strict=True)).get)


def _count_missing_references(
    child_df: DataFrame, child_column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Count null and orphaned references from `child_df` to `parent_df`.

    Both sides are counted per key in one aggregation, so a hot key shuffles only one row per task.
    """
    references_df = child_df.select(
        F.col(child_column).alias("key"), F.lit(False).alias("is_target")
    )
    key_counts_df = (
        references_df.union(parent_df.select(parent_column, F.lit(True)))
        .groupBy("key")
        .agg(
            F.count_if(~F.col("is_target")).alias("rows"),
            F.bool_or("is_target").alias("found"),
        )
    )
    is_orphan = F.col("key").isNotNull() & ~F.col("found")
    return key_counts_df.agg(
        total("rows").alias("row_count"),
        total(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_references"),
        total(F.when(is_orphan, F.col("rows"))).alias("orphans"),
        F.count_if(is_orphan).alias("missing_keys"),
    )


def _build_monthly_replay(
    capture: Capture, period: TimeRange, log: str
) -> WatermarkReplay:
    return WatermarkReplay(capture.history(log), TIME_COLUMNS[log], period.monthly_runs)
