"""Per-log jobs that run monthly archiving, record check results and return the mart."""

from pyspark.sql import DataFrame, SparkSession

from trailkeep.plans.models import MODELS
from trailkeep.plans.quality import record_checks
from trailkeep.plans.schedule import QUARTER, TimeRange, new_archive, run_schedule
from trailkeep.sources.capture import Capture


def archive_monthly(
    spark: SparkSession,
    data_dir: str,
    log: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Load one log from the capture in `data_dir` through staging into its mart in `target`."""
    archive = new_archive(spark, MODELS[log], target=target)
    run_schedule(archive, Capture(spark, data_dir), period.monthly_runs)
    record_checks(archive)
    return archive.read(log)


def archive_query_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive queries by `start_time`. Queries still executing during a run can be missed."""
    return archive_monthly(spark, data_dir, "query_history", target, period)


def archive_access_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive object accesses by `query_start_time`. Nested arrays and JSON are not parsed."""
    return archive_monthly(spark, data_dir, "access_history", target, period)


def archive_login_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive login attempts, including failures, by `event_timestamp`."""
    return archive_monthly(spark, data_dir, "login_history", target, period)


def archive_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive sessions by `created_on`. Sessions archived while open are not updated on close."""
    return archive_monthly(spark, data_dir, "sessions", target, period)


def archive_grants_to_users(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive roles granted to users by `created_on`. Later revocations are not captured."""
    return archive_monthly(spark, data_dir, "grants_to_users", target, period)


def archive_grants_to_roles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive role privileges by `modified_on`, so updates are appended as new rows."""
    return archive_monthly(spark, data_dir, "grants_to_roles", target, period)


def archive_grants_to_database_roles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive database role privileges by `created_on`. Later updates are not captured."""
    return archive_monthly(spark, data_dir, "grants_to_database_roles", target, period)


def archive_object_dependencies(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive dependencies not yet staged. Rows containing a null are appended on every run."""
    return archive_monthly(spark, data_dir, "object_dependencies", target, period)


def archive_tag_references(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive new tag assignments using a null-safe anti-join. A new value appends a row."""
    return archive_monthly(spark, data_dir, "tag_references", target, period)


def archive_warehouse_metering_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive hourly credit usage by `start_time`, with one watermark for all warehouses."""
    return archive_monthly(
        spark, data_dir, "warehouse_metering_history", target, period
    )
