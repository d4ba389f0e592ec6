"""Marts that deduplicate an append-only archive to one row per key or per validity period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.operators.increments import ARCHIVED_AT
from trailkeep.operators.versions import with_adjacent_versions
from trailkeep.plans.archive import MART, STAGING, Archive
from trailkeep.plans.models import MODELS, Model
from trailkeep.plans.schedule import QUARTER, TimeRange, new_archive, run_schedule
from trailkeep.sources import Source
from trailkeep.sources.capture import Capture
from trailkeep.sources.logs import LOGS, TAG_ASSIGNMENT_KEY
from trailkeep.tables import BatchTable


def dedup_mart_query_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build a mart with one row per statement, staged with a 24-hour lookback."""
    model = MODELS["query_history"].with_lookback(timedelta(hours=24))
    return _build_monthly_mart(
        spark, data_dir, model.deduplicated("week"), target, period
    )


def dedup_mart_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build a mart of each session's latest archived state. A 7-day lookback captures closures."""
    model = MODELS["sessions"].with_lookback(timedelta(days=7))
    return _build_monthly_mart(
        spark, data_dir, model.deduplicated("week"), target, period
    )


def dedup_mart_grants_to_roles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build a mart of each privilege grant's latest archived version, including revoked grants.

    Grants of any age can change, so daily partitions are used to limit how much each run rewrites.
    """
    model = MODELS["grants_to_roles"].deduplicated("day")
    return _build_monthly_mart(spark, data_dir, model, target, period)


def dedup_mart_warehouse_metering(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build a mart with one row per warehouse and hour. Final credits replace provisional ones."""
    model = MODELS["warehouse_metering_history"].with_lookback(timedelta(hours=24))
    model = model.deduplicated("week", complete_keys_only=True)
    return _build_monthly_mart(spark, data_dir, model, target, period)


def deduplicate_dependencies(archived_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return one row per archived dependency.

    Each row has the copy count, the first and last archive times, and whether it is in `live_df`.
    """
    columns = LOGS["object_dependencies"].columns
    combined_df = archived_df.unionByName(
        live_df.select(*columns), allowMissingColumns=True
    )
    deduplicated_df = combined_df.groupBy(*columns).agg(
        F.count(ARCHIVED_AT).alias("copies"),
        F.min(ARCHIVED_AT).alias("first_archived_at"),
        F.max(ARCHIVED_AT).alias("last_archived_at"),
        F.bool_or(F.col(ARCHIVED_AT).isNull()).alias("in_source"),
    )
    return deduplicated_df.filter(F.col("copies") > 0)


def rebuild_dependency_mart(archive: Archive, source: Source) -> DataFrame:
    """Overwrite the dependency mart with the result of `deduplicate_dependencies` and return it."""
    log = "object_dependencies"
    deduplicated_df = deduplicate_dependencies(archive.read(log, STAGING), source(log))
    return _write_mart(archive, "object_dependencies_collapsed", deduplicated_df)


def dedup_mart_object_dependencies(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build a mart of distinct dependencies staged monthly, flagging those still in the source."""
    archive = new_archive(spark, MODELS["object_dependencies"], target=target)
    capture = Capture(spark, data_dir)
    run_schedule(archive, capture, period.monthly_runs, [STAGING])
    return rebuild_dependency_mart(archive, capture.at(period.end))


def build_tag_history(archived_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 tag history: each value is valid from its run until a run changes it."""
    values_df = archived_df.select(
        *TAG_ASSIGNMENT_KEY,
        "tag_value",
        "object_deleted",
        F.col(ARCHIVED_AT).alias("valid_from"),
    ).distinct()
    history_df = with_adjacent_versions(values_df, TAG_ASSIGNMENT_KEY, "valid_from")
    return history_df.withColumnRenamed("next_version", "valid_to").drop(
        "previous_version"
    )


def rebuild_tag_history(archive: Archive) -> DataFrame:
    """Overwrite the tag history mart with the result of `build_tag_history` and return it."""
    history_df = build_tag_history(archive.read("tag_references", STAGING))
    return _write_mart(archive, "tag_value_history", history_df)


def tag_value_history(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build a mart of each tag's values, with validity periods bounded by the monthly runs."""
    archive = new_archive(spark, MODELS["tag_references"], target=target)
    run_schedule(archive, Capture(spark, data_dir), period.monthly_runs, [STAGING])
    return rebuild_tag_history(archive)


def _build_monthly_mart(
    spark: SparkSession,
    data_dir: str,
    model: Model,
    target: str | None,
    period: TimeRange,
) -> DataFrame:
    archive = new_archive(spark, model, target=target)
    run_schedule(archive, Capture(spark, data_dir), period.monthly_runs)
    return archive.read(model.log)


def _write_mart(archive: Archive, name: str, df: DataFrame) -> DataFrame:
    mart = BatchTable(archive.spark, f"{archive.root}/{MART}/{name}")
    mart.replace(df)
    return mart.read()
