"""Operational jobs: full and per-layer runs, full refreshes, schema evolution and backfills."""

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.operators.checks import freshness
from trailkeep.operators.increments import ARCHIVED_AT
from trailkeep.operators.replay import WatermarkReplay
from trailkeep.plans.archive import LAYERS, MART, STAGING, Archive, require_success
from trailkeep.plans.models import MODELS, TIME_COLUMNS
from trailkeep.plans.schedule import (
    MONTHLY_RUNS,
    QUARTER,
    QUARTER_END,
    TimeRange,
    new_archive,
    build_outcome_report,
    run_schedule,
)
from trailkeep.session import (
    union_log_reports,
    generate_scratch_path,
    create_local_dataframe,
)
from trailkeep.sources import Source
from trailkeep.sources.capture import Capture
from trailkeep.sources.logs import LOGS


def run_all_models(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    runs: Sequence[datetime] | None = None,
    layers: Collection[str] = LAYERS,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Run all ten models at each timestamp in `runs` and report the rows added to each table.

    The archive is written to `target`, which defaults to a new directory. Runs default to monthly.
    """
    archive = new_archive(spark, target=target)
    outcomes = run_schedule(
        archive, Capture(spark, data_dir), runs or period.monthly_runs, layers
    )
    return build_outcome_report(spark, outcomes).drop("status", "error")


def build_status_report(archive: Archive) -> DataFrame:
    """Report each log's last run, watermark and row counts. Reads only ledger metadata."""
    rows = []
    for log, model in archive.models.items():
        staging = archive.staging(log)
        watermark = model.time_column and staging.high_water(model.time_column)
        row_counts = staging.state.rows, archive.mart(log).state.rows
        rows.append((log, staging.state.run_at, watermark, *row_counts))
    return create_local_dataframe(
        archive.spark,
        rows,
        "log_name string, last_run_at timestamp_ntz, high_water timestamp_ntz, "
        "staging_rows bigint, mart_rows bigint",
    )


def build_freshness_report(
    spark: SparkSession, source: Source, now: datetime, logs: Iterable[str] = LOGS
) -> DataFrame:
    """Report the lag behind `now` for each log that defines a `loaded_at` column."""
    timestamped_logs = [log for log in logs if LOGS[log].loaded_at]
    return union_log_reports(
        spark,
        timestamped_logs,
        lambda log: freshness(source(log), LOGS[log].loaded_at, now),
    )


def source_freshness(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Report the freshness of each source as of the end of the period."""
    return build_freshness_report(
        spark, Capture(spark, data_dir).at(period.end), period.end
    )


def run_selected_layers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load staging ahead of the login mart, then catch up. Report row counts after each step."""
    log = "login_history"
    capture = Capture(spark, data_dir)
    archive = new_archive(spark, MODELS[log], target=target)
    first_run, second_run, third_run = MONTHLY_RUNS
    steps = [
        (first_run, LAYERS),
        (second_run, [STAGING]),
        (third_run, [STAGING]),
        (third_run, [MART]),
    ]
    snapshot_dfs = []
    for step, (run_at, layers) in enumerate(steps, start=1):
        source = capture.at(run_at) if STAGING in layers else None
        require_success(archive.run(source, run_at, layers))
        for layer in LAYERS:
            labels = F.lit(step).alias("step"), F.lit(layer).alias("layer")
            snapshot_dfs.append(archive.read(log, layer).select(*labels, ARCHIVED_AT))
    batches = reduce(DataFrame.union, snapshot_dfs).groupBy(
        "step", "layer", ARCHIVED_AT
    )
    return batches.agg(F.count("*").alias("row_count"))


def rerun_unchanged_source(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run twice on the same source snapshot to show which mart loads are not idempotent."""
    archive = new_archive(spark, target=target)
    source = Capture(spark, data_dir).at(QUARTER_END)

    def run_and_count_added_rows(run_at: datetime) -> dict[str, int]:
        outcomes = require_success(archive.run(source, run_at))
        return {o.log_name: o.rows_added for o in outcomes if o.layer == MART}

    first_counts = run_and_count_added_rows(QUARTER_END)
    second_counts = run_and_count_added_rows(QUARTER_END + timedelta(hours=1))
    return create_local_dataframe(
        spark,
        [(log, first_counts[log], second_counts[log]) for log in first_counts],
        "log_name string, first_run_rows bigint, second_run_rows bigint",
    )


def full_refresh_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully refresh both session tables in month two, dropping rows no longer in the source."""
    archive = new_archive(spark, MODELS["sessions"], target=target)
    capture = Capture(spark, data_dir)
    for run_at, full_refresh in zip(MONTHLY_RUNS, (False, True, False), strict=True):
        require_success(
            archive.run(capture.at(run_at), run_at, full_refresh=full_refresh)
        )
    return archive.read("sessions")


def refresh_staging_keep_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fully refresh only staging on the last run.

    This appends a fresh snapshot, including revocations, to the grants mart.
    """
    archive = new_archive(spark, MODELS["grants_to_users"], target=target)
    capture = Capture(spark, data_dir)
    *earlier_runs, last_run = MONTHLY_RUNS
    run_schedule(archive, capture, earlier_runs)
    require_success(
        archive.run(capture.at(last_run), last_run, [STAGING], full_refresh=True)
    )
    require_success(archive.run(None, last_run, [MART]))
    return archive.read("grants_to_users")


def evolve_archive_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive logins with schema evolution: add four columns, then drop a different one."""
    model = MODELS["login_history"]
    capture = Capture(spark, data_dir)
    model_versions = (
        model.without(
            "client_private_link_id",
            "first_authentication_factor_id",
            "second_authentication_factor_id",
            "login_details",
        ),
        model,
        model.without("reported_client_version"),
    )
    root = target or generate_scratch_path(spark, "archive")
    for run_at, model_version in zip(MONTHLY_RUNS, model_versions, strict=True):
        run_schedule(new_archive(spark, model_version, target=root), capture, [run_at])
    return Archive(spark, root).read(model.log).select(*model.columns, ARCHIVED_AT)


def archive_into_empty_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive into pre-created empty tables, so even the first run applies a watermark filter."""
    log = "grants_to_database_roles"
    capture = Capture(spark, data_dir)
    archive = new_archive(spark, MODELS[log], target=target)
    archive.create_empty(capture.current)
    run_schedule(archive, capture, period.monthly_runs)
    return archive.read(log)


def lookback_increment(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(hours=24),
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Stage access history with a lookback, capturing late rows at the cost of duplicates."""
    archive = new_archive(
        spark, MODELS["access_history"].with_lookback(lookback), target=target
    )
    run_schedule(archive, Capture(spark, data_dir), period.monthly_runs, [STAGING])
    return archive.read("access_history", STAGING).select(
        "query_id",
        "query_start_time",
        "user_name",
        "parent_query_id",
        "event_source",
        ARCHIVED_AT,
    )


def backfill_missed_logins(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Archive logins monthly, then a day later backfill missed rows that are still in the source."""
    archive = new_archive(spark, MODELS["login_history"], target=target)
    capture = Capture(spark, data_dir)
    run_schedule(archive, capture, period.monthly_runs)
    require_success(
        archive.backfill(capture.at(period.end), period.end + timedelta(days=1))
    )
    return archive.read("login_history").select(
        "event_id",
        "event_timestamp",
        "user_name",
        "client_ip",
        "is_success",
        ARCHIVED_AT,
    )


def replay_daily_runs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Replay daily runs into the login staging table. Later runs can resume from it."""
    model = MODELS["login_history"]
    runs = period.runs_every(timedelta(days=1))
    history_df = Capture(spark, data_dir).history(model.log)
    archived_df = WatermarkReplay(history_df, TIME_COLUMNS[model.log], runs).archived()
    staging = new_archive(spark, model, target=target).staging(model.log)
    staging.replace(archived_df.select(*model.columns, ARCHIVED_AT), runs[-1])
    return staging.read().select(
        "event_id", "event_timestamp", "user_name", "is_success", ARCHIVED_AT
    )
