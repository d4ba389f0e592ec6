"""Reports for tuning an archive's lookback window and run frequency."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import micros_between
from trailkeep.operators.replay import WatermarkReplay
from trailkeep.plans.models import TIME_COLUMNS
from trailkeep.plans.schedule import QUARTER, TimeRange
from trailkeep.session import union_log_reports
from trailkeep.sources.capture import VISIBLE_FROM, Capture

# Logs in which every row is an event. Other logs may also hold new versions of existing rows.
_EVENT_LOGS = ("query_history", "access_history", "login_history")


def compute_arrival_delays(
    history: DataFrame, time_column: str, accuracy: int = 10_000
) -> DataFrame:
    """Summarize the delay between event time and arrival time for a log.

    Percentiles are approximate, with a rank error of 1 / `accuracy`.
    """
    delay_seconds = micros_between(F.col(time_column), F.col(VISIBLE_FROM)) / 1e6
    quantiles = F.percentile_approx(delay_seconds, [0.5, 0.9, 0.99], accuracy)
    summary = history.agg(
        F.count(delay_seconds).alias("row_count"),
        F.count_if(delay_seconds > timedelta(days=1).total_seconds()).alias(
            "over_one_day"
        ),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p90_seconds"),
        quantiles[2].alias("p99_seconds"),
    )
    return summary.filter(F.col("row_count") > 0)


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays for queries, accesses and logins to help choose a lookback window."""
    capture = Capture(spark, data_dir)
    return union_log_reports(
        spark,
        _EVENT_LOGS,
        lambda log: compute_arrival_delays(capture.history(log), TIME_COLUMNS[log]),
    )


def evaluate_lookbacks(
    replay: WatermarkReplay, lookback_hours: Sequence[int] = (0, 1, 6, 24, 72)
) -> DataFrame:
    """Count the late rows each lookback window recovers or misses, and the rows it reprocesses.

    `null_time_rows` counts additional rows that every lookback misses because their time is null.
    """
    is_new = F.col("is_new")
    conditions = {
        hours: F.col("behind") < F.lit(timedelta(hours=hours))
        for hours in lookback_hours
    }
    metrics = [
        F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count_if(is_new & in_lookback).alias("recovered_rows"),
            F.count_if(is_new & ~in_lookback).alias("missed_rows"),
            F.count_if(~is_new & in_lookback).alias("repeated_rows"),
            F.count_if(is_new & F.col("behind").isNull()).alias("null_time_rows"),
        )
        for hours, in_lookback in conditions.items()
    ]
    return (
        replay.passed_over()
        .agg(F.array(*metrics).alias("effects"))
        .select(F.inline("effects"))
    )


def lookback_tradeoff(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Compare lookback windows of up to three days on the monthly schedule."""
    capture = Capture(spark, data_dir)
    run_times = period.monthly_runs

    def evaluate_log(log: str) -> DataFrame:
        return evaluate_lookbacks(
            WatermarkReplay(capture.history(log), TIME_COLUMNS[log], run_times)
        )

    return union_log_reports(spark, _EVENT_LOGS, evaluate_log)


def evaluate_schedules(
    history: DataFrame, time_column: str, schedules: Mapping[str, Sequence[datetime]]
) -> DataFrame:
    """Count archived and missed rows per schedule, among the rows visible to its runs."""
    is_archived = F.col("fate") == "archived"
    summaries = [
        WatermarkReplay(history, time_column, run_times)
        .fates()
        .agg(
            F.lit(name).alias("schedule"),
            F.lit(len(run_times)).alias("runs"),
            F.count_if(is_archived).alias("archived_rows"),
            F.count_if(~is_archived).alias("missed_rows"),
        )
        for name, run_times in schedules.items()
    ]
    return reduce(DataFrame.union, summaries)


def schedule_tradeoff(
    spark: SparkSession, data_dir: str, period: TimeRange = QUARTER
) -> DataFrame:
    """Compare daily, weekly and monthly schedules.

    Each run's watermark excludes late-arriving rows, especially during peak activity.
    """
    read_history = Capture(spark, data_dir).history
    schedules = {
        "daily": period.runs_every(timedelta(days=1)),
        "weekly": period.runs_every(timedelta(weeks=1)),
        "monthly": period.monthly_runs,
    }
    return union_log_reports(
        spark,
        _EVENT_LOGS,
        lambda log: evaluate_schedules(read_history(log), TIME_COLUMNS[log], schedules),
    )
