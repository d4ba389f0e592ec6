"""Reports on metered credits: usage by warehouse and attribution to users."""

from datetime import timedelta
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.functions.times import MICROSECOND, epoch_micros, time_bucket_index
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.versions import get_max_row_per_key, deduplicate_by_id
from trailkeep.session import materialize, materialize_measuring
from trailkeep.sources.capture import VISIBLE_FROM, LogReader, open_logs

_HOUR = timedelta(hours=1)
_WEEK = timedelta(weeks=1)
_ROLLUP_LEVELS = {
    "day": ["warehouse_id", "usage_day"],
    "warehouse": ["warehouse_id"],
    "account": [],
}


def get_latest_metering(metering: DataFrame, version: str = VISIBLE_FROM) -> DataFrame:
    """Return the latest `version` per warehouse hour, so final values replace provisional ones."""
    hour_key = ["warehouse_id", "start_time"]
    order_columns = [version, "credits_used", "credits_attributed_compute_queries"]
    return get_max_row_per_key(
        metering.dropna(subset=hour_key), hour_key, order_columns
    )


def roll_up_credits(metering: DataFrame) -> DataFrame:
    """Total credits by warehouse day, warehouse and account, with the share used by queries."""
    daily_usage = metering.groupBy(
        "warehouse_id", F.to_date("start_time").alias("usage_day")
    ).agg(
        F.count("*").alias("hour_count"),
        F.sum("credits_used").alias("credits"),
        F.sum("credits_attributed_compute_queries").alias("query_credits"),
    )
    measures = ["hour_count", "credits", "query_credits"]
    # Unlike ROLLUP, separate aggregations produce an account row even when the input is empty.
    rollups = [
        daily_usage.groupBy(*key).agg(
            F.lit(level).alias("rollup_level"),
            *(total(name).alias(name) for name in measures),
        )
        for level, key in _ROLLUP_LEVELS.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rollups
    ).select(
        "rollup_level",
        "warehouse_id",
        "usage_day",
        *measures,
        F.try_divide("query_credits", "credits").alias("query_share"),
    )


def warehouse_credit_rollup(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report metered credit totals at the day, warehouse and account levels."""
    metering = open_logs(spark, data).history("warehouse_metering_history")
    return roll_up_credits(get_latest_metering(metering))


def attribute_credits(metering: DataFrame, queries: DataFrame) -> DataFrame:
    """Allocate each hour's credits to users in proportion to their query runtime in that hour.

    Idle hours are attributed to a null user, so allocations always sum to the warehouse total.
    """
    hour_key = ["warehouse_id", "hour_start"]
    metering = metering.select(
        "warehouse_id",
        epoch_micros(F.col("start_time")).alias("hour_start"),
        F.coalesce("credits_used", F.lit(0.0)).alias("credits"),
    ).withColumn("hour_end", F.col("hour_start") + _HOUR // MICROSECOND)
    week_sets = (
        F.collect_set(time_bucket_index(F.col(bound), _WEEK))
        for bound in ("hour_start", "hour_end")
    )
    metering, metered_weeks = materialize_measuring(metering, F.array_union(*week_sets))
    # Add a null-user row with no runtime to every hour. It receives the credits of idle hours.
    overlaps = _join_overlapping_hours(metering, queries, metered_weeks).unionByName(
        metering, allowMissingColumns=True
    )
    user_runtime = materialize(
        overlaps.groupBy(*hour_key, "credits", "user_name").agg(
            total("overlap").alias("overlap")
        )
    )
    total_runtime = user_runtime.groupBy(*hour_key).agg(F.sum("overlap").alias("busy"))
    share = F.coalesce(F.try_divide("overlap", "busy"), F.lit(1.0))
    return (
        join_by_key(user_runtime, total_runtime, hour_key)
        .filter(share > 0)
        .groupBy("warehouse_id", "user_name")
        .agg(F.sum(F.col("credits") * share).alias("credits"))
    )


def _join_overlapping_hours(
    metering: DataFrame, queries: DataFrame, metered_weeks: list[int]
) -> DataFrame:
    """Join each query to the metered hours it ran in, with the `overlap` in microseconds.

    Both sides are split into clock-hour buckets, which turns the range join into an equi-join.
    Multi-week queries are first clipped to weeks with metering data, because a sentinel date on
    either side could otherwise explode a single query into a million rows.
    """
    started = F.col("started")
    ended = F.col("ended")
    week_micros = _WEEK // MICROSECOND
    first_week = time_bucket_index(started, _WEEK)
    last_week = time_bucket_index(ended - 1, _WEEK)
    weeks_array = F.lit(np.array(metered_weeks, np.int64))
    spanned_weeks = F.filter(
        weeks_array, lambda week: week.between(first_week, last_week)
    )
    query_segments = (
        deduplicate_by_id(
            queries.filter("end_time > start_time AND warehouse_id IS NOT NULL"),
            "query_id",
            "warehouse_id",
            "user_name",
            epoch_micros(F.col("start_time")).alias("started"),
            epoch_micros(F.col("end_time")).alias("ended"),
        )
        .withColumn(
            "week",
            F.explode(
                F.when(first_week == last_week, F.array(first_week)).otherwise(
                    spanned_weeks
                )
            ),
        )
        .withColumn("started", F.greatest(started, F.col("week") * week_micros))
        .withColumn("ended", F.least(ended, (F.col("week") + 1) * week_micros))
    )
    query_hours = join_by_key(
        query_segments.withColumn("slot", _explode_hour_buckets("started", "ended")),
        metering.withColumn("slot", _explode_hour_buckets("hour_start", "hour_end")),
        ["warehouse_id", "slot"],
    )
    bucket_start = F.col("slot") * (_HOUR // MICROSECOND)
    overlap_start = F.greatest("started", "hour_start", bucket_start)
    overlap_end = F.least("ended", "hour_end", bucket_start + _HOUR // MICROSECOND)
    return query_hours.filter(overlap_end > overlap_start).select(
        *metering.columns, "user_name", (overlap_end - overlap_start).alias("overlap")
    )


def _explode_hour_buckets(start_column: str, end_column: str) -> Column:
    first = time_bucket_index(F.col(start_column), _HOUR)
    last = time_bucket_index(F.col(end_column) - 1, _HOUR)
    return F.explode(F.sequence(first, last))


def user_credit_attribution(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the credits attributed to each user on each warehouse."""
    read_history = open_logs(spark, data).history
    metering = get_latest_metering(read_history("warehouse_metering_history"))
    return attribute_credits(metering, read_history("query_history"))
