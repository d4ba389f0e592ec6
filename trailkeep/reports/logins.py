"""Reports on logins: brute-force attempts, new client IPs, dormant and password-only accounts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkeep.functions.times import epoch_micros, moment, time_bucket_index
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.operators.versions import deduplicate_by_id
from trailkeep.plans.schedule import QUARTER, TimeRange
from trailkeep.reports.grants import get_direct_roles
from trailkeep.sources.capture import LogReader, open_logs


def detect_failure_bursts(
    logins: DataFrame, max_gap: timedelta = timedelta(minutes=10), min_failures: int = 5
) -> DataFrame:
    """Sessionize each user's failed logins into bursts, with at most `max_gap` between failures.

    `then_success` indicates whether the user logged in within `max_gap` of the last failure.

    Failures in the same time bucket of width `max_gap` always belong to the same burst. Attempts
    are therefore pre-aggregated, so the window functions process one row per bucket even for a
    heavily attacked user name.
    """
    attempts = (
        deduplicate_by_id(
            logins,
            "event_id",
            "user_name",
            "event_timestamp",
            "client_ip",
            "is_success",
        )
        .dropna(subset=["user_name", "event_timestamp"])
        .withColumn(
            "slot", time_bucket_index(epoch_micros(F.col("event_timestamp")), max_gap)
        )
    )
    buckets = _assign_buckets_to_bursts(attempts, max_gap)
    failures_by_ip = (
        attempts.filter(F.col("is_success") == "NO")
        .groupBy("user_name", "slot", "client_ip")
        .agg(F.count("*").alias("failures"))
    )
    bursts = (
        join_by_key(failures_by_ip, buckets, ["user_name", "slot"])
        .groupBy("user_name", "first_failure")
        .agg(
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            F.count_distinct("client_ip").alias("addresses"),
            F.max_by("then_success", "slot").alias("then_success"),
        )
    )
    return bursts.filter(F.col("failures") >= min_failures)


def _assign_buckets_to_bursts(attempts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Assign each time bucket with failures to a burst, identified by the burst's first failure.

    Each row also has the bucket's last failure and whether a success followed within `max_gap`.
    """
    failure_time = F.when(F.col("is_success") == "NO", F.col("event_timestamp"))
    success_time = F.when(F.col("is_success") == "YES", F.col("event_timestamp"))
    buckets = attempts.groupBy("user_name", "slot").agg(
        F.min(failure_time).alias("first_failure"),
        F.max(failure_time).alias("last_failure"),
        F.min(success_time).alias("first_success"),
        F.max(success_time).alias("last_success"),
    )
    window = Window.partitionBy("user_name").orderBy("slot")
    last_failure = F.col("last_failure")
    success_in_bucket = F.col("last_success") >= last_failure
    success_in_next_bucket = F.lead("first_success").over(
        window
    ) <= last_failure + F.lit(max_gap)
    continues_burst = F.col("first_failure") <= F.lag(last_failure).over(
        window
    ) + F.lit(max_gap)
    burst_start = F.when(continues_burst, None).otherwise(F.col("first_failure"))
    failure_buckets = buckets.select(
        "user_name",
        "slot",
        "last_failure",
        burst_start.alias("first_failure"),
        F.coalesce(success_in_bucket | success_in_next_bucket, F.lit(False)).alias(
            "then_success"
        ),
    ).filter(last_failure.isNotNull())
    return failure_buckets.withColumn(
        "first_failure", F.max("first_failure").over(window)
    )


def login_failure_bursts(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report bursts of five or more failed logins with at most ten minutes between failures."""
    return detect_failure_bursts(open_logs(spark, data).history("login_history"))


def build_client_ip_history(logins: DataFrame) -> DataFrame:
    """Summarize successful logins per user and IP, with the user's count of previously seen IPs."""
    successful_logins = logins.filter(F.col("is_success") == "YES")
    user_ips = (
        deduplicate_by_id(
            successful_logins, "event_id", "user_name", "client_ip", "event_timestamp"
        )
        .dropna()
        .groupBy("user_name", "client_ip")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            F.count("*").alias("logins"),
        )
    )
    prior_ip_counts = with_running_aggregates(
        user_ips.groupBy("user_name", "first_seen").agg(F.count("*").alias("new")),
        key=["user_name"],
        order=["first_seen"],
        so_far=RunningAggregate(F.sum, F.col("new")),
    ).select(
        "user_name",
        "first_seen",
        (F.col("so_far") - F.col("new")).alias("earlier_addresses"),
    )
    return join_by_key(user_ips, prior_ip_counts, ["user_name", "first_seen"])


def login_new_addresses(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the first and last successful login for each user and client IP."""
    return build_client_ip_history(open_logs(spark, data).history("login_history"))


def build_login_review(
    user_grants: DataFrame, logins: DataFrame, dormant_before: datetime
) -> DataFrame:
    """Summarize each role holder's logins, including password-only ones, and flag dormant users."""
    is_success = F.col("is_success") == "YES"
    uses_password = F.col("first_authentication_factor") == "PASSWORD"
    is_password_only = (
        is_success & uses_password & F.col("second_authentication_factor").isNull()
    )
    attempts = deduplicate_by_id(
        logins,
        "event_id",
        "user_name",
        "event_timestamp",
        "is_success",
        is_password_only.alias("password_only"),
    )
    login_stats = attempts.groupBy("user_name").agg(
        F.count_if(is_success).alias("successes"),
        F.count_if(F.col("is_success") == "NO").alias("failures"),
        F.count_if("password_only").alias("password_only"),
        F.max(F.when(is_success, F.col("event_timestamp"))).alias("last_success"),
    )
    role_holders = (
        get_direct_roles(user_grants)
        .groupBy("user_name")
        .agg(F.count("*").alias("roles"))
    )
    is_dormant = F.coalesce(F.col("last_success") < moment(dormant_before), F.lit(True))
    return (
        role_holders.join(login_stats, "user_name", "left")
        .fillna(0, ["successes", "failures", "password_only"])
        .withColumn("dormant", is_dormant)
    )


def role_holder_login_review(
    spark: SparkSession, data: str | LogReader, period: TimeRange = QUARTER
) -> DataFrame:
    """Report current role holders, flagging those with no login in the last month as dormant."""
    logs = open_logs(spark, data)
    return build_login_review(
        logs.current("grants_to_users"),
        logs.history("login_history"),
        period.last_month_start,
    )
