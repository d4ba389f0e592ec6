"""Reports that correlate logins, sessions and queries for incident investigation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.measures import count_failed_statements, total
from trailkeep.functions.times import micros_between
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.operators.versions import get_max_row_per_key, deduplicate_by_id
from trailkeep.sources.capture import VISIBLE_FROM, LogReader, open_logs

# Event kinds, in the order used to break ties between events with the same timestamp.
_EVENT_KINDS = ("login", "session", "query")


def build_session_audit_trail(
    sessions: DataFrame,
    logins: DataFrame,
    queries: DataFrame,
    version: str = VISIBLE_FROM,
) -> DataFrame:
    """Return the latest `version` of each session with its login IP and query metrics."""
    state_columns = ["user_name", "created_on", "is_open"]
    latest_sessions = get_max_row_per_key(
        sessions, ["session_id"], [version, *state_columns, "login_event_id"]
    )
    unique_queries = deduplicate_by_id(
        queries,
        "query_id",
        "session_id",
        "execution_status",
        "bytes_scanned",
        "start_time",
    )
    query_metrics = unique_queries.groupBy("session_id").agg(
        F.count("*").alias("queries"),
        count_failed_statements().alias("failed_queries"),
        F.sum("bytes_scanned").alias("bytes_scanned"),
        F.max("start_time").alias("last_query_start"),
    )
    login_ips = deduplicate_by_id(logins, "event_id", "client_ip").toDF(
        "login_event_id", "client_ip"
    )
    metric_columns = ["queries", "failed_queries", "bytes_scanned"]
    enriched_sessions = latest_sessions.join(
        query_metrics, "session_id", "left"
    ).fillna(0, metric_columns)
    return join_by_key(enriched_sessions, login_ips, ["login_event_id"], "left").select(
        "session_id", *state_columns, "client_ip", *metric_columns, "last_query_start"
    )


def session_audit_trail(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report every session with its login IP and query metrics."""
    read_history = open_logs(spark, data).history
    return build_session_audit_trail(
        read_history("sessions"),
        read_history("login_history"),
        read_history("query_history"),
    )


def build_user_timeline(
    logins: DataFrame, sessions: DataFrame, queries: DataFrame
) -> DataFrame:
    """Number each user's events chronologically and compute the gap since the previous event."""
    sources = (
        (logins, "event_timestamp", "event_id"),
        (sessions, "created_on", "session_id"),
        (queries, "start_time", "query_id"),
    )
    event_dfs = [
        df.select(
            "user_name",
            F.col(time_column).alias("event_time"),
            F.lit(kind_index).alias("kind"),
            F.col(id_column).cast("string").alias("event_ref"),
        )
        for kind_index, (df, time_column, id_column) in enumerate(sources)
    ]
    numbered_events = with_running_aggregates(
        reduce(DataFrame.union, event_dfs)
        .dropna(subset=["user_name", "event_time"])
        .distinct(),
        key=["user_name"],
        order=["event_time", "kind", "event_ref"],
        seq=RunningAggregate(F.sum, F.lit(1)),
        previous=RunningAggregate(F.max, F.col("event_time"), include_current=False),
    )
    return numbered_events.select(
        "user_name",
        "seq",
        "event_time",
        F.get(F.lit(list(_EVENT_KINDS)), "kind").alias("kind"),
        "event_ref",
        micros_between(F.col("previous"), F.col("event_time")).alias("gap_micros"),
    )


def user_activity_timeline(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report a numbered timeline of logins, sessions and queries for each user."""
    read_history = open_logs(spark, data).history
    return build_user_timeline(
        read_history("login_history"),
        read_history("sessions"),
        read_history("query_history"),
    )


def summarize_egress(queries: DataFrame) -> DataFrame:
    """Aggregate queries that unloaded rows or transferred data out, by user and destination."""
    is_egress = (F.col("rows_unloaded") > 0) | (
        F.col("outbound_data_transfer_bytes") > 0
    )
    egress_queries = deduplicate_by_id(
        queries.filter(is_egress),
        "query_id",
        "user_name",
        F.col("outbound_data_transfer_cloud").alias("cloud"),
        F.col("outbound_data_transfer_region").alias("region"),
        "rows_unloaded",
        "outbound_data_transfer_bytes",
        "start_time",
    )
    return egress_queries.groupBy("user_name", "cloud", "region").agg(
        F.count("*").alias("queries"),
        total("rows_unloaded").alias("rows_unloaded"),
        total("outbound_data_transfer_bytes").alias("outbound_bytes"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def data_egress_report(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the volume of data moved out of the account, by user and destination."""
    return summarize_egress(open_logs(spark, data).history("query_history"))
