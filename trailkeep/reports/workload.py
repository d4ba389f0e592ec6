"""Query history reports: volume, recurring query patterns, latency and concurrency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.measures import count_failed_statements, total
from trailkeep.functions.text import statement_shape
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.operators.versions import deduplicate_by_id
from trailkeep.sources.capture import LogReader, open_logs

_QUEUE_TIME_COLUMNS = (
    "queued_provisioning_time",
    "queued_repair_time",
    "queued_overload_time",
)
_SPILL_COLUMNS = ("bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage")


def summarize_daily_workload(queries: DataFrame) -> DataFrame:
    """Total queries, failures, elapsed time, queue time and spill per day, warehouse and type."""
    unique_queries = deduplicate_by_id(
        queries,
        "query_id",
        F.to_date("start_time").alias("usage_day"),
        "warehouse_id",
        "query_type",
        "execution_status",
        "total_elapsed_time",
        *_QUEUE_TIME_COLUMNS,
        *_SPILL_COLUMNS,
    )
    return unique_queries.groupBy("usage_day", "warehouse_id", "query_type").agg(
        F.count("*").alias("queries"),
        count_failed_statements().alias("failed_queries"),
        total("total_elapsed_time").alias("elapsed_ms"),
        total(*_QUEUE_TIME_COLUMNS).alias("queued_ms"),
        total(*_SPILL_COLUMNS).alias("spilled_bytes"),
    )


def query_workload_daily(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the daily workload over the full query history."""
    return summarize_daily_workload(open_logs(spark, data).history("query_history"))


def summarize_query_pattern_costs(queries: DataFrame) -> DataFrame:
    """Return the query count, user count, elapsed time and an example query ID per query pattern.

    Only the normalized patterns are shuffled, not the longer query text. The grouping key starts
    with the pattern hash because patterns often share a prefix and would be slow to sort.
    """
    text = F.col("query_text")
    group_keys = ["shape_hash", "shape"]
    normalized = queries.filter(text.isNotNull()).withColumn(
        "shape", statement_shape(text)
    )
    unique_queries = deduplicate_by_id(
        normalized, "query_id", "shape", "user_name", "total_elapsed_time"
    )
    grouped = unique_queries.withColumn("shape_hash", F.xxhash64("shape")).groupBy(
        *group_keys
    )
    return grouped.agg(
        F.count("*").alias("queries"),
        F.count_distinct("user_name").alias("users"),
        total("total_elapsed_time").alias("elapsed_ms"),
        F.min("query_id").alias("example_query_id"),
    ).drop("shape_hash")


def query_shape_costs(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the combined cost of queries that differ only in literals, case and whitespace."""
    return summarize_query_pattern_costs(
        open_logs(spark, data).history("query_history")
    )


def compute_latency_percentiles(queries: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate latency percentiles of successful queries per warehouse and month.

    The relative rank error is 1 / `accuracy`.
    """
    successful_queries = deduplicate_by_id(
        queries.filter(F.col("execution_status") == "SUCCESS"),
        "query_id",
        "warehouse_id",
        F.trunc(F.to_date("start_time"), "month").alias("usage_month"),
        F.col("total_elapsed_time").cast("double").alias("elapsed"),
    ).dropna()
    quantiles = F.percentile_approx("elapsed", [0.5, 0.95, 0.99], accuracy)
    return successful_queries.groupBy("warehouse_id", "usage_month").agg(
        F.count("*").alias("queries"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p95_ms"),
        quantiles[2].alias("p99_ms"),
    )


def query_latency_percentiles(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report median and tail latency per warehouse and month."""
    return compute_latency_percentiles(open_logs(spark, data).history("query_history"))


def compute_peak_concurrency(queries: DataFrame) -> DataFrame:
    """Compute peak query concurrency per warehouse and day, and when it was first reached.

    Concurrency is a running sum per warehouse, with +1 at each query start and -1 at each query
    end. It is sampled only at query start times.
    """
    valid_queries = queries.filter(
        F.col("warehouse_id").isNotNull() & (F.col("end_time") > F.col("start_time"))
    )
    endpoints = F.posexplode(F.array("start_time", "end_time")).alias(
        "is_end", "instant"
    )
    event_counts = (
        deduplicate_by_id(
            valid_queries, "query_id", "warehouse_id", "start_time", "end_time"
        )
        .select("warehouse_id", endpoints)
        .groupBy("warehouse_id", "instant")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    concurrency = with_running_aggregates(
        event_counts,
        key=["warehouse_id"],
        order=["instant"],
        load=RunningAggregate(F.sum, F.col("starts") - F.col("ends")),
    )
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy("warehouse_id", F.to_date("instant").alias("usage_day"))
        .agg(
            F.sum("starts").alias("queries"),
            F.max("load").alias("peak"),
            F.min_by("instant", F.struct(-F.col("load"), "instant")).alias("peak_at"),
        )
    )


def warehouse_peak_concurrency(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the daily peak number of concurrent queries on each warehouse."""
    return compute_peak_concurrency(open_logs(spark, data).history("query_history"))
