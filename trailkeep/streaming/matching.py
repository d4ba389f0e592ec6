"""Joins the statement and access streams to determine which role read which table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailkeep.functions.times import MICROSECOND, moment
from trailkeep.operators.increments import ARCHIVED_AT, DEFAULT_WATERMARK, stamp
from trailkeep.operators.joins import join_by_key
from trailkeep.reports.access import objects_read
from trailkeep.streaming.batches import for_each_batch, read_matching_rows
from trailkeep.tables import BatchTable

_STATEMENT_DETAIL_COLUMNS = ("start_time", "user_name", "role_name", "warehouse_id")


@dataclass(frozen=True)
class ReadsByRole:
    """Joins statements to the base tables they read, regardless of how late either side arrives.

    Two tables are stored under `root`. `arrivals` holds the rows of both streams, timestamped per
    micro-batch, with `object_name` set only for reads. Each joined pair is appended to `matches`
    by the micro-batch in which its second side arrives.
    """

    root: str

    def watch(self, queries: DataFrame, accesses: DataFrame) -> DataStreamWriter:
        """Return a stream writer that joins the two streams and appends the matches."""
        reads = objects_read(accesses, "base_objects_accessed", "query_id")
        combined_df = reads.unionByName(
            queries.select("query_id", *_STATEMENT_DETAIL_COLUMNS),
            allowMissingColumns=True,
        )
        return for_each_batch(combined_df, self._match)

    def matches(self, spark: SparkSession) -> BatchTable:
        """Open `matches`: one row per statement and table read, with user, role and warehouse."""
        return BatchTable(spark, f"{self.root}/matches")

    def _match(self, batch_df: DataFrame, _batch_number: int) -> None:
        arrivals = BatchTable(
            batch_df.sparkSession, f"{self.root}/arrivals", "query_id"
        )
        arrived_at = arrivals.next_run_time()
        # A retried batch is stored twice. This is safe because only a row's first arrival is used.
        arrivals.append(stamp(batch_df.distinct(), arrived_at), arrived_at)
        matches = self.matches(batch_df.sparkSession)
        unprocessed_since = (matches.state.run_at or DEFAULT_WATERMARK) + MICROSECOND
        new_arrivals = arrivals.read_from(ARCHIVED_AT, unprocessed_since)
        related_arrivals = read_matching_rows(arrivals, new_arrivals, ["query_id"])
        matches.append(
            _get_new_matches(related_arrivals, unprocessed_since), arrived_at
        )


def _get_new_matches(arrivals: DataFrame, since: datetime) -> DataFrame:
    deduped_df = arrivals.groupBy(
        "query_id", "object_name", *_STATEMENT_DETAIL_COLUMNS
    ).agg((F.min(ARCHIVED_AT) >= moment(since)).alias("is_new"))
    is_read = F.col("object_name").isNotNull()
    reads = (
        deduped_df.filter(is_read)
        .drop(*_STATEMENT_DETAIL_COLUMNS)
        .withColumnRenamed("is_new", "is_new_read")
    )
    statements = deduped_df.filter(~is_read).drop("object_name")
    joined_df = join_by_key(reads, statements, ["query_id"])
    return joined_df.filter(F.col("is_new") | F.col("is_new_read")).drop(
        "is_new", "is_new_read"
    )
