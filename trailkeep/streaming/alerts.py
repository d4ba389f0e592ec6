"""Alerts for IP addresses with repeated failed logins, updated as late events arrive."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailkeep.functions.times import MICROSECOND
from trailkeep.operators.joins import join_by_key
from trailkeep.streaming.batches import cached, for_each_batch
from trailkeep.tables import BatchTable, KeyedTable, Partitioning, Period

_ALERT_KEY = ["window_start", "client_ip"]


@dataclass(frozen=True)
class FailedLoginAlerts:
    """Flags IP addresses with at least `threshold` failed logins in a sliding window.

    `length` is the window duration and `slide` is the slide interval. Two tables are stored under
    `root`: `failures` holds the failed attempts as delivered, and `alerts` holds the flagged
    windows. Each micro-batch recomputes only the windows it affects.
    """

    root: str
    threshold: int = 5
    length: timedelta = timedelta(minutes=10)
    slide: timedelta = timedelta(minutes=5)
    period: Period = "month"

    def watch(self, logins: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the alerts from a stream of login attempts."""
        failures = (
            logins.filter(F.col("is_success") == "NO")
            .dropna(subset=["client_ip", "event_timestamp"])
            .select("event_id", "event_timestamp", "client_ip", "user_name")
        )
        return for_each_batch(failures, self._revise)

    def alerts(self, spark: SparkSession) -> KeyedTable:
        """Open the table of `failures` and `users` per flagged `window_start` and `client_ip`."""
        partitioning = Partitioning("window_start", self.period)
        return KeyedTable(spark, f"{self.root}/alerts", _ALERT_KEY, partitioning)

    def _revise(self, batch_df: DataFrame, _batch_number: int) -> None:
        candidates = self._store(batch_df)
        affected_keys = self._in_windows(batch_df).select(*_ALERT_KEY).distinct()
        alerts_df = (
            join_by_key(self._in_windows(candidates), affected_keys, _ALERT_KEY, "semi")
            .distinct()
            .groupBy(*_ALERT_KEY)
            .agg(
                F.count("*").alias("failures"),
                F.count_distinct("user_name").alias("users"),
            )
            .filter(F.col("failures") >= self.threshold)
        )
        # A window's failure count never decreases, so it serves as the upsert version.
        with cached(alerts_df):
            self.alerts(batch_df.sparkSession).upsert(alerts_df, version="failures")

    def _store(self, batch_df: DataFrame) -> DataFrame:
        """Append the batch and return the stored batches that may share a window with it."""
        failures_table = BatchTable(batch_df.sparkSession, f"{self.root}/failures")
        failures_table.append(batch_df.distinct())
        return failures_table.read_around(batch_df, "event_timestamp", self.length)

    def _in_windows(self, failures: DataFrame) -> DataFrame:
        durations = (
            f"{delta // MICROSECOND} microseconds"
            for delta in (self.length, self.slide)
        )
        window_start = F.window("event_timestamp", *durations)["start"].alias(
            "window_start"
        )
        return failures.select(window_start, "client_ip", "event_id", "user_name")
