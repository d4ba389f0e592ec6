"""Logs stored as Parquet, optionally with the interval when each row was visible in the source.

In live logs, rows arrive late, get updated and expire. A capture tracks this in two columns,
`visible_from` and `visible_to`, so it can reproduce the source as of any point in time.
"""

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import moment
from trailkeep.sources import Source

VISIBLE_FROM = "visible_from"
VISIBLE_TO = "visible_to"


class LogReader(Protocol):
    """Input interface for report jobs, backed by a capture or by an archive's marts."""

    def history(self, log: str) -> DataFrame:
        """Return every version of every row, with `visible_from` as the version ordering column."""

    def current(self, log: str) -> DataFrame:
        """Return the currently valid rows."""


class Capture:
    """Reader for a directory containing one `<log>.parquet` file or subdirectory per log.

    A log without visibility columns is a plain export whose rows are always visible. Each log is
    opened only once, so create a new `Capture` to pick up files added later.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def history(self, log: str) -> DataFrame:
        """Return every row that was ever visible in the source, with the visibility columns."""
        if log not in self._opened:
            self._opened[log] = self._spark.read.parquet(
                f"{self._folder}/{log}.parquet"
            )
        return self._opened[log]

    def current(self, log: str) -> DataFrame:
        """Return the rows that were still visible in the source at capture time."""
        df = self.history(log)
        if VISIBLE_TO not in df.columns:
            return df
        return df.filter(F.col(VISIBLE_TO).isNull()).drop(VISIBLE_FROM, VISIBLE_TO)

    def shown(self, log: str, as_of: datetime) -> DataFrame:
        """Return the rows that were visible in the source at `as_of`."""
        df = self.history(log)
        if VISIBLE_TO not in df.columns:
            return df
        as_of_ts = moment(as_of)
        visible_to = F.col(VISIBLE_TO)
        is_visible = (F.col(VISIBLE_FROM) <= as_of_ts) & (
            visible_to.isNull() | (visible_to > as_of_ts)
        )
        return df.filter(is_visible).drop(VISIBLE_FROM, VISIBLE_TO)

    def at(self, as_of: datetime) -> Source:
        """Return a source that reads a point-in-time snapshot of each log at `as_of`."""
        return lambda log: self.shown(log, as_of)


def open_logs(spark: SparkSession, data: str | LogReader) -> LogReader:
    """Open `data` as a `Capture` if it is a path, or return the existing reader unchanged."""
    return Capture(spark, data) if isinstance(data, str) else data
