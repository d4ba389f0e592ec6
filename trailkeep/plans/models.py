"""Archive model definitions: the columns, incremental strategy, checks and mart for each log."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame

from trailkeep.operators.increments import (
    ARCHIVED_AT,
    filter_above_watermark,
    project_columns,
    stamp,
    unseen,
)
from trailkeep.sources.logs import LOGS
from trailkeep.tables import BatchTable, Partitioning, Period


@dataclass(frozen=True)
class WatermarkStrategy:
    """Select rows with a timestamp strictly above the watermark (the latest staged timestamp).

    Late-arriving rows, rows equal to the watermark and rows with a null timestamp are skipped.
    A `lookback` lowers the watermark to capture the first two cases, but also restages the other
    rows in that window.
    """

    time_column: str
    lookback: timedelta = timedelta()

    def new_rows(
        self, source: DataFrame, columns: Sequence[str], staging: BatchTable
    ) -> DataFrame:
        watermark = staging.high_water(self.time_column)
        return project_columns(
            filter_above_watermark(source, self.time_column, watermark, self.lookback),
            columns,
        )


@dataclass(frozen=True)
class AntiJoinStrategy:
    """Select rows with no exact match in staging, for logs without a change timestamp.

    Unless `nulls_match` is set, a row containing a null is restaged by every run that reads it.
    """

    nulls_match: bool

    def new_rows(
        self, source: DataFrame, columns: Sequence[str], staging: BatchTable
    ) -> DataFrame:
        # Rebalance to avoid writing one small file per anti-join task on a large archive.
        return unseen(
            project_columns(source, columns), staging.read(), self.nulls_match
        ).hint("rebalance")


@dataclass(frozen=True)
class Deduplication:
    """Configuration for a mart that keeps only the latest staged row for each key of its log.

    With `complete_keys_only`, rows with a null in any key column are excluded.
    """

    partitioning: Partitioning
    complete_keys_only: bool = False


@dataclass(frozen=True)
class Model:
    """Staging and mart configuration for one log. `not_null` lists the staging columns to check.

    Append-only tables are partitioned by the archive timestamp (of type `stamp_type`) and by the
    watermark column at `period` granularity.
    """

    log: str
    columns: tuple[str, ...]
    increment: WatermarkStrategy | AntiJoinStrategy
    not_null: tuple[str, ...] = ()
    deduplication: Deduplication | None = None
    period: Period = "day"
    stamp_type: Literal["timestamp_ntz", "timestamp_ltz"] = "timestamp_ntz"

    @property
    def time_column(self) -> str | None:
        return (
            self.increment.time_column
            if isinstance(self.increment, WatermarkStrategy)
            else None
        )

    @property
    def partitioning(self) -> Partitioning:
        return Partitioning(self.time_column, self.period, ARCHIVED_AT)

    def stamp(self, df: DataFrame, run_at: datetime) -> DataFrame:
        """Add the run timestamp as the `archived_at` column."""
        return stamp(df, run_at, self.stamp_type)

    def with_lookback(self, lookback: timedelta) -> "Model":
        """Return this model with the given lookback, or unchanged if it has no watermark."""
        if lookback < timedelta():
            raise ValueError("a look-back cannot be negative")
        if not isinstance(self.increment, WatermarkStrategy):
            return self
        return replace(self, increment=replace(self.increment, lookback=lookback))

    def without(self, *columns: str) -> "Model":
        """Return a copy of this model without the given columns."""
        return replace(
            self, columns=tuple(name for name in self.columns if name not in columns)
        )

    def deduplicated(
        self, period: Period = "day", complete_keys_only: bool = False
    ) -> "Model":
        """Return a copy whose mart is deduplicated by key and partitioned by the watermark column.

        New rows then land in new partitions. Logs without a watermark use `archived_at` instead.
        """
        partitioning = Partitioning(self.time_column or ARCHIVED_AT, period)
        return replace(
            self, deduplication=Deduplication(partitioning, complete_keys_only)
        )


def _build_model(
    log: str, strategy: WatermarkStrategy | AntiJoinStrategy, *not_null: str
) -> Model:
    return Model(log, LOGS[log].columns, strategy, not_null)


def _build_grants_model(log: str, time_column: str) -> Model:
    """Build a model partitioned by year, since grants are too sparse for daily partitions."""
    return replace(
        _build_model(log, WatermarkStrategy(time_column), time_column), period="year"
    )


# The incremental strategy and not-null staging columns for each log.
MODELS = {
    model.log: model
    for model in (
        _build_model(
            "query_history",
            WatermarkStrategy("start_time"),
            "query_id",
            "start_time",
            ARCHIVED_AT,
        ),
        _build_model(
            "access_history",
            WatermarkStrategy("query_start_time"),
            "query_id",
            "query_start_time",
            ARCHIVED_AT,
        ),
        _build_model(
            "login_history",
            WatermarkStrategy("event_timestamp"),
            "event_id",
            "event_timestamp",
            ARCHIVED_AT,
        ),
        _build_model(
            "sessions", WatermarkStrategy("created_on"), "session_id", "created_on"
        ),
        _build_grants_model("grants_to_users", "created_on"),
        _build_grants_model("grants_to_roles", "modified_on"),
        _build_grants_model("grants_to_database_roles", "created_on"),
        _build_model("object_dependencies", AntiJoinStrategy(nulls_match=False)),
        _build_model("tag_references", AntiJoinStrategy(nulls_match=True), "tag_name"),
        _build_model(
            "warehouse_metering_history",
            WatermarkStrategy("start_time"),
            "start_time",
            "warehouse_id",
        ),
    )
}

# The watermark column for each log that uses the watermark strategy.
TIME_COLUMNS = {
    log: model.time_column for log, model in MODELS.items() if model.time_column
}
