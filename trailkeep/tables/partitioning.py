"""A table's partition columns, which Spark uses for partition pruning."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Period = Literal["day", "week", "month", "year"]

_MAX_DAYS_PER_PERIOD = {"day": 1, "week": 7, "month": 31, "year": 366}

# The top-level partition column of every table. Each write gets a unique value.
PART_COLUMN = "archive_part"

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by `stamp_column` and by each `period` of `time_column`.

    Both columns are optional. Choose a period close to the interval between writes.
    """

    time_column: str | None = None
    period: Period = "day"
    stamp_column: str | None = None

    @property
    def period_column(self) -> str:
        """The partition column that holds the start date of a row's period, in UTC."""
        return "event_date" if self.period == "day" else f"event_{self.period}"

    @property
    def columns(self) -> list[str]:
        """The partition columns within a single write."""
        return list(
            filter(None, [self.stamp_column, self.time_column and self.period_column])
        )

    @property
    def helper_columns(self) -> StructType:
        """The partition columns that are not part of the table's schema."""
        schema = StructType().add(PART_COLUMN, "string")
        return schema.add(self.period_column, "date") if self.time_column else schema

    def first_day(self, timestamp: Column) -> Column:
        """Truncate a timestamp without a time zone to the start date of its period."""
        day = F.to_date(timestamp)
        return day if self.period == "day" else F.trunc(day, self.period)

    def may_overlap(self, partition_value: str, start: datetime, end: datetime) -> bool:
        """Return whether a partition's period may overlap the range [`start`, `end`]."""
        if partition_value == NULL_PARTITION:
            return False
        period_start = date.fromisoformat(partition_value)
        return (
            period_start <= end.date()
            and (start.date() - period_start).days < _MAX_DAYS_PER_PERIOD[self.period]
        )
