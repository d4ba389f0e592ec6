"""An append-only table with per-batch statistics for data skipping."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from trailkeep.functions.times import (
    EPOCH,
    MICROSECOND,
    epoch_micros,
    moment,
    to_utc_ntz,
)
from trailkeep.tables.ledger import Part
from trailkeep.tables.partitioning import PART_COLUMN, Partitioning
from trailkeep.tables.table import Table

# Streams have no maintenance window, so appends compact small batches once there are this many.
_MANY_SMALL_BATCHES = 100


class BatchTable(Table):
    """An append-only table.

    Each write collects the row count and min/max statistics for every timestamp column and for
    `rising_id`, an ID that tends to increase over time. A run can therefore find its high-water
    mark and the batches it needs without scanning the archive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rising_id: str | None = None,
        partitioning: Partitioning | None = None,
    ):
        super().__init__(spark, path, partitioning)
        self.rising_id = rising_id

    @property
    def part_columns(self) -> list[str]:
        return [PART_COLUMN]

    def append(
        self,
        rows: DataFrame,
        run_at: datetime | None = None,
        stream_batch: str | None = None,
    ) -> int:
        """Append a batch and return its row count, creating the table or new columns as needed."""
        rows = self._conform(rows)
        self.compact(at_least=_MANY_SMALL_BATCHES)
        return self._add_to(self.state.parts, rows, run_at, stream_batch)

    def replace(self, rows: DataFrame, run_at: datetime | None = None) -> int:
        """Overwrite the table's data and schema with `rows` and return the row count."""
        return self._add_to([], rows, run_at)

    def high_water(self, time_column: str) -> datetime | None:
        """Return the maximum value ever stored in a timestamp column, or None if there is none."""
        _, max_micros = _merge_column_ranges(self.state.parts).get(
            time_column, (None, None)
        )
        return None if max_micros is None else EPOCH + max_micros * MICROSECOND

    def read_from(self, column: str, min_value: datetime | int | str) -> DataFrame:
        """Read rows where `column` >= `min_value`, skipping batches entirely below it."""
        if isinstance(min_value, datetime):
            stats_bound = (min_value - EPOCH) // MICROSECOND
            filter_bound = moment(min_value, self.state.schema[column].dataType)
        else:
            stats_bound, filter_bound = min_value, F.lit(min_value)
        parts = [
            part
            for part in self.state.parts
            if column not in part.ranges or part.ranges[column][1] >= stats_bound
        ]
        return self._read(parts).filter(F.col(column) >= filter_bound)

    def read_around(
        self, rows: DataFrame, column: str, tolerance: timedelta | None = None
    ) -> DataFrame:
        """Read batches that may match `rows` on an ID, or on a timestamp within `tolerance`.

        Batches are pruned per value, so a single old row does not force a scan of all later ones.
        """
        with_stats = [part for part in self.state.parts if column in part.ranges]
        if not with_stats:
            return self.read()
        field = rows.schema[column]
        value = (
            epoch_micros(to_utc_ntz(field))
            if _is_timestamp_column(field)
            else F.col(column)
        )
        margin = (tolerance or timedelta()) // MICROSECOND
        low, high = (value - margin, value + margin) if margin else (value, value)
        overlapping = F.transform(
            F.lit([part.ranges[column] for part in with_stats]),
            lambda bounds, i: F.when(
                value.isNull() | ((bounds[0] <= high) & (low <= bounds[1])), i
            ),
        )
        (part_indices,) = (
            rows.select(F.explode(overlapping)).agg(F.collect_set("col")).first()
        )
        without_stats = [part for part in self.state.parts if column not in part.ranges]
        return self._read(
            [*without_stats, *(with_stats[index] for index in part_indices)]
        )

    def compact(self, small_rows: int = 1_000_000, at_least: int = 2) -> int:
        """Compact batches with fewer than `small_rows` rows and return the number compacted.

        Does nothing if there are fewer than `at_least` such batches.
        """
        small_parts = [part for part in self.state.parts if part.rows < small_rows]
        if len(small_parts) < at_least:
            return 0
        large_parts = [part for part in self.state.parts if part.rows >= small_rows]
        df = self._scan(small_parts).hint("rebalance", *self.partitioning.columns)
        new_parts = self._rewrite(
            small_parts, df.drop(*self.partitioning.helper_columns.names)
        )
        self._record(self.state.schema, [*large_parts, *new_parts], self.state.rows)
        return len(small_parts)

    def write_batch(self, rows: DataFrame) -> Part:
        """Write `rows` to a new folder of the table without committing it to the ledger."""
        folder, stats = self._write(
            rows, F.count("*").alias("_rows"), *self._ranges(rows.schema)
        )
        count = stats.pop("_rows")
        return Part(
            folder,
            count,
            {name: bounds for name, bounds in stats.items() if None not in bounds},
        )

    def _rewrite(self, parts: Sequence[Part], rows: DataFrame) -> list[Part]:
        """Rewrite `parts`, preserving their ranges so deletes never lower a high-water mark."""
        return [replace(self.write_batch(rows), ranges=_merge_column_ranges(parts))]

    def _parts_during(self, start: datetime, end: datetime) -> list[Part]:
        low, high = ((timestamp - EPOCH) // MICROSECOND for timestamp in (start, end))
        column = self.partitioning.time_column
        return [
            part
            for part in self.state.parts
            if (bounds := part.ranges.get(column))
            and bounds[0] <= high
            and low <= bounds[1]
        ]

    def _add_to(
        self,
        retained_parts: Sequence[Part],
        rows: DataFrame,
        run_at: datetime | None = None,
        stream_batch: str | None = None,
    ) -> int:
        new_part = self.write_batch(rows)
        parts = [*retained_parts, new_part] if new_part.rows else retained_parts
        self._record(
            rows.schema, parts, sum(part.rows for part in parts), run_at, stream_batch
        )
        return new_part.rows

    def _ranges(self, schema: StructType) -> Iterable[Column]:
        for field in schema:
            if _is_timestamp_column(field):
                bounds = (
                    epoch_micros(agg_func(to_utc_ntz(field)))
                    for agg_func in (F.min, F.max)
                )
                yield F.array(*bounds).alias(field.name)
            elif field.name == self.rising_id:
                yield F.array(F.min(field.name), F.max(field.name)).alias(field.name)


def _is_timestamp_column(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType | TimestampNTZType)


def _merge_column_ranges(parts: Iterable[Part]) -> dict[str, list]:
    merged_ranges = {}
    for part in parts:
        for name, bounds in part.ranges.items():
            all_bounds = [*bounds, *merged_ranges.get(name, ())]
            merged_ranges[name] = [min(all_bounds), max(all_bounds)]
    return merged_ranges
