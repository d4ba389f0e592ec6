"""Base class for append-only and keyed tables: reads, schema evolution and commits."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailkeep.functions.times import (
    MICROSECOND,
    moment,
    to_naive_utc,
    utc_now,
    to_utc_ntz,
)
from trailkeep.operators.schemas import merge_types
from trailkeep.tables.ledger import Ledger, Part, resolve_hadoop_path
from trailkeep.tables.partitioning import NULL_PARTITION, PART_COLUMN, Partitioning


class Table(ABC):
    """The Parquet table at `path`, as of the latest ledger entry when it is opened.

    Writes never overwrite or delete files, so readers keep a consistent snapshot and a failed
    rebuild leaves the existing data intact. Concurrent writers are not supported. `partitioning`
    applies only while the table is empty; after that, the stored partitioning is used.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._ledger = Ledger(spark, f"{self.path}/ledger")
        self.state = self._ledger.latest()
        self._wanted_partitioning = partitioning or self.state.partitioning

    @property
    def exists(self) -> bool:
        return self.state.number > 0

    @property
    def partitioning(self) -> Partitioning:
        return (
            self.state.partitioning if self.state.parts else self._wanted_partitioning
        )

    @property
    @abstractmethod
    def part_columns(self) -> list[str]:
        """The leading partition columns, whose values identify a part's folder."""

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering its partition time column to [`since`, `until`).

        A column is null in rows written before it was added. The period column is dropped from the
        result, but a directly chained filter can still use it, as in `where("event_date = ...")`.
        """
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not (since or until):
            return self._read(self.state.parts)
        spec = self.partitioning
        if not spec.time_column:
            raise ValueError(f"{self.path} is not partitioned by a time")
        start = to_naive_utc(since or datetime.min)
        end = to_naive_utc(until or datetime.max) - MICROSECOND
        df = self._scan(self._parts_during(start, end))
        bounds = (moment(start), moment(end))
        period = F.col(spec.period_column)
        timestamp = to_utc_ntz(df.schema[spec.time_column])
        df = df.filter(
            timestamp.between(*bounds) & period.between(*map(spec.first_day, bounds))
        )
        return df.drop(*spec.helper_columns.names)

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        if self.exists:
            raise FileExistsError(f"there already is a table at {self.path}")
        self._record(schema, [], 0)

    def start_over(self, refreshed_at: datetime | None = None) -> None:
        """Reset the in-memory state so the next write replaces the table's data and schema.

        Nothing is persisted until that write, which also records `refreshed_at` if provided.
        """
        empty_state = {"schema": StructType(), "parts": (), "rows": 0}
        refreshed_at = refreshed_at or self.state.refreshed_at
        self.state = replace(self.state, **empty_state, refreshed_at=refreshed_at)

    def remove(self, condition: Column) -> None:
        """Delete rows matching `condition` by rewriting the parts that contain them."""
        rows_to_delete = self._scan(self.state.parts).filter(condition)
        counts = dict(rows_to_delete.groupBy(self._part_folder()).count().collect())
        if affected := [part for part in self.state.parts if part.folder in counts]:
            new_parts = self._rewrite(
                affected, self._read(affected).filter(~condition.eqNullSafe(True))
            )
            parts = [
                part for part in self.state.parts if part.folder not in counts
            ] + new_parts
            self._record(
                self.state.schema, parts, self.state.rows - sum(counts.values())
            )

    def next_run_time(self) -> datetime:
        """Return the current UTC time, or just after the last run if the clock is behind it."""
        last_run_at = self.state.run_at
        return max(utc_now(), last_run_at + MICROSECOND) if last_run_at else utc_now()

    def folders(self) -> list[str]:
        """Return the data folders in the current snapshot."""
        return self._locate(self.state.parts)

    def obsolete_folders(self) -> list[str]:
        """Return unreferenced data folders, which were either replaced or never committed."""
        all_folders = self.subfolders("data", len(self.part_columns))
        return sorted(
            {f"{self.path}/{folder}" for folder in all_folders} - set(self.folders())
        )

    def subfolders(self, folder: str, depth: int) -> list[str]:
        """List partition folders `depth` levels below `folder`. Paths are relative to the table."""
        if not depth:
            return [folder]
        fs, path = resolve_hadoop_path(self.spark, f"{self.path}/{folder}")
        statuses = fs.listStatus(path) if fs.exists(path) else ()
        names = [
            name for status in statuses if "=" in (name := status.getPath().getName())
        ]
        return [
            leaf
            for name in names
            for leaf in self.subfolders(f"{folder}/{name}", depth - 1)
        ]

    @abstractmethod
    def _rewrite(self, parts: Sequence[Part], rows: DataFrame) -> list[Part]:
        """Write `rows` as new parts to replace `parts`."""

    @abstractmethod
    def _parts_during(self, start: datetime, end: datetime) -> list[Part]:
        """Return parts that may overlap this partition time range, so Spark lists only those."""

    def _locate(self, parts: Iterable[Part]) -> list[str]:
        return [f"{self.path}/{part.folder}" for part in parts]

    def _scan(self, parts: Iterable[Part]) -> DataFrame:
        """Read `parts`, including all partition columns."""
        schema = StructType([*self.state.schema, *self.partitioning.helper_columns])
        folders = self._locate(parts)
        if not folders:
            return self.spark.range(0).select().limit(0).to(schema)
        reader = self.spark.read.schema(schema).options(basePath=f"{self.path}/data")
        return reader.option("timeZone", "UTC").parquet(*folders)

    def _read(self, parts: Iterable[Part]) -> DataFrame:
        return self._scan(parts).drop(*self.partitioning.helper_columns.names)

    def _part_folder(self) -> Column:
        """Return an expression for the `Part.folder` that each scanned row belongs to."""
        segments = [
            F.concat(F.lit(f"{name}="), format_partition_value(name))
            for name in self.part_columns
        ]
        return F.concat_ws("/", F.lit("data"), *segments)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align `df` to the stored columns and types, then new columns, then `stamp_column`."""
        input_schema = df.schema.toNullable()
        fields = merge_types(self.state.schema, input_schema)
        stamp_column = self.partitioning.stamp_column
        target_schema = StructType(
            sorted(fields, key=lambda field: field.name == stamp_column)
        )
        return df if target_schema == input_schema else df.to(target_schema)

    def _period_of(self, df: DataFrame) -> Column:
        return self.partitioning.first_day(
            to_utc_ntz(df.schema[self.partitioning.time_column])
        )

    def _write(self, df: DataFrame, *metrics: Column) -> tuple[str, dict[str, Any]]:
        """Write `df` to a new folder and return the folder and the observed metrics."""
        folder = f"data/{PART_COLUMN}={uuid.uuid4().hex}"
        observation = Observation()
        if self.partitioning.time_column:
            df = df.withColumn(self.partitioning.period_column, self._period_of(df))
        writer = df.observe(observation, *metrics).write.partitionBy(
            self.partitioning.columns
        )
        # Format timestamps in partition paths as UTC instead of the session time zone.
        writer.option("timeZone", "UTC").parquet(f"{self.path}/{folder}")
        return folder, observation.get

    def _record(
        self,
        schema: StructType,
        parts: Iterable[Part],
        row_count: int,
        run_at: datetime | None = None,
        stream_batch: str | None = None,
    ) -> None:
        entry = replace(
            self.state,
            number=self.state.number + 1,
            schema=schema.toNullable(),
            partitioning=self.partitioning,
            parts=tuple(parts),
            rows=row_count,
            run_at=run_at or self.state.run_at,
            stream_batch=stream_batch or self.state.stream_batch,
        )
        self._ledger.add(entry)
        self.state = entry


def format_partition_value(value: Column | str) -> Column:
    """Format a date or ID as it appears in a partition folder name."""
    column = F.col(value) if isinstance(value, str) else value
    return F.coalesce(column.cast("string"), F.lit(NULL_PARTITION))
