"""A table with one row per key, maintained by upserts."""

from collections import Counter
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailkeep.operators.joins import join_by_key
from trailkeep.operators.versions import get_max_row_per_key
from trailkeep.session import materialize_measuring
from trailkeep.tables.ledger import Part
from trailkeep.tables.partitioning import PART_COLUMN, Partitioning
from trailkeep.tables.table import Table, format_partition_value

# Once a period has this many parts, the next upsert into it compacts them into one.
_MANY_PARTS = 16


class KeyedTable(Table):
    """A table with a unique key. Key comparison is null-safe.

    An upsert compares incoming rows only with existing rows that have the same key. It rewrites
    only the parts containing those rows, and copies their other rows unchanged via an anti-join.
    New keys do not require a rewrite.

    Set `fixed_times` only if all rows of a key have the same timestamp. Key lookups then scan only
    the periods in the batch instead of the key columns of the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partitioning: Partitioning,
        fixed_times: bool = False,
    ):
        if not partitioning.time_column or partitioning.stamp_column:
            raise ValueError(
                "a keyed table is partitioned by a time, and by nothing else"
            )
        super().__init__(spark, path, partitioning)
        self.key = list(key)
        self.fixed_times = fixed_times or partitioning.time_column in key

    @property
    def part_columns(self) -> list[str]:
        return [PART_COLUMN, self.partitioning.period_column]

    def upsert(
        self, df: DataFrame, version: str, run_at: datetime | None = None
    ) -> int:
        """Merge `df` into the table and return the number of keys inserted.

        The row with the highest `version` is kept for each key, with ties broken by the highest
        values in the remaining columns. Upserts are therefore idempotent and order-independent.
        """
        if self.partitioning != self._wanted_partitioning:
            raise ValueError(f"{self.path} must be rebuilt to change its partitioning")
        df = self._conform(df)
        affected_parts, merged_df = self.plan_upsert(df, version)
        new_parts, num_inserted = self._write_periods(merged_df)
        replaced_folders = {part.folder for part in affected_parts}
        retained = [
            part for part in self.state.parts if part.folder not in replaced_folders
        ]
        self._record(
            df.schema, [*retained, *new_parts], self.state.rows + num_inserted, run_at
        )
        return num_inserted

    def plan_upsert(self, df: DataFrame, version: str) -> tuple[list[Part], DataFrame]:
        """Return the parts to replace and the rows to write. `_stored` flags existing keys."""
        incoming = df.withColumn("_stored", F.lit(False))
        if not self.state.parts:
            return [], self._winners(incoming, version)
        # Materialize the keys so Spark knows their size and can broadcast them if small enough.
        keys, periods = materialize_measuring(
            df.select(
                *self.key, format_partition_value(self._period_of(df)).alias("_period")
            ).distinct(),
            F.collect_set("_period"),
        )
        affected_parts = self._touched_parts(keys, set(periods))
        existing = self._read(affected_parts).withColumn("_stored", F.lit(True))
        matched, unmatched = (
            join_by_key(existing, keys, self.key, how, nulls_match=True)
            for how in ("semi", "anti")
        )
        latest = self._winners(
            incoming.unionByName(matched, allowMissingColumns=True), version
        )
        return affected_parts, latest.unionByName(unmatched, allowMissingColumns=True)

    def _winners(self, df: DataFrame, version: str) -> DataFrame:
        """Return the highest-version row per key, rebalanced by period to avoid small files."""
        tiebreakers = [
            name for name in df.columns if name not in (version, "_stored", *self.key)
        ]
        key_exists = F.bool_or("_stored").alias("_stored")
        latest = get_max_row_per_key(df, self.key, [version, *tiebreakers], key_exists)
        with_period = latest.withColumn("_period", self._period_of(df))
        return with_period.hint("rebalance", "_period").drop("_period")

    def _touched_parts(self, keys: DataFrame, periods: Collection[str]) -> list[Part]:
        """Return the parts containing any of `keys`, plus those in `periods` due for compaction."""
        period_parts = [part for part in self.state.parts if part.period in periods]
        matched_folders = set()
        if parts_to_scan := period_parts if self.fixed_times else self.state.parts:
            # If keys increase over time, this filter lets the scan skip old row groups.
            first_key = F.col(self.key[0])
            key_filter = first_key.isNull() | (
                first_key >= keys.select(F.min(first_key)).scalar()
            )
            existing = self._scan(parts_to_scan).filter(key_filter)
            matched = join_by_key(existing, keys, self.key, "semi", nulls_match=True)
            matched_folders = set(
                matched.agg(F.collect_set(self._part_folder())).first()[0]
            )
        part_counts = Counter(part.period for part in period_parts)
        return [
            part
            for part in self.state.parts
            if part.folder in matched_folders or part_counts[part.period] >= _MANY_PARTS
        ]

    def _rewrite(self, parts: Sequence[Part], rows: DataFrame) -> list[Part]:
        return self._write_periods(rows.withColumn("_stored", F.lit(True)))[0]

    def _parts_during(self, start: datetime, end: datetime) -> list[Part]:
        may_overlap = self.partitioning.may_overlap
        return [
            part for part in self.state.parts if may_overlap(part.period, start, end)
        ]

    def _write_periods(self, merged_df: DataFrame) -> tuple[list[Part], int]:
        observation = Observation()
        column = self.partitioning.period_column
        df = merged_df.observe(
            observation, F.count_if(~F.col("_stored")).alias("new_keys")
        )
        periods = F.collect_set(format_partition_value(column)).alias("periods")
        folder, stats = self._write(df.drop("_stored"), periods)
        parts = [
            Part(f"{folder}/{column}={name}", period=name)
            for name in sorted(stats["periods"])
        ]
        return parts, observation.get["new_keys"]
