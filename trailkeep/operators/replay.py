"""Simulate a schedule of watermark-based incremental loads over a captured log in two passes.

Executing the schedule would scan the log once per run. That is unnecessary: each run advances the
watermark to the maximum visible timestamp, so a row is either archived by the first run that sees
it or never archived. One aggregation by that run yields all watermarks, and one comparison per row
determines its outcome.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.increments import ARCHIVED_AT, DEFAULT_WATERMARK
from trailkeep.sources.capture import VISIBLE_FROM, VISIBLE_TO


class WatermarkReplay:
    """Simulates a strict watermark filter on `time_column` over `history` at each of `runs`.

    `marks[i]` is the watermark after run `i`.
    """

    def __init__(self, history: DataFrame, time_column: str, runs: Sequence[datetime]):
        if not runs or any(later <= earlier for earlier, later in pairwise(runs)):
            raise ValueError(
                "a schedule needs at least one run, and its times must rise"
            )
        self.time_column = time_column
        self.runs = list(runs)
        self._seen = _with_first_run(history, self.runs)
        self.marks = self._find_marks()

    def fates(self) -> DataFrame:
        """Return each row visible to any run, with its first `run_at`, `mark` and `fate`.

        `mark` is the watermark the row had to exceed, or null in the first run. `fate` is either
        'archived' or the reason the row was missed: 'null_time', 'tie' or 'late'.
        """
        event_time = F.col(self.time_column)
        watermark = F.col("mark")
        outcome = (
            F.when(watermark.isNull() | (event_time > watermark), "archived")
            .when(event_time.isNull(), "null_time")
            .when(event_time == watermark, "tie")
            .otherwise("late")
        )
        watermarked_df = self._seen.withColumn(
            "mark", F.get(_build_timestamp_array(self.marks), F.col("_run") - 1)
        )
        return watermarked_df.withColumn("fate", outcome).drop(
            "_run", VISIBLE_FROM, VISIBLE_TO
        )

    def archived(self) -> DataFrame:
        """Return the contents of the staging table after the last run."""
        archived_df = (
            self.fates().filter(F.col("fate") == "archived").drop("mark", "fate")
        )
        return archived_df.withColumnRenamed("run_at", ARCHIVED_AT)

    def passed_over(self) -> DataFrame:
        """Return one record per run and visible row that the run's watermark filter excludes.

        A row is excluded if its timestamp is null or at or below the watermark. `behind` is its lag
        behind the watermark, null for a null timestamp. `is_new` is true if no earlier run saw it.
        """
        event_time = F.col(self.time_column)
        visible_to = F.col(VISIBLE_TO)
        run_index = F.col("run")
        run_indices = F.explode(F.sequence("_run", F.lit(len(self.runs) - 1)))
        watermark = F.get(_build_timestamp_array(self.marks), run_index - 1)
        return (
            self._seen.withColumn("run", run_indices)
            .filter(
                watermark.isNotNull()
                & (event_time.isNull() | (event_time <= watermark))
            )
            .filter(
                visible_to.isNull()
                | (visible_to > F.get(_build_timestamp_array(self.runs), run_index))
            )
            .select(
                (watermark - event_time).alias("behind"),
                (run_index == F.col("_run")).alias("is_new"),
            )
        )

    def _find_marks(self) -> list[datetime]:
        max_time_by_run = dict(
            self._seen.groupBy("_run").agg(F.max(self.time_column)).collect()
        )
        watermarks = [max_time_by_run.get(0) or DEFAULT_WATERMARK]
        for run_index in range(1, len(self.runs)):
            watermarks.append(
                max(watermarks[-1], max_time_by_run.get(run_index) or watermarks[-1])
            )
        return watermarks


def _with_first_run(history: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Keep rows visible to at least one run, and add the index and time of the first such run."""
    run_at = F.col("run_at")
    visible_to = F.col(VISIBLE_TO)
    return (
        history.filter(f"{VISIBLE_FROM} <= {_format_timestamp_literal(runs[-1])}")
        .withColumn("_run", F.expr(_build_binary_search_sql(runs, 0, len(runs) - 1)))
        .withColumn("run_at", F.get(_build_timestamp_array(runs), F.col("_run")))
        .filter(visible_to.isNull() | (visible_to > run_at))
    )


def _build_binary_search_sql(runs: Sequence[datetime], low: int, high: int) -> str:
    """Build SQL that binary-searches for the first run at or after a row became visible."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    left_sql = _build_binary_search_sql(runs, low, middle)
    right_sql = _build_binary_search_sql(runs, middle + 1, high)
    return f"IF({VISIBLE_FROM} <= {_format_timestamp_literal(runs[middle])}, {left_sql}, {right_sql})"


def _build_timestamp_array(values: Sequence[datetime]) -> Column:
    return F.expr(f"array({', '.join(map(_format_timestamp_literal, values))})")


def _format_timestamp_literal(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"
