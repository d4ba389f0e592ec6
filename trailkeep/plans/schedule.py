"""Run schedules and time ranges for the built-in jobs, which default to Q1 2024."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailkeep.functions.times import MICROSECOND
from trailkeep.plans.archive import (
    LAYERS,
    OUTCOME_SCHEMA,
    Archive,
    Outcome,
    require_success,
)
from trailkeep.plans.models import MODELS, Model
from trailkeep.session import generate_scratch_path, create_local_dataframe
from trailkeep.sources.capture import Capture


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.end <= self.start:
            raise ValueError(f"a period cannot last from {self.start} to {self.end}")

    @property
    def month_starts(self) -> tuple[datetime, ...]:
        """The month boundaries between `start` and `end`, both inclusive."""
        first, last = (12 * ts.year + ts.month - 1 for ts in (self.start, self.end))
        starts = (
            datetime(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        )
        return tuple(start for start in starts if start >= self.start)

    @property
    def last_month_start(self) -> datetime:
        inclusive_end = self.end - MICROSECOND
        return datetime(inclusive_end.year, inclusive_end.month, 1)

    @property
    def monthly_runs(self) -> tuple[datetime, ...]:
        """Run times at each month boundary inside the range, plus a final run at `end`."""
        return (
            *(start for start in self.month_starts if self.start < start < self.end),
            self.end,
        )

    def runs_every(self, interval: timedelta) -> tuple[datetime, ...]:
        run_count = (self.end - self.start) // interval
        return tuple(self.start + interval * (i + 1) for i in range(run_count))


QUARTER = TimeRange(datetime(2024, 1, 1), datetime(2024, 4, 1))
QUARTER_END = QUARTER.end
MONTHLY_RUNS = QUARTER.monthly_runs


def new_archive(
    spark: SparkSession,
    *models: Model,
    target: str | None = None,
    publish: bool = False,
) -> Archive:
    """Create an archive for monthly runs of the given models, or all ten by default.

    Yearly partitioning is preserved, and all other models are partitioned by month. The archive
    is stored at `target`, which defaults to a new directory under the shared scratch path.
    """
    monthly_models = [
        model if model.period == "year" else replace(model, period="month")
        for model in models or MODELS.values()
    ]
    return Archive(
        spark,
        target or generate_scratch_path(spark, "archive"),
        monthly_models,
        publish=publish,
    )


def run_schedule(
    archive: Archive,
    capture: Capture,
    run_times: Sequence[datetime] = MONTHLY_RUNS,
    layers: Collection[str] = LAYERS,
) -> list[Outcome]:
    """Run the archive on the source snapshot as of each run time, stopping if a model fails."""
    return [
        outcome
        for run_at in run_times
        for outcome in require_success(archive.run(capture.at(run_at), run_at, layers))
    ]


def build_outcome_report(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """Convert run outcomes to a DataFrame with one column per `Outcome` field."""
    return create_local_dataframe(spark, outcomes, OUTCOME_SCHEMA)
