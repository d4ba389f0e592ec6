"""Matching of events against validity periods, such as those of grants and tags.

A range join would pair every event of a key with every period of that key. Instead, a sweep-line
algorithm merges events and period boundaries in time order and computes running counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.running import RunningAggregate, with_running_aggregates


def with_coverage(
    events: DataFrame,
    periods: DataFrame,
    key: Sequence[str],
    time: str,
    start: str,
    end: str,
) -> DataFrame:
    """Add `covered` and `last_end` to distinct events with a non-null `time` and `key`.

    An event is covered if its time falls in [`start`, `end`) of a period with the same key, where a
    null `end` is unbounded. `last_end` is the latest period end at or before the event time.
    """
    other_columns = [
        name for name in events.columns if name != time and name not in key
    ]
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        _aggregate_period_boundaries(periods, key, time, start, end),
        allowMissingColumns=True,
    )
    cumulative = with_running_aggregates(
        timeline,
        key,
        [time, "_is_event", *other_columns],
        _open=RunningAggregate(F.sum, F.col("_step")),
        last_end=RunningAggregate(F.max, F.when(F.col("_ends"), F.col(time))),
    )
    is_covered = F.coalesce(F.col("_open") > 0, F.lit(False))
    return cumulative.filter("_is_event").select(
        *events.columns, is_covered.alias("covered"), "last_end"
    )


def with_event_count(
    periods: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    start: str,
    end: str,
) -> DataFrame:
    """Add the count of same-key `events` in [`start`, `end`) to distinct, bounded periods."""
    other_columns = [name for name in periods.columns if name not in key]
    matching_events = join_by_key(events, periods.select(*key).distinct(), key, "semi")
    event_counts = matching_events.groupBy(*key, time).agg(
        F.count(time).alias("_events")
    )
    boundaries = periods.select(
        "*", F.posexplode(F.array(start, end)).alias("_is_end", time)
    )
    # A boundary has a null `_events`, so it sorts before events with the same timestamp.
    cumulative = with_running_aggregates(
        boundaries.unionByName(event_counts, allowMissingColumns=True),
        key,
        [time, "_events", *other_columns],
        _earlier=RunningAggregate(F.sum, F.col("_events")),
    )
    signed_count = F.when(F.col("_is_end") == 1, F.col("_earlier")).otherwise(
        -F.col("_earlier")
    )
    by_period = cumulative.filter(F.col("_events").isNull()).groupBy(*periods.columns)
    return by_period.agg(total(signed_count).alias("events"))


def _aggregate_period_boundaries(
    periods: DataFrame, key: Sequence[str], time: str, start: str, end: str
) -> DataFrame:
    """Return, per key and timestamp, the net change in open periods and whether any period ends."""
    is_valid_period = F.col(start).isNotNull() & (
        F.col(end).isNull() | (F.col(end) > F.col(start))
    )
    delta = is_valid_period.cast("int")
    boundaries = F.array(
        F.struct(
            F.col(start).alias(time), delta.alias("_step"), F.lit(False).alias("_ends")
        ),
        F.struct(
            F.col(end).alias(time), (-delta).alias("_step"), F.lit(True).alias("_ends")
        ),
    )
    return (
        periods.select(*key, F.inline(boundaries))
        .filter(F.col(time).isNotNull())
        .groupBy(*key, time)
        .agg(F.sum("_step").alias("_step"), F.bool_or("_ends").alias("_ends"))
        .withColumn("_is_event", F.lit(False))
    )
