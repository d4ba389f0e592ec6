"""Running sums and maxima per key that stay parallel under heavy key skew.

A window partitioned by user or warehouse sorts the largest key in a single task. This module
instead range-partitions rows evenly by key and sort order, so a hot key spans many partitions. Each
partition gets a carry-forward row with the key's aggregate over all preceding partitions, and is
then processed by its own window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkeep.session import materialize, get_shuffle_partitions


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative `aggregate` of `value`, including or excluding the current row.

    The aggregate must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`.
    """

    aggregate: Callable[[str], Column]
    value: Column
    include_current: bool = True


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per entry of `aggregates`, accumulated per `key` in ascending `order`.

    Rows should be unique on key and order: ties share a partition, but their order is undefined.
    """
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*key, *order)
        .withColumns({name: spec.value for name, spec in aggregates.items()})
        .withColumn("_slice", F.spark_partition_id())
    )
    combined_df = partitioned_df.unionByName(
        _build_carry_forward_rows(partitioned_df, key, aggregates),
        allowMissingColumns=True,
    )
    combined_df = combined_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    partition_window = Window.partitionBy("_slice", *key).orderBy(
        F.desc("_opening"), *order
    )
    running_columns = {
        name: spec.aggregate(name).over(
            partition_window.rowsBetween(
                Window.unboundedPreceding, 0 if spec.include_current else -1
            )
        )
        for name, spec in aggregates.items()
    }
    result_df = combined_df.withColumns(running_columns).filter(
        F.col("_opening").isNull()
    )
    return result_df.drop("_slice", "_opening")


def _build_carry_forward_rows(
    partitioned_df: DataFrame,
    key: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Build a carry-forward row for each partition of a key after its first.

    The window only processes one subtotal row per key and partition.
    """
    subtotals_df = partitioned_df.groupBy("_slice", *key).agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    key_window = Window.partitionBy(*key).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return subtotals_df.select(
        "_slice",
        *key,
        *(
            spec.aggregate(name).over(preceding_window).alias(name)
            for name, spec in aggregates.items()
        ),
        (F.row_number().over(key_window) > 1).alias("_opening"),
    ).filter("_opening")
