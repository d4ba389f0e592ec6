"""Skew-aware equi-joins that split hot keys across tasks."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trailkeep.session import materialize, get_shuffle_partitions

# Each task gets several hot-key splits, so that hash partitioning balances the load.
_SPLITS_PER_TASK = 4


def join_by_key(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "left", "semi", "anti"] = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on the `key` columns, which appear once in the result. Put the skewed side on the left.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A plain join to a side just aggregated
    by the same key does not qualify, so its hot key ends up in one task. Null-safe equality makes
    Spark hash-partition both sides by derived expressions, so the join always qualifies.

    No join hints are used. Spark broadcasts a side only if it is below the session's size threshold.
    """
    if not nulls_match:
        right = _drop_null_keys(right, key)
    aliases = {name: f"_right_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_by_id(
    df: DataFrame, log: DataFrame, id_column: str, *columns: str
) -> DataFrame:
    """Look up `columns` by id in a much larger `log`. Unmatched rows get nulls.

    Log rows that share an id must be duplicates. A single aggregation deduplicates them and flags
    the requested ids, so only those reach the join.
    """
    requested_ids = df.select(id_column, F.lit(True).alias("_wanted"))
    lookup = (
        requested_ids.unionByName(
            log.select(id_column, *columns), allowMissingColumns=True
        )
        .groupBy(id_column)
        .agg(*(F.max(name).alias(name) for name in ("_wanted", *columns)))
        .filter("_wanted")
    )
    return join_by_key(df, lookup.drop("_wanted"), [id_column], "left")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_task: int = 200_000,
    known_matches: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join of distinct rows, salting keys with a high fan-out.

    A key can have too few input rows for Spark to detect the skew and still produce a huge output.
    So matches are counted first and used to size the tasks. For each hot key, the larger side is
    salted and the smaller side is replicated for every salt. Both sides are read several times, so
    they should be cheap to compute. The count is skipped if `known_matches` fits in one task.
    """
    if known_matches is not None and known_matches <= rows_per_task:
        return join_by_key(left, right, key)
    left, right = _drop_null_keys(left, key), _drop_null_keys(right, key)
    observation = Observation()
    match_counts = _count_matches(left, right, key).observe(
        observation, F.sum("_matches").alias("matches")
    )
    # A task gets at least half of `rows_per_task`, so a smaller key never needs multiple splits.
    large_keys = materialize(
        match_counts.filter(F.col("_matches") > rows_per_task / 2 / _SPLITS_PER_TASK)
    )
    total_matches = observation.get["matches"] or 0
    if total_matches <= rows_per_task:
        return join_by_key(left, right, key)
    n_tasks = min(
        math.ceil(total_matches / rows_per_task),
        get_shuffle_partitions(left.sparkSession),
    )
    n_splits = F.ceil(F.col("_matches") / total_matches * n_tasks * _SPLITS_PER_TASK)
    # Safe to broadcast: each hot key exceeds one split's share, so there are fewer keys than splits.
    hot_keys = F.broadcast(
        large_keys.withColumn("_pieces", n_splits).filter(F.col("_pieces") > 1)
    )
    columns = [*left.columns, *(name for name in right.columns if name not in key)]
    salted_key = [*key, "_salt"]
    left = _add_salt(left, hot_keys, key, F.col("_left_is_larger")).repartition(
        n_tasks, *salted_key
    )
    right = _add_salt(right, hot_keys, key, ~F.col("_left_is_larger")).repartition(
        n_tasks, *salted_key
    )
    return left.join(right, salted_key).select(*columns)


def _drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in key))


def _count_matches(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    tagged_keys = left.select(*key, F.lit(True).alias("_left")).union(
        right.select(*key, F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    return tagged_keys.groupBy(*key).agg(
        (left_count.cast("double") * right_count).alias("_matches"),
        (left_count >= right_count).alias("_left_is_larger"),
    )


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, key: Sequence[str], is_larger: Column
) -> DataFrame:
    n_splits = F.coalesce("_pieces", F.lit(1))
    row_salt = F.array(F.pmod(F.xxhash64(*df.columns), n_splits))
    salts = F.when(is_larger, row_salt).otherwise(F.sequence(F.lit(0), n_splits - 1))
    return df.join(hot_keys, list(key), "left").select(
        *df.columns, F.explode(salts).alias("_salt")
    )
