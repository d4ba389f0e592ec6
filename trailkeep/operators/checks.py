"""Read-only data quality checks for built tables and their sources."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.times import micros_between, moment, to_utc_ntz
from trailkeep.operators.increments import ARCHIVED_AT


def find_null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one `column_name` row per null value in `columns`. No other columns are read."""
    any_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    name_exprs = ", ".join(f"IF(`{name}` IS NULL, '{name}', NULL)" for name in columns)
    return df.filter(any_null).selectExpr(
        f"explode(array_compact(array({name_exprs}))) AS column_name"
    )


def compare_batches(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Reconcile staging and mart per `archived_at`, returning row counts and a `same_rows` flag.

    A batch's checksum is the sum of its row hashes, which reflects values and duplicates but not
    row order. Only one row per task and batch is therefore shuffled. `same_rows` is null for a
    batch that exists only in the mart, for example after staging is rebuilt.
    """
    # Hashing skips nulls, so these flags are needed to detect a value swapped with an adjacent null.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in staging.columns)
    digest = f"CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0))"
    signed_digests = staging.selectExpr(
        ARCHIVED_AT, "true AS is_staged", f"{digest} AS digest"
    ).union(mart.to(staging.schema).selectExpr(ARCHIVED_AT, "false", f"-{digest}"))
    return signed_digests.groupBy(ARCHIVED_AT).agg(
        F.count_if("is_staged").alias("staging_rows"),
        F.count_if(~F.col("is_staged")).alias("mart_rows"),
        F.when(F.bool_or("is_staged"), F.sum("digest") == 0).alias("same_rows"),
    )


def freshness(df: DataFrame, loaded_at_column: str, now: datetime) -> DataFrame:
    """Return one row with the row count, the latest load time and its lag behind `now`."""
    max_loaded_at = F.max(to_utc_ntz(df.select(loaded_at_column).schema[0]))
    return df.agg(
        F.lit(loaded_at_column).alias("loaded_at_column"),
        F.count("*").alias("row_count"),
        max_loaded_at.alias("max_loaded_at"),
        (micros_between(max_loaded_at, moment(now)) / 1e6).alias("lag_seconds"),
    )
