"""Selection of the source rows to load in an incremental archive run."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from trailkeep.functions.times import moment
from trailkeep.operators.files import skip_older_files
from trailkeep.operators.joins import join_by_key
from trailkeep.operators.schemas import merge_types
from trailkeep.operators.versions import repeat
from trailkeep.session import materialize

ARCHIVED_AT = "archived_at"

# The watermark of a table that exists but has no timestamps yet.
DEFAULT_WATERMARK = datetime(1900, 1, 1)


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns that its model declares."""


def project_columns(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order, preserving their types. Names are matched case-insensitively."""
    available = {name.lower() for name in source.columns}
    missing = [name for name in columns if name.lower() not in available]
    if missing:
        raise MissingColumnsError(
            f"the source lacks these columns: {', '.join(missing)}"
        )
    return source.selectExpr(*(f"`{name}` AS `{name}`" for name in columns))


def filter_above_watermark(
    source: DataFrame,
    time_column: str,
    watermark: datetime | None,
    lookback: timedelta = timedelta(),
) -> DataFrame:
    """Return rows strictly after `watermark` minus `lookback`. Null timestamps are excluded."""
    cutoff = _build_time_literal(
        source, time_column, (watermark or DEFAULT_WATERMARK) - lookback
    )
    return skip_older_files(source.filter(F.col(time_column) > cutoff))


def filter_not_above_watermark(
    source: DataFrame, time_column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows whose timestamp is at or before `watermark`, or is null."""
    time = F.col(time_column)
    return source.filter(
        time.isNull()
        | (
            time
            <= _build_time_literal(source, time_column, watermark or DEFAULT_WATERMARK)
        )
    )


def _build_time_literal(source: DataFrame, time_column: str, time: datetime) -> Column:
    """Build a literal of the column's type, so that the predicate is pushed down to the source."""
    data_type = source.select(time_column).schema[0].dataType
    if not isinstance(data_type, TimestampType | TimestampNTZType):
        raise TypeError(
            f"{time_column} must be a timestamp, not {data_type.simpleString()}"
        )
    return moment(time, data_type)


def unseen(source: DataFrame, archived: DataFrame, nulls_match: bool) -> DataFrame:
    """Return source rows that match no archived row on all source columns, keeping duplicates.

    Unless `nulls_match` is set, a row containing a null never matches and is returned every time.
    Columns missing from the archive are treated as null there, and the others must be compatible
    with the archive's types.

    This is an anti-join implemented as one aggregation over both sides. Each side is shuffled only
    once, and a heavily duplicated row is shuffled as a count.
    """
    return repeat(_count_new_keys(source, archived, nulls_match), "_copies")


def get_rows_with_new_keys(
    source: DataFrame, archived: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one source row for each key missing from the archive, using null-safe equality.

    The new keys are materialized first. If there are few, the wide source rows need no shuffle.
    """
    new_keys = materialize(
        _count_new_keys(source.select(*key), archived, nulls_match=True)
    )
    return join_by_key(source, new_keys, key, "semi", nulls_match=True).dropDuplicates(
        list(key)
    )


def _count_new_keys(
    source: DataFrame, archived: DataFrame, nulls_match: bool
) -> DataFrame:
    source_columns = {name.lower() for name in source.columns}
    archived_schema = StructType(
        [field for field in archived.schema if field.name.lower() in source_columns]
    )
    merged_schema = merge_types(archived_schema, source.schema.toNullable())
    source, archived = (
        df.to(merged_schema).select(*source.columns) for df in (source, archived)
    )
    if not nulls_match:
        archived = archived.dropna()
    return (
        source.withColumn("_seen", F.lit(False))
        .union(archived.withColumn("_seen", F.lit(True)))
        .groupBy(*source.columns)
        .agg(F.count("*").alias("_copies"), F.bool_or("_seen").alias("_seen"))
        .filter(~F.col("_seen"))
        .drop("_seen")
    )


def stamp(
    df: DataFrame, run_at: datetime, data_type: str = "timestamp_ntz"
) -> DataFrame:
    """Add the run timestamp as `archived_at`. It is a literal, so task retries don't change it."""
    return df.withColumn(ARCHIVED_AT, moment(run_at, data_type))
