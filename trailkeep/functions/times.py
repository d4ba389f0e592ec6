"""Time expressions that are independent of the session and system time zones.

Throughout the library, a naive `datetime` and a `timestamp_ntz` column both mean UTC.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampType

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def to_naive_utc(value: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. A naive datetime is returned unchanged."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def utc_now() -> datetime:
    """Return the current time as naive UTC."""
    return to_naive_utc(datetime.now(UTC))


def moment(value: datetime, data_type: DataType | str = "timestamp_ntz") -> Column:
    """Build a UTC timestamp literal. `F.lit` would interpret a naive datetime as local time."""
    return F.lit(f"{to_naive_utc(value).isoformat()}Z").cast(data_type)


def to_utc_ntz(field: StructField) -> Column:
    """Convert a timestamp column to UTC `timestamp_ntz`. A cast would use the session time zone."""
    if not isinstance(field.dataType, TimestampType):
        return F.col(field.name)
    return F.timestamp_add("MICROSECOND", F.unix_micros(field.name), moment(EPOCH))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(moment(EPOCH), timestamp)


def time_bucket_index(micros: Column, bucket_size: timedelta) -> Column:
    """Return the bucket index for a time in epoch microseconds. It is negative before 1970."""
    bucket_micros = F.lit(bucket_size // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)
