"""Lossless reading and writing of CSV files unloaded from the source.

The format is RFC 4180 with a header and LF between records. An unquoted empty field is null, and a
quoted one is the empty string.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from trailkeep.sources import Source
from trailkeep.sources.logs import LOGS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # Without an explicit line separator, the reader would normalize CRLF inside a value to LF.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def unload(
    df: DataFrame, base_dir: str, log: str, rows_per_file: int = 500_000
) -> None:
    """Write a log's columns as CSV files to `<base_dir>/<log>`, which must not exist yet.

    Multiline CSV files are not splittable, so `rows_per_file` limits how much of the data a single
    task has to read.
    """
    writer = df.select(*LOGS[log].columns).write
    writer.options(
        **_build_csv_options(TIME_FORMAT), maxRecordsPerFile=rows_per_file
    ).csv(f"{base_dir}/{log}")


def open_unloaded_source(
    spark: SparkSession,
    base_dir: str,
    schemas: Mapping[str, StructType] | None = None,
    time_format: str = TIME_FORMAT,
) -> Source:
    """Return a source that reads each log from the CSV files in `<base_dir>/<log>`.

    Each log uses its entry in `schemas`, falling back to its declared schema. A mismatched header,
    malformed record or unparseable timestamp fails the read. `time_format` is a Spark datetime
    pattern and may include an offset for `timestamp_ltz` columns. Timestamps without an offset are
    treated as UTC.
    """

    def read_log(log: str) -> DataFrame:
        return _read(spark.read, base_dir, log, (schemas or {}).get(log), time_format)

    return read_log


def stream_unloaded(
    spark: SparkSession,
    base_dir: str,
    log: str,
    schema: StructType | None = None,
    time_format: str = TIME_FORMAT,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream CSV files from `<base_dir>/<log>`, validating them as `open_unloaded_source` does."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _read(reader, base_dir, log, schema, time_format)


def _build_csv_options(time_format: str) -> dict:
    time_options = {
        "timestampFormat": time_format,
        "timestampNTZFormat": time_format,
        "timeZone": "UTC",
    }
    return _CSV_OPTIONS | time_options


def _read(
    reader: DataFrameReader | DataStreamReader,
    base_dir: str,
    log: str,
    schema: StructType | None,
    time_format: str,
) -> DataFrame:
    strict_reader = reader.schema(schema or LOGS[log].schema()).options(
        **_build_csv_options(time_format),
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Unquoted empty fields are always null. A sentinel that appears in no file prevents any
        # other value, including the empty string, from being parsed as null.
        nullValue=uuid.uuid4().hex,
    )
    # Observing a count blocks filter pushdown into the parser, which would otherwise skip records
    # without validating them.
    record_count = F.count("*").alias("records")
    return strict_reader.csv(f"{base_dir}/{log}").observe(
        f"{log}-{uuid.uuid4().hex}", record_count
    )
