"""Streaming source for Parquet files delivered to a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailkeep.sources.capture import VISIBLE_FROM
from trailkeep.sources.logs import LOGS


def read_deliveries(
    spark: SparkSession,
    landing_dir: str,
    log: str,
    files_per_batch: int = 1000,
    schema: StructType | None = None,
) -> DataFrame:
    """Stream the files in `<landing_dir>/<log>` using `schema` or the log's declared schema.

    Also reads `visible_from`, the time the source emitted a row, which orders row versions.
    `files_per_batch` splits a backlog into micro-batches without dropping any data.
    """
    read_schema = StructType([*(schema or LOGS[log].schema())])
    if VISIBLE_FROM not in read_schema.names:
        read_schema.add(VISIBLE_FROM, "timestamp_ntz")
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{landing_dir}/{log}")
