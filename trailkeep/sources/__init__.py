"""Log sources: catalog tables, Parquet directories, unloaded CSV files and file streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# A source maps a log name to that log's currently visible rows. Extra columns are ignored.
Source = Callable[[str], DataFrame]


def catalog_source(spark: SparkSession, namespace: str) -> Source:
    """Return a source that reads each log from the same-named table or view in `namespace`."""

    def read_log(log: str) -> DataFrame:
        # Refresh so that a session reused across runs does not read a stale cached file listing.
        spark.catalog.refreshTable(f"{namespace}.{log}")
        return spark.table(f"{namespace}.{log}")

    return read_log
