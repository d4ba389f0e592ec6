"""Session settings, the shared scratch directory, and small helpers for running Spark jobs."""

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no min/max statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let a task write several partitions concurrently, falling back to a sort beyond this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Streaming deduplication tracks every distinct row, so keep its state on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing each expression's Python call site makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run over ten logs compiles more classes than the default 100, and the next run reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # ICU case mappings take seconds to initialize per JVM, and the built-in ones are sufficient.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("trailkeep").config(map=conf).getOrCreate()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/trailkeep/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="trailkeep-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared scratch directory and read them back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan downstream
    joins from actual file sizes instead of estimates.
    """
    path = generate_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_measuring(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and also return the aggregate `measure`, observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized, observation.get["measure"]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def union_log_reports(
    spark: SparkSession, logs: Collection[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    """Build a report for each log and union the results, with `log_name` as the first column."""
    if not logs:
        raise ValueError("the report applies to none of the chosen logs")

    def build_labeled_report(log: str) -> DataFrame:
        return build_report(log).select(F.lit(log).alias("log_name"), "*")

    return reduce(DataFrame.union, run_in_parallel(spark, build_labeled_report, logs))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a small number of tuples, such as one per table and run."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
