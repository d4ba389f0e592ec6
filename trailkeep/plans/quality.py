"""Data quality checks for archive tables. Failures do not stop other checks or modify data."""

import logging
from collections.abc import Collection, Iterable
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.times import moment
from trailkeep.operators.checks import compare_batches, find_null_cells
from trailkeep.operators.increments import ARCHIVED_AT
from trailkeep.plans.archive import LAYERS, MART, STAGING, Archive
from trailkeep.plans.schedule import QUARTER, TimeRange, new_archive, run_schedule
from trailkeep.session import union_log_reports, create_local_dataframe
from trailkeep.sources.capture import Capture
from trailkeep.tables import BatchTable, Table

logger = logging.getLogger(__name__)

_CHECK_KEY = ("layer", "log_name", "column_name")


def not_null_checks(archive: Archive, layers: Collection[str] = LAYERS) -> DataFrame:
    """Return one row per not-null check in `layers`, with its `failures` count and `passed` flag.

    A check on a missing table or column fails, with `failures` set to null.
    """
    checks, failure_dfs = [], []
    for layer, model in product(layers, archive.models.values()):
        table = archive.table(model.log, layer)
        columns = model.not_null if layer == STAGING else (ARCHIVED_AT,)
        existing_columns = [
            name for name in columns if name in table.state.schema.names
        ]
        checks += [
            (layer, model.log, name, 0 if name in existing_columns else None)
            for name in columns
        ]
        if existing_columns:
            null_cells_df = find_null_cells(
                _read_rows_with_nulls(table, existing_columns), existing_columns
            )
            failure_dfs.append(
                null_cells_df.selectExpr(
                    f"'{layer}'", f"'{model.log}'", "column_name", "1L"
                )
            )
    checks_df = create_local_dataframe(
        archive.spark,
        checks,
        "layer string, log_name string, column_name string, failures bigint",
    )
    failures = F.sum("failures")
    by_check = reduce(DataFrame.union, failure_dfs, checks_df).groupBy(*_CHECK_KEY)
    return by_check.agg(
        failures.alias("failures"), failures.eqNullSafe(0).alias("passed")
    )


def _read_rows_with_nulls(table: Table, columns: Collection[str]) -> DataFrame:
    """Read rows with a null in any of `columns`, avoiding a full table scan.

    Rows with a null event or archive timestamp have their own partitions, which allows partition
    pruning. For the other columns, Parquet null-count statistics allow row group skipping. A single
    filter combining both predicates would disable both optimizations.
    """
    df = table.read()
    partitioning = table.partitioning
    stamp_column = partitioning.stamp_column
    partition_columns = {
        partitioning.time_column: partitioning.period_column,
        stamp_column: stamp_column,
    }
    partition_filter = _build_any_null_predicate(
        partition_columns[name] for name in columns if name in partition_columns
    )
    data_filter = _build_any_null_predicate(
        name for name in columns if name not in partition_columns
    )
    return df.filter(partition_filter).union(
        df.filter(f"NOT ({partition_filter}) AND ({data_filter})")
    )


def _build_any_null_predicate(columns: Iterable[str]) -> str:
    return " OR ".join(f"`{name}` IS NULL" for name in columns) or "false"


def open_check_history(archive: Archive) -> BatchTable:
    """Open the table where `record_checks` stores its reports."""
    return BatchTable(archive.spark, f"{archive.root}/checks/not_null")


def record_checks(archive: Archive, layers: Collection[str] = LAYERS) -> DataFrame:
    """Run the not-null checks, log failures, save the report for auditing, and return it."""
    history = open_check_history(archive)
    observation = Observation()
    checked_at = history.next_run_time()
    report_df = not_null_checks(archive, layers).withColumn(
        "checked_at", moment(checked_at)
    )
    failed_checks = F.collect_list(
        F.when(~F.col("passed"), F.struct(*_CHECK_KEY, "failures"))
    )
    history.append(
        report_df.observe(observation, failed_checks.alias("failed")), checked_at
    )
    for check in observation.get["failed"]:
        logger.warning("not-null check failed on %s %s.%s, nulls: %s", *check)
    return history.read_from("checked_at", checked_at)


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    layers: Collection[str] = LAYERS,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build the full archive with monthly runs and report all not-null checks for `layers`."""
    archive = new_archive(spark, target=target)
    run_schedule(archive, Capture(spark, data_dir), period.monthly_runs)
    return not_null_checks(archive, layers)


def compare_layers(archive: Archive) -> DataFrame:
    """Report, per log and batch, whether each append-only mart exactly matches staging."""
    append_only_logs = [
        log for log, model in archive.models.items() if model.deduplication is None
    ]

    def compare(log: str) -> DataFrame:
        return compare_batches(archive.read(log, STAGING), archive.read(log, MART))

    return union_log_reports(archive.spark, append_only_logs, compare)


def reconcile_layers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Build the full archive with monthly runs and reconcile each mart with its staging table."""
    archive = new_archive(spark, target=target)
    run_schedule(archive, Capture(spark, data_dir), period.monthly_runs)
    return compare_layers(archive)
