"""Publish the archive to the SQL catalog and profile the published marts."""

from datetime import datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkeep.functions.times import moment
from trailkeep.operators.increments import ARCHIVED_AT
from trailkeep.plans.schedule import QUARTER, TimeRange, new_archive, run_schedule
from trailkeep.session import run_in_parallel, materialize
from trailkeep.sources.capture import Capture


def describe_table(
    spark: SparkSession, name: str, after: datetime | None = None
) -> DataFrame:
    """Return the position, row count and null count for each column of a catalog table.

    If `after` is set, only rows archived later are counted, and older files are pruned.
    """
    df = spark.table(name)
    if after:
        df = df.filter(
            F.col(ARCHIVED_AT) > moment(after, df.schema[ARCHIVED_AT].dataType)
        )
    non_null_counts = ", ".join(f"count(`{column}`)" for column in df.columns)
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts}) AS filled"
    )
    return counts_df.select(
        "row_count", F.posexplode("filled").alias("place", "filled")
    ).select(
        F.lit(name).alias("table_name"),
        F.get(F.lit(df.columns), "place").alias("column_name"),
        (F.col("place") + 1).alias("column_position"),
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_rows"),
    )


def publish_archive_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    period: TimeRange = QUARTER,
) -> DataFrame:
    """Publish all tables on each monthly run, then profile the marts.

    The first run profiles the full marts. Later runs only append rows with a newer `archived_at`,
    so only those rows are counted and added to the running totals.
    """
    archive = new_archive(spark, target=target, publish=True)
    capture = Capture(spark, data_dir)
    table_names = [archive.catalog_name(log) for log in archive.models]
    profile_dfs = []
    for previous_run_at, run_at in pairwise([None, *period.monthly_runs]):
        run_schedule(archive, capture, [run_at])
        mart_profiles = run_in_parallel(
            spark, partial(describe_table, spark, after=previous_run_at), table_names
        )
        profile_df = reduce(DataFrame.union, mart_profiles).select(
            moment(run_at).alias("run_at"), "*"
        )
        profile_dfs.append(materialize(profile_df))
    cumulative_window = Window.partitionBy("table_name", "column_name").orderBy(
        "run_at"
    )
    running_totals = {
        column: F.sum(column).over(cumulative_window)
        for column in ("row_count", "null_rows")
    }
    return reduce(DataFrame.union, profile_dfs).withColumns(running_totals)
