"""Monthly user activity audit, built solely from the stored marts."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.text import full_name
from trailkeep.functions.times import to_utc_ntz
from trailkeep.operators.joins import join_by_key
from trailkeep.plans.archive import MART, Archive
from trailkeep.plans.models import MODELS, TIME_COLUMNS
from trailkeep.plans.schedule import new_archive, run_schedule
from trailkeep.reports.access import PERSONAL_DATA
from trailkeep.session import materialize
from trailkeep.sources.capture import Capture

AUDITED_LOGS = (
    "login_history",
    "query_history",
    "access_history",
    "grants_to_users",
    "tag_references",
)


def build_user_audit(
    archive: Archive, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Count logins, failed logins, queries, roles granted and PII reads per month and user.

    The report covers `since` (inclusive) to `until` (exclusive) and prunes event files outside
    that range. A column counts as PII if it was ever tagged as personal data. Rows with a null
    timestamp or user are dropped.
    """

    def read_events(log: str, user_column: str = "user_name") -> DataFrame:
        df = archive.read(log, MART, since, until)
        month = F.trunc(F.to_date(to_utc_ntz(df.schema[TIME_COLUMNS[log]])), "month")
        events = df.withColumns({"audit_month": month, "user_name": F.col(user_column)})
        return events.dropna(subset=["audit_month", "user_name"])

    def to_long_format(df: DataFrame, measure: str, item: Column) -> DataFrame:
        long_df = df.select(
            "audit_month", "user_name", F.lit(measure), item.cast("string")
        )
        return long_df.toDF("audit_month", "user_name", "measure", "item")

    logins = read_events("login_history")
    accesses = read_events("access_history")
    measure_sources = {
        "logins": (logins, "event_id"),
        "failed_logins": (logins.filter(F.col("is_success") == "NO"), "event_id"),
        "statements": (read_events("query_history"), "query_id"),
        "roles_granted": (read_events("grants_to_users", "grantee_name"), "role"),
        "personal_reads": (
            _get_pii_reads(accesses, archive.read("tag_references")),
            "query_id",
        ),
    }
    measure_dfs = [
        to_long_format(df, measure, F.col(column))
        for measure, (df, column) in measure_sources.items()
    ]
    # Include all accesses so their users get a row for the month even if every count is zero.
    all_items = reduce(
        DataFrame.union, measure_dfs, to_long_format(accesses, "accesses", F.lit(None))
    )
    measures = (
        F.count(F.when(F.col("measure") == name, F.col("item")))
        for name in measure_sources
    )
    by_month_and_user = all_items.distinct().groupBy("audit_month", "user_name")
    return by_month_and_user.agg(*measures).toDF(
        "audit_month", "user_name", *measure_sources
    )


def _get_pii_reads(accesses: DataFrame, tags: DataFrame) -> DataFrame:
    object_name = full_name("object_database", "object_schema", "object_name").alias(
        "object_name"
    )
    pii_tags = (
        tags.filter(F.col("tag_name") == PERSONAL_DATA)
        .select(object_name, "column_name")
        .distinct()
    )
    reads = accesses.select(
        "audit_month", "user_name", "query_id", F.inline("base_objects_accessed")
    ).withColumn("column_name", F.explode("column_names"))
    return join_by_key(reads, materialize(pii_tags), pii_tags.columns, "semi")


def monthly_user_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the five audited logs in monthly runs, then audit the full archive."""
    archive = new_archive(spark, *map(MODELS.get, AUDITED_LOGS), target=target)
    run_schedule(archive, Capture(spark, data_dir))
    return build_user_audit(archive)
