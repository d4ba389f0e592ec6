"""Reports on role membership, effective privileges and grant usage."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.text import full_name
from trailkeep.functions.times import moment
from trailkeep.operators.graph import closure, find_shortest_paths
from trailkeep.operators.joins import join_by_key, join_many_to_many
from trailkeep.operators.periods import with_coverage, with_event_count
from trailkeep.operators.versions import deduplicate_by_id
from trailkeep.plans.schedule import QUARTER, TimeRange
from trailkeep.reports.access import data_objects, objects_read
from trailkeep.session import materialize
from trailkeep.sources.capture import LogReader, open_logs

_ROLE_KINDS = ("ROLE", "DATABASE_ROLE")
_PRIVILEGE_COLUMNS = (
    "privilege",
    "granted_on",
    "table_catalog",
    "table_schema",
    "name",
)


def filter_active_grants(grants: DataFrame) -> DataFrame:
    """Return the grants that have a grantee and are not revoked."""
    return grants.filter(
        F.col("deleted_on").isNull() & F.col("grantee_name").isNotNull()
    )


def get_direct_roles(user_grants: DataFrame) -> DataFrame:
    """Return the distinct (`user_name`, `role`) pairs with an active direct grant."""
    active_grants = filter_active_grants(user_grants).filter(F.col("role").isNotNull())
    return active_grants.select(
        F.col("grantee_name").alias("user_name"), "role"
    ).distinct()


def get_active_select_grants(role_grants: DataFrame) -> DataFrame:
    """Return the distinct (`role`, `object_name`) pairs with an active SELECT grant."""
    select_grants = filter_active_grants(role_grants).filter(
        F.col("privilege") == "SELECT"
    )
    role_objects = select_grants.select(
        F.col("grantee_name").alias("role"),
        full_name("table_catalog", "table_schema", "name").alias("object_name"),
    )
    return role_objects.dropna().distinct()


def get_role_holders_as_of(
    user_grants: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the role holders as of each timestamp, with their earliest grant then in effect."""
    as_of = F.col("as_of")
    deleted_on = F.col("deleted_on")
    return (
        user_grants.dropna(subset=["grantee_name", "role"])
        .withColumn("as_of", F.explode(F.array(*map(moment, timestamps))))
        .filter(
            (F.col("created_on") <= as_of)
            & (deleted_on.isNull() | (deleted_on > as_of))
        )
        .groupBy("as_of", F.col("grantee_name").alias("user_name"), "role")
        .agg(F.min("created_on").alias("held_since"))
    )


def role_holders_point_in_time(
    spark: SparkSession, data: str | LogReader, period: TimeRange = QUARTER
) -> DataFrame:
    """Report the holders of every role at the start of each month."""
    return get_role_holders_as_of(
        open_logs(spark, data).current("grants_to_users"), period.month_starts
    )


def find_ungranted_role_use(queries: DataFrame, user_grants: DataFrame) -> DataFrame:
    """Find queries run without a direct grant of their role, with its last revocation time."""
    join_keys = ["user_name", "role_name"]
    grants = user_grants.withColumnsRenamed(
        {"grantee_name": "user_name", "role": "role_name"}
    )
    # Unrevoked grants cover most queries, so filter those out first to avoid sorting them by time.
    active_grants = (
        grants.filter(F.col("deleted_on").isNull())
        .groupBy(*join_keys)
        .agg(F.min("created_on").alias("held_since"))
    )
    unique_queries = deduplicate_by_id(
        queries, "query_id", *join_keys, "start_time"
    ).dropna()
    lacks_grant = F.col("held_since").isNull() | (
        F.col("held_since") > F.col("start_time")
    )
    candidates = (
        join_by_key(unique_queries, active_grants, join_keys, "left")
        .filter(lacks_grant)
        .drop("held_since")
    )
    coverage = with_coverage(
        candidates,
        grants,
        key=join_keys,
        time="start_time",
        start="created_on",
        end="deleted_on",
    )
    uncovered_queries = coverage.filter(~F.col("covered"))
    return uncovered_queries.select(
        *unique_queries.columns, F.col("last_end").alias("last_revoked_on")
    )


def role_use_without_grant(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report every query whose role was not directly granted to its user at the time."""
    logs = open_logs(spark, data)
    return find_ungranted_role_use(
        logs.history("query_history"), logs.current("grants_to_users")
    )


def find_short_lived_grants(
    user_grants: DataFrame, queries: DataFrame, max_lifetime: timedelta
) -> DataFrame:
    """Find role grants revoked within `max_lifetime` and count the queries run under each."""
    join_keys = ["user_name", "role_name"]
    lifetime = F.col("deleted_on") - F.col("created_on")
    grants = (
        user_grants.filter(
            (lifetime > F.lit(timedelta())) & (lifetime <= F.lit(max_lifetime))
        )
        .withColumnsRenamed({"grantee_name": "user_name", "role": "role_name"})
        .select(*join_keys, "granted_by", "created_on", "deleted_on")
        .dropna(subset=join_keys)
        .distinct()
    )
    unique_queries = deduplicate_by_id(queries, "query_id", *join_keys, "start_time")
    grant_usage = with_event_count(
        grants,
        unique_queries,
        key=join_keys,
        time="start_time",
        start="created_on",
        end="deleted_on",
    )
    return grant_usage.withColumnRenamed("events", "queries")


def temporary_role_grants(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report grants that lasted at most a week, which a monthly access review could miss."""
    logs = open_logs(spark, data)
    return find_short_lived_grants(
        logs.current("grants_to_users"),
        logs.history("query_history"),
        timedelta(days=7),
    )


def find_unused_select_grants(
    role_grants: DataFrame, accesses: DataFrame, queries: DataFrame
) -> DataFrame:
    """Find SELECT grants whose role never read the object, with its last read by anyone."""
    grant_key = ["role_name", "object_name"]
    reads = objects_read(
        accesses, "direct_objects_accessed", "query_id", "query_start_time"
    )
    query_roles = deduplicate_by_id(queries, "query_id", "role_name")
    role_reads = materialize(
        join_by_key(reads.distinct(), query_roles, ["query_id"], "left")
        .groupBy(*grant_key)
        .agg(F.max("query_start_time").alias("last_read"))
    )
    last_reads = role_reads.groupBy("object_name").agg(
        F.max("last_read").alias("last_read_by_anyone")
    )
    unused_grants = (
        get_active_select_grants(role_grants)
        .toDF(*grant_key)
        .join(role_reads, grant_key, "anti")
    )
    return join_by_key(unused_grants, last_reads, ["object_name"], "left")


def unused_select_grants(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report active SELECT grants that were never used, as candidates for revocation."""
    logs = open_logs(spark, data)
    return find_unused_select_grants(
        logs.current("grants_to_roles"),
        logs.history("access_history"),
        logs.history("query_history"),
    )


def resolve_inherited_roles(
    role_grants: DataFrame, role_kinds: Sequence[str] = _ROLE_KINDS
) -> DataFrame:
    """Return the roles of the given kinds that each role inherits, with the minimum `depth`."""
    paths = closure(
        _build_inheritance_edges(filter_active_grants(role_grants), role_kinds)
    )
    return paths.toDF("role_name", "inherited_role", "depth")


def _build_inheritance_edges(
    role_grants: DataFrame, role_kinds: Sequence[str] = _ROLE_KINDS
) -> DataFrame:
    """Build edges from each grantee role (`source`) to the role it inherits (`target`)."""
    edges = role_grants.filter(F.col("granted_on").isin(*role_kinds))
    return edges.withColumnsRenamed({"grantee_name": "source", "name": "target"})


def role_hierarchy_closure(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the transitive closure of the current account role hierarchy."""
    return resolve_inherited_roles(
        open_logs(spark, data).current("grants_to_roles"), ["ROLE"]
    )


def resolve_effective_roles(
    user_grants: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Return each direct or inherited `role` per `user_name`, with the minimum `hops` to it."""
    direct_roles = get_direct_roles(user_grants).withColumnRenamed("role", "source")
    paths = find_shortest_paths(
        direct_roles, _build_inheritance_edges(filter_active_grants(role_grants))
    )
    effective_roles = join_many_to_many(
        direct_roles, paths, ["source"]
    ).withColumnRenamed("target", "role")
    return materialize(
        effective_roles.groupBy("user_name", "role").agg(F.min("hops").alias("hops"))
    )


def resolve_effective_privileges(
    user_grants: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Return each user's privileges across all roles, with the minimum inheritance `hops`."""
    privileges = (
        filter_active_grants(role_grants)
        .filter(~F.col("granted_on").isin(*_ROLE_KINDS))
        .select(F.col("grantee_name").alias("role"), *_PRIVILEGE_COLUMNS)
        .distinct()
    )
    user_privileges = join_many_to_many(
        resolve_effective_roles(user_grants, role_grants), privileges, ["role"]
    )
    return user_privileges.groupBy("user_name", *_PRIVILEGE_COLUMNS).agg(
        F.min("hops").alias("hops")
    )


def effective_user_privileges(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report each user's current privileges from both account roles and database roles."""
    logs = open_logs(spark, data)
    return resolve_effective_privileges(
        logs.current("grants_to_users"), _read_all_role_grants(logs)
    )


def attribute_reads_to_roles(
    accesses: DataFrame, queries: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Attribute each table or view read to the nearest role that authorized it at query start.

    `via_role` is that role, with ties broken by ascending name, and `hops` is its inheritance
    depth. Both are null if no grant authorizes the read. Paths from a role to an object are
    computed once, each with the interval during which all of its grants were valid.
    """
    access_key = ["role_name", "object_name"]
    validity_columns = ["since", "until"]
    object_name = F.explode_outer(data_objects("direct_objects_accessed")).alias(
        "object_name"
    )
    unique_queries = deduplicate_by_id(
        queries, "query_id", "start_time", "user_name", "role_name"
    )
    unique_queries = unique_queries.dropna(subset=["start_time", "role_name"])
    accessed_objects = accesses.select("query_id", object_name).dropna().distinct()
    reads = materialize(join_by_key(accessed_objects, unique_queries, ["query_id"]))
    role_objects = materialize(reads.select(*access_key).distinct())

    grants = role_grants.filter("created_on IS NOT NULL")
    grants = grants.withColumnsRenamed({"created_on": "since", "deleted_on": "until"})
    role_paths = find_shortest_paths(
        role_objects.selectExpr("role_name AS source"), _build_inheritance_edges(grants)
    )
    is_object_grant = ~F.col("granted_on").isin(*_ROLE_KINDS).eqNullSafe(True)
    read_grants = (
        grants.filter(is_object_grant & F.col("privilege").isin("SELECT", "OWNERSHIP"))
        .select(
            "grantee_name",
            full_name("table_catalog", "table_schema", "name"),
            *validity_columns,
        )
        .toDF("via_role", "object_name", "granted", "revoked")
    )
    candidates = join_many_to_many(
        role_objects, materialize(read_grants.distinct()), ["object_name"]
    )
    role_paths = role_paths.toDF("role_name", "via_role", *validity_columns, "hops")
    access_paths = join_by_key(
        candidates, role_paths, ["role_name", "via_role"]
    ).select(
        *access_key,
        F.greatest("since", "granted").alias("since"),
        F.least("until", "revoked").alias("until"),
        F.struct("hops", "via_role").alias("way"),
    )
    is_valid_at_start = F.expr(
        "since <= start_time AND (until IS NULL OR until > start_time)"
    )
    return (
        join_by_key(reads, materialize(access_paths), access_key, "left")
        .groupBy(*reads.columns)
        .agg(F.min(F.when(is_valid_at_start, F.col("way"))).alias("way"))
        .select(*reads.columns, "way.via_role", "way.hops")
    )


def read_authorization_trace(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Trace every read in the access log to the role whose privilege authorized it."""
    logs = open_logs(spark, data)
    accesses = logs.history("access_history")
    queries = logs.history("query_history")
    return attribute_reads_to_roles(accesses, queries, _read_all_role_grants(logs))


def _read_all_role_grants(logs: LogReader) -> DataFrame:
    database_role_grants = logs.current("grants_to_database_roles")
    return logs.current("grants_to_roles").unionByName(
        database_role_grants, allowMissingColumns=True
    )
