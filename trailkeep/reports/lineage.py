"""Reports on column lineage, object dependencies and query call trees."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.functions.text import full_name
from trailkeep.functions.times import moment
from trailkeep.operators.graph import (
    closure,
    find_connected_components,
    compute_min_distances,
)
from trailkeep.operators.joins import join_by_key, lookup_by_id
from trailkeep.operators.trees import aggregate_descendants
from trailkeep.plans.schedule import QUARTER, TimeRange
from trailkeep.reports.access import PERSONAL_DATA, data_objects, tagged_columns
from trailkeep.session import materialize
from trailkeep.sources.capture import LogReader, open_logs

_COLUMN_EDGE_KEY = ["source_object", "source_column", "target_object", "target_column"]


def extract_column_writes(accesses: DataFrame) -> DataFrame:
    """Return one row for each time a query wrote a target column from a source column."""
    query_columns = ["query_id", "query_start_time"]
    return (
        accesses.select(*query_columns, F.inline("objects_modified"))
        .select(
            *query_columns,
            F.col("object_name").alias("target_object"),
            F.inline("column_sources"),
        )
        .withColumnRenamed("column_name", "target_column")
        .dropna(subset=_COLUMN_EDGE_KEY)
    )


def build_column_lineage(accesses: DataFrame) -> DataFrame:
    """Build column lineage edges, each with its query count and first and last write times."""
    writes_by_edge = extract_column_writes(accesses).groupBy(*_COLUMN_EDGE_KEY)
    return writes_by_edge.agg(
        F.count_distinct("query_id").alias("queries"),
        F.min("query_start_time").alias("first_written"),
        F.max("query_start_time").alias("last_written"),
    )


def column_lineage_edges(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report column-level lineage across the full access log."""
    return build_column_lineage(open_logs(spark, data).history("access_history"))


def propagate_tag(tags: DataFrame, accesses: DataFrame, tag_name: str) -> DataFrame:
    """Return the tagged columns and all columns downstream of them, with the minimum `hops`."""
    seeds = tagged_columns(tags, tag_name).select(
        _build_column_node("object_name", "column_name").alias("node")
    )
    edges = extract_column_writes(accesses).select(
        _build_column_node("source_object", "source_column").alias("source"),
        _build_column_node("target_object", "target_column").alias("target"),
    )
    return compute_min_distances(seeds, edges).select("node.*", "hops")


def _build_column_node(object_name: str, column_name: str) -> Column:
    return F.struct(
        F.col(object_name).alias("object_name"), F.col(column_name).alias("column_name")
    )


def personal_data_spread(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report every column that may contain PII, based on tags and column lineage."""
    logs = open_logs(spark, data)
    tags = logs.current("tag_references")
    accesses = logs.history("access_history")
    return propagate_tag(tags, accesses, PERSONAL_DATA)


def find_transitive_dependents(dependencies: DataFrame) -> DataFrame:
    """Find the views that directly or indirectly depend on each object, with minimum `depth`."""
    return closure(_build_dependency_edges(dependencies)).toDF(
        "object_id", "dependent_id", "depth"
    )


def dependency_impact_closure(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report the downstream views each object could break, based on current dependencies."""
    return find_transitive_dependents(
        open_logs(spark, data).current("object_dependencies")
    )


def find_dependency_components(dependencies: DataFrame) -> DataFrame:
    """Label each object with the minimum object ID and the size of its connected component."""
    components = find_connected_components(_build_dependency_edges(dependencies)).toDF(
        "object_id", "group_id"
    )
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_by_key(components, sizes, ["group_id"])


def dependency_groups(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report groups of objects that must be migrated together, based on current dependencies."""
    return find_dependency_components(
        open_logs(spark, data).current("object_dependencies")
    )


def _build_dependency_edges(dependencies: DataFrame) -> DataFrame:
    edges = dependencies.select("referenced_object_id", "referencing_object_id")
    return edges.toDF("source", "target")


def summarize_call_trees(accesses: DataFrame, queries: DataFrame) -> DataFrame:
    """Return each parent query's descendant count, nesting depth and descendant elapsed time."""
    call_edges = accesses.select("parent_query_id", "query_id").toDF("source", "target")
    child_ids = call_edges.dropna().select(F.col("target").alias("query_id")).distinct()
    durations = lookup_by_id(child_ids, queries, "query_id", "total_elapsed_time").toDF(
        "node", "weight"
    )
    return aggregate_descendants(call_edges, durations).toDF(
        "query_id", "descendants", "levels", "descendant_elapsed_ms"
    )


def query_call_trees(spark: SparkSession, data: str | LogReader) -> DataFrame:
    """Report nested query metrics, rolled up to every ancestor query."""
    read_history = open_logs(spark, data).history
    return summarize_call_trees(
        read_history("access_history"), read_history("query_history")
    )


def find_unused_objects(
    accesses: DataFrame, dependencies: DataFrame, since: datetime
) -> DataFrame:
    """Find tables and views not used on or after `since`, with their read and write activity.

    An object counts as used if a read-only query reads it, or if it is upstream of a used object
    through any chain of writes and view dependencies.
    """
    read_objects = F.array_union(
        *map(data_objects, ("direct_objects_accessed", "base_objects_accessed"))
    )
    query_objects = accesses.select(
        "query_id", "query_start_time", read_objects, data_objects("objects_modified")
    ).toDF("query_id", "time", "read", "written")
    is_read_only = F.size("written") == 0
    is_write = F.col("place") >= F.size("read")
    endpoint_names = (
        full_name(f"{prefix}_database", f"{prefix}_schema", f"{prefix}_object_name")
        for prefix in ("referencing", "referenced")
    )
    view_edges = dependencies.select(*endpoint_names).toDF("source", "target").dropna()
    object_accesses = query_objects.select(
        "*",
        F.posexplode_outer(F.concat("read", "written")).alias("place", "object_name"),
    ).select(
        "object_name",
        F.when(is_write, F.col("query_id")).alias("writer"),
        F.when(~is_write, F.col("time")).alias("last_read"),
        F.when(is_write, F.col("time")).alias("last_write"),
        (is_read_only & (F.col("time") >= moment(since))).alias("used"),
    )
    dependency_nodes = view_edges.select(
        F.explode(F.array("source", "target")).alias("object_name")
    )
    max_exprs = (
        F.max(name).alias(name) for name in ("last_read", "last_write", "used")
    )
    object_stats = materialize(
        object_accesses.unionByName(dependency_nodes, allowMissingColumns=True)
        .groupBy("object_name")
        .agg(*max_exprs, F.count_distinct("writer").alias("writes"))
    ).filter("object_name IS NOT NULL")
    write_edges = query_objects.select(
        F.explode_outer("written").alias("source"), "read"
    )
    write_edges = write_edges.select("source", F.explode_outer("read"))
    seeds = object_stats.filter("used").select(F.col("object_name").alias("node"))
    used_objects = compute_min_distances(seeds, view_edges.union(write_edges)).toDF(
        "object_name", "hops"
    )
    return object_stats.join(used_objects, "object_name", "anti").drop("used")


def unused_data_objects(
    spark: SparkSession, data: str | LogReader, period: TimeRange = QUARTER
) -> DataFrame:
    """Report tables and views unused in the last month of `period`, as deprecation candidates."""
    logs = open_logs(spark, data)
    accesses = logs.history("access_history")
    dependencies = logs.current("object_dependencies")
    return find_unused_objects(accesses, dependencies, period.last_month_start)
