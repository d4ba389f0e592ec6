"""Reachability and connected components over edges with the columns `source` and `target`.

Nodes may be of any orderable type, including structs. Every algorithm iterates to convergence with
no depth limit, and materializes each iteration in the shared directory.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.joins import join_by_key, join_many_to_many
from trailkeep.session import materialize, materialize_measuring

# Hops between materializations of the visited set, which keep the query plan short on long chains.
_MATERIALIZE_INTERVAL = 6


def closure(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure: each reachable (`source`, `target`) and its minimum `depth`.

    Self-pairs are excluded. Each iteration extends only the longest known paths, but by any known
    path. The search depth therefore doubles each time, and a shortest path is built in only one
    way. Each iteration materializes only its new paths.
    """
    paths = new_paths = materialize(
        _simplify_edges(edges).withColumn("depth", F.lit(1))
    )
    search_depth = max_depth = 1
    while max_depth == search_depth:
        prefixes = new_paths.filter(F.col("depth") == search_depth).select(
            "source", F.col("target").alias("via")
        )
        extended = (
            join_many_to_many(
                prefixes, paths.withColumnRenamed("source", "via"), ["via"]
            )
            .filter(F.col("source") != F.col("target"))
            .groupBy("source", "target")
            .agg((F.min("depth") + search_depth).alias("depth"))
            .join(paths, ["source", "target"], "anti")
        )
        new_paths, max_depth = materialize_measuring(extended, F.max("depth"))
        paths = paths.union(new_paths)
        search_depth = search_depth * 2
    return paths


def find_shortest_paths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each seed `source` to every reachable `target`, and to itself.

    Unlike a transitive closure, this only follows paths that start at a seed. Edges may have a
    validity interval in `since` and `until`, where null means unbounded. A path is then valid over
    the intersection of its edges' intervals, and a pair gets one row per such interval.

    Each path carries its target's out-degree as `onward`. Materializing one iteration therefore
    gives the size of the next, and shows whether it is needed at all.
    """
    interval_columns = [name for name in ("since", "until") if name in edges.columns]
    not_self_loop = F.col("source") != F.col("target")
    next_join_size = F.sum("onward")
    edges = (
        edges.filter(not_self_loop)
        .select("source", "target", *interval_columns)
        .distinct()
    )
    out_degrees = edges.groupBy("source").count().toDF("target", "onward")
    steps = materialize(join_by_key(edges, out_degrees, ["target"], "left"))
    steps = steps.toDF(
        "via", "target", *(f"step_{name}" for name in interval_columns), "onward"
    )
    unbounded = [
        F.lit(None).cast(edges.schema[name].dataType).alias(name)
        for name in interval_columns
    ]
    seed_paths = seeds.select(
        "source", F.col("source").alias("target"), *unbounded
    ).distinct()
    new_paths = join_by_key(seed_paths, out_degrees, ["target"], "left")
    frontier, match_count = materialize_measuring(
        new_paths.withColumn("hops", F.lit(0)), next_join_size
    )
    visited, hops = frontier.drop("onward"), 1
    while match_count:
        prefixes = frontier.drop("onward").withColumnRenamed("target", "via")
        extended = join_many_to_many(
            prefixes, steps, ["via"], known_matches=match_count
        )
        if interval_columns:
            overlap = F.greatest("since", "step_since"), F.least("until", "step_until")
            extended = extended.withColumns(
                dict(zip(interval_columns, overlap, strict=True))
            )
            extended = extended.filter("coalesce(since < until, true)")
        candidates = (
            extended.filter(not_self_loop)
            .select(*seed_paths.columns, "onward")
            .distinct()
        )
        new_paths = join_by_key(
            candidates, visited, seed_paths.columns, "anti", nulls_match=True
        )
        frontier, match_count = materialize_measuring(
            new_paths.withColumn("hops", F.lit(hops)), next_join_size
        )
        visited = _union_frontier(visited, frontier.drop("onward"), hops)
        hops = hops + 1
    return visited


def compute_min_distances(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from any seed to each reachable `node`, including the seeds.

    This is a multi-source breadth-first search, which keeps one row per node rather than per pair.
    """
    steps = materialize(_simplify_edges(edges)).withColumnRenamed("source", "node")
    visited = frontier = materialize(
        seeds.select("node", F.lit(0).alias("hops")).distinct()
    )
    for hops in count(1):
        targets = (
            join_by_key(steps, frontier, ["node"], "semi").select("target").toDF("node")
        )
        new_nodes = (
            targets.distinct()
            .join(visited, "node", "anti")
            .withColumn("hops", F.lit(hops))
        )
        frontier, frontier_size = materialize_measuring(new_nodes, F.count("*"))
        if not frontier_size:
            break
        visited = _union_frontier(visited, frontier, hops)
    return visited


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with the smallest node of its undirected `component`.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Long chains halve with each iteration, the number of
    links never grows, and no task holds all the neighbours of a node.
    """
    edges = edges.dropna(subset=["source", "target"])
    links = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    changed = True
    while changed:
        links, changed = materialize_measuring(
            _small_star(_large_star(links)), F.bool_or("moved")
        )
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    labelled = join_by_key(nodes, links, ["node"], "left")
    return labelled.select("node", F.coalesce("parent", "node").alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges, self-loops and edges with a null endpoint."""
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )


def _union_frontier(visited: DataFrame, frontier: DataFrame, hops: int) -> DataFrame:
    combined = visited.union(frontier)
    return combined if hops % _MATERIALIZE_INTERVAL else materialize(combined)


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link from its parent to that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    return join_by_key(links, grandparents, ["parent"], "left").select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that one."""
    is_extra_parent = F.col("parent") != F.col("lowest")
    return (
        join_by_key(links, _get_min_parents(links), ["node"])
        .groupBy(
            F.when(is_extra_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("lowest").alias("parent"),
        )
        .agg(F.bool_or(F.col("moved") | is_extra_parent).alias("moved"))
    )
