"""Aggregations over each node's descendants in a graph that is nearly a forest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkeep.functions.measures import total
from trailkeep.operators.graph import closure
from trailkeep.operators.joins import join_by_key
from trailkeep.session import materialize, materialize_measuring


def aggregate_descendants(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each non-leaf `node` with its descendant count, `height` and descendant `weight`.

    Edges point from parent (`source`) to child (`target`). `weights` has at most one `weight` per
    `node`, defaulting to 0. Each descendant is counted once, at its shortest distance.

    Trees are aggregated with one row per node. Only a tree that has a cycle or shares a node with
    another needs the transitive closure, because its children's descendants can overlap.
    """
    edges = materialize(
        edges.filter("source != target").select("source", "target").distinct()
    )
    nodes = _aggregate_subtrees(edges, weights)
    multi_parent_edges = edges.join(
        nodes.filter("has_second_parent"), F.col("target") == F.col("node"), "semi"
    )
    endpoints = multi_parent_edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    shared_roots = (
        nodes.join(endpoints, "node")
        .select("root", F.lit(True).alias("shared"))
        .distinct()
    )
    nodes = join_by_key(nodes, materialize(shared_roots), ["root"], "left")
    needs_closure = F.col("root").isNull() | F.col("shared").isNotNull()

    tree_totals = nodes.filter(~needs_closure & (F.col("size") > 1)).selectExpr(
        "node", "size - 1 AS descendants", "height", "subtotal - weight AS weight"
    )
    closure_nodes = nodes.filter(needs_closure).selectExpr("node AS target", "weight")
    closure_nodes, count = materialize_measuring(closure_nodes, F.count("*"))
    if not count:
        return tree_totals
    pairs = join_by_key(
        closure(edges.join(closure_nodes, "target", "semi")), closure_nodes, ["target"]
    )
    closure_totals = pairs.groupBy("source").agg(
        F.count("*"), F.max("depth"), F.sum("weight")
    )
    return tree_totals.union(closure_totals)


def _aggregate_subtrees(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each node's `size`, `height`, `subtotal` and `root`, keeping one parent per node.

    Uses pointer doubling. Before each iteration, a node's totals cover the first `stride` levels of
    its subtree, and `up` is its ancestor `stride` levels above. The node adds its totals to that
    ancestor and inherits the ancestor's `up`, doubling the stride. Nodes on or below a cycle keep a
    null `root`.
    """
    null_parent = F.lit(None).cast(edges.schema["source"].dataType)
    parent_pointers = edges.selectExpr("target AS node", "source AS up")
    node_records = parent_pointers.union(
        edges.select("source", null_parent)
    ).unionByName(weights, True)
    initial_nodes = node_records.groupBy("node").agg(
        F.min("up").alias("up"),
        F.when(F.count("up") == 0, F.col("node")).alias("root"),
        (F.count("up") > 1).alias("has_second_parent"),
        total("weight").alias("weight"),
        total("weight").alias("subtotal"),
        F.lit(1).cast("long").alias("size"),
        F.lit(0).alias("height"),
    )
    nodes, active_count = materialize_measuring(initial_nodes, F.count("up"))
    stride, previous_count = 1, None
    # In a tree, each iteration moves some pointer past its root, so no progress means only cycles.
    while active_count and active_count != previous_count:
        previous_count = active_count
        nodes, active_count = materialize_measuring(
            _apply_pointer_doubling(nodes, stride), F.count("up")
        )
        stride *= 2
    return nodes


def _apply_pointer_doubling(nodes: DataFrame, stride: int) -> DataFrame:
    active_nodes = nodes.filter("up IS NOT NULL")
    ancestors = nodes.selectExpr("node AS up", "up AS next_up", "root AS next_root")
    next_pointers = join_by_key(
        active_nodes.select("node", "up"), ancestors, ["up"]
    ).drop("up")
    propagated_totals = active_nodes.groupBy(F.col("up").alias("node")).agg(
        F.sum("subtotal").alias("more_weight"),
        F.sum("size").alias("more_nodes"),
        (F.max("height") + stride).alias("new_height"),
    )
    return (
        nodes.join(propagated_totals, "node", "left")
        .join(next_pointers, "node", "left")
        .selectExpr(
            "node",
            "next_up AS up",
            "coalesce(root, next_root) AS root",
            "has_second_parent",
            "weight",
            "subtotal + coalesce(more_weight, 0) AS subtotal",
            "size + coalesce(more_nodes, 0) AS size",
            "coalesce(new_height, height) AS height",
        )
    )
