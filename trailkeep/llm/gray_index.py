"""Hamming-distance similarity search over 64-bit fingerprints, using a Gray-order tree index.

Neighbours in Gray order share most of their leading bits. Fingerprints are sorted by Gray rank,
and each run is summarised by a node holding their common bits as a `mask` and a `pattern`. Nodes
are grouped into parents in the same way. The search traverses node pairs top-down, accumulates the
Hamming distance over the bits resolved at each level, and prunes a pair and its subtrees once the
distance exceeds the limit. See Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015).

Fingerprints that differ in at most d bits match exactly in at least one of d + 1 bands. Each band
has its own tree, built on fingerprints rotated so that the band comes first. Requiring an exact
match in that band allows pruning even at the top levels.

The upper levels are DataFrames, traversed with joins. The levels within a block of fingerprints
are built by the task that processes the block. Dense regions simply span more blocks.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeep.operators.joins import join_by_key
from trailkeep.session import materialize, materialize_measuring

_UPPER_FANOUT = 32
_LOWER_FANOUT = 4
_PAIRS_PER_STEP = 8192

# The (masks, patterns) at each level of a block's tree, from the leaf fingerprints up.
_Tree = list[tuple[np.ndarray, np.ndarray]]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return (`source`, `target`) edges connecting distinct near-duplicate `fingerprint` values.

    Each task reduces its matching pairs to a spanning forest. This preserves the connected
    components while keeping the edge count proportional to the number of fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"the bit distance must be from 0 to 63, not {max_distance}")
    blocks, id_bound = _build_blocks(
        _compute_gray_ranks(fingerprints, max_distance), block_size
    )
    levels = _build_upper_levels(blocks, id_bound)
    pairs = levels[-1].selectExpr(
        "turn", "node left", "node right", "0L settled", "0 spent"
    )
    for level in reversed(levels):
        pairs = _expand_child_pairs(
            _join_pair_nodes(pairs, level, "children"), max_distance
        )
    find_edges = partial(_link_blocks, max_distance=max_distance)
    return _join_pair_nodes(pairs, blocks, "ranks").mapInArrow(
        find_edges, "source long, target long"
    )


def _band_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _compute_gray_ranks(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Compute each fingerprint's Gray `rank` per band, after rotating it left by `turn` bits."""
    rotations = [band * _band_bits(max_distance) for band in range(max_distance + 1)]
    ranked = fingerprints.withColumn("turn", F.explode(F.lit(rotations))).selectExpr(
        "turn",
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn) AS rank",
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.selectExpr(
            "turn", f"rank ^ shiftrightunsigned(rank, {shift}) AS rank"
        )
    return ranked


def _shared_bits() -> list[Column]:
    """Return aggregate expressions for the `mask` and `pattern` common to a group of nodes."""
    mask = F.expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))")
    return [mask.alias("mask"), F.bit_and("pattern").alias("pattern")]


def _build_blocks(ranked: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return blocks of sorted `ranks` with increasing `node` ids, and an upper bound on the ids."""
    blocks = (
        ranked.repartitionByRange("turn", "rank")
        .sortWithinPartitions("turn", "rank")
        .selectExpr(
            "*",
            "spark_partition_id() AS slice",
            # The lower 33 bits of the id hold the row number within the partition.
            f"monotonically_increasing_id() % {1 << 33} DIV {block_size} AS place",
            "-1L AS mask",
            "rank ^ shiftrightunsigned(rank, 1) AS pattern",
        )
        .groupBy("turn", "slice", "place")
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"), *_shared_bits())
    )
    blocks, max_indices = materialize_measuring(
        blocks, F.array(F.max("slice"), F.max("place"))
    )
    num_partitions, blocks_per_partition = ((index or 0) + 1 for index in max_indices)
    node_id = F.col("slice").cast("long") * blocks_per_partition + F.col("place")
    return blocks.withColumn("node", node_id), num_partitions * blocks_per_partition


def _build_upper_levels(nodes: DataFrame, id_bound: int) -> list[DataFrame]:
    """Build the levels above `nodes`, up to one root per tree. Each node lists its `children`."""
    levels = []
    while id_bound > 1 or not levels:
        parents = nodes.groupBy(
            "turn", F.expr(f"node DIV {_UPPER_FANOUT}").alias("node")
        )
        children = F.collect_list(F.struct("node", "mask", "pattern")).alias("children")
        nodes = materialize(parents.agg(children, *_shared_bits()))
        levels.append(nodes)
        id_bound = math.ceil(id_bound / _UPPER_FANOUT)
    return levels


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in ("left", "right"):
        values = nodes.select("turn", "node", column).toDF(
            "turn", side, f"{side}_{column}"
        )
        pairs = join_by_key(pairs, values, ["turn", side])
    return pairs


def _expand_child_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Expand node pairs into child pairs, pruning those that cannot contain near-duplicates."""
    return (
        pairs.withColumn("a", F.explode("left_children"))
        .withColumn("b", F.explode("right_children"))
        .withColumn(
            "differing", F.expr("(a.pattern ^ b.pattern) & a.mask & b.mask & ~settled")
        )
        .withColumn("spent", F.col("spent") + F.bit_count("differing"))
        .filter(F.shiftrightunsigned("differing", 64 - _band_bits(max_distance)) == 0)
        .filter(f"a.node <= b.node AND spent <= {max_distance}")
        .selectExpr(
            "turn", "a.node left", "b.node right", "a.mask & b.mask settled", "spent"
        )
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            left = _ranks_to_gray_codes(pair["left_ranks"])
            right = _ranks_to_gray_codes(pair["right_ranks"])
            same_block = pair["left"] == pair["right"]
            codes = left if same_block else np.concatenate((left, right))
            roots = np.arange(len(codes))
            for i, j in _find_near_pairs(left, right, same_block, max_distance):
                roots = _union_components(roots, i, j + len(codes) - len(right))
            rotation = pair["turn"].as_py()
            fingerprints = ((codes >> rotation) | (codes << (64 - rotation) % 64)).view(
                np.int64
            )
            non_root = roots != np.arange(len(codes))
            edges = {
                "source": fingerprints[non_root],
                "target": fingerprints[roots[non_root]],
            }
            yield pa.record_batch(edges)


def _ranks_to_gray_codes(ranks: pa.ListScalar) -> np.ndarray:
    unsigned = ranks.values.to_numpy().view(np.uint64)
    return unsigned ^ (unsigned >> 1)


def _build_tree(codes: np.ndarray, height: int) -> _Tree:
    and_bits, or_bits, levels = codes, codes, []
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        starts = np.arange(0, len(and_bits), _LOWER_FANOUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
    return levels


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, same_block: bool, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of near-duplicate codes in two blocks, in batches of bounded size."""
    height = int(math.log(max(len(left), len(right)), _LOWER_FANOUT)) + 1
    left_tree = _build_tree(left, height)
    right_tree = _build_tree(right, height)
    left_child, right_child = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)

    def visit(level, i, j, compared_mask, distance):
        (left_mask, left_pattern), (right_mask, right_pattern) = (
            left_tree[level],
            right_tree[level],
        )
        is_valid = (
            (i < len(left_mask)) & (j < len(right_mask)) & ((i <= j) | (not same_block))
        )
        i, j = i[is_valid], j[is_valid]
        shared_mask = left_mask[i] & right_mask[j]
        diff_bits = (
            (left_pattern[i] ^ right_pattern[j])
            & shared_mask
            & ~compared_mask[is_valid]
        )
        distance = distance[is_valid] + np.bitwise_count(diff_bits)
        band_matches = diff_bits >> (64 - _band_bits(max_distance)) == 0
        candidates = np.flatnonzero(band_matches & (distance <= max_distance))
        if level == 0:
            yield i[candidates], j[candidates]
            return
        for start in range(0, len(candidates), _PAIRS_PER_STEP):
            batch = candidates[start : start + _PAIRS_PER_STEP]
            yield from visit(
                level - 1,
                (i[batch, None] * _LOWER_FANOUT + left_child).ravel(),
                (j[batch, None] * _LOWER_FANOUT + right_child).ravel(),
                shared_mask[batch].repeat(len(left_child)),
                distance[batch].repeat(len(left_child)),
            )

    root = np.zeros(1, np.int64)
    return visit(height, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))


def _union_components(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the components of each (`i`, `j`) pair. A component's root is its smallest index."""
    while (disjoint := roots[i] != roots[j]).any():
        i, j = roots[i[disjoint]], roots[j[disjoint]]
        np.minimum.at(roots, np.maximum(i, j), np.minimum(i, j))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
