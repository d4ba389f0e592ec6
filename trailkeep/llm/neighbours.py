"""Exact k-nearest-neighbour search using a vector-approximation file (VA-file).

Each block of the file stores its vectors quantised to grid cells, at one byte per dimension, and
the exact vectors separately. A cell gives lower and upper bounds on its vector's distance to a
query. See Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). A search has two passes:

1. Query batches scan only the cells. A query's k-th smallest upper bound is its `limit`.
2. Each query reads only the blocks with a lower bound within that limit. It scores their exact
   vectors in lower-bound order, stopping once no remaining vector can enter its top k.

Each pass emits at most k values per query and block, regardless of ties or duplicates. The first
pass prunes blocks using the bounds from blocks scanned earlier in the same task.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trailkeep.operators.joins import join_by_key
from trailkeep.session import materialize, materialize_measuring, get_shuffle_partitions

Metric = Literal["inner_product", "squared_distance"]

_BLOCK_SCHEMA = "dimension int, ids binary, cells binary, grid binary, exact binary"

# Relative tolerance for widening bounds, so floating-point rounding cannot invalidate them.
_ROUNDING_TOLERANCE = 1e-9

# Approximate maximum number of query batches a task buffers while streaming blocks.
_BATCHES_PER_STRIP = 64

# Use several tiles per task to reduce skew from hash partitioning.
_TILES_PER_TASK = 4


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    cell_bits: int = 6,
    block_size: int = 4096,
    batch_size: int = 256,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `vector` columns; others are ignored. Vectors are ranked by highest
    inner product or lowest squared distance, with ties broken by the smaller id. Scores are doubles,
    or exact longs if both inputs hold integers, in which case they must fit in 64 bits.

    A query is compared with vectors of the same dimension, excluding those with the same id. Rows
    with a null id, a null vector, or a null or non-finite component are dropped. Duplicate vectors
    count separately, while queries are deduplicated by id, keeping the greatest vector. `cell_bits`,
    `block_size` and `batch_size` trade memory for compute and do not affect the result.
    """
    if k < 1 or not 1 <= cell_bits <= 8 or metric not in Metric.__args__:
        raise ValueError(
            f"needs k >= 1, cell_bits from 1 to 8 and a metric of {Metric.__args__}"
        )
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    sql_type, dtype = ("long", np.int64) if is_integral else ("double", np.float64)

    pack = partial(_pack_blocks, cell_bits=cell_bits, block_size=block_size)
    packed = _filter_valid_vectors(vectors, sql_type).mapInArrow(pack, _BLOCK_SCHEMA)
    blocks, num_blocks = _stored(
        packed.withColumn("block", F.monotonically_increasing_id()), 1
    )
    unique_queries = _filter_valid_vectors(queries, sql_type).groupBy(
        F.col("vec_id").alias("query_id")
    )
    unique_queries, batches = _stored(
        unique_queries.agg(F.max("vector").alias("vector")), batch_size
    )
    unique_queries = unique_queries.withColumn(
        "batch", F.pmod(F.xxhash64("query_id"), F.lit(batches))
    )

    bounds = _build_tiles(
        unique_queries, batches, blocks.drop("exact"), num_blocks
    ).mapInArrow(
        partial(_scan_cells, k=k, metric=metric),
        "query_id long, block long, least_lower double, least_uppers array<double>",
    )
    candidate_blocks = _select_candidate_blocks(materialize(bounds), unique_queries, k)
    scored = join_by_key(candidate_blocks, blocks, ["block"]).mapInArrow(
        partial(_rerank_exact, k=k, metric=metric, dtype=dtype),
        f"query_id long, vec_id long, score {sql_type}",
    )
    score_order = F.desc("score") if metric == "inner_product" else F.asc("score")
    ranked = scored.withColumn("rank", _rank_per_query(score_order, "vec_id"))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast(f"array<{sql_type}>")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return typed.filter(F.col("vec_id").isNotNull() & is_finite)


def _stored(df: DataFrame, group_size: int) -> tuple[DataFrame, int]:
    """Materialize `df` to shared storage and return it with its count of `group_size`-row groups."""
    df, num_rows = materialize_measuring(df, F.count("*"))
    return df, max(1, math.ceil(num_rows / group_size))


def _rank_per_query(*order_by: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy("query_id").orderBy(*order_by))


def tile_grid(batches: int, num_blocks: int, tasks: int) -> tuple[int, int]:
    """Return the number of query batch partitions (strips) and block partitions (lanes).

    Each block is shuffled once per strip and each batch once per lane. They are similar in size,
    so shuffle volume is lowest when a tile has about as many batches as blocks.
    """
    num_tiles = tasks * _TILES_PER_TASK
    balanced_strips = round(math.sqrt(num_tiles * batches / num_blocks))
    num_strips = min(
        batches, max(balanced_strips, math.ceil(batches / _BATCHES_PER_STRIP))
    )
    return num_strips, min(num_blocks, math.ceil(num_tiles / num_strips))


def _build_tiles(
    queries: DataFrame, batches: int, blocks: DataFrame, num_blocks: int
) -> DataFrame:
    """Join each query batch to every block of the same dimension, ordered by strip in each task."""
    tasks = get_shuffle_partitions(queries.sparkSession)
    num_strips, num_lanes = tile_grid(batches, num_blocks, tasks)
    query_batches = (
        queries.groupBy("batch", F.size("vector").alias("dimension"))
        .agg(
            F.sort_array(F.collect_list(F.struct("query_id", "vector"))).alias(
                "queries"
            )
        )
        .withColumn("strip", F.col("batch") % num_strips)
        .withColumn("lane", F.expr(f"explode(sequence(0L, {num_lanes - 1}))"))
    )
    replicated_blocks = blocks.withColumn(
        "lane", F.pmod(F.xxhash64("block"), F.lit(num_lanes))
    ).withColumn("strip", F.expr(f"explode(sequence(0L, {num_strips - 1}))"))
    tasks = min(tasks, num_strips * num_lanes)
    join_keys = ["strip", "lane", "dimension"]
    return replicated_blocks.repartition(tasks, *join_keys).join(
        query_batches.repartition(tasks, *join_keys).hint("merge"), join_keys
    )


def _select_candidate_blocks(
    bounds: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """For each block and batch, collect the queries that may have a top-k neighbour in the block."""
    limits = (
        bounds.select("query_id", F.explode("least_uppers").alias("limit"))
        .withColumn("place", _rank_per_query("limit"))
        .filter(F.col("place") <= k)
        .groupBy("query_id")
        .agg(F.max("limit").alias("limit"))
    )
    return (
        bounds.join(queries.join(limits, "query_id"), "query_id")
        .filter(F.col("least_lower") <= F.col("limit"))
        .groupBy("block", "batch")
        .agg(F.collect_list(F.struct("query_id", "vector", "limit")).alias("queries"))
    )


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def _unpack(row: pa.StructScalar, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(row[column].as_py(), dtype)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], cell_bits: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal dimension into blocks, each quantised over its own min-max range."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(lengths):
            same_dimension = batch.filter(pa.array(lengths == dimension))
            for offset in range(0, len(same_dimension), block_size):
                block = same_dimension.slice(offset, block_size)
                vectors = _to_matrix(block["vector"], dimension)
                grid_min = vectors.min(axis=0).astype(float)
                step = (vectors.max(axis=0) - grid_min) / 2**cell_bits
                cells = ((vectors - grid_min) / np.where(step > 0, step, 1)).clip(
                    0, 2**cell_bits - 1
                )
                arrays = {
                    "ids": block["vec_id"].to_numpy(),
                    "cells": cells.astype(np.uint8),
                    "grid": np.stack((grid_min, step)),
                    "exact": vectors,
                }
                packed = {name: [array.tobytes()] for name, array in arrays.items()}
                yield pa.record_batch(
                    {"dimension": pa.array([dimension], pa.int32()), **packed}
                )


def _distance_bounds(
    pair: pa.StructScalar, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the distance from each query to each cell.

    Self-matches get infinite bounds. For the inner product metric, distance is the negated product.
    """
    ids = _unpack(pair, "ids", np.int64)
    dimension = pair["dimension"].as_py()
    grid_min, step = _unpack(pair, "grid", np.float64).reshape(2, dimension)
    centres = (
        grid_min
        + (_unpack(pair, "cells", np.uint8).reshape(len(ids), dimension) + 0.5) * step
    )
    half_widths = step / 2 + _ROUNDING_TOLERANCE * (np.abs(centres).max(axis=0) + step)
    queries = _to_matrix(pair["queries"].values.field("vector"), dimension).astype(
        float
    )
    products = queries @ centres.T
    if metric == "inner_product":
        margin = (np.abs(queries) @ half_widths)[:, None]
        lower = -margin - products
        upper = margin - products
    else:
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(centres).sum(
            axis=1
        )
        radius = np.linalg.norm(half_widths)
        min_dist = (
            np.sqrt((sq_norms * (1 - _ROUNDING_TOLERANCE) - 2 * products).clip(0))
            - radius
        )
        max_dist = np.sqrt(sq_norms * (1 + _ROUNDING_TOLERANCE) - 2 * products) + radius
        lower = np.square(min_dist.clip(0))
        upper = np.square(max_dist)
    is_self_match = pair["queries"].values.field("query_id").to_numpy()[:, None] == ids
    lower[is_self_match] = upper[is_self_match] = np.inf
    return lower, upper


def _scan_cells(
    batches: Iterator[pa.RecordBatch], k: int, metric: Metric
) -> Iterator[pa.RecordBatch]:
    """Yield bounds per query and block, pruning blocks when k earlier vectors are provably closer."""
    pairs = (pair for batch in batches for pair in batch.to_struct_array())
    for _, strip_pairs in groupby(pairs, lambda pair: pair["strip"].as_py()):
        top_uppers_by_batch = {}
        for pair in strip_pairs:
            lower, upper = _distance_bounds(pair, metric)
            batch_key = pair["batch"].as_py(), pair["dimension"].as_py()
            top_uppers = top_uppers_by_batch.setdefault(
                batch_key, np.full((len(lower), k), np.inf)
            )
            min_lower = lower.min(axis=1)
            active_queries = np.flatnonzero(min_lower <= top_uppers[:, -1])
            if not len(active_queries):
                continue
            block_uppers = np.partition(
                upper[active_queries], min(k, upper.shape[1]) - 1
            )[:, :k]
            top_uppers[active_queries] = np.sort(
                np.hstack((top_uppers[active_queries], block_uppers))
            )[:, :k]
            yield pa.record_batch(
                {
                    "query_id": pair["queries"]
                    .values.field("query_id")
                    .take(active_queries),
                    "block": pa.repeat(pair["block"], len(active_queries)),
                    "least_lower": min_lower[active_queries],
                    "least_uppers": block_uppers.tolist(),
                }
            )


def _rerank_exact(
    batches: Iterator[pa.RecordBatch], k: int, metric: Metric, dtype: type
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            ids, queries = _unpack(pair, "ids", np.int64), pair["queries"].values
            vectors = _unpack(pair, "exact", dtype).reshape(
                len(ids), pair["dimension"].as_py()
            )
            results = [
                _top_k_in_block(query, lower, ids, vectors, k, metric)
                for query, lower in zip(
                    queries, _distance_bounds(pair, metric)[0], strict=True
                )
            ]
            vec_ids, scores = zip(*results, strict=True)
            query_ids = (
                queries.field("query_id").to_numpy().repeat([len(s) for s in scores])
            )
            columns = [query_ids, np.concatenate(vec_ids), np.concatenate(scores)]
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _top_k_in_block(
    query: pa.StructScalar,
    lower: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    metric: Metric,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a query's top-k ids and scores, scoring candidates in chunks that double in size."""
    query_vector = query["vector"].values.to_numpy()
    limit = query["limit"].as_py()
    candidates = np.flatnonzero((lower <= limit) & (ids != query["query_id"].as_py()))
    candidates = candidates[np.argsort(lower[candidates])]
    sign = -1 if metric == "inner_product" else 1
    top_ids = ids[:0]
    scores = np.empty(0, vectors.dtype)
    chunk_size = k
    while len(candidates) and (
        len(top_ids) < k or lower[candidates[0]] <= sign * scores[-1]
    ):
        rows = candidates[:chunk_size]
        candidates = candidates[chunk_size:]
        chunk_size = 2 * chunk_size
        chunk = vectors[rows]
        chunk_scores = (
            chunk @ query_vector
            if metric == "inner_product"
            else np.square(chunk - query_vector).sum(axis=1)
        )
        top_ids = np.concatenate((top_ids, ids[rows]))
        scores = np.concatenate((scores, chunk_scores))
        order = np.lexsort((top_ids, sign * scores))[:k]
        top_ids, scores = top_ids[order], scores[order]
    return top_ids, scores
