"""Tests for the vector-approximation nearest neighbour search against brute force."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import with_extra_columns
from tests.support import row_counts
from trailkeep.llm.neighbours import nearest_neighbours, tile_grid
from trailkeep.session import create_local_dataframe


def brute_force_neighbours(queries, vectors, k, metric):
    def filter_valid(rows):
        non_null = [
            (i, vector) for i, vector in rows if i is not None and vector is not None
        ]
        return [
            row
            for row in non_null
            if all(x is not None and math.isfinite(x) for x in row[1])
        ]

    def score(left, right):
        pairs = zip(left, right, strict=True)
        return sum(
            x * y if metric == "inner_product" else (x - y) ** 2 for x, y in pairs
        )

    sign = -1 if metric == "inner_product" else 1
    for query_id, query in dict(filter_valid(queries)).items():
        candidates = [row for row in filter_valid(vectors) if row[0] != query_id]
        scored = [
            (i, score(query, vector))
            for i, vector in candidates
            if len(vector) == len(query)
        ]
        top_k = sorted(
            scored, key=lambda neighbour: (sign * neighbour[1], neighbour[0])
        )[:k]
        yield from (
            (query_id, rank, *neighbour) for rank, neighbour in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    ("number", "metric", "layout"),
    [
        ("long", "inner_product", {}),
        ("long", "inner_product", {"cell_bits": 1, "block_size": 4, "batch_size": 7}),
        ("double", "squared_distance", {"cell_bits": 8, "block_size": 50}),
    ],
)
def test_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, number, metric, layout
):
    rng = random.Random(1)
    scale = 1 if number == "long" else 0.125
    vectors = [[rng.randint(-9, 9) * scale for _ in range(6)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 6, [10**6 * scale] * 6] * 3
    rng.shuffle(vectors)
    edge_cases = [None, [1, None, 1, 1, 1, 1], [], [], [1, 2], [3, 4], [5]]
    if number == "double":
        edge_cases += [[math.nan] * 6, [math.inf, 0, 0, 0, 0, 0]]
    rows = [*enumerate(edge_cases + vectors, -10), (None, vectors[0])]
    rows += rows[20:40]
    queries = rows[:10] + rows[::7] + rows[:30:7]

    def create_df(data):
        df = create_local_dataframe(
            spark, data, f"vec_id long, vector array<{number}>"
        ).coalesce(3)
        return with_extra_columns(df, "query_id rank score block batch limit")

    result_df = nearest_neighbours(
        create_df(queries), create_df(rows), 5, metric, **layout
    )
    assert row_counts(result_df) == Counter(
        brute_force_neighbours(queries, rows, 5, metric)
    )


def test_ranks_integer_scores_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), *((i, [2**30, i]) for i in range(1, 9))]
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    ).coalesce(1)
    result_df = nearest_neighbours(vectors_df.filter("vec_id = 0"), vectors_df, 2)
    assert sorted(result_df.collect()) == [(0, 1, 8, 2**60 + 8), (0, 2, 7, 2**60 + 7)]


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_matches_brute_force_with_many_blocks_and_batches_per_task(
    spark, configure, metric
):
    configure({"spark.sql.shuffle.partitions": "2"})
    rng = random.Random(2)
    rows = [(i, [rng.randint(-4, 4) for _ in range(3 + i % 2)]) for i in range(900)]
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    ).coalesce(2)
    queries_df = vectors_df.filter("vec_id % 9 = 0")
    result_df = nearest_neighbours(
        queries_df, vectors_df, 5, metric, block_size=16, batch_size=8
    )
    assert row_counts(result_df) == Counter(
        brute_force_neighbours(rows[::9], rows, 5, metric)
    )


@pytest.mark.parametrize(
    ("batches", "blocks"), [(1, 1), (1, 10**6), (10**6, 1), (240, 750)]
)
def test_tile_grid_uses_all_tasks_and_limits_batches_per_tile(batches, blocks):
    query_groups, block_groups = tile_grid(batches, blocks, tasks=200)
    assert 1 <= query_groups <= batches <= 64 * query_groups
    assert 1 <= block_groups <= blocks
    assert query_groups * block_groups >= min(200, batches * blocks)


def test_tiling_shuffles_far_less_than_cross_join():
    batches, blocks = 24_000, 75_000
    query_groups, block_groups = tile_grid(batches, blocks, tasks=2000)
    assert blocks * query_groups + batches * block_groups < batches * blocks / 60


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="metric"):
        nearest_neighbours(spark.range(1), spark.range(1), 5, "cosine")
