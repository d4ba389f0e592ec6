"""Test the generic operators against brute force on data with hot keys, nulls and duplicates."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import row_counts, day, final_plan, max_partition_fraction
from trailkeep.operators import trees
from trailkeep.operators.graph import (
    closure,
    find_connected_components,
    compute_min_distances,
    find_shortest_paths,
)
from trailkeep.operators.increments import DEFAULT_WATERMARK
from trailkeep.operators.joins import join_by_key, join_many_to_many, lookup_by_id
from trailkeep.operators.periods import with_coverage, with_event_count
from trailkeep.operators.replay import WatermarkReplay
from trailkeep.operators.running import RunningAggregate, with_running_aggregates
from trailkeep.operators.versions import explode_by_count
from trailkeep.session import create_local_dataframe

EDGE_SCHEMA = "source int, target int"


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, {(1, "a"): 2}),
        ("inner", True, {(1, "a"): 2, (None, "b"): 1}),
        ("left", False, {(1, "a"): 2, (2, None): 1, (None, None): 1}),
        ("semi", True, {1: 2, None: 1}),
        ("anti", False, {2: 1, None: 1}),
    ],
)
def test_join_by_key(spark, how, nulls_match, expected):
    left_df = create_local_dataframe(spark, [(1,), (1,), (2,), (None,)], "id int")
    right_df = create_local_dataframe(
        spark, [(1, "a"), (None, "b")], "id int, value string"
    )
    assert (
        row_counts(join_by_key(left_df, right_df, ["id"], how, nulls_match)) == expected
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_uses_skew_join_when_right_side_is_aggregated_by_join_key(spark, how):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id % 100) AS key", "md5(string(id)) AS payload"
    )
    assert "skew=true" in final_plan(
        join_by_key(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
    )


def test_lookup_does_not_fan_out_on_duplicates(spark):
    df = create_local_dataframe(spark, [(1,), (1,), (2,), (None,)], "id int")
    lookup_df = create_local_dataframe(
        spark, [(1, "a"), (1, "a"), (3, "c")], "id int, value string"
    )
    assert row_counts(lookup_by_id(df, lookup_df, "id", "value")) == {
        (1, "a"): 2,
        (2, None): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize(("hot_left", "hot_right"), [(150, 100), (1, 6000), (6000, 1)])
def test_many_to_many_join_returns_all_pairs_without_partition_skew(
    spark, hot_left, hot_right
):
    def make_skewed_rows(num_hot_rows):
        return [(0, n) for n in range(num_hot_rows)] + [
            (key, 0) for key in (None, *range(1, 20))
        ]

    left = make_skewed_rows(hot_left)
    right = make_skewed_rows(hot_right)
    joined_df = join_many_to_many(
        create_local_dataframe(spark, left, "key int, a int"),
        create_local_dataframe(spark, right, "key int, b int"),
        ["key"],
        rows_per_task=500,
    )
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key is not None
    ]
    assert row_counts(joined_df) == Counter(expected)
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_span_partitions_of_hot_key(spark):
    rng = random.Random(2)
    sizes = {"hot": 1500, None: 300, **{f"user{n}": 20 for n in range(10)}}
    values_by_key = {
        key: [rng.randrange(-5, 9) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [
        (key, n, value)
        for key in values_by_key
        for n, value in enumerate(values_by_key[key])
    ]
    rng.shuffle(rows)
    result_df = with_running_aggregates(
        create_local_dataframe(spark, rows, "key string, position int, value int"),
        ["key"],
        ["position"],
        total=RunningAggregate(F.sum, F.col("value")),
        record=RunningAggregate(F.max, F.col("value"), include_current=False),
    )
    expected = [
        (key, n, values[n], sum(values[: n + 1]), max(values[:n], default=None))
        for key, values in values_by_key.items()
        for n in range(len(values))
    ]
    assert row_counts(result_df) == Counter(expected)
    assert max_partition_fraction(result_df) < 0.5


@pytest.mark.usefixtures("as_if_large")
def test_coverage_matches_a_range_join(spark):
    rng = random.Random(3)
    bounds = [None, *range(30)]
    periods = [(rng.randrange(12), *rng.choices(bounds, k=2)) for _ in range(40)]
    events = [(key, time) for key in range(14) for time in range(30)]
    result_df = with_coverage(
        create_local_dataframe(spark, events, "key int, time int"),
        create_local_dataframe(
            spark, periods + periods[:5], "key int, start int, end int"
        ),
        ["key"],
        "time",
        "start",
        "end",
    )

    def compute_expected_row(key, time):
        key_periods = [
            (start, end) for period_key, start, end in periods if period_key == key
        ]
        started_period_ends = [
            end for start, end in key_periods if start is not None and start <= time
        ]
        past_ends = [end for _, end in key_periods if end is not None and end <= time]
        return (
            key,
            time,
            any(end is None or end > time for end in started_period_ends),
            max(past_ends, default=None),
        )

    assert row_counts(result_df) == Counter(
        compute_expected_row(*event) for event in events
    )


@pytest.mark.usefixtures("as_if_large")
def test_event_counts_match_a_range_join(spark):
    rng = random.Random(13)
    periods = {
        (rng.randrange(5), *sorted(rng.choices(range(20), k=2))) for _ in range(60)
    }
    keys = [None, 0, 0, 0, 1, 2, 9]
    times = [None, *range(20)]
    events = [(rng.choice(keys), rng.choice(times)) for _ in range(300)]
    result_df = with_event_count(
        create_local_dataframe(spark, periods, "key int, start int, end int"),
        create_local_dataframe(spark, events, "key int, time int"),
        ["key"],
        "time",
        "start",
        "end",
    )
    expected = [
        (
            key,
            start,
            end,
            sum(
                event_key == key and time in range(start, end)
                for event_key, time in events
            ),
        )
        for key, start, end in periods
    ]
    assert row_counts(result_df) == Counter(expected)


def make_graph_edges(chain_length):
    """Build edges with a shuffled chain, a hub, random cycles, a self-loop, duplicates and nulls."""
    rng = random.Random(4)
    chain = rng.sample(range(100, 200), chain_length + 1)
    edges = list(pairwise(chain))
    edges += [(299, leaf) for leaf in range(200, 240)]
    edges += [(rng.randrange(30), rng.randrange(30)) for _ in range(35)]
    return [*edges, *edges[:9], (1, 2), (2, 1), (400, 400), (None, 500), (501, None)]


def reference_hop_counts(seeds, edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        if source is not None and target is not None:
            adjacency[source].add(target)
    hops, queue = dict.fromkeys(seeds, 0), list(seeds)
    for node in queue:
        for target in adjacency[node] - hops.keys():
            hops[target] = hops[node] + 1
            queue.append(target)
    return hops


def test_closure_finds_every_shortest_path(spark):
    edges = make_graph_edges(chain_length=37)
    expected = [
        (source, target, depth)
        for source in {source for source, _ in edges}
        for target, depth in reference_hop_counts([source], edges).items()
        if depth
    ]
    assert row_counts(
        closure(create_local_dataframe(spark, edges, EDGE_SCHEMA))
    ) == Counter(expected)


def test_shortest_paths_start_at_seeds_and_respect_edge_validity_intervals(spark):
    rng = random.Random(5)
    edges = [
        (*rng.choices(range(9), k=2), rng.randrange(5), rng.choice([None, None, 2, 4]))
        for _ in range(30)
    ]
    seeds_df = create_local_dataframe(spark, [(0,), (1,), (99,)], "source int")
    paths = find_shortest_paths(
        seeds_df,
        create_local_dataframe(spark, edges, f"{EDGE_SCHEMA}, since int, until int"),
    )
    paths = paths.fillna({"since": 0, "until": 9}).orderBy(F.desc("hops")).collect()
    for time in range(6):
        active_edges = [edge[:2] for edge in edges if edge[2] <= time < (edge[3] or 9)]
        for seed in (0, 1, 99):
            active_paths = [
                path
                for path in paths
                if path.source == seed and path[2] <= time < path[3]
            ]
            assert {
                path.target: path.hops for path in active_paths
            } == reference_hop_counts([seed], active_edges)


def test_shortest_paths_traverse_long_chains_and_terminate_on_cycles(spark):
    edges = [
        *((node, node + 1) for node in range(8)),
        (3, 1),
        (20, 21),
        (21, 20),
        (5, None),
    ]
    seeds_df = create_local_dataframe(spark, [(0,), (0,), (8,), (20,)], "source int")
    expected = [
        *((0, node, node) for node in range(9)),
        (8, 8, 0),
        (20, 20, 0),
        (20, 21, 1),
    ]
    assert (
        sorted(
            find_shortest_paths(
                seeds_df, create_local_dataframe(spark, edges, EDGE_SCHEMA)
            ).collect()
        )
        == expected
    )


def test_descendant_aggregates_are_exact_with_cycles_and_shared_children(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(1000, node), node) for node in range(1001, 1040)]
    edges += [
        (2000, 2001),
        (2000, 2002),
        (2001, 2003),
        (2002, 2003),
        (2003, 2004),
        (2010, 2004),
    ]
    edges += [
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (3002, 3003),
        *make_graph_edges(9),
    ]
    nodes = {node for edge in edges for node in edge} - {None}
    weights = {node: node for node in nodes if node % 3}
    expected = [
        (
            node,
            len(descendants),
            max(descendants.values()),
            sum(weights.get(target, 0) for target in descendants),
        )
        for node in nodes
        if (
            descendants := {
                target: hops
                for target, hops in reference_hop_counts([node], edges).items()
                if hops
            }
        )
    ]
    weights_df = create_local_dataframe(spark, weights.items(), "node int, weight long")
    assert row_counts(
        trees.aggregate_descendants(
            create_local_dataframe(spark, edges, EDGE_SCHEMA), weights_df
        )
    ) == Counter(expected)


def test_aggregates_long_chain_with_one_row_per_node_in_few_iterations(
    spark, monkeypatch
):
    length = 5000
    materialized_counts = []
    original_materialize = trees.materialize_measuring

    def materialize_and_count(df, metric):
        materialized_df, metric_value = original_materialize(df, metric)
        materialized_counts.append(materialized_df.count())
        return materialized_df, metric_value

    monkeypatch.setattr(trees, "materialize_measuring", materialize_and_count)
    monkeypatch.setattr(trees, "closure", None)
    edges_df = spark.range(1, length).selectExpr("id AS source", "id - 1 AS target")
    totals_df = trees.aggregate_descendants(
        edges_df, spark.range(length).selectExpr("id AS node", "2L AS weight")
    )
    assert row_counts(totals_df) == Counter(
        (node, node, node, 2 * node) for node in range(1, length)
    )
    assert max(materialized_counts) == length
    assert len(materialized_counts) <= 15


def test_explode_by_count_numbers_rows_across_chunks(spark):
    counts_df = create_local_dataframe(
        spark, [("none", 0), ("few", 2), ("many", 11)], "name string, n long"
    )
    expected = [("few", 1), ("few", 2), *(("many", n) for n in range(1, 12))]
    assert row_counts(explode_by_count(counts_df, "n", rows_per_piece=4)) == Counter(
        expected
    )


def test_distances_are_measured_from_nearest_seed(spark):
    edges = make_graph_edges(chain_length=9)
    seeds = [edges[0][0], edges[2][0], 1, 1, 999]
    distances_df = compute_min_distances(
        create_local_dataframe(spark, zip(seeds), "node int"),
        create_local_dataframe(spark, edges, EDGE_SCHEMA),
    )
    assert row_counts(distances_df) == Counter(
        reference_hop_counts(seeds, edges).items()
    )


def test_connected_components_use_smallest_node_as_id(spark):
    edges = make_graph_edges(chain_length=60)
    non_null_edges = [edge for edge in edges if None not in edge]
    undirected_edges = non_null_edges + [edge[::-1] for edge in non_null_edges]
    expected = {
        node: min(reference_hop_counts([node], undirected_edges))
        for node, _ in undirected_edges
    }
    assert row_counts(
        find_connected_components(create_local_dataframe(spark, edges, EDGE_SCHEMA))
    ) == Counter(expected.items())


@pytest.mark.parametrize("first_run", [day(1), day(4)])
def test_replay_matches_sequential_runs(spark, first_run):
    rng = random.Random(5)
    history = []
    for row_id in range(400):
        visible_from = day(2) + timedelta(hours=6 * rng.randrange(60))
        event_times = [
            visible_from - timedelta(hours=6 * rng.randrange(8)) for _ in range(8)
        ]
        visible_to = rng.choice(
            [None, visible_from + timedelta(hours=6 * rng.randrange(-1, 9))]
        )
        history.append(
            (
                row_id,
                rng.choice([None, datetime(1899, 1, 1), *event_times]),
                visible_from,
                visible_to,
            )
        )
    run_times = [first_run + timedelta(days=days) for days in range(11)]

    staged_rows = []
    for run_at in run_times:
        watermark = max(
            (time for _, time, _ in staged_rows if time), default=DEFAULT_WATERMARK
        )
        staged_rows += [
            (row_id, time, run_at)
            for row_id, time, visible_from, visible_to in history
            if visible_from <= run_at < (visible_to or datetime.max)
            and (run_at == first_run or (time is not None and time > watermark))
        ]

    schema = "id int, time timestamp_ntz, visible_from timestamp_ntz, visible_to timestamp_ntz"
    replay = WatermarkReplay(
        create_local_dataframe(spark, history, schema), "time", run_times
    )
    assert row_counts(replay.archived()) == Counter(staged_rows)


def test_replay_requires_strictly_increasing_run_times(spark):
    with pytest.raises(ValueError, match="must rise"):
        WatermarkReplay(spark.range(0), "time", [day(2), day(2)])
