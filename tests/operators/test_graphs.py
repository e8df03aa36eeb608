from functools import cache
from graphlib import CycleError, TopologicalSorter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.chains import longest_paths
from tallyhouse.operators.graph import nearest_marked_ancestor, find_reachable_nodes
from tallyhouse.operators.intervals import enclosing_intervals
from tests.support import assert_same_rows, create_df, collect_sorted


def test_nearest_marked_ancestor_handles_long_chains_cycles_and_missing_parents(
    spark, any_size
):
    random = Random(2)
    parents = {node: node - 1 for node in range(1, 70)} | {
        0: None,
        70: 71,
        71: 70,
        72: 72,
        73: 74,
        74: 73,
    }
    parents |= {
        node: random.choice([None, 69, 69, random.randrange(220)])
        for node in range(75, 200)
    }
    marked = {0, 73, *random.sample(range(75, 200), 20)}

    def find_marked_ancestor(start):
        node = start
        for steps in range(1, len(parents)):
            node = parents.get(node)
            if node in marked:
                return start, node, steps
        return start, None, None

    rows = [(node, parent, node in marked) for node, parent in parents.items()]
    nodes_df = create_df(spark, "node int, parent int, marked boolean", *rows)
    actual = collect_sorted(
        nearest_marked_ancestor(nodes_df), "node", "ancestor", "steps"
    )
    assert_same_rows(
        actual,
        [
            find_marked_ancestor(node)
            for node, parent in parents.items()
            if parent is not None
        ],
    )


def test_find_reachable_nodes_returns_shortest_distances(spark, any_size):
    random = Random(3)
    edges = {(node, (node + 1) % 11) for node in range(11)} | {
        (5, node) for node in range(20, 60)
    }
    edges |= {(random.randrange(20, 70), random.randrange(20, 70)) for _ in range(40)}
    expected = []
    for start in range(100):
        visited, frontier, distance = set(), {start}, 0
        while frontier:
            expected += [(start, node, distance) for node in frontier]
            visited |= frontier
            frontier, distance = {
                target for source, target in edges if source in frontier
            } - visited, distance + 1

    starts_df = create_df(
        spark, "start int, node int", *[(node, node) for node in (0, *range(100))]
    )
    assert_same_rows(
        collect_sorted(
            find_reachable_nodes(
                starts_df, create_df(spark, "node int, next_node int", *edges)
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    "bundle_size", [0, 15, 1000], ids=["joins", "mixed", "bundles"]
)
def test_longest_paths_match_reference_for_every_strategy(
    spark, as_if_large, bundle_size
):
    random = Random(4)
    graphs = {
        "line": {node: (1, [node - 1]) for node in range(10)},
        "loop": {0: (1, [0])},
        "bare": {0: (2**60, None)},
    }
    for name in "abcdefghijklmnop":
        size = random.randrange(1, 9)
        choices = [
            [None, 99, random.randrange(size), *range(node), *range(node)]
            for node in range(size)
        ]
        graphs[name] = {
            node: (random.randrange(5), random.choices(choices[node], k=2))
            for node in range(size)
        }

    def compute_longest_paths(graph):
        parents = {
            node: set(parent_ids or []) & graph.keys()
            for node, (_, parent_ids) in graph.items()
        }
        try:
            TopologicalSorter(parents).prepare()
        except CycleError:
            return None, None

        @cache
        def longest_path_to(node, weighted):
            weight = graph[node][0] if weighted else 1
            return weight + max(
                (longest_path_to(parent, weighted) for parent in parents[node]),
                default=0,
            )

        return max(longest_path_to(node, True) for node in graph), max(
            longest_path_to(node, False) for node in graph
        )

    rows = [
        (name, node, *entry)
        for name, graph in graphs.items()
        for node, entry in graph.items()
    ]
    nodes_df = create_df(
        spark, "graph string, node int, weight bigint, parents array<int>", *rows
    )
    expected = [
        (
            name,
            len(graph),
            sum(w for w, _ in graph.values()),
            *compute_longest_paths(graph),
        )
        for name, graph in graphs.items()
    ]
    assert_same_rows(collect_sorted(longest_paths(nodes_df, bundle_size)), expected)


def test_enclosing_intervals_match_brute_force(spark, any_size):
    random = Random(5)
    starts = [random.randrange(-600, 600) for _ in range(150)]
    lengths = (-1, 0, 1, 15, 16, 17, 255, 256, 5000)
    intervals = [
        (random.choice(["a", "a", "b", None]), start, start + random.choice(lengths))
        for start in starts
    ]
    points = {
        (key, bound + offset)
        for key, *bounds in intervals
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    points.add(("a", None))

    def compute_expected_row(key, timestamp):
        ranks = [
            rank
            for rank, (interval_key, start, end) in enumerate(intervals)
            if key == interval_key
            and None not in (key, timestamp)
            and start <= timestamp <= end
        ]
        return key, timestamp, len(ranks), min(ranks, default=None)

    def to_timestamps(**micros):
        return {
            name: F.timestamp_micros(column).cast("timestamp_ntz")
            for name, column in micros.items()
        }

    ranked_intervals = [(rank, *interval) for rank, interval in enumerate(intervals)]
    result_df = enclosing_intervals(
        create_df(spark, "key string, micros bigint", *points).withColumns(
            to_timestamps(at="micros")
        ),
        create_df(
            spark, "rank int, key string, a bigint, b bigint", *ranked_intervals
        ).withColumns(to_timestamps(start="a", end="b")),
        ["key"],
        "at",
        "start",
        "end",
        F.col("rank"),
    )
    assert_same_rows(
        collect_sorted(result_df, "key", "micros", "enclosing", "best"),
        [compute_expected_row(*point) for point in points],
    )
