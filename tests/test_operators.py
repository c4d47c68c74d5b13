"""Tests comparing the generic operators with plain Python loops, on data skewed enough to split hot keys."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from backshop.operators.clamped import UNLIMITED, with_clamped_balance
from backshop.operators.graphs import connected_components, find_roots, match_greedily
from backshop.operators.running import (
    highest,
    latest,
    rank_from_zero,
    with_running_aggregates,
    total,
    with_next_event,
)
from backshop.operators.runs import runs
from backshop.operators.slicing import SLICE, split_hot_keys
from backshop.plans.session import TASK_ROWS_KEY
from tests.support import assert_same_rows, frame, collect_rows, session_with


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE partition coalescing disabled, so even small shuffles use all partitions."""
    return session_with(
        spark,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false", TASK_ROWS_KEY: "40"},
    )


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(0)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(200)}"]) for _ in range(3_000)]
    return [
        (key, seq, rng.choice([None, None, rng.randrange(-9, 99)]))
        for seq, key in enumerate(keys)
    ]


def test_hot_keys_are_split_into_balanced_contiguous_slices(scattered, skewed_rows):
    regular_df, hot_df, _ = split_hot_keys(
        frame(scattered, skewed_rows, "key string, seq int, value int"),
        ["key"],
        ["seq"],
    )
    hot_rows = sorted(collect_rows(hot_df, "seq", "key", SLICE))

    assert {key for _, key, _ in hot_rows} == {"hot", None}
    assert regular_df.count() + len(hot_rows) == len(skewed_rows)
    assert (
        max(Counter(slice_id for _, _, slice_id in hot_rows).values())
        < len(skewed_rows) / 8
    )
    for hot_key in ("hot", None):
        slice_ids = [slice_id for _, key, slice_id in hot_rows if key == hot_key]
        assert slice_ids == sorted(slice_ids)


def test_no_split_without_hot_keys(scattered):
    assert (
        split_hot_keys(
            scattered.range(1_000).withColumn("key", col("id") % 100), ["key"], ["id"]
        ).hot
        is None
    )


def test_running_aggregates_carry_across_slices(scattered, skewed_rows):
    result = with_running_aggregates(
        frame(scattered, skewed_rows, "key string, seq int, value int"),
        ["key"],
        ["seq"],
        place=rank_from_zero(),
        summed=total(col("value")),
        peak=highest(col("value")),
        previous=latest(col("value"), before=True),
        rare=latest(when(col("seq") < 10, col("seq"))),
    )
    counts = Counter()
    values = defaultdict(list)
    last_early_seq = {}
    expected = []
    for key, seq, value in skewed_rows:
        previous = values[key][-1] if values[key] else None
        values[key] += [] if value is None else [value]
        last_early_seq[key] = seq if seq < 10 else last_early_seq.get(key)
        expected.append(
            (
                key,
                seq,
                value,
                counts[key],
                sum(values[key]),
                max(values[key], default=None),
                previous,
                last_early_seq[key],
            )
        )
        counts[key] += 1
    assert_same_rows(collect_rows(result), expected)


def test_next_event_is_first_strictly_later_event_with_same_key(spark):
    df = frame(
        spark,
        [("a", None), ("a", 2), ("a", 3), ("a", 7), ("b", -9)],
        "key string, since bigint",
    )
    events = frame(
        spark, [("a", -1), ("a", 3), ("a", 7), ("c", 0)], "key string, seq bigint"
    )
    assert_same_rows(
        collect_rows(
            with_next_event(df, events, "key", "since"), "key", "since", "next.seq"
        ),
        [("a", None, -1), ("a", 2, 3), ("a", 3, 7), ("a", 7, None), ("b", -9, None)],
    )


def test_clamped_balances_carry_across_slices(scattered):
    rng = random.Random(0)
    balances = defaultdict(lambda: UNLIMITED)
    expected = []
    for seq in range(3_000):
        key, bound = rng.choice(
            [("narrow", 9), ("wide", 900), (f"k{rng.randrange(200)}", 9)]
        )
        change = rng.randrange(-5, 6)
        floor = rng.randrange(3) - bound
        ceiling = rng.randrange(3) + bound
        expected.append((key, seq, change, floor, ceiling, balances[key]))
        balances[key] = sorted([floor, balances[key] + change, ceiling])[1]

    df = frame(
        scattered,
        expected,
        "key string, seq int, change bigint, floor bigint, ceiling bigint",
    )
    assert_same_rows(collect_rows(with_clamped_balance(df, "key", ["seq"])), expected)


def test_runs_split_only_when_max_gap_is_exceeded(spark):
    ticks = [("a", tick) for tick in (-7, -4, -1, -1, 2, 6, 9, 13)] + [("b", 3)]
    result = runs(
        frame(spark, ticks, "key string, tick bigint"),
        ["key"],
        col("tick"),
        3,
        size=(F.sum, lit(1)),
    )
    assert_same_rows(
        collect_rows(result),
        [("a", -7, 2, 5), ("a", 6, 9, 2), ("a", 13, 13, 1), ("b", 3, 3, 1)],
    )


def test_find_roots_resolves_chain_spanning_all_partitions(scattered):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 3_000)}
    parents |= {node: rng.randrange(-5, node) for node in range(3_000, 3_500)}
    paths = {}
    for node, parent in parents.items():
        root, depth = paths.get(parent, (parent, 0))
        paths[node] = (root, depth + 1)

    result = find_roots(
        frame(scattered, parents.items(), "node int, parent int"), order="node"
    )
    assert_same_rows(
        collect_rows(result), [(node, *path) for node, path in paths.items()]
    )


def test_connected_components_of_random_path_and_star_graphs(scattered):
    nodes = random.Random(0).sample(range(150), 150)
    paths = [nodes[:100], nodes[100:]]
    edges = [pair for path in paths for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(200, 260)
    ]
    components = [*paths, [999, *range(200, 260)]]

    result = connected_components(
        frame(scattered, [*edges, (7, 7), (5000, 5000)], "a int, b int")
    )
    assert_same_rows(
        collect_rows(result, "node", "root"),
        [(n, min(c)) for c in components for n in c if n != min(c)],
    )


def test_greedy_matching_resolves_chain_of_conflicts(scattered):
    # Each candidate shares a value with the previous one, so exactly every other candidate is matched.
    candidates = [(seq, (seq + 1) // 2, seq // 2) for seq in range(100)]
    matches = match_greedily(
        frame(scattered, candidates, "seq bigint, a int, b int"), "a", "b"
    )
    assert_same_rows(collect_rows(matches, "seq", "a", "b"), candidates[::2])
