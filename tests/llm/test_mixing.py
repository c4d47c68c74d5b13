"""Test source mixing against a sequential earliest-deadline-first (EDF) scheduler."""

import heapq
import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from backshop.llm.mixing import (
    interleave,
    compute_temperature_weights,
    to_integer_shares,
)
from backshop.llm.pfair import schedule
from backshop.plans.session import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from tests.support import frame, collect_rows, session_with


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return frame(spark, enumerate(sources), "doc_id bigint, source string")


def brute_force_schedule(weights, num_slots):
    weights, counts = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }, Counter()
    for slot in range(num_slots):
        windows = {
            name: (counts[name] // w, math.ceil((counts[name] + 1) / w))
            for name, w in weights.items()
        }
        name = min(
            (name for name in weights if windows[name][0] <= slot),
            key=lambda name: (windows[name][1], name),
        )
        yield slot, name, counts[name], *windows[name]
        counts[name] += 1


def schedule_with_heap(shares, turn_counts):
    period = sum(shares.values())
    ready_heap = []
    slot = 0
    unreleased = [
        (turn * period // share, -(-(turn + 1) * period // share), name, turn)
        for (name, share), count in zip(shares.items(), turn_counts)
        for turn in range(count)
    ]
    unreleased.sort(reverse=True)
    while unreleased or ready_heap:
        slot = slot if ready_heap else max(slot, unreleased[-1][0])
        while unreleased and unreleased[-1][0] <= slot:
            heapq.heappush(ready_heap, unreleased.pop()[1:])
        yield slot, *heapq.heappop(ready_heap)[1:]
        slot += 1


@pytest.mark.parametrize(
    "weights", [{"a": 1, "b": 1, "c": 1}, {"a": 37, "b": 11, "c": 2, "d": 3}]
)
def test_blocks_follow_edf_order_with_lag_below_one_block(spark, weights):
    df = interleave(
        make_corpus(
            spark, {name: 2 * (200 // len(weights) + weights[name]) for name in weights}
        ),
        weights,
        2,
    )
    blocks = sorted(
        set(
            collect_rows(
                df.where("on_target"), "slot", "source", "block", "release", "deadline"
            )
        )
    )
    assert len(blocks) > 100 and blocks == list(
        brute_force_schedule(weights, len(blocks))
    )
    counts = Counter()
    for slot, source, _, release, deadline in blocks:
        counts[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(counts[name] - weights[name] / sum(weights.values()) * (slot + 1)) < 1
            for name in weights
        )


@pytest.mark.parametrize(
    "shares",
    [[7], [314_159, 271_828, 141_421, 5_772], [900_001, 40_009, 1_013, 997, 503]],
)
def test_independent_frames_match_sequential_schedule(spark, shares):
    expected = [
        entry[:3] for entry in brute_force_schedule(dict(enumerate(shares, 1)), 9_000)
    ]
    df = schedule(spark, shares, [9_000 * share // sum(shares) + 1 for share in shares])
    assert (
        sorted(collect_rows(df.where("slot < 9000"), "slot", "stream", "turn"))
        == expected
    )


@pytest.mark.parametrize("seed", range(3))
def test_nested_frames_match_sequential_schedule_for_short_and_low_weight_streams(
    spark, seed
):
    rng = random.Random(seed)
    shares = [rng.randint(1, 10 ** rng.randint(1, 4)) for _ in range(6)]
    turns = [0, *(rng.randint(1, 600) for _ in range(5))]
    df = schedule(
        session_with(spark, {TASK_ROWS_KEY: "300"}), shares, turns, frame_turns=1
    )
    assert sorted(collect_rows(df, "slot", "stream", "turn")) == list(
        schedule_with_heap(dict(enumerate(shares, 1)), turns)
    )


def test_schedules_thousands_of_sources_and_preserves_tiny_weight(spark):
    sizes = {f"s{i:04}": 1 + i % 19 for i in range(5_000)} | {"tiny": 40}
    weights = {name: math.sqrt(size + 0.5) for name, size in sizes.items()}
    weights["tiny"] = 1e-6 * (sum(weights.values()) - weights["tiny"]) / (1 - 1e-6)
    df = interleave(make_corpus(spark, sizes), weights, 1)
    expected = schedule_with_heap(
        to_integer_shares(weights), [size + 1 for size in sizes.values()]
    )
    rows = sorted(collect_rows(df, "slot", "source", "block", "weight"))
    assert [row[:3] for row in rows] == [
        (slot, name, turn) for slot, name, turn in expected if turn < sizes[name]
    ]
    total_weight = sum(weights.values())
    assert all(
        math.isclose(weight, weights[name] / total_weight, rel_tol=1e-12)
        for _, name, _, weight in rows
    )
    assert all(
        block - 1e-5 < slot * 1e-6 < block + 1
        for slot, name, block, _ in rows
        if name == "tiny"
    )


def test_empty_weights_yield_null_positions_and_exceeded_limits_raise(spark):
    assert (
        collect_rows(
            interleave(make_corpus(spark, {"a": 2}), {}), "position", "on_target"
        )
        == [(None, False)] * 2
    )
    with pytest.raises(ValueError, match="too small"):
        interleave(make_corpus(spark, {"a": 2, "b": 2}), {"a": 1, "b": 1e-30})
    with pytest.raises(ValueError, match="max_sources"):
        compute_temperature_weights(
            make_corpus(spark, {"a": 2, "b": 2}), 2, max_sources=1
        )


def test_preserves_long_period_weights_and_schedules_surplus_rows_last(spark):
    weights = {"a": 0.60024, "b": 0.39963, "c": 0.00013}
    sizes = {"a": 20_000, "b": 8_000, "c": 9}
    df = interleave(make_corpus(spark, sizes), weights, 1)
    rows = sorted(
        collect_rows(df, "slot", "source", "release", "deadline", "on_target")
    )
    counts = Counter()
    assert len({row[0] for row in rows}) == sum(sizes.values())
    assert all(release <= slot < deadline for slot, _, release, deadline, _ in rows)
    for expected_slot, (slot, source, *_) in enumerate(row for row in rows if row[-1]):
        counts[source] += 1
        assert slot == expected_slot and all(
            abs(counts[name] - weights[name] * (slot + 1)) < 1 for name in weights
        )
    assert counts["b"] == sizes["b"]


def test_preserves_all_rows_when_sources_are_exhausted_or_unweighted(spark):
    df = interleave(
        make_corpus(spark, {"big": 9, None: 2, "unlisted": 3}),
        {"big": 1, None: 1, "off": 0},
        1,
    )
    rows = collect_rows(df.orderBy("position"), "source", "position", "on_target")
    assert rows[:3] == [("unlisted", None, False)] * 3
    assert rows[3:8] == [
        (None, 0, True),
        ("big", 1, True),
        (None, 2, True),
        ("big", 3, True),
        ("big", 5, False),
    ]
    assert len(rows) == 14


def test_positions_are_independent_of_skewed_source_partitioning(spark):
    def collect_positions(session):
        df = make_corpus(session, {"hot": 500, "cold": 40}).selectExpr(
            "*", "doc_id % 7 AS tokens"
        )
        return sorted(
            collect_rows(
                interleave(df, {"hot": 0.7, "cold": 0.3}, 20, "tokens"),
                "position",
                "doc_id",
            )
        )

    expected = collect_positions(spark)
    assert (
        collect_positions(
            session_with(spark, {TASK_ROWS_KEY: "3", BROADCAST_ROWS_KEY: "0"})
        )
        == expected
    )
    assert len({position for position, _ in expected}) == 540


def test_computes_temperature_weights_and_integer_shares(spark):
    assert compute_temperature_weights(make_corpus(spark, {"a": 9, None: 4}), 2) == {
        "a": 3,
        None: 2,
    }
    assert to_integer_shares({"b": 1 / 3, "a": 2 / 3}) == {"a": 2, "b": 1}
    assert to_integer_shares({"a": 1, "tiny": 1e-9}) == {"a": 10**9, "tiny": 1}
    assert to_integer_shares({"a": 0.7, "b": 0.3}) == {"a": 7, "b": 3}
    with pytest.raises(ValueError, match="negative"):
        to_integer_shares({"a": -1})


def test_plan_has_no_python_udfs_or_single_partition_exchange(spark, capsys):
    interleave(make_corpus(spark, {"a": 3}), {"a": 1}).explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)
