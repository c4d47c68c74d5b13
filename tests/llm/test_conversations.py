"""Test conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import expr

from backshop.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from backshop.llm.turn_edits import (
    START_STATE,
    EditCosts,
    find_min_cost_steps,
    closing_costs,
)
from tests.support import assert_same_rows, frame, collect_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "agent", "", None]


def brute_force_repair(turns, costs):
    """Find the minimum-cost edit script that yields a well-formed conversation, breaking ties lexicographically."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, script, position, role_initials, lines = heapq.heappop(heap)
        if (position, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((position, role_initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, script, lines
        edits = [(costs.insert, "I", 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            original_role, text, defect = turns[position]
            heapq.heappush(
                heap,
                (cost + costs.delete, script + "D", position + 1, role_initials, lines),
            )
            if defect not in ("blank", "duplicate"):
                penalty = costs.truncated * (defect == "truncated")
                edits += [
                    (costs.rerole + penalty, "R", 1, role, text)
                    for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", 1, original_role or "?", text))
        for edit_cost, op, consumed, role, text in edits:
            next_output = role_initials + role[0], (*lines, f"{role}:{text}")
            heapq.heappush(
                heap, (cost + edit_cost, script + op, position + consumed, *next_output)
            )


def brute_force_report(rows, costs=EditCosts()):
    """Compute a conversation's expected report, excluding `conv_id`, from its (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turn_numbers = {row[1] for row in rows} - {None}
    turns = []
    for _, _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        defects = {
            "blank": not last_char,
            "duplicate": any(seen[:2] == (role, text) for seen in turns),
        }
        defects["truncated"] = last_char not in ".!?"
        turns.append((role, text, next(filter(defects.get, defects), None)))
    cost, script, lines = brute_force_repair(turns, costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(turn[2] == defect for turn in turns)
            for defect in ("blank", "duplicate", "truncated")
        ),
        sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(0)

    def generate_turns(length):
        role = None
        for turn in range(length):
            role = role if rng.random() < 0.3 else rng.choice(ROLES)
            texts = [f"Said {turn}.", f"Is {turn}?\t\n", f"é {turn}!"] * 3
            texts += [f"cut {turn}", f"{turn}. ", "Again.", "", " \v", None]
            row = (
                rng.choice([turn] * 6 + [turn - 1, turn + 2, None]),
                role,
                rng.choice(texts),
            )
            yield from [row] * rng.choice([1] * 9 + [5])

    lengths = {None: 9, -1: 60} | {conv_id: 1 + conv_id % 9 for conv_id in range(250)}
    return {
        conv_id: list(generate_turns(length)) for conv_id, length in lengths.items()
    }


def table(spark, chats):
    return frame(
        spark,
        [(conv_id, *row) for conv_id, rows in chats.items() for row in rows],
        TURN_SCHEMA,
    )


@pytest.mark.parametrize(
    "job", [(EditCosts(), 2_000), (EditCosts(), 3), (EditCosts(3, 4, 1, 2), 7)], ids=str
)
def test_repairs_match_brute_force_for_any_chunk_size(job, tight, chats, side_by_side):
    def check(job):
        expected = [
            (conv_id, *brute_force_report(rows, job[0]))
            for conv_id, rows in chats.items()
        ]
        assert_same_rows(
            collect_rows(
                build_repair_report(repair_conversations(table(tight, chats), *job))
            ),
            expected,
        )

    side_by_side(check)


def test_repaired_turns_are_numbered_across_chunks_and_preserve_long_texts(spark):
    long_text = "word " * 200_000 + "end."
    rows = [
        (0, "system", "Be kind."),
        (1, "user", long_text),
        (2, "user", "Hello!"),
        (2, "user", "Hello!"),
    ]
    chats = {
        1: [*rows, (5, "user", "More?"), (6, "assistant", "No.")],
        2: [(0, "user", "Anyone?")],
    }
    conflicting_cols = dict.fromkeys(
        ["piece", "place", "whole", "conversation", "turns", "a.b"], expr("map(1, 2)")
    )
    chunks_df = repair_conversations(
        table(spark, chats).withColumns(conflicting_cols),
        EditCosts(insert=1),
        piece_turns=2,
    )
    assert collect_rows(
        explode_repaired_turns(chunks_df).orderBy("conv_id", "turn")
    ) == [
        (1, 0, "system", "Be kind.", 0),
        (1, 1, "user", long_text, 1),
        (1, 2, "assistant", "Hello!", 2),
        (1, 3, "user", "More?", 5),
        (1, 4, "assistant", "No.", 6),
        (2, 0, "user", "Anyone?", 0),
        (2, 1, "assistant", "", None),
    ]


def test_run_of_a_million_identical_turns_is_solved_by_exponentiation():
    valid_user_turn, costs = "g", EditCosts()
    assert (
        find_min_cost_steps(
            valid_user_turn * 1_000_001, START_STATE, closing_costs(costs), costs
        )[0]
        == "D" + "Ka" * 500_000
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        build_repair_report(
            repair_conversations(frame(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )


def test_short_conversations_require_one_shuffle(spark, chats, capsys):
    build_repair_report(repair_conversations(table(spark, chats))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
