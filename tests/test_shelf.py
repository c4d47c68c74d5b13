"""Property-based tests for inventory invariants that hold for any sequence of commands."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from backshop.inventory.shelf import CANCEL, CONFIRM, RESERVE, SET_STOCK, judge
from backshop.operators.slicing import SLICE

commands = st.lists(
    st.fixed_dictionaries(
        {
            "product_id": st.sampled_from("ab"),
            "action": st.sampled_from([RESERVE, RESERVE, SET_STOCK, CONFIRM, CANCEL]),
            "order_id": st.sampled_from("vwxyz"),
            "quantity": st.integers(1, 12),
        }
    ),
    min_size=1,
    max_size=40,
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def evaluate_in_batches(command_log, batch_size=None):
    initial_state = {
        SLICE: 0,
        "_stock": {"stocked": True, "on_hand": 10, "reserved": 0},
    }
    table = pa.Table.from_pylist(
        [
            row | initial_state
            for row in sorted(command_log, key=lambda row: row["product_id"])
        ]
    )
    empty_reservations = pa.array(
        [(None, 0)] * len(command_log),
        pa.struct({"status": pa.string(), "units": pa.int64()}),
    )
    table = table.append_column("_hold", empty_reservations)
    return pa.Table.from_batches(judge(table.to_batches(batch_size))).to_pylist()


@deterministic_settings
@given(commands)
def test_stock_is_never_oversold_and_rejected_commands_leave_it_unchanged(command_log):
    stock_levels = {"a": (10, 0), "b": (10, 0)}
    for row in evaluate_in_batches(command_log):
        assert 0 <= row["reserved"] <= row["on_hand"]
        assert (
            row["outcome"] == "OK"
            or (row["on_hand"], row["reserved"]) == stock_levels[row["product_id"]]
        )
        stock_levels[row["product_id"]] = (row["on_hand"], row["reserved"])


@deterministic_settings
@given(commands, st.integers(1, 5))
def test_results_are_independent_of_batch_size_and_other_products(
    command_log, batch_size
):
    all_results = evaluate_in_batches(command_log)
    assert evaluate_in_batches(command_log, batch_size) == all_results
    product_id = command_log[0]["product_id"]
    product_results = evaluate_in_batches(
        [row for row in command_log if row["product_id"] == product_id]
    )
    assert product_results == [
        row for row in all_results if row["product_id"] == product_id
    ]
