"""Test inventory ledger edge cases, and that sliced processing converges to the sequential result."""

import random
from datetime import UTC, datetime

import pytest

from backshop.inventory import ledger
from backshop.inventory.jobs import inventory_ledger, reserve_stock
from backshop.inventory.streams import reservation_stream
from backshop.operators.slicing import SLICE, split_hot_keys
from backshop.plans.session import MAX_TASK_ROWS_KEY
from backshop.sources.outputs import Output
from tests.replay import inventory as replay
from tests.support import Tables, add_rows, assert_same_rows, collect_rows, session_with

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def write_log(input_dir, stock, entries):
    """Write input tables from (quantity, reserved) stock by product and (source, product, order, quantity) entries."""
    rows = [
        {"seq": seq, "ts": NOON, "topic": source, "op": source, "user_id": "u"}
        | {"product_id": product_id, "order_id": order_id, "quantity": quantity}
        for seq, (source, product_id, order_id, quantity) in enumerate(entries)
    ]
    audit_fields = {"version": 0, "created_at": NOON, "updated_at": NOON}
    return add_rows(
        input_dir,
        inventory_items=[
            {"product_id": key, "quantity": q, "reserved": r} | audit_fields
            for key, (q, r) in stock.items()
        ],
        topic_events=[row for row in rows if row["topic"] == "order.created"],
        service_calls=[row for row in rows if row["topic"] != "order.created"],
    )


def test_ledger_matches_hand_computed_outcomes(spark, tmp_path):
    cases = [
        # A rejected order reserves no stock, so a smaller order still succeeds.
        (("order.created", "a", "a1", 6), ("OK", 10, 6)),
        (("order.created", "a", "a2", 5), ("INSUFFICIENT_STOCK", None, None)),
        (("order.created", "a", "a3", 4), ("OK", 10, 10)),
        # A rejected order can be retried after a restock, but retrying a cancelled one counts as a duplicate.
        (("set_stock", "a", None, 9), ("BELOW_RESERVED", None, None)),
        (("set_stock", "a", None, 15), ("OK", 15, 10)),
        (("order.created", "a", "a2", 5), ("OK", 15, 15)),
        (("cancel_reservation", None, "a2", None), ("OK", 15, 10)),
        (("order.created", "a", "a2", 5), ("DUPLICATE", None, None)),
        (("confirm_reservation", None, "a2", None), ("REFUSED", None, None)),
        # Cancelling after confirming decrements the reserved count again, unless it would go negative.
        (("order.created", "b", "b1", 3), ("OK", 10, 3)),
        (("confirm_reservation", None, "b1", None), ("OK", 7, 0)),
        (
            ("cancel_reservation", None, "b1", None),
            ("CONSTRAINT_VIOLATION", None, None),
        ),
        (("order.created", "b", "b2", 4), ("OK", 7, 4)),
        (("cancel_reservation", None, "b1", None), ("OK", 7, 1)),
        # set_stock is an upsert: it creates the item if it does not exist.
        (("order.created", "c", "c1", 1), ("UNKNOWN_PRODUCT", None, None)),
        (("confirm_reservation", None, "c1", None), ("NOT_FOUND", None, None)),
        (("set_stock", "c", None, 1), ("OK", 1, 0)),
        (("order.created", "c", "c1", 1), ("OK", 1, 1)),
    ]
    input_dir = write_log(
        tmp_path, {"a": (10, 0), "b": (10, 0)}, [entry for entry, _ in cases]
    )
    ledger_df = inventory_ledger(spark, input_dir).orderBy("seq")
    assert collect_rows(ledger_df, "outcome", "quantity_after", "reserved_after") == [
        result for _, result in cases
    ]


def test_counters_do_not_overflow_int32(spark, tmp_path):
    input_dir = write_log(
        tmp_path, {"a": (2**31 - 1, 0)}, [("confirm_reservation", None, "legacy", None)]
    )
    add_rows(
        input_dir,
        reservations=[
            {
                "order_id": "legacy",
                "product_id": "a",
                "quantity": -1,
                "status": "RESERVED",
            }
        ],
    )
    assert collect_rows(
        inventory_ledger(spark, input_dir), "quantity_after", "reserved_after"
    ) == [(2**31, 1)]


def test_output_tables_match_sequential_replay_and_rerun_is_idempotent(
    tight, awkward_dir, tmp_path
):
    tables = Tables(awkward_dir)
    expected_state = replay.InventoryState(tables)
    change_count = sum(
        row[2] == "OK" for row in replay.inventory_ledger(tables, expected_state)
    )
    for _ in range(2):
        inventory_ledger(tight, awkward_dir, tmp_path)
    output = Output(tight, tmp_path)

    items = collect_rows(
        output.read("inventory_items"),
        "product_id",
        "quantity",
        "reserved",
        "version",
        "created_at",
    )
    assert_same_rows(
        [row[:3] for row in items],
        [(key, *item) for key, item in expected_state.items.items()],
    )
    reservations = collect_rows(
        output.read("reservations"), "order_id", "product_id", "quantity", "status"
    )
    assert_same_rows(
        reservations,
        [(key, *reservation) for key, reservation in expected_state.held.items()],
    )
    initial_items = {item.product_id: item for item in tables.inventory_items}
    assert all(
        created_at == initial_items[key].created_at
        for key, *_, created_at in items
        if key in initial_items
    )
    assert (
        sum(
            row[3] - (initial_items[row[0]].version if row[0] in initial_items else -1)
            for row in items
        )
        == change_count
    )
    rejections = {
        rejection for (rejection,) in collect_rows(output.read("rejects"), "rejection")
    }
    assert {"OTHER_PRODUCT", "BAD_QUANTITY", "MISSING_FIELD"} <= rejections


def test_hot_key_slices_do_not_exceed_max_task_rows(spark):
    session = session_with(
        spark, {MAX_TASK_ROWS_KEY: "100", "spark.sql.shuffle.partitions": "1"}
    )
    split = split_hot_keys(
        session.range(1_000).selectExpr("id", "0 AS key"), ["key"], ["id"]
    )
    assert (
        split.ordinary.isEmpty()
        and max(size for _, size in collect_rows(split.hot.groupBy(SLICE).count()))
        <= 100
    )


def test_reservation_stream_deduplicates_orders_across_products(spark, tmp_path):
    cases = [
        (("a", "o1"), ""),
        # Duplicates reserve no stock: o1's duplicate leaves b available for o2, and o2's leaves c for o3.
        (("b", "o1"), "duplicate - already reserved"),
        (("b", "o2"), ""),
        (("c", "o2"), "duplicate - already reserved"),
        (("a", "o3"), "Insufficient stock [productId=a]: requested=1, available=0"),
        (("c", "o3"), ""),
        (("a", "o3"), "duplicate - already reserved"),
    ]
    input_dir = write_log(
        tmp_path,
        dict.fromkeys("abc", (1, 0)),
        [("order.created", *ids, 1) for ids, _ in cases],
    )
    assert collect_rows(
        reservation_stream(spark, input_dir).orderBy("seq"), "reason"
    ) == [(reason,) for _, reason in cases]
