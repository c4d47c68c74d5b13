"""Tests for the lookup, shuffle and write costs of the order and inventory streams."""

import pyarrow.parquet as pq

from backshop.inventory.ledger import apply_commands, commands
from backshop.inventory.shelf import RESERVE
from backshop.orders.compensation import manage_orders, resolve_order_statuses
from backshop.orders.status import extract_new_orders, with_first_result
from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Output
from backshop.sources.topics import (
    INVENTORY_RESERVED,
    ORDER_CREATED,
    select_topic_records,
)
from backshop.streaming.runner import CATCH_UP
from backshop.streaming.tables import StateTable, run_with_tables
from tests.support import LARGE_DATA_CONF, add_rows, frame, collect_rows, session_with


def test_orders_and_reservation_results_are_shuffled_once(tight, awkward_dir, capsys):
    inputs = Inputs(tight, awkward_dir)
    new_orders = extract_new_orders(
        inputs.records(ORDER_CREATED), inputs.table("shop_orders")
    )
    with_first_result(new_orders, inputs.records(INVENTORY_RESERVED)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("FileScan") == 3


def test_stock_lookup_shares_shuffle_that_groups_commands_by_product(
    spark, awkward_dir, capsys
):
    inputs = Inputs(session_with(spark, LARGE_DATA_CONF), awkward_dir)
    command_log = commands(inputs.records(ORDER_CREATED), RESERVE)
    apply_commands(
        command_log, inputs.table("inventory_items"), inputs.table("reservations")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 4


def test_state_table_lookup_uses_only_rows_matching_filter(spark, tmp_path):
    records = [
        {"order_id": "a", "topic": "asks"},
        {"order_id": "b", "topic": "other"},
        {"order_id": "c"},
    ]
    source = Inputs(spark, add_rows(tmp_path, topic_events=records)).stream(
        "topic_events"
    )
    state_rows = []
    table = StateTable(
        "known",
        ["order_id"],
        frame(spark, "abc", "order_id string"),
        asked_by="topic = 'asks'",
    )

    def process_batch(batch, commit, known):
        state_rows.extend(collect_rows(known))

    run_with_tables(source, process_batch, Output(spark), None, CATCH_UP, table)
    assert state_rows == [("a",)]


def test_order_without_reservation_result_has_status_new(spark, tmp_path):
    payload = {"user_id": "u", "product_id": "p", "quantity": 1, "success": True}
    event_keys = [(ORDER_CREATED, 1), (ORDER_CREATED, 2), (INVENTORY_RESERVED, 2)]
    records = [
        payload | {"topic": topic, "seq": seq, "order_id": f"o{seq}"}
        for topic, seq in event_keys
    ]
    inputs = Inputs(spark, add_rows(tmp_path, topic_events=records))
    orders = Output(spark)
    inventory = Output(spark)
    events = select_topic_records(
        inputs.stream("topic_events"), ORDER_CREATED, INVENTORY_RESERVED
    )
    manage_orders(events, inputs, orders, None, CATCH_UP)
    outcomes = empty_table(
        spark, "order_id string, release boolean, outcome string, prior_units bigint"
    )
    with inventory.commit() as commit:
        commit.append("outcomes", outcomes)
    statuses = collect_rows(
        resolve_order_statuses(orders, inventory), "order_id", "status", "last_seq"
    )
    assert sorted(statuses) == [("o1", "NEW", 1), ("o2", "RESERVED", 2)]


def test_compression_defaults_to_zstd_unless_session_overrides(spark, tmp_path):
    for codec, conf in {
        "ZSTD": {},
        "SNAPPY": {"spark.sql.parquet.compression.codec": "snappy"},
    }.items():
        session = session_with(spark, conf)
        with Output(session, tmp_path / codec).commit() as commit:
            commit.append("numbers", session.range(0, 100, 1, 1))
        (file,) = (tmp_path / codec).rglob("*.parquet")
        assert pq.read_metadata(file).row_group(0).column(0).compression == codec
