"""Streaming order saga against live stock: a stream keyed by order feeds a stream keyed by product.

A cancellation identifies only its order, so its product must be resolved before the stock can be looked up.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backshop.inventory.ledger import (
    apply_commands,
    get_changed_reservations,
    get_changed_stock,
)
from backshop.operators.keyed import union_by_name
from backshop.orders import saga
from backshop.orders.intake import build_order_requests
from backshop.orders.status import ORDER_COLUMNS
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Commit, Output, read_log_stream
from backshop.sources.schemas import SCHEMAS
from backshop.streaming.runner import TriggerConfig
from backshop.streaming.tables import StateTable, run_with_tables

_PLACED_ORDER_SCHEMA = "order_id string, product_id string, quantity int, user_id string, created_at timestamp, created_seq bigint"
_COMMAND_SCHEMA = f"""
    {_PLACED_ORDER_SCHEMA}, seq bigint, ts timestamp, action int, last_seq bigint, admitted boolean, op string, rejection string
"""


def route_calls(
    calls: DataFrame, output: Output, checkpoint_dir: str | None, pace: TriggerConfig
) -> None:
    """Convert order, cancellation and stock calls to `commands` rows with a product ID or a `rejection` reason."""
    placed_orders_table = StateTable(
        "placed_orders", ["order_id"], empty_table(output.spark, _PLACED_ORDER_SCHEMA)
    )

    def process_batch(
        batch: DataFrame, commit: Commit, existing_orders: DataFrame
    ) -> None:
        requests = materialize(
            build_order_requests(batch.where("op = 'create_order'"), existing_orders)
        )
        placed_orders_table.upsert(commit, saga.to_placed_orders(requests))
        rejects = saga.get_invalid_calls(requests, batch)
        commit.append(
            "commands",
            union_by_name(
                saga.build_live_commands(requests, batch, existing_orders), rejects
            ),
        )

    argument_columns = (
        "caller_id",
        "caller_roles",
        "order_id",
        "product_id",
        "quantity",
        "check_unavailable",
    )
    calls = calls.where(col("op").isin("create_order", "cancel_order", "set_stock"))
    run_with_tables(
        calls.select("seq", "op", "ts", *argument_columns),
        process_batch,
        output,
        checkpoint_dir,
        pace,
        placed_orders_table,
    )


def read_command_stream(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the commands written by `route_calls` as a stream."""
    return read_log_stream(spark, output_dir, "commands", _COMMAND_SCHEMA)


def carry_out(
    commands: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Apply commands to the inventory, updating orders, reservations, stock and topics in one commit per batch."""
    inventory_table = StateTable(
        "inventory_items", ["product_id"], inputs.table("inventory_items")
    )
    reservations_table = StateTable(
        "new_reservations",
        ["order_id"],
        empty_table(inputs.spark, SCHEMAS["reservations"]),
    )

    def process_batch(
        batch: DataFrame, commit: Commit, stock: DataFrame, reservations: DataFrame
    ) -> None:
        commit.append(
            "rejects", batch.where("rejection IS NOT NULL").select(*saga.REJECT_COLUMNS)
        )
        command_results = materialize(
            apply_commands(
                batch.where("rejection IS NULL").drop("op", "rejection"),
                stock,
                reservations,
            )
        )
        inventory_table.upsert(commit, get_changed_stock(command_results, stock))
        reservations_table.upsert(
            commit, get_changed_reservations(command_results, reservations)
        )
        transitions = saga.get_status_transitions(command_results)
        for topic, records in saga.build_topic_records(transitions).items():
            commit.append(topic, records)
        final_orders = commit.append(
            "requests", saga.get_final_orders(transitions), keys=["order_id"]
        ).result()
        admitted_orders = final_orders.where("status != 'REJECTED'")
        commit.append(
            "new_shop_orders", admitted_orders.select(*ORDER_COLUMNS), keys=["order_id"]
        )

    run_with_tables(
        commands,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        inventory_table,
        reservations_table,
    )
