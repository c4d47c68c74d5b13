"""Maintain the order table incrementally from micro-batches of topic records and cancellations."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from backshop.operators.keyed import first_per_key, union_by_name, add_missing_columns
from backshop.orders.status import (
    apply_order_events,
    extract_new_orders,
    release_requests,
    build_stock_requests,
)
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    INVENTORY_REQUESTED,
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    complete,
    encode,
    get_incomplete_records,
)
from backshop.streaming.runner import TriggerConfig
from backshop.streaming.tables import StateTable, run_with_tables

CALL_FIELDS = "op string, caller_id string, caller_roles array<string>"
_EARLY_RESULTS_SCHEMA = "order_id string, seq bigint, ts timestamp, success boolean"


class BatchChanges(NamedTuple):
    """A micro-batch's status changes, order upserts, and reservation results with no matching order yet."""

    changes: DataFrame
    orders: DataFrame
    early: DataFrame


def track_orders(
    arrivals: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Move orders by the order.created and inventory.reserved records and any cancel_order calls of a stream.

    The state is `shop_orders`, seeded from the stored table, and the `early_results` that came before their order.
    Appends to `status_changes`, `release_requests` and `rejects`, and publishes both kinds of news.
    """
    orders_table = StateTable("shop_orders", ["order_id"], inputs.table("shop_orders"))
    early_results_table = StateTable(
        "early_results", ["order_id"], empty_table(inputs.spark, _EARLY_RESULTS_SCHEMA)
    )

    def process_batch(
        batch: DataFrame,
        commit: Commit,
        existing_orders: DataFrame,
        early_results: DataFrame,
    ) -> None:
        commit.append(
            "rejects", get_incomplete_records(batch, ORDER_CREATED, INVENTORY_RESERVED)
        )
        batch_changes = _compute_batch_changes(batch, existing_orders, early_results)
        early_results_table.upsert(commit, batch_changes.early)
        orders_table.upsert(commit, batch_changes.orders)
        changes = commit.append("status_changes", batch_changes.changes).result()
        commit.append("release_requests", release_requests(changes))
        change_events = changes.withColumnsRenamed(
            {"updated_at": "ts", "cause_seq": "seq"}
        )
        commit.append(ORDER_STATUS_CHANGED, encode(change_events, ORDER_STATUS_CHANGED))
        commit.append(
            INVENTORY_REQUESTED,
            build_stock_requests(change_events.where("release_stock"), release=True),
        )

    run_with_tables(
        add_missing_columns(arrivals, CALL_FIELDS),
        process_batch,
        output,
        checkpoint_dir,
        pace,
        orders_table,
        early_results_table,
    )


def preview_status_changes(arrivals: DataFrame, output: Output) -> DataFrame:
    """Return the status changes `track_orders` would produce with `arrivals` as its next batch, without writing output."""
    state_dfs = (
        output.read(name).join(arrivals, "order_id", "left_semi")
        for name in ("shop_orders", "early_results")
    )
    return _compute_batch_changes(arrivals, *state_dfs).changes


def _compute_batch_changes(
    batch: DataFrame, existing_orders: DataFrame, early_results: DataFrame
) -> BatchChanges:
    """Compute a batch's changes. Applied early results stay in state, which is safe as their orders are no longer NEW."""
    orders = materialize(
        union_by_name(
            existing_orders,
            extract_new_orders(complete(batch, ORDER_CREATED), existing_orders),
        )
    )
    results = early_results.unionByName(
        complete(batch, INVENTORY_RESERVED).select(early_results.columns)
    )
    unmatched_results = first_per_key(
        results.join(orders, "order_id", "left_anti"), ["order_id"]
    )
    return BatchChanges(
        *apply_order_events(orders, results, batch.where("op = 'cancel_order'")),
        unmatched_results
    )
