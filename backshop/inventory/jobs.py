"""Batch jobs for stock and reservations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from backshop.functions.logic import null_unless
from backshop.inventory.ledger import (
    apply_commands,
    get_changed_reservations,
    get_changed_stock,
)
from backshop.inventory.reconciliation import (
    find_mismatches,
    build_leak_cancellations,
    reconcile_stock,
)
from backshop.inventory.reservations import (
    active,
    close_reservations,
    build_ledger_entries,
    build_reservations,
    reserve,
    run_ledger,
)
from backshop.inventory.stock import (
    check_availability,
    evaluate_stock_counts,
    compute_stock_levels,
    merge_stock_counts,
)
from backshop.operators.keyed import upsert
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import ORDER_CREATED


def reserve_stock(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reserve on-hand stock for a backlog of orders in FIFO order, with no partial reservations.

    Writes `outcomes`, `inventory_items` and `reservations`; returns one row per order record.
    """
    inputs = Inputs(spark, input_dir)
    stock = inputs.table("inventory_items")
    reservations = inputs.table("reservations")
    outcomes = reserve(inputs.records(ORDER_CREATED), stock, reservations)
    with Output(spark, output_dir).commit() as commit:
        outcomes = commit.replace("outcomes", outcomes).result()
        commit.replace(
            "inventory_items",
            upsert(stock, get_changed_stock(outcomes, stock), ["product_id"]),
        )
        commit.replace(
            "reservations", reservations.unionByName(build_reservations(outcomes))
        )
    outcome_expr = "if(outcome = 'OK', 'RESERVED', outcome) AS outcome"
    return outcomes.selectExpr(
        "seq", "order_id", "product_id", outcome_expr, "success", "available_before"
    )


def confirm_reservations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Confirm reservations in bulk, deducting their units from both reserved and on-hand stock.

    Writes `outcomes`, `inventory_items` and `reservations`; returns one row per call.
    """
    outcomes = _close_reservations(
        Inputs(spark, input_dir), Output(spark, output_dir), "confirm_reservation"
    )
    is_confirmed = col("outcome") == "OK"
    return outcomes.select(
        "seq",
        "order_id",
        when(is_confirmed, "CONFIRMED").otherwise(col("outcome")).alias("outcome"),
        *null_unless(is_confirmed, quantity_after="on_hand", reserved_after="reserved"),
    )


def cancel_reservations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release reservations in bulk, making their units available again.

    Releasing a confirmed reservation decrements `reserved` a second time, so it has a separate outcome.
    Writes `outcomes`, `inventory_items` and `reservations`; returns one row per call.
    """
    outcomes = _close_reservations(
        Inputs(spark, input_dir), Output(spark, output_dir), "cancel_reservation"
    )
    is_released = col("outcome") == "OK"
    outcome_expr = (
        when(~is_released, col("outcome"))
        .when(col("prior_status") == "CONFIRMED", "RELEASED_AFTER_CONFIRM")
        .otherwise("RELEASED")
    )
    return outcomes.select(
        "seq",
        "order_id",
        outcome_expr.alias("outcome"),
        *null_unless(is_released, reserved_after="reserved"),
    )


def inventory_ledger(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply interleaved stock counts, reservations, confirmations and cancellations.

    Writes `rejects`, `outcomes`, `inventory_items` and `reservations`; returns each applied
    entry's outcome.
    """
    inputs = Inputs(spark, input_dir)
    stock = inputs.table("inventory_items")
    reservations = inputs.table("reservations")
    calls = inputs.calls("set_stock", "confirm_reservation", "cancel_reservation")
    entries = materialize(
        build_ledger_entries(inputs.records(ORDER_CREATED), calls, reservations)
    )
    with Output(spark, output_dir).commit() as commit:
        commit.replace("rejects", entries.where("rejection IS NOT NULL"))
        outcomes = run_ledger(entries.where("rejection IS NULL"), stock, reservations)
        outcomes = _write_ledger_tables(commit, outcomes, stock, reservations)
    balance_columns = null_unless(
        col("outcome") == "OK", quantity_after="on_hand", reserved_after="reserved"
    )
    return outcomes.select("source", "seq", "outcome", *balance_columns)


def set_stock(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge absolute stock counts into the inventory, rejecting any count below the reserved quantity.

    Writes `rejects` and `inventory_items`; returns the merged items with their call counts.
    """
    inputs = Inputs(spark, input_dir)
    stock = inputs.table("inventory_items")
    evaluated_counts = evaluate_stock_counts(inputs.calls("set_stock"), stock)
    with Output(spark, output_dir).commit() as commit:
        commit.replace("rejects", evaluated_counts.where("rejection IS NOT NULL"))
        return commit.replace(
            "inventory_items", merge_stock_counts(evaluated_counts, stock)
        ).result()


def stock_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report on-hand, reserved and available stock for every product."""
    return compute_stock_levels(Inputs(spark, input_dir).table("inventory_items"))


def active_reservations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every reservation that still holds stock."""
    return active(Inputs(spark, input_dir).table("reservations"))


def check_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate availability checks without reserving stock; unknown products have zero availability."""
    inputs = Inputs(spark, input_dir)
    availability = check_availability(
        inputs.calls("check_stock"), inputs.table("inventory_items")
    )
    return availability.select("seq", "product_id", "available", "in_stock")


def stock_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each reserved counter with its reservations, and measure stock held for cancelled or unknown orders."""
    read_table = Inputs(spark, input_dir).table
    return reconcile_stock(
        read_table("inventory_items"),
        read_table("reservations"),
        read_table("shop_orders"),
    )


def release_leaked_stock(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release stock that is still reserved for cancelled or unknown orders.

    Cancelling an order that is still NEW does not request a release, so its reservation would remain
    indefinitely. Writes `outcomes`, `inventory_items` and `reservations`; returns one row per leaked reservation.
    """
    inputs = Inputs(spark, input_dir)
    stock = inputs.table("inventory_items")
    reservations = inputs.table("reservations")
    cancellations = materialize(
        build_leak_cancellations(reservations, inputs.table("shop_orders"))
    )
    with Output(spark, output_dir).commit() as commit:
        outcomes = _write_ledger_tables(
            commit,
            apply_commands(cancellations, stock, reservations),
            stock,
            reservations,
        )
    balance_columns = null_unless(col("outcome") == "OK", reserved_after="reserved")
    return outcomes.select(
        "order_id", "product_id", "quantity", "outcome", *balance_columns
    )


def order_reservation_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List orders that are inconsistent between the order and reservation tables, so they can be repaired."""
    inputs = Inputs(spark, input_dir)
    return find_mismatches(inputs.table("shop_orders"), inputs.table("reservations"))


def _close_reservations(inputs: Inputs, output: Output, op: str) -> DataFrame:
    stock = inputs.table("inventory_items")
    reservations = inputs.table("reservations")
    outcomes = close_reservations(inputs.calls(op), stock, reservations)
    with output.commit() as commit:
        return _write_ledger_tables(commit, outcomes, stock, reservations)


def _write_ledger_tables(
    commit: Commit, outcomes: DataFrame, stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Write the outcomes and derive the final stock and reservation tables from them, keeping all three consistent."""
    outcomes = commit.replace("outcomes", outcomes).result()
    commit.replace(
        "inventory_items",
        upsert(stock, get_changed_stock(outcomes, stock), ["product_id"]),
    )
    commit.replace(
        "reservations",
        upsert(
            reservations, get_changed_reservations(outcomes, reservations), ["order_id"]
        ),
    )
    return outcomes
