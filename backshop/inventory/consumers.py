"""Inventory consumers for any source stream. Stock and reservations are kept in Spark streaming state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from backshop.functions.logic import is_true
from backshop.inventory.ledger import (
    apply_commands,
    get_changed_reservations,
    get_changed_stock,
    commands,
)
from backshop.inventory.reservations import (
    build_reservations,
    reserve_valid_records,
    with_reservation_results,
)
from backshop.inventory.shelf import CANCEL, RESERVE
from backshop.operators.keyed import union_by_name, upsert
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    INVENTORY_REQUESTED,
    INVENTORY_RESERVED,
    ORDER_CREATED,
    encode,
    record_rejection_reason,
    select_topic_records,
)
from backshop.streaming.runner import TriggerConfig
from backshop.streaming.tables import StateTable, run_with_tables


def reserve_orders(
    records: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Answer `order.created` with `inventory.reserved`, keeping `inventory_items` and adding to `reservations`."""
    stock_table = StateTable(
        "inventory_items", ["product_id"], inputs.table("inventory_items")
    )
    reservations_table = StateTable(
        "reservations", ["order_id"], inputs.table("reservations"), insert_only=True
    )

    def process_batch(
        batch: DataFrame, commit: Commit, stock: DataFrame, reservations: DataFrame
    ) -> None:
        commit.append("rejects", batch.where("rejection IS NOT NULL"))
        outcomes = commit.append(
            "outcomes",
            reserve_valid_records(
                batch.where("rejection IS NULL"), stock, reservations
            ),
        ).result()
        commit.append(INVENTORY_RESERVED, encode(outcomes, INVENTORY_RESERVED))
        stock_table.upsert(commit, get_changed_stock(outcomes, stock))
        reservations_table.upsert(commit, build_reservations(outcomes))

    orders = select_topic_records(records, ORDER_CREATED).withColumn(
        "rejection", record_rejection_reason(ORDER_CREATED)
    )
    run_with_tables(
        orders,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        stock_table,
        reservations_table,
    )


def process_inventory_requests(
    records: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Reserve and release stock as `inventory.requested` asks, so that what is released serves later orders.

    Keeps `inventory_items` and `reservations`, answers each reservation on `inventory.reserved`, and logs
    all `outcomes`. A release gives back what the reservation holds, once; one that cannot goes to `rejects`.
    """
    stock_table = StateTable(
        "inventory_items", ["product_id"], inputs.table("inventory_items")
    )
    reservations_table = StateTable(
        "reservations", ["order_id"], inputs.table("reservations")
    )
    is_release = col("release")

    def process_batch(
        batch: DataFrame, commit: Commit, stock: DataFrame, reservations: DataFrame
    ) -> None:
        valid_requests = batch.where("rejection IS NULL").withColumnRenamed(
            "product_id", "named"
        )
        release_requests = valid_requests.where(is_release).join(
            reservations.select("order_id", "product_id"), "order_id", "left"
        )
        resolved_requests = union_by_name(
            valid_requests.where(~is_release), release_requests
        ).withColumn("product_id", coalesce("product_id", "named"))
        command_log = materialize(
            commands(
                resolved_requests,
                when(is_release, CANCEL).otherwise(RESERVE),
                "release",
                "named",
            )
        )
        # State was only looked up for the products in the requests. A stored reservation may reference another product.
        if not (
            product_mismatches := command_log.where("product_id != named")
        ).isEmpty():
            stock = upsert(
                stock,
                output.read(stock_table.name).join(
                    product_mismatches, "product_id", "left_semi"
                ),
                stock_table.keys,
            )

        outcomes = commit.append(
            "outcomes", apply_commands(command_log.drop("named"), stock, reservations)
        ).result()
        failed_releases = outcomes.where(
            "release AND outcome != 'OK'"
        ).withColumnRenamed("outcome", "rejection")
        invalid_requests = batch.where("rejection IS NOT NULL")
        commit.append(
            "rejects",
            union_by_name(invalid_requests, failed_releases).select(
                invalid_requests.columns
            ),
        )
        commit.append(
            INVENTORY_RESERVED,
            encode(
                with_reservation_results(outcomes.where(~is_release)),
                INVENTORY_RESERVED,
            ),
        )
        stock_table.upsert(commit, get_changed_stock(outcomes, stock))
        reservations_table.upsert(
            commit, get_changed_reservations(outcomes, reservations)
        )

    quantity_rejection = when(
        ~is_release & ~is_true(col("quantity") > 0), "BAD_QUANTITY"
    )
    rejection_reason = coalesce(
        record_rejection_reason(INVENTORY_REQUESTED), quantity_rejection
    )
    requests = select_topic_records(records, INVENTORY_REQUESTED).withColumn(
        "rejection", rejection_reason
    )
    run_with_tables(
        requests,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        stock_table,
        reservations_table,
    )
