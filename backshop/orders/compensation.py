"""The order side of the order/inventory compensation loop, in which cancellations release stock for later orders.

Reservation and release requests share one topic, `inventory.requested`, to preserve their relative order, and
results arrive on `inventory.reserved`. A cancellation that arrives before the result is deferred, but its release
is requested immediately: if the order reserved no stock, the release is a no-op. Every release therefore keeps
its position among the reservations, and the outcome does not depend on either side's processing rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, expr, lit

from backshop.functions.logic import zero_if_null
from backshop.operators.keyed import (
    first_per_key_partitioned,
    union_by_name,
    add_missing_columns,
)
from backshop.orders.status import (
    apply_order_events,
    extract_new_orders,
    evaluate_cancellations,
    build_stock_requests,
    with_first_result,
)
from backshop.orders.tracking import CALL_FIELDS
from backshop.plans.lineage import materialize
from backshop.plans.session import broadcast_if_small
from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    INVENTORY_REQUESTED,
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    complete,
    encode,
    record_rejection_reason,
)
from backshop.streaming.runner import TriggerConfig
from backshop.streaming.tables import StateTable, run_with_tables

_CANCELLATION_SCHEMA = "order_id string, seq bigint, ts timestamp, caller_id string, caller_roles array<string>"
_STATUS_ORDER = ["NEW", "RESERVED", "CANCELLED"]
_IS_CALL = "op = 'cancel_order'"
_IS_ANSWER = f"topic = '{INVENTORY_RESERVED}'"


def manage_orders(
    events: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Take order.created records and cancel_order calls in order, and the inventory's answers at any time.

    Keeps `shop_orders`, the accepted `cancellations`, and the `idle_orders` that were stored as NEW and so await
    no answer. Appends to `placed_orders`, `status_changes` and `rejects`, and publishes `inventory.requested`
    and `order.status-changed`.
    """
    orders = StateTable("shop_orders", ["order_id"], inputs.table("shop_orders"))
    idle_order_ids = orders.opening.where("status = 'NEW'").select("order_id")
    idle_orders = StateTable(
        "idle_orders", ["order_id"], idle_order_ids, insert_only=True, asked_by=_IS_CALL
    )
    empty_state = empty_table(inputs.spark, _CANCELLATION_SCHEMA)
    cancellations = StateTable(
        "cancellations",
        ["order_id"],
        empty_state,
        asked_by=f"{_IS_CALL} OR {_IS_ANSWER}",
    )

    def process_batch(
        batch: DataFrame,
        commit: Commit,
        stored: DataFrame,
        idle: DataFrame,
        prior_cancels: DataFrame,
    ) -> None:
        records = batch.where("op IS NULL").withColumn(
            "rejection", record_rejection_reason(ORDER_CREATED, INVENTORY_RESERVED)
        )
        valid_records = records.where("rejection IS NULL")
        calls = batch.where(_IS_CALL)
        created = complete(valid_records, ORDER_CREATED)
        results = complete(valid_records, INVENTORY_RESERVED)
        # Without limit(0), Spark would shuffle the stored orders before finding that a results-only batch has no new ones.
        incoming = extract_new_orders(
            created.limit(0) if created.isEmpty() else created, stored
        )
        cancel_flags = (
            union_by_name(calls, prior_cancels)
            .groupBy("order_id")
            .agg(lit(True).alias("is_named"))
        )
        # Join stored and incoming orders separately, because their union would need another shuffle.
        enriched = (
            with_first_result(df, results).join(cancel_flags, "order_id", "left")
            for df in (stored, incoming)
        )
        current = materialize(union_by_name(*enriched))
        new_orders = current.where("created_seq IS NOT NULL").withColumnsRenamed(
            {"created_seq": "seq", "created_at": "ts"}
        )

        cancel_targets = current.where("is_named")
        target_state = cancel_targets.join(
            prior_cancels.selectExpr("order_id", "'CANCELLED' AS fate"),
            "order_id",
            "left",
        )
        target_state = target_state.join(
            idle.withColumn("is_idle", lit(True)), "order_id", "left"
        )
        evaluated = materialize(
            evaluate_cancellations(
                calls, target_state.withColumn("status", coalesce("fate", "status"))
            )
        )
        accepted = evaluated.where("outcome = 'CANCELLED'")
        releases = build_stock_requests(
            accepted.where("release_stock OR is_idle IS NULL"), release=True
        )
        commit.append(
            INVENTORY_REQUESTED,
            build_stock_requests(new_orders, release=False).union(releases),
        )
        commit.append(
            "placed_orders", new_orders.select("order_id", "product_id", "seq")
        )
        cancellations.upsert(commit, accepted)
        rejected = calls.join(
            evaluated.where("outcome != 'CANCELLED'").selectExpr(
                "seq", "outcome AS rejection"
            ),
            "seq",
        )
        commit.append(
            "rejects", union_by_name(records.where("rejection IS NOT NULL"), rejected)
        )

        # A prior cancellation has either been applied already or is deferred until its reservation result arrives.
        deferred = prior_cancels.join(
            cancel_targets.where("result IS NOT NULL"), "order_id", "left_semi"
        )
        immediate = accepted.where("is_idle OR status != 'NEW' OR result IS NOT NULL")
        ready_cancels = deferred.unionByName(immediate.select(prior_cancels.columns))
        changes, updated_orders = apply_order_events(
            current, None, ready_cancels, named="is_named"
        )
        orders.upsert(commit, updated_orders)
        commit.append("status_changes", changes)
        commit.append(
            ORDER_STATUS_CHANGED,
            encode(changes, ORDER_STATUS_CHANGED, "updated_at", "cause_seq"),
        )

    tables = orders, idle_orders, cancellations
    run_with_tables(
        add_missing_columns(events, CALL_FIELDS),
        process_batch,
        output,
        checkpoint_dir,
        pace,
        *tables,
    )


def resolve_order_statuses(orders: Output, inventory: Output) -> DataFrame:
    """Return the latest status, its cause and the released units for each placed or cancelled order."""
    placed = orders.read("placed_orders").selectExpr(
        "order_id", "product_id", "'NEW' AS status", "seq AS cause_seq"
    )
    changes = orders.read("status_changes").select(
        "order_id", "product_id", "status", "cause", "cause_seq"
    )
    # A reservation result shares its order's `seq`, so `seq` alone identifies orders that may have no status change yet.
    result_seqs = changes.where("cause IS DISTINCT FROM 'CALLER'").select("cause_seq")
    pending_seqs = materialize(
        placed.select("cause_seq").exceptAll(result_seqs).toDF("open_seq")
    )
    pending_orders = placed.join(
        broadcast_if_small(pending_seqs), expr("cause_seq <=> open_seq"), "left_semi"
    )
    latest_first = -array_position(lit(_STATUS_ORDER), col("status"))
    latest_statuses = first_per_key_partitioned(
        union_by_name(changes, pending_orders), ["order_id"], latest_first
    )
    released = (
        inventory.read("outcomes")
        .where("release AND outcome = 'OK'")
        .select("order_id", "prior_units")
    )
    return (
        latest_statuses.join(released, "order_id", "left")
        .withColumn("prior_units", zero_if_null("prior_units").cast("int"))
        .withColumnsRenamed({"cause_seq": "last_seq", "prior_units": "released_units"})
    )
