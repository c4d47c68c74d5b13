"""The order state machine: NEW becomes RESERVED or CANCELLED, and RESERVED may become CANCELLED.

An order transitions at most twice: on its first reservation result and on its first authorized cancellation.
Both are computed by aggregation, so an order's records do not need to be processed sequentially.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    try_element_at,
    when,
)

from backshop.functions.access import may_access_order
from backshop.functions.logic import is_true
from backshop.operators.keyed import (
    first_per_key_partitioned,
    mark_preceded,
    union_by_name,
    add_missing_columns,
)
from backshop.plans.lineage import materialize
from backshop.sources.topics import INVENTORY_REQUESTED, encode

ORDER_STATUSES = ("NEW", "RESERVED", "PAID", "SHIPPED", "COMPLETED", "CANCELLED")
ACTIVE_STATUSES = ("RESERVED", "PAID", "SHIPPED", "COMPLETED")
CANCELLABLE_STATUSES = ("NEW", "RESERVED")
PUBLISHED_STATUSES = ("RESERVED", "CANCELLED")

# Order table columns. The base columns are immutable.
ORDER_BASE_COLUMNS = ("order_id", "user_id", "product_id", "quantity")
ORDER_COLUMNS = (*ORDER_BASE_COLUMNS, "status", "created_at", "updated_at")


class ProcessingResult(NamedTuple):
    """The outcomes of processing an input, and the order rows it created or updated."""

    outcomes: DataFrame
    changed: DataFrame


def extract_new_orders(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a NEW order from the first record of each order not in `orders`, using its `seq` as `created_seq`."""
    first_records = first_per_key_partitioned(
        records.select("seq", "ts", *ORDER_BASE_COLUMNS), ["order_id"]
    )
    return first_records.join(orders, "order_id", "left_anti").selectExpr(
        *ORDER_BASE_COLUMNS,
        "'NEW' AS status",
        "ts AS created_at",
        "ts AS updated_at",
        "seq AS created_seq"
    )


def with_first_result(orders: DataFrame, results: DataFrame) -> DataFrame:
    """Add a `result` struct (seq, ts, status) with the first reservation result for NEW orders, or null otherwise."""
    first_results = first_per_key_partitioned(
        results.select("order_id", "seq", "ts", "success"), ["order_id"]
    ).selectExpr(
        "order_id",
        "struct(seq, ts, if(success, 'RESERVED', 'CANCELLED') AS status) AS result",
    )
    applicable_result = when(col("status") == "NEW", col("result"))
    return orders.join(first_results, "order_id", "left").withColumn(
        "result", applicable_result
    )


def apply_results(
    results: DataFrame, orders_with_result: DataFrame
) -> ProcessingResult:
    """Return each reservation result's outcome and the updated orders, given the output of `with_first_result`.

    A successful reservation for a cancelled order is flagged as `leaked`: its stock is never released.
    """
    order_states = orders_with_result.selectExpr(
        "order_id",
        "result.seq AS applied_seq",
        "coalesce(result.status, status) AS status_after",
    )
    outcome = (
        when(isnull("status_after"), "UNKNOWN_ORDER")
        .when(col("seq") == col("applied_seq"), "APPLIED")
        .otherwise("IGNORED")
    )
    is_leaked = is_true(col("success") & (col("status_after") == "CANCELLED"))
    outcomes = results.join(order_states, "order_id", "left").withColumns(
        {"outcome": outcome, "leaked": is_leaked}
    )
    updated_orders = orders_with_result.where("result IS NOT NULL").withColumns(
        {"status": col("result.status"), "updated_at": col("result.ts")}
    )
    return ProcessingResult(
        outcomes.drop("applied_seq"),
        updated_orders.select(*ORDER_COLUMNS, "result.seq"),
    )


def evaluate_cancellations(calls: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each cancel_order call to its order and add `outcome` and `release_stock`.

    If an order has a `created_seq`, calls with an earlier `seq` get the outcome NOT_FOUND.
    """
    joined_calls = _join_orders(
        calls, add_missing_columns(orders, "created_seq bigint"), "left"
    )
    joined_calls = joined_calls.withColumn(
        "status", when(~_is_before_creation(), col("status"))
    ).drop("created_seq")
    is_authorized = isnotnull("status") & may_access_order()
    is_cancellable = col("status").isin(*CANCELLABLE_STATUSES)
    flagged_calls = mark_preceded(
        joined_calls, ["order_id"], is_authorized & is_cancellable
    )
    outcome = (
        when(isnull("status"), "NOT_FOUND")
        .when(~is_authorized, "FORBIDDEN")
        .when((col("status") == "CANCELLED") | col("preceded"), "NO_OP")
        .when(~is_cancellable, "REFUSED")
        .otherwise("CANCELLED")
    )
    return (
        flagged_calls.withColumn("outcome", outcome)
        .withColumn(
            "release_stock", expr("outcome = 'CANCELLED' AND status = 'RESERVED'")
        )
        .drop("preceded")
    )


def apply_order_events(
    orders: DataFrame,
    results: DataFrame | None,
    cancellations: DataFrame,
    named: str = "true",
) -> ProcessingResult:
    """Apply interleaved reservation results and cancel_order calls, returning one outcome per status change.

    Each outcome is the order row after the change, with `cause_seq`, `release_stock` and the `cause` of a
    cancellation. Calls that precede an order's `created_seq` (null for pre-existing orders)
    are ignored, whereas a result that precedes its order still applies.

    Pass None for `results` if `orders` comes from `with_first_result`. `named` is a SQL predicate that must
    match every order the cancellations can reference; other orders skip the join to avoid a shuffle.
    """
    is_candidate = is_true(expr(named))
    calls = _join_orders(
        cancellations,
        orders.where(is_candidate).select("order_id", "user_id", "created_seq"),
        "inner",
    )
    valid_calls = calls.where(may_access_order() & ~_is_before_creation())
    first_calls = first_per_key_partitioned(
        valid_calls.select("order_id", "seq", "ts"), ["order_id"]
    ).selectExpr("order_id", "struct(seq, ts, 'CANCELLED' AS status) AS call")

    result = when(~is_true(col("call.seq") < col("result.seq")), col("result"))
    status_at_call = coalesce(result["status"], "status")
    cancellation = when(status_at_call.isin(*CANCELLABLE_STATUSES), col("call"))
    no_stock_cause = when(result["status"] == "CANCELLED", "NO_STOCK")
    transitions = array(
        result.withField("release_stock", lit(False)).withField(
            "cause", no_stock_cause
        ),
        cancellation.withField("release_stock", status_at_call == "RESERVED").withField(
            "cause", lit("CALLER")
        ),
    )
    enriched_orders = orders if results is None else with_first_result(orders, results)
    enriched_orders = union_by_name(
        enriched_orders.where(is_candidate).join(first_calls, "order_id", "left"),
        enriched_orders.where(~is_candidate),
    )
    orders_with_transitions = materialize(
        enriched_orders.select(
            *ORDER_COLUMNS, "created_seq", array_compact(transitions).alias("steps")
        )
    )

    def apply_transition(transition: Column) -> DataFrame:
        return orders_with_transitions.withColumn("step", transition).withColumns(
            {
                "status": coalesce("step.status", "status"),
                "updated_at": coalesce("step.ts", "updated_at"),
            }
        )

    cause_columns = "step.seq AS cause_seq", "step.release_stock", "step.cause"
    changes = apply_transition(explode("steps")).selectExpr(
        *ORDER_COLUMNS, *cause_columns
    )
    final_orders = apply_transition(try_element_at("steps", lit(-1))).where(
        "step IS NOT NULL OR created_seq IS NOT NULL"
    )
    return ProcessingResult(changes, final_orders.select(*ORDER_COLUMNS))


def release_requests(changes: DataFrame) -> DataFrame:
    """Return a stock release request for each change that has `release_stock` set."""
    return changes.where("release_stock").selectExpr(
        "order_id", "product_id", "quantity", "updated_at AS ts"
    )


def build_stock_requests(orders: DataFrame, release: bool) -> DataFrame:
    """Records of `inventory.requested` that ask to release or to reserve the stock of these orders."""
    return encode(orders.withColumn("release", lit(release)), INVENTORY_REQUESTED)


def _is_before_creation() -> Column:
    return is_true(col("seq") < col("created_seq"))


def _join_orders(calls: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    return calls.select("seq", "ts", "order_id", "caller_id", "caller_roles").join(
        orders, "order_id", how
    )
