"""The order saga as a single pass over the stock ledger: reserve, update status, compensate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    when,
)

from backshop.functions.access import may_access_order
from backshop.inventory.ledger import commands
from backshop.inventory.reservations import with_reservation_results
from backshop.inventory.shelf import RELEASE, RESERVE, SET_STOCK
from backshop.inventory.stock import stock_count_error
from backshop.notifications.notices import with_recipients
from backshop.operators.keyed import (
    first_per_key,
    last_per_key,
    aggregate_by_key,
    union_by_name,
)
from backshop.orders.status import ORDER_COLUMNS, ORDER_BASE_COLUMNS
from backshop.plans.session import prevent_broadcast
from backshop.sources.topics import (
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    encode,
)

REJECT_COLUMNS = ("seq", "op", "ts", "order_id", "product_id", "quantity", "rejection")

# Sentinel sequence number that sorts after every real ledger entry.
_END_OF_BATCH_SEQ = 2**63 - 1

_PASSTHROUGH_COLUMNS = ("user_id", "created_at", "created_seq")


def to_placed_orders(requests: DataFrame) -> DataFrame:
    """Filter to valid requests and add each order's `created_at` and `created_seq`."""
    return requests.where("rejection IS NULL").withColumns(
        {"created_at": col("ts"), "created_seq": col("seq")}
    )


def build_batch_commands(requests: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Build commands for admitted requests. Releases sort last, so released stock is not reused within the batch."""
    admitted_orders = to_placed_orders(requests.where("status = 'NEW'")).withColumn(
        "admitted", lit(True)
    )
    releases = _build_release_commands(cancellations, admitted_orders).withColumn(
        "seq", lit(_END_OF_BATCH_SEQ)
    )
    return union_by_name(_build_reservation_commands(admitted_orders), releases)


def build_live_commands(
    requests: DataFrame, calls: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Build reserve, release and set-stock commands, each with its original sequence number.

    The reservation also serves as the stock check, so only `unchecked` requests are admitted without stock.
    """
    placed_orders = to_placed_orders(requests).withColumn("admitted", col("unchecked"))
    cancellable_orders = union_by_name(placed_orders, existing_orders)
    return union_by_name(
        _build_reservation_commands(placed_orders),
        _build_release_commands(calls.where("op = 'cancel_order'"), cancellable_orders),
        commands(
            calls.where("op = 'set_stock'").where(stock_count_error().isNull()),
            SET_STOCK,
        ),
    )


def get_invalid_calls(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return invalid order requests, stock counts and cancellations with their `rejection` reason."""
    rejection_reason = when(col("op") == "set_stock", stock_count_error()).when(
        isnull("order_id"), "MISSING_ORDER_ID"
    )
    other_calls = calls.where("op != 'create_order'").withColumn(
        "rejection", rejection_reason
    )
    invalid_calls = union_by_name(
        requests.withColumn("op", lit("create_order")), other_calls
    ).where("rejection IS NOT NULL")
    return invalid_calls.select(*REJECT_COLUMNS)


def get_status_transitions(command_results: DataFrame) -> DataFrame:
    """Return the ledger rows that set an order's status, with the new `status` and its `cause`."""
    succeeded = col("outcome") == "OK"
    is_release = col("action") == RELEASE
    cause = when(is_release, "CALLER").when(~succeeded & col("admitted"), "NO_STOCK")
    status = (
        when(cause.isNotNull(), "CANCELLED")
        .when(succeeded, "RESERVED")
        .otherwise("REJECTED")
    )
    return command_results.where(
        (col("action") == RESERVE) | (is_release & succeeded)
    ).withColumns({"status": status, "cause": cause, "updated_at": col("ts")})


def get_final_orders(transitions: DataFrame) -> DataFrame:
    """Return the state of each order after its latest transition."""
    return last_per_key(
        transitions.select(*ORDER_COLUMNS, "cause", "created_seq", "last_seq"),
        ["order_id"],
        "last_seq",
    )


def build_topic_records(transitions: DataFrame) -> dict[str, DataFrame]:
    """Build the records to publish, keyed by topic. Rejected requests are excluded because they never became orders."""
    changes = transitions.where("status != 'REJECTED'")
    created_orders = changes.where(col("action") == RESERVE)
    return {
        ORDER_CREATED: encode(created_orders, ORDER_CREATED),
        INVENTORY_RESERVED: encode(
            with_reservation_results(created_orders), INVENTORY_RESERVED
        ),
        ORDER_STATUS_CHANGED: encode(changes, ORDER_STATUS_CHANGED, order="last_seq"),
    }


def build_order_notifications(
    transitions: DataFrame, user_events: DataFrame
) -> DataFrame:
    """Build notifications for admitted orders whose user's email address was known before the order was placed."""
    changes = transitions.selectExpr(
        *ORDER_BASE_COLUMNS, "status", "action", "created_seq AS seq"
    )
    enriched_events = with_recipients(
        union_by_name(changes, user_events.select("seq", "user_id", "email"))
    )
    changes = enriched_events.where(
        "order_id IS NOT NULL AND recipient_email IS NOT NULL"
    )
    notification_types = array(
        when(col("action") == RESERVE, "ORDER_CREATED"), concat(lit("ORDER_"), "status")
    )
    return changes.withColumnRenamed("order_id", "reference_id").withColumn(
        "type", explode(array_compact(notification_types))
    )


def build_batch_report(
    requests: DataFrame, orders: DataFrame, outbox: DataFrame
) -> DataFrame:
    """Return the orders and out-of-stock rejections, with the number of queued emails in `mails`."""
    email_counts = aggregate_by_key(
        outbox.withColumnRenamed("reference_id", "order_id"),
        ["order_id"],
        queued=count("*"),
    )
    rejected_requests = requests.where("outcome = 'OUT_OF_STOCK'").withColumn(
        "status", lit("REJECTED")
    )
    return union_by_name(
        orders.join(email_counts, "order_id", "left"), rejected_requests
    ).selectExpr(
        *ORDER_BASE_COLUMNS, "status", "cause", "int(coalesce(queued, 0)) AS mails"
    )


def _build_reservation_commands(placed_orders: DataFrame) -> DataFrame:
    """Build a reserve command per request. On failure, `admitted` orders are cancelled and the rest are rejected."""
    return commands(
        placed_orders,
        RESERVE,
        *_PASSTHROUGH_COLUMNS,
        col("seq").alias("last_seq"),
        "admitted"
    )


def _build_release_commands(cancellations: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a release command for the first authorized cancel_order call after each order's creation."""
    calls = cancellations.select("seq", "ts", "order_id", "caller_id", "caller_roles")
    matched_calls = prevent_broadcast(calls).join(
        orders.select("order_id", "product_id", "quantity", *_PASSTHROUGH_COLUMNS),
        "order_id",
    )
    valid_calls = matched_calls.where(
        may_access_order() & (col("seq") > col("created_seq"))
    )
    return first_per_key(
        commands(
            valid_calls, RELEASE, *_PASSTHROUGH_COLUMNS, col("seq").alias("last_seq")
        ),
        ["order_id"],
    )
