"""Batch jobs for order processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, unix_micros, when

from backshop.functions.logic import null_unless, zero_if_null
from backshop.functions.times import utc_day
from backshop.inventory.ledger import (
    apply_commands,
    get_changed_reservations,
    get_changed_stock,
)
from backshop.notifications.rendering import render
from backshop.operators.keyed import distinct_keys, union_by_name, upsert
from backshop.orders import saga
from backshop.orders.audit import audit_order_records
from backshop.orders.exports import read_export
from backshop.orders.history import (
    DEFAULT_PAGE_SIZE,
    get_order_responses,
    get_order_page,
    get_pages_as_of,
    paginate_all_orders,
    paginate_user_orders,
)
from backshop.orders.intake import admit_orders, build_order_requests, refused
from backshop.orders.status import (
    PUBLISHED_STATUSES,
    ORDER_COLUMNS,
    extract_new_orders,
    apply_results,
    evaluate_cancellations,
    release_requests,
    build_stock_requests,
    with_first_result,
)
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Layout, Output
from backshop.sources.schemas import SCHEMAS
from backshop.sources.topics import (
    INVENTORY_REQUESTED,
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    USER_CREATED,
    complete,
    encode,
    get_incomplete_records,
    publish,
    publish_once,
)


def order_saga(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process a batch of order requests end to end: admit, reserve, update status, compensate, notify.

    Admission checks the opening stock, and stock from cancelled orders is released only at the end of the batch.
    A request is a duplicate if its order is already stored or has a reservation.
    Writes `rejects`, `new_shop_orders`, `new_reservations`, `inventory_items`, `outbox` and the three
    order and stock topics; returns each order with its final status and the number of emails queued for it.
    """
    inputs = Inputs(spark, input_dir)
    stock = inputs.table("inventory_items")
    empty_reservations = empty_table(spark, SCHEMAS["reservations"])
    existing_order_ids = distinct_keys(
        union_by_name(inputs.table("shop_orders"), inputs.table("reservations")),
        "order_id",
    )
    requests = materialize(
        admit_orders(
            build_order_requests(inputs.calls("create_order"), existing_order_ids),
            stock,
        )
    )
    commands = materialize(
        saga.build_batch_commands(requests, inputs.calls("cancel_order"))
    )
    command_results = materialize(apply_commands(commands, stock, empty_reservations))
    transitions = saga.get_status_transitions(command_results)

    with Output(spark, output_dir).commit() as commit:
        commit.replace("rejects", refused(requests))
        orders = commit.replace("new_shop_orders", saga.get_final_orders(transitions))
        commit.replace(
            "new_reservations",
            get_changed_reservations(command_results, empty_reservations),
        )
        commit.replace(
            "inventory_items",
            upsert(stock, get_changed_stock(command_results, stock), ["product_id"]),
        )
        for topic, records in saga.build_topic_records(transitions).items():
            publish(commit, topic, records)
        notifications = saga.build_order_notifications(
            transitions, complete(inputs.records(USER_CREATED), USER_CREATED)
        )
        outbox = commit.replace("outbox", render(notifications, "recipient_email"))
    return saga.build_batch_report(requests, orders.result(), outbox.result())


def order_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate order requests, check stock without reserving it, and store admitted orders as NEW.

    Writes `outcomes`, `rejects`, `shop_orders` and the topic `order.created`; returns one row per call.
    """
    inputs = Inputs(spark, input_dir)
    orders = inputs.table("shop_orders")
    outcomes = admit_orders(
        build_order_requests(inputs.calls("create_order"), orders),
        inputs.table("inventory_items"),
    )
    with Output(spark, output_dir).commit() as commit:
        outcomes = commit.replace("outcomes", outcomes).result()
        commit.replace("rejects", refused(outcomes))
        admitted_orders = outcomes.where("status = 'NEW'").withColumn(
            "updated_at", col("ts")
        )
        commit.replace(
            "shop_orders", orders.unionByName(admitted_orders.select(*ORDER_COLUMNS))
        )
        publish(commit, ORDER_CREATED, encode(admitted_orders, ORDER_CREATED))
    return outcomes.select("seq", "order_id", "outcome", "status", "created_at")


def apply_reservation_results(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transition NEW orders to RESERVED or CANCELLED, and flag successful reservations for cancelled orders.

    Writes `outcomes`, `rejects`, `shop_orders` and the topic `order.status-changed`; returns one
    row per complete result.
    """
    inputs = Inputs(spark, input_dir)
    existing_orders = inputs.table("shop_orders")
    records = inputs.records(INVENTORY_RESERVED)
    results = complete(records, INVENTORY_RESERVED)
    new_orders = extract_new_orders(
        complete(inputs.records(ORDER_CREATED), ORDER_CREATED), existing_orders
    )
    orders_with_result = materialize(
        with_first_result(union_by_name(existing_orders, new_orders), results)
    )
    outcomes, updated_orders = apply_results(results, orders_with_result)
    with Output(spark, output_dir).commit() as commit:
        commit.replace(
            "shop_orders",
            union_by_name(
                orders_with_result.where("result IS NULL"), updated_orders
            ).select(*ORDER_COLUMNS),
        )
        publish(
            commit,
            ORDER_STATUS_CHANGED,
            encode(updated_orders, ORDER_STATUS_CHANGED, "updated_at"),
        )
        outcomes = commit.replace("outcomes", outcomes).result()
        unmatched_results = outcomes.where("outcome = 'UNKNOWN_ORDER'").selectExpr(
            *records.columns, "outcome AS rejection"
        )
        commit.replace(
            "rejects",
            get_incomplete_records(records, INVENTORY_RESERVED).unionByName(
                unmatched_results
            ),
        )
    return outcomes.select("seq", "order_id", "outcome", "status_after", "leaked")


def cancel_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply cancellation requests after checking caller authorization and order status.

    Writes `outcomes`, `shop_orders`, `release_requests` and the topics `order.status-changed` and
    `inventory.requested`; returns one row per call.
    """
    inputs = Inputs(spark, input_dir)
    orders = inputs.table("shop_orders")
    is_cancelled = col("outcome") == "CANCELLED"
    with Output(spark, output_dir).commit() as commit:
        outcomes = commit.replace(
            "outcomes", evaluate_cancellations(inputs.calls("cancel_order"), orders)
        ).result()
        cancelled_orders = outcomes.where(is_cancelled).withColumns(
            {"status": col("outcome"), "updated_at": col("ts")}
        )
        commit.replace("shop_orders", upsert(orders, cancelled_orders, ["order_id"]))
        commit.replace("release_requests", release_requests(cancelled_orders))
        publish(
            commit, ORDER_STATUS_CHANGED, encode(cancelled_orders, ORDER_STATUS_CHANGED)
        )
        publish(
            commit,
            INVENTORY_REQUESTED,
            build_stock_requests(cancelled_orders.where("release_stock"), release=True),
        )
    return outcomes.select(
        "seq",
        "order_id",
        "outcome",
        *null_unless(is_cancelled, owner_id="user_id"),
        "release_stock"
    )


def lookup_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return responses to order lookups, restricting access to the order's owner, managers and admins."""
    inputs = Inputs(spark, input_dir)
    return get_order_responses(inputs.calls("get_order"), inputs.table("shop_orders"))


def user_orders_pages(
    spark: SparkSession, input_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate each user's order history, newest first; return one row per order."""
    return paginate_user_orders(
        Inputs(spark, input_dir).table("shop_orders"), page_size
    )


def all_orders_pages(
    spark: SparkSession, input_dir: str, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate the full order table for staff, newest first; return one row per page."""
    return paginate_all_orders(Inputs(spark, input_dir).table("shop_orders"), page_size)


def order_page(
    spark: SparkSession,
    input_dir: str,
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
    user_id: str | None = None,
) -> DataFrame:
    """Return one page of orders for one user or all users, newest first, without ranking the remaining orders."""
    return get_order_page(
        Inputs(spark, input_dir).table("shop_orders"), page, page_size, user_id
    )


def serve_order_pages(
    spark: SparkSession,
    input_dir: str,
    page: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return a page of orders as of the time of each logged per-user or shop-wide order list request.

    Includes stored orders and new orders from `order.created`. The log has no page number, so all requests use `page`.
    """
    inputs = Inputs(spark, input_dir)
    existing_orders = inputs.table("shop_orders")
    orders = union_by_name(
        existing_orders,
        extract_new_orders(
            complete(inputs.records(ORDER_CREATED), ORDER_CREATED), existing_orders
        ),
    )
    return get_pages_as_of(inputs.table("gateway_requests"), orders, page, page_size)


def order_topic_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the three order topics to find missing, conflicting and invalid records.

    Stored orders are excluded because their history predates the topics.
    """
    inputs = Inputs(spark, input_dir)
    return audit_order_records(
        inputs.table("topic_events"), inputs.table("shop_orders")
    )


def publish_order_events(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the two order topics from the order table, appending only unpublished records.

    Returns the records read back from both topics.
    """
    orders = Inputs(spark, input_dir).table("shop_orders")
    status_changes = orders.where(col("status").isin(*PUBLISHED_STATUSES))
    records_by_topic = {
        ORDER_CREATED: encode(
            orders, ORDER_CREATED, "created_at", unix_micros("created_at")
        ),
        ORDER_STATUS_CHANGED: encode(
            status_changes,
            ORDER_STATUS_CHANGED,
            "updated_at",
            unix_micros("updated_at"),
        ),
    }
    return publish_once(Output(spark, output_dir), records_by_topic).selectExpr(
        "topic",
        "key AS record_key",
        "user_id",
        "product_id",
        "quantity",
        "status",
        "unix_millis(ts) AS event_millis",
    )


def load_order_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of delimited text files exported from the order table, validating its constraints.

    Writes `orders`, partitioned by `day` and `loaded` (false for rejected rows), overwriting the days
    present in the export. Rows without a valid date are written to `undated`. Returns the
    totals per stored day.
    """
    is_loaded = col("loaded")
    export_rows = read_export(spark, input_dir).withColumns(
        {"day": utc_day("created_at"), "loaded": isnull("rejection")}
    )
    export_rows = materialize(export_rows)
    output = Output(spark, output_dir)
    dated_rows = export_rows.where("day IS NOT NULL")
    if "orders" in output.tables:
        dated_rows = (
            output.read("orders")
            .join(dated_rows.select("day").distinct(), "day", "left_anti")
            .unionByName(dated_rows)
        )
    with output.commit() as commit:
        commit.replace("orders", dated_rows, Layout(partition_by=["day", "loaded"]))
        commit.replace(
            "undated", export_rows.where("day IS NULL").drop("day", "loaded")
        )
    return (
        output.read("orders")
        .groupBy("day")
        .agg(
            count_if(is_loaded).alias("loaded"),
            count_if(~is_loaded).alias("refused"),
            zero_if_null(F.sum(when(is_loaded, col("quantity")))).alias("units"),
            F.max(when(is_loaded, col("updated_at"))).alias("last_updated_at"),
        )
    )
