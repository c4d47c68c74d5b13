"""Streaming jobs for order processing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from backshop.inventory.consumers import process_inventory_requests
from backshop.operators.keyed import union_by_name
from backshop.orders import consumers, live_saga
from backshop.orders.compensation import manage_orders, resolve_order_statuses
from backshop.orders.replica import build_order_upserts, order_record_rejection_reason
from backshop.orders.status import ORDER_BASE_COLUMNS
from backshop.orders.tracking import preview_status_changes, track_orders
from backshop.orders.watch import aggregate_order_timings, update_watch_list
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    INVENTORY_REQUESTED,
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    read_topic_stream,
    select_topic_records,
)
from backshop.streaming.merging import OrderedMerge
from backshop.streaming.runner import (
    CATCH_UP,
    StreamPipeline,
    TriggerConfig,
    run_stream,
)
from backshop.streaming.tables import StateTable, run_with_tables


def order_saga_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run the order saga against live stock, so restocked and released units are available to later orders.

    Maintains `requests`, `new_shop_orders`, `new_reservations` and `inventory_items` and appends to
    `rejects` and the three order and stock topics; returns each order's status and the `seq` of the call that set it.
    """
    inputs = Inputs(spark, input_dir)
    pipeline = StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    calls = source or inputs.stream("service_calls", pace.files_per_batch)
    commands = live_saga.read_command_stream(spark, pipeline.folder("routing"))
    pipeline.run(
        lambda: live_saga.route_calls(calls, *pipeline.place("routing")),
        lambda: live_saga.carry_out(commands, inputs, *pipeline.place()),
    )
    return (
        pipeline.output()
        .read("requests")
        .select("order_id", "product_id", "status", "cause", "last_seq")
    )


def linked_order_streams(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Run intake, reservation, order status and notification as four streams that communicate only through topics.

    Each stream has output and checkpoint subdirectories named after it; use `consumers.run_consumer` to run
    one on its own. Returns every admitted order with its reservation result, status and emails.
    """
    inputs = Inputs(spark, input_dir)
    pipeline = StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    pipeline.run(
        *(
            partial(consumers.run_consumer, name, inputs, pipeline)
            for name in consumers.CONSUMERS
        )
    )
    return consumers.progress(pipeline)


def order_compensation_streams(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    end_of_input: bool = False,
    source: DataFrame | None = None,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Run orders and inventory as request/response streams, so cancellations release stock for later orders.

    Writes to the `orders` and `inventory` directories. Records and calls are merged in order as in
    `order_status_stream`, so trailing rows are buffered until the other source catches up or `end_of_input` is set.
    Returns every order placed or cancelled so far, with its status and the units released for it.
    """
    inputs = Inputs(spark, input_dir)
    pipeline = StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    event_merge = _with_cancellations(inputs, pipeline, source, calls, ORDER_CREATED)
    reservation_results = select_topic_records(
        read_topic_stream(spark, pipeline.folder("inventory"), INVENTORY_RESERVED),
        INVENTORY_RESERVED,
    )
    requests = read_topic_stream(spark, pipeline.folder("orders"), INVENTORY_REQUESTED)

    def run_orders() -> None:
        manage_orders(
            union_by_name(event_merge.follow(), reservation_results),
            inputs,
            *pipeline.place("orders"),
        )

    def run_inventory() -> None:
        process_inventory_requests(requests, inputs, *pipeline.place("inventory"))

    pipeline.run(
        partial(event_merge.run, end_of_input or output_dir is None),
        run_orders,
        run_inventory,
        run_orders,
    )
    return resolve_order_statuses(
        pipeline.output("orders"), pipeline.output("inventory")
    )


def order_status_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    end_of_input: bool = False,
    source: DataFrame | None = None,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Run the order state machine over creation events, reservation results and cancellations.

    Maintains `shop_orders` and `early_results` (results received before their order), and appends to `status_changes`,
    `release_requests`, `rejects` and the topics `order.status-changed` and `inventory.requested`.

    Rows from the source that is ahead are buffered, including across runs, until the other catches up or
    `end_of_input` is set. A run without `output_dir` cannot be resumed, so it implies `end_of_input`. Returns
    all changes so far, plus those the buffered rows would cause if no more input arrived.
    """
    inputs = Inputs(spark, input_dir)
    pipeline = StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    event_merge = _with_cancellations(
        inputs, pipeline, source, calls, ORDER_CREATED, INVENTORY_RESERVED
    )
    pipeline.run(
        partial(event_merge.run, end_of_input or output_dir is None),
        lambda: track_orders(event_merge.follow(), inputs, *pipeline.place()),
    )
    changes = pipeline.output().read("status_changes")
    if buffered_events := event_merge.held():
        changes = changes.unionByName(
            preview_status_changes(buffered_events, pipeline.output())
        )
    return changes.withColumnRenamed("updated_at", "changed_at").select(
        "order_id",
        "status",
        "user_id",
        "product_id",
        "quantity",
        "cause_seq",
        "changed_at",
        "release_stock",
    )


def order_upsert_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Maintain a replica of the order table by upserting order records as they arrive.

    Upserts into `shop_orders`, with a `version` that counts status changes, and appends to `rejects`;
    returns the stored table.
    """
    inputs = Inputs(spark, input_dir)
    output = Output(spark, output_dir)
    orders_table = StateTable(
        "shop_orders",
        ["order_id"],
        inputs.table("shop_orders").withColumn("version", expr("0L")),
    )

    def process_batch(
        batch: DataFrame, commit: Commit, existing_orders: DataFrame
    ) -> None:
        batch = batch.withColumn("rejection", order_record_rejection_reason())
        commit.append("rejects", batch.where("rejection IS NOT NULL"))
        orders_table.upsert(
            commit,
            build_order_upserts(batch.where("rejection IS NULL"), existing_orders),
        )

    records = source or inputs.stream("topic_events", pace.files_per_batch)
    records = select_topic_records(records, ORDER_CREATED, ORDER_STATUS_CHANGED)
    run_with_tables(records, process_batch, output, checkpoint_dir, pace, orders_table)
    return output.read(orders_table.name).select(
        *ORDER_BASE_COLUMNS, "status", "version", "created_at", "updated_at"
    )


def unanswered_orders_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Detect orders with no reservation result within five minutes.

    The current time is the maximum event time seen. There is no watermark, so a result timestamped within
    the deadline clears its order however late it arrives. Maintains `watch_list` and `waiting` (pending
    orders that have not yet timed out); returns the late and unanswered orders.
    """
    output = Output(spark, output_dir)
    timings = aggregate_order_timings(
        source or Inputs(spark, input_dir).stream("topic_events", pace.files_per_batch)
    )
    run_stream(timings, update_watch_list, output, checkpoint_dir, pace)
    return output.read("watch_list").where("state != 'ANSWERED'")


def _with_cancellations(
    inputs: Inputs,
    pipeline: StreamPipeline,
    records: DataFrame | None,
    calls: DataFrame | None,
    *topics: str,
) -> OrderedMerge:
    """Build an ordered merge of topic records and cancel_order calls. Other calls only track source progress."""
    records = records or inputs.stream("topic_events", pipeline.pace.files_per_batch)
    calls = calls or inputs.stream("service_calls", pipeline.pace.files_per_batch)
    sources = {
        "records": select_topic_records(records, *topics),
        "calls": calls.select(
            "seq", "op", "ts", "order_id", "caller_id", "caller_roles"
        ),
    }
    return OrderedMerge(
        pipeline, "arrivals", sources, wanted="op IS NULL OR op = 'cancel_order'"
    )
