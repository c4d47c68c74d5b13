"""The order pipeline as four consumers that communicate only through topics.

Each accepts any stream, stores its state tables and offsets in its own output directory, and can be stopped
and resumed independently. Every record carries the `seq` of the call that created its order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
)

from backshop.inventory.consumers import reserve_orders
from backshop.notifications.notices import MAIL_KEY, with_recipients
from backshop.notifications.rendering import render
from backshop.operators.keyed import (
    distinct_keys,
    first_per_key,
    aggregate_by_key,
    union_by_name,
)
from backshop.orders.intake import admit_orders, build_order_requests, refused
from backshop.orders.status import PUBLISHED_STATUSES
from backshop.orders.tracking import track_orders
from backshop.plans.lineage import materialize, scratch_table
from backshop.plans.session import broadcast_if_small
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    USER_CREATED,
    complete,
    encode,
    read_topic_stream,
    get_incomplete_records,
    select_topic_records,
)
from backshop.streaming.runner import StreamPipeline, TriggerConfig
from backshop.streaming.tables import StateTable, run_with_tables


def take_orders(
    calls: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Admit create_order calls against the opening stock into `order.created`; the others go to `rejects`."""
    seen_orders = StateTable(
        "seen_orders",
        ["order_id"],
        inputs.table("shop_orders").select("order_id"),
        insert_only=True,
    )
    opening_stock = StateTable(
        "opening_stock", ["product_id"], inputs.table("inventory_items")
    )

    def process_batch(
        batch: DataFrame, commit: Commit, existing_orders: DataFrame, stock: DataFrame
    ) -> None:
        evaluated = materialize(
            admit_orders(build_order_requests(batch, existing_orders), stock)
        )
        seen_orders.upsert(commit, evaluated.where("rejection IS NULL"))
        commit.append("rejects", refused(evaluated))
        commit.append(
            ORDER_CREATED, encode(evaluated.where("status = 'NEW'"), ORDER_CREATED)
        )

    request_cols = (
        "caller_id",
        "order_id",
        "product_id",
        "quantity",
        "check_unavailable",
    )
    requests = calls.where("op = 'create_order'").select("seq", "ts", *request_cols)
    run_with_tables(
        requests,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        seen_orders,
        opening_stock,
    )


def notify_buyers(
    records: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Queue one email per order and type in `outbox`, using the user's address as published before the order.

    `outcomes` lists every notification with its recipient and whether it was `queued`. User events are read once per run.
    """
    notified = StateTable(
        "notified",
        MAIL_KEY,
        inputs.table("notifications").select(MAIL_KEY),
        insert_only=True,
    )
    addresses = scratch_table(
        complete(inputs.records(USER_CREATED), USER_CREATED).select(
            "seq", "user_id", "email"
        )
    )
    published_status = when(col("status").isin(*PUBLISHED_STATUSES), col("status"))
    notice_type = concat(
        lit("ORDER_"),
        when(col("topic") == ORDER_CREATED, "CREATED").otherwise(published_status),
    )

    def build_notices(df: DataFrame) -> DataFrame:
        notices = (
            complete(df, ORDER_CREATED, ORDER_STATUS_CHANGED)
            .withColumn("type", notice_type)
            .where("type IS NOT NULL")
        )
        return notices.withColumnRenamed("order_id", "reference_id").drop("raw")

    def process_batch(
        batch: DataFrame, commit: Commit, notified_keys: DataFrame
    ) -> None:
        commit.append(
            "rejects",
            get_incomplete_records(batch, ORDER_CREATED, ORDER_STATUS_CHANGED),
        )
        notices = materialize(first_per_key(build_notices(batch), MAIL_KEY))
        buyer_addresses = addresses.join(
            broadcast_if_small(distinct_keys(notices, "user_id")),
            "user_id",
            "left_semi",
        )
        addressed = with_recipients(
            union_by_name(notices, materialize(buyer_addresses))
        ).where("type IS NOT NULL")
        sent = notified_keys.withColumn("sent", lit(True))
        should_queue = isnull("sent") & isnotnull("recipient_email")
        outcomes = (
            addressed.join(sent, MAIL_KEY, "left")
            .withColumn("queued", should_queue)
            .drop("sent", "email")
        )
        emails = commit.append("outcomes", outcomes).result().where("queued")
        commit.append("outbox", render(emails, "recipient_email"))
        notified.upsert(commit, emails)

    records = select_topic_records(records, ORDER_CREATED, ORDER_STATUS_CHANGED)
    run_with_tables(
        records,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        notified,
        asking=build_notices(records),
    )


# Consumers and their input topics in dependency order, followed by the publisher of each topic.
CONSUMERS: dict[str, tuple[Callable, tuple[str, ...]]] = {
    "intake": (take_orders, ()),
    "reservation": (reserve_orders, (ORDER_CREATED,)),
    "status": (track_orders, (ORDER_CREATED, INVENTORY_RESERVED)),
    "notification": (notify_buyers, (ORDER_CREATED, ORDER_STATUS_CHANGED)),
}
_PUBLISHERS = {
    ORDER_CREATED: "intake",
    INVENTORY_RESERVED: "reservation",
    ORDER_STATUS_CHANGED: "status",
}


def run_consumer(name: str, inputs: Inputs, flow: StreamPipeline) -> None:
    """Run one pipeline consumer on its upstream topics, or on `service_calls` if it has none."""
    consumer, topics = CONSUMERS[name]
    streams = [
        read_topic_stream(inputs.spark, flow.folder(_PUBLISHERS[topic]), topic)
        for topic in topics
    ]
    source = (
        union_by_name(*streams)
        if streams
        else inputs.stream("service_calls", flow.pace.files_per_batch)
    )
    consumer(source, inputs, *flow.place(name))


def progress(flow: StreamPipeline) -> DataFrame:
    """Return each admitted order with its reservation result, status and notifications so far."""
    intake, reservation, status, notification = map(flow.output, CONSUMERS)
    fields = from_json("value", "product_id string, quantity int").alias("fields")
    admitted = intake.read(ORDER_CREATED).select(
        col("key").alias("order_id"), "seq", fields
    )
    results = reservation.read("outcomes").selectExpr(
        "seq", "if(outcome = 'OK', 'RESERVED', outcome) AS result"
    )
    notices = notification.read("outcomes").withColumnRenamed(
        "reference_id", "order_id"
    )
    email_stats = aggregate_by_key(
        notices,
        ["order_id"],
        recipient_email=F.max("recipient_email"),
        mails=count_if("queued"),
    )
    return (
        admitted.where("fields.product_id IS NOT NULL")
        .join(results, "seq", "left")
        .join(
            status.read("shop_orders").select("order_id", "status"), "order_id", "left"
        )
        .join(email_stats, "order_id", "left")
        .selectExpr(
            "order_id",
            "seq",
            "fields.*",
            "result",
            "status",
            "recipient_email",
            "int(nvl(mails, 0)) AS mails",
        )
    )
