"""Maintain a replica of the order table from the two order topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from backshop.operators.keyed import first_per_key, aggregate_by_key, union_by_name
from backshop.operators.running import latest, with_running_aggregates
from backshop.orders.status import ORDER_BASE_COLUMNS, ORDER_STATUSES
from backshop.sources.topics import (
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    record_rejection_reason,
)


def order_record_rejection_reason() -> Column:
    """Return the reason an order record cannot be applied to the replica, or null if it is valid."""
    has_invalid_status = (col("topic") == ORDER_STATUS_CHANGED) & ~col("status").isin(
        *ORDER_STATUSES
    )
    return coalesce(
        record_rejection_reason(ORDER_CREATED, ORDER_STATUS_CHANGED),
        when(has_invalid_status, "BAD_STATUS"),
    )


def build_order_upserts(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Build upsert rows for the orders inserted or updated by the given valid records.

    A record from either topic inserts its order if it does not exist. After that, only a different
    status counts as a change, and each change increments `version`.
    """
    is_status_record = col("topic") == ORDER_STATUS_CHANGED
    status = when(is_status_record, col("status")).otherwise("NEW").alias("status")
    order_rows = records.select(
        "seq", *ORDER_BASE_COLUMNS, status, col("ts").alias("created_at")
    )
    new_orders = (
        first_per_key(order_rows, ["order_id"])
        .join(orders, "order_id", "left_anti")
        .withColumns(
            {
                "version": lit(0).cast("bigint"),
                "updated_at": col("created_at"),
                "is_new": lit(True),
            }
        )
    )

    # Whether an order's first status record is a change depends on its current status, so it is checked after the join.
    status_records = records.where(is_status_record).select(
        "order_id", "seq", "ts", "status"
    )
    with_previous_status = with_running_aggregates(
        status_records,
        ["order_id"],
        ["seq"],
        previous=latest(col("status"), before=True),
    )
    transition_summary = aggregate_by_key(
        with_previous_status.where("NOT status <=> previous"),
        ["order_id"],
        steps=count("*"),
        first_status=min_by("status", "seq"),
        last=max_by(struct("status", "ts"), "seq"),
    )
    return (
        union_by_name(orders, new_orders)
        .join(transition_summary, "order_id", "left")
        .withColumn("changes", expr("coalesce(steps - int(first_status = status), 0)"))
        .where("is_new OR changes > 0")
        .selectExpr(
            *ORDER_BASE_COLUMNS,
            "coalesce(last.status, status) AS status",
            "version + changes AS version",
            "created_at",
            "if(changes > 0, last.ts, updated_at) AS updated_at",
        )
    )
