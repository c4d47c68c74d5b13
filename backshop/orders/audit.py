"""Per-order consistency checks across the order topics, independent of arrival order and redelivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bool_or, col, explode, when

from backshop.orders.status import PUBLISHED_STATUSES
from backshop.sources.topics import (
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    complete,
)


def audit_order_records(records: DataFrame, excluded_orders: DataFrame) -> DataFrame:
    """Return one row per order and `finding`, with the timestamps of the order's first and last complete record.

    Every check is an aggregate, so they share a single shuffle of one row per order and task.
    """
    topic, status = col("topic"), col("status")
    is_result = topic == INVENTORY_RESERVED
    is_status_change = topic == ORDER_STATUS_CHANGED
    is_success = is_result & col("success")
    is_cancellation = is_status_change & (status == "CANCELLED")

    def occurs_after(later: Column, earlier: Column) -> Column:
        return F.max(when(later, col("ts"))) > F.min(when(earlier, col("ts")))

    checks = {
        "NO_CREATION": ~bool_or(topic == ORDER_CREATED),
        "CONTENT_DIFFERS": (F.min("product_id") != F.max("product_id"))
        | (F.min("quantity") != F.max("quantity")),
        "SUCCESS_WITHDRAWN": occurs_after(is_result & ~is_success, is_success),
        "UNANNOUNCED": bool_or(is_result)
        & ~bool_or(is_status_change & status.isin(*PUBLISHED_STATUSES)),
        "UNBACKED_RESERVATION": bool_or(is_status_change & (status == "RESERVED"))
        & ~bool_or(is_success),
        "REVIVED": occurs_after(is_status_change & ~is_cancellation, is_cancellation),
    }
    findings = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return (
        complete(records, ORDER_CREATED, INVENTORY_RESERVED, ORDER_STATUS_CHANGED)
        .groupBy("order_id")
        .agg(
            findings.alias("findings"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
        .select("order_id", explode("findings").alias("finding"), "first_at", "last_at")
        .join(excluded_orders, "order_id", "left_anti")
    )
