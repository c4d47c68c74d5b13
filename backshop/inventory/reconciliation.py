"""Detect inconsistencies between stock counters, reservations and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_micros, when

from backshop.functions.logic import zero_if_null
from backshop.inventory.ledger import commands
from backshop.inventory.reservations import active
from backshop.inventory.shelf import CANCEL
from backshop.operators.keyed import aggregate_by_key
from backshop.orders.status import ACTIVE_STATUSES


def reconcile_stock(
    stock: DataFrame, reservations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each product's leaked units and the `drift` between its reserved counter and active reservations."""
    leaked_units = when(col("in_vain"), col("quantity"))
    totals = aggregate_by_key(
        _holds(reservations, orders),
        ["product_id"],
        held=F.sum("quantity"),
        leaked=F.sum(leaked_units),
    )
    drift = col("reserved") - zero_if_null("held")
    finding = (
        when(isnull("reserved"), "NO_ITEM")
        .when(drift > 0, "OVER_RESERVED")
        .when(drift < 0, "UNDER_RESERVED")
        .when(col("leaked") > 0, "LEAK")
        .otherwise("OK")
    )
    return stock.join(totals, "product_id", "full").select(
        "product_id",
        "reserved",
        zero_if_null("held").alias("held_units"),
        zero_if_null("leaked").alias("leaked_units"),
        drift.alias("drift"),
        finding.alias("finding"),
    )


def build_leak_cancellations(reservations: DataFrame, orders: DataFrame) -> DataFrame:
    """Build ledger commands that cancel the reservations of cancelled and unknown orders, oldest first."""
    leaks = _holds(reservations, orders).where("in_vain")
    return commands(
        leaks.withColumns({"seq": unix_micros("created_at"), "ts": col("updated_at")}),
        CANCEL,
    )


def find_mismatches(orders: DataFrame, reservations: DataFrame) -> DataFrame:
    """Return orders that are inconsistent between the two tables, with the first matching `problem`."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            "order_id",
            f"status AS {prefix}_status",
            f"(product_id, quantity) AS {prefix}_content",
        )

    order_status = col("order_status")
    reservation_status = col("reservation_status")
    is_active = order_status.isin(*ACTIVE_STATUSES)
    problem = (
        when(order_status.isNull(), "ORPHAN_RESERVATION")
        .when(is_active & reservation_status.isNull(), "MISSING_RESERVATION")
        .when(col("order_content") != col("reservation_content"), "DIFFERENT_CONTENT")
        .when(
            (order_status == "CANCELLED")
            & reservation_status.isin("RESERVED", "CONFIRMED"),
            "LEAKED_STOCK",
        )
        .when(is_active & (reservation_status == "CANCELLED"), "LOST_STOCK")
        .when(
            (order_status == "NEW") & (reservation_status == "RESERVED"),
            "RESULT_NOT_APPLIED",
        )
    )
    joined = select_with_prefix(orders, "order").join(
        select_with_prefix(reservations, "reservation"), "order_id", "full"
    )
    return joined.select(
        "order_id", problem.alias("problem"), order_status, reservation_status
    ).where("problem IS NOT NULL")


def _holds(reservations: DataFrame, orders: DataFrame) -> DataFrame:
    """Return active reservations, flagged as leaked (`in_vain`) if their order is cancelled or unknown."""
    joined = active(reservations).join(
        orders.select("order_id", "status"), "order_id", "left"
    )
    return joined.withColumn(
        "in_vain", isnull("status") | (col("status") == "CANCELLED")
    ).drop("status")
