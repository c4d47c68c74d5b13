"""The order fact table, joined from four services' tables, and its daily sales aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, when

from backshop.functions.logic import is_true, zero_if_null
from backshop.functions.times import utc_day
from backshop.operators.keyed import aggregate_by_key
from backshop.orders.status import ACTIVE_STATUSES


def order_facts(
    orders: DataFrame, products: DataFrame, accounts: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Enrich every order with its `day` and any matching product, account and reservation attributes.

    `sold` marks orders with an active status and a positive quantity. `is_first_day` marks orders
    placed on the day of the user's first purchase.
    """
    is_sold = (col("quantity") > 0) & col("status").isin(*ACTIVE_STATUSES)
    orders = orders.withColumns({"day": utc_day("created_at"), "sold": is_sold})
    order_reservations = reservations.selectExpr(
        "order_id", "status AS reservation_status", "quantity AS reserved_quantity"
    )
    users = accounts.selectExpr(
        "user_id", "created_at AS signed_up_at", "enabled", "true AS known"
    )
    return (
        orders.join(order_reservations, "order_id", "left")
        .join(
            products.selectExpr(
                "product_id", "name AS product_name", "category", "price"
            ),
            "product_id",
            "left",
        )
        .join(users, "user_id", "left")
        .join(
            aggregate_by_key(orders.where("sold"), ["user_id"], first_day=F.min("day")),
            "user_id",
            "left",
        )
        .withColumns(
            {
                "has_account": is_true("known"),
                "is_first_day": is_true(col("day") == col("first_day")),
            }
        )
        .fillna({"category": ""})
        .drop("known", "first_day")
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate order and cancellation counts by day and category, with units, revenue and buyers of sold orders."""
    is_sold = col("sold")
    quantity = col("quantity")

    def sum_if(value: Column, condition: Column = is_sold) -> Column:
        return zero_if_null(F.sum(when(condition, value)))

    # Pre-aggregate to one row per buyer so the three distinct counts do not replicate the fact rows.
    additive_metrics = {
        "orders": count("*"),
        "cancelled_orders": count_if(col("status") == "CANCELLED"),
        "units": sum_if(quantity),
        "revenue": sum_if(quantity * col("price")),
        "unpriced_orders": count_if(is_sold & isnull("price")),
        "confirmed_units": sum_if(
            quantity, is_sold & (col("reservation_status") == "CONFIRMED")
        ),
    }
    buyer_totals = facts.groupBy(
        "day", "category", "user_id", "is_first_day", "has_account"
    ).agg(
        bool_or(is_sold).alias("sold"),
        *(metric.alias(name) for name, metric in additive_metrics.items()),
    )
    return buyer_totals.groupBy("day", "category").agg(
        *(F.sum(name).alias(name) for name in additive_metrics),
        count_if(is_sold).alias("buyers"),
        count_if(is_sold & col("is_first_day")).alias("new_buyers"),
        count_if(is_sold & ~col("has_account")).alias("unknown_buyers"),
    )
