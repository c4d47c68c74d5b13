"""Validate order requests and admit them after an availability check that does not reserve stock."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from backshop.functions.logic import is_true, null_unless
from backshop.functions.text import is_blank
from backshop.inventory.stock import check_availability
from backshop.operators.keyed import mark_preceded
from backshop.plans.session import prevent_broadcast


def build_order_requests(calls: DataFrame, orders: DataFrame) -> DataFrame:
    """Convert create_order calls to requests with a `rejection` reason, which is null for valid requests.

    An otherwise valid call is a DUPLICATE if its order ID appears in `orders` or in an earlier valid call.
    """
    validation_error = (
        when(isnull("order_id"), "MISSING_ORDER_ID")
        .when(isnull("caller_id"), "MISSING_CALLER")
        .when(is_blank("product_id"), "MISSING_PRODUCT")
        .when(~is_true(col("quantity") >= 1), "BAD_QUANTITY")
    )
    requests = calls.select(
        "seq",
        "ts",
        "order_id",
        col("caller_id").alias("user_id"),
        "product_id",
        "quantity",
        is_true("check_unavailable").alias("unchecked"),
        validation_error.alias("rejection"),
    )
    requests = mark_preceded(requests, ["order_id"], isnull("rejection"))
    requests = requests.join(
        prevent_broadcast(orders.selectExpr("order_id", "true AS stored")),
        "order_id",
        "left",
    )
    rejection = coalesce(
        "rejection", when(col("preceded") | col("stored"), "DUPLICATE")
    )
    return requests.withColumn("rejection", rejection).drop("preceded", "stored")


def admit_orders(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Add an `outcome` to each request, and set `status` NEW and `created_at` on admitted requests.

    A request is admitted unchecked if the stock check was unavailable, since the reservation step is authoritative.
    """
    is_admitted = isnull("rejection") & (col("unchecked") | col("available"))
    outcome = (
        when(col("rejection") == "DUPLICATE", "DUPLICATE")
        .when(isnotnull("rejection"), "INVALID")
        .when(col("unchecked"), "ADMITTED_UNCHECKED")
        .when(col("available"), "ADMITTED")
        .otherwise("OUT_OF_STOCK")
    )
    return check_availability(requests, stock).select(
        *requests.columns,
        outcome.alias("outcome"),
        *null_unless(is_admitted, status=lit("NEW"), created_at="ts")
    )


def refused(evaluated: DataFrame) -> DataFrame:
    """Return the requests rejected by `admit_orders`, with the reason in `rejection`."""
    rejected = evaluated.where("status IS NULL").withColumn(
        "rejection", coalesce("rejection", "outcome")
    )
    return rejected.drop("outcome", "status", "created_at")
