"""Stock levels, availability checks and stock counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, max_by, min_by, when

from backshop.functions.logic import is_true, zero_if_null, present


def compute_stock_levels(stock: DataFrame) -> DataFrame:
    """Return each item with its `available` quantity, which is negative if more is reserved than is on hand."""
    return stock.selectExpr(
        "product_id", "quantity", "reserved", "bigint(quantity) - reserved AS available"
    )


def check_availability(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Add `in_stock` and an `available` flag for the requested `quantity`, without reserving stock."""
    available_stock = compute_stock_levels(stock).selectExpr(
        "product_id", "available AS in_stock"
    )
    return requests.join(available_stock, "product_id", "left").withColumns(
        {
            "available": is_true(col("in_stock") >= col("quantity")),
            "in_stock": zero_if_null("in_stock"),
        }
    )


def stock_count_error() -> Column:
    """Return a set_stock call's validation error, or null if it is valid. Does not depend on current stock."""
    return when(~present("product_id", "quantity"), "MISSING_FIELD").when(
        col("quantity") < 0, "BAD_QUANTITY"
    )


def evaluate_stock_counts(calls: DataFrame, stock: DataFrame) -> DataFrame:
    """Add a `rejection` reason to each set_stock call, null if accepted. Stock counts never change `reserved`."""
    below_reserved_error = when(col("quantity") < col("reserved"), "BELOW_RESERVED")
    return calls.join(
        stock.select("product_id", "reserved"), "product_id", "left"
    ).select(
        "seq",
        "ts",
        "product_id",
        "quantity",
        coalesce(stock_count_error(), below_reserved_error).alias("rejection"),
    )


def merge_stock_counts(evaluated: DataFrame, stock: DataFrame) -> DataFrame:
    """Upsert each product's latest accepted count into `stock`, adding `accepted` and `refused` call totals."""
    is_accepted = isnull("rejection")
    accepted_seq = when(is_accepted, col("seq"))
    updates = evaluated.groupBy("product_id").agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("refused"),
        min_by("ts", accepted_seq).alias("first_ts"),
        max_by("ts", accepted_seq).alias("last_ts"),
        max_by("quantity", accepted_seq).alias("counted"),
    )
    return (
        stock.join(updates, "product_id", "full")
        .where("version IS NOT NULL OR accepted > 0")
        .selectExpr(
            "product_id",
            "coalesce(counted, quantity) AS quantity",
            "coalesce(reserved, 0) AS reserved",
            "coalesce(version, -1) + coalesce(accepted, 0) AS version",
            "coalesce(created_at, first_ts) AS created_at",
            "coalesce(last_ts, updated_at) AS updated_at",
            "coalesce(accepted, 0) AS accepted",
            "coalesce(refused, 0) AS refused",
        )
    )
