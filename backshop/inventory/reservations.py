"""Convert order records and reservation calls to ledger commands, and ledger outcomes to reservation results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    expr,
    format_string,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from backshop.functions.logic import is_true
from backshop.inventory.ledger import apply_commands, commands
from backshop.inventory.shelf import CANCEL, CONFIRM, RESERVE, SET_STOCK
from backshop.inventory.stock import stock_count_error
from backshop.operators.keyed import aggregate_by_key, union_by_name
from backshop.plans.lineage import materialize, scratch_table
from backshop.sources.topics import ORDER_CREATED, record_rejection_reason

RESERVATION_STATUSES = ("NEW", "RESERVED", "CONFIRMED", "CANCELLED")

_RECORD_KEY = ["seq", "order_id", "product_id"]

# Maps each topic and operation to its ledger action.
ACTIONS = {
    ORDER_CREATED: RESERVE,
    "set_stock": SET_STOCK,
    "confirm_reservation": CONFIRM,
    "cancel_reservation": CANCEL,
}

# The `reason` messages that consumers of inventory.reserved records expect.
DUPLICATE_REASON = "duplicate - already reserved"
UNKNOWN_PRODUCT_REASON = "Inventory item not found [productId=%s]"
INSUFFICIENT_STOCK_REASON = (
    "Insufficient stock [productId=%s]: requested=%s, available=%s"
)


def reserve(records: DataFrame, stock: DataFrame, reservations: DataFrame) -> DataFrame:
    """Decide order.created records: first come, all or nothing, and harmless when redelivered.

    A refusal leaves no trace, so a later, smaller order may still fit. An order that has a reservation is a
    duplicate whatever product a record names, and a record that is not usable is INVALID.
    """
    is_valid = record_rejection_reason(ORDER_CREATED).isNull()
    invalid = commands(
        records.where(~is_valid),
        RESERVE,
        expr("'INVALID' AS outcome"),
        expr("false AS success"),
    )
    return union_by_name(
        reserve_valid_records(records.where(is_valid), stock, reservations), invalid
    )


def reserve_valid_records(
    records: DataFrame, stock: DataFrame, reserved_orders: DataFrame
) -> DataFrame:
    """Like `reserve`, for validated records. `reserved_orders` holds the `order_id` of each existing reservation.

    Products are evaluated independently, but an order that references several creates a dependency: its records
    are superseded (`beaten`) once it reserves another product. If a superseded record reserved stock, or an excluded
    (`barred`) one is no longer superseded, its product is re-evaluated. Each pass fixes at least the earliest error.
    """
    log = commands(records, RESERVE)
    reservations = reserved_orders.selectExpr(
        "order_id", "'RESERVED' AS status", "0 AS quantity"
    )
    product_hash = xxhash64("product_id")
    order_stats = log.groupBy("order_id").agg(
        count("*").alias("size"),
        (F.min(product_hash) != F.max(product_hash)).alias("split"),
    )
    num_records, has_multi_product_orders = order_stats.agg(
        F.sum("size"), bool_or("split")
    ).first()
    if not has_multi_product_orders:
        return with_reservation_results(
            apply_commands(log, stock, reservations, num_records)
        )

    evaluated = first_pass = materialize(
        apply_commands(log, stock, reservations, num_records).withColumn(
            "barred", lit(False)
        )
    )
    reevaluated = first_pass.limit(0)
    candidates = first_pass
    while True:
        conflicts = scratch_table(_find_conflicting_records(candidates))
        retry_products = conflicts.where("if(beaten, outcome = 'OK', barred)").select(
            "product_id"
        )
        if retry_products.isEmpty():
            break
        retry_df = _mark_superseded(
            log.join(retry_products, "product_id", "left_semi"), conflicts
        )
        retry_df = materialize(retry_df.withColumnRenamed("beaten", "barred"))
        retry_df = union_by_name(
            apply_commands(retry_df.where("NOT barred"), stock, reservations),
            retry_df.where("barred"),
        )
        reevaluated = materialize(
            union_by_name(
                reevaluated.join(retry_products, "product_id", "left_anti"), retry_df
            )
        )
        evaluated = union_by_name(
            first_pass.join(reevaluated, "product_id", "left_anti"), reevaluated
        )
        candidates = union_by_name(
            conflicts.drop("beaten").join(reevaluated, "product_id", "left_anti"),
            reevaluated,
        )
    outcome = when(col("beaten"), "DUPLICATE").otherwise(col("outcome"))
    resolved = _mark_superseded(evaluated, conflicts).withColumn("outcome", outcome)
    return with_reservation_results(resolved.select(first_pass.drop("barred").columns))


def with_reservation_results(evaluated: DataFrame) -> DataFrame:
    """Add `success`, a human-readable `reason` and, where availability determined the outcome, `available_before`."""
    outcome = col("outcome")
    available = col("on_hand") - col("reserved")
    is_insufficient = outcome == "INSUFFICIENT_STOCK"
    reason = (
        when(outcome == "OK", "")
        .when(outcome == "DUPLICATE", DUPLICATE_REASON)
        .when(
            outcome == "UNKNOWN_PRODUCT",
            format_string(UNKNOWN_PRODUCT_REASON, "product_id"),
        )
        .when(
            is_insufficient,
            format_string(
                INSUFFICIENT_STOCK_REASON, "product_id", "quantity", available
            ),
        )
    )
    available_before = when(outcome == "OK", available + col("quantity")).when(
        is_insufficient, available
    )
    return evaluated.withColumns(
        {
            "success": outcome.isin("OK", "DUPLICATE"),
            "reason": reason,
            "available_before": available_before,
        }
    )


def build_reservations(evaluated: DataFrame) -> DataFrame:
    """Build reservation rows for the records that `reserve` accepted."""
    return evaluated.where("outcome = 'OK'").selectExpr(
        "order_id",
        "product_id",
        "quantity",
        "'RESERVED' AS status",
        "ts AS created_at",
        "ts AS updated_at",
    )


def close_reservations(
    calls: DataFrame, stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Evaluate confirm_reservation and cancel_reservation calls against the stored reservations."""
    calls = calls.selectExpr("seq", "ts", "order_id", "quantity", "op AS source")
    entries = materialize(
        calls.join(reservations.select("order_id", "product_id"), "order_id", "left")
    )
    return run_ledger(entries, stock, reservations)


def build_ledger_entries(
    records: DataFrame, calls: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Combine order records and stock calls into one log, resolving each entry's product where possible.

    An order's product comes from its stored reservation, falling back to its first valid record.
    `rejection` marks entries that cannot be applied, including records that reference a different product.
    """
    columns = ("seq", "ts", "order_id", "product_id", "quantity")
    records = records.select(
        *columns,
        col("topic").alias("source"),
        record_rejection_reason(ORDER_CREATED).alias("rejection")
    )
    calls = calls.select(*columns, col("op").alias("source"))
    stock_counts = (
        calls.where("source = 'set_stock'")
        .drop("order_id")
        .withColumn("rejection", stock_count_error())
    )

    first_products = aggregate_by_key(
        records.where("rejection IS NULL"),
        ["order_id"],
        named=min_by("product_id", "seq"),
    )
    order_product = coalesce("stored", "named")
    is_order_record = col("source") == ORDER_CREATED
    is_product_mismatch = is_order_record & (col("product_id") != order_product)
    order_entries = (
        union_by_name(records, calls.where("source != 'set_stock'"))
        .join(
            reservations.selectExpr("order_id", "product_id AS stored"),
            "order_id",
            "left",
        )
        .join(first_products, "order_id", "left")
        .withColumns(
            {
                "product_id": when(is_order_record, col("product_id")).otherwise(
                    order_product
                ),
                "rejection": coalesce(
                    "rejection", when(is_product_mismatch, "OTHER_PRODUCT")
                ),
            }
        )
    )
    return union_by_name(order_entries.drop("stored", "named"), stock_counts)


def run_ledger(
    entries: DataFrame, stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Evaluate entries, deriving each action from `source`. Entries without a product are NOT_FOUND."""
    log = commands(entries, _action_for_source("source"), "source")
    unmatched = log.where("product_id IS NULL").withColumn("outcome", lit("NOT_FOUND"))
    return union_by_name(
        apply_commands(log.where("product_id IS NOT NULL"), stock, reservations),
        unmatched,
    )


def active(reservations: DataFrame) -> DataFrame:
    """Return the reservations that still hold stock."""
    return reservations.where("status = 'RESERVED'").drop("status")


def _find_conflicting_records(evaluated: DataFrame) -> DataFrame:
    """Return the records of multi-product orders, flagged `beaten` if an earlier record superseded them."""
    record_key = struct("seq", "product_id")
    order_stats = aggregate_by_key(
        evaluated,
        ["order_id"],
        is_split=F.min("product_id") != F.max("product_id"),
        winner=F.min(when(col("outcome") == "OK", record_key)),
    )
    is_superseded = is_true(
        expr("seq > winner.seq AND product_id != winner.product_id")
    )
    conflicts = evaluated.join(order_stats.where("is_split"), "order_id")
    return conflicts.select(
        *_RECORD_KEY, "outcome", "barred", is_superseded.alias("beaten")
    )


def _mark_superseded(df: DataFrame, conflicts: DataFrame) -> DataFrame:
    return df.join(
        conflicts.select(*_RECORD_KEY, "beaten"), _RECORD_KEY, "left"
    ).fillna({"beaten": False})


def _action_for_source(source_col: str) -> Column:
    return create_map(*(lit(item) for pair in ACTIONS.items() for item in pair))[
        col(source_col)
    ]
