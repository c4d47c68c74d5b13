"""Apply a log of stock commands in arrival order and derive the updated stock and reservation rows.

Products are independent, so non-skewed ones need a single shuffle and one pass. A hot product too large
for one task is split into slices, which are stored once and evaluated in parallel, each from an estimated
initial state. A slice has converged when its estimate matches the final state of the preceding converged slices.
The first pending slice always starts from the true state, so the result equals that of one sequential pass.
`settling.py` produces the estimates and keeps the total work linear when speculation fails.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    first,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backshop.functions.logic import is_true, zero_if_null
from backshop.inventory.settling import ConvergenceTracker, StockCounters, SliceResult
from backshop.inventory.shelf import CONFIRM, RESERVE, RESULT_SCHEMA, SET_STOCK, judge
from backshop.operators.keyed import repartition_by_key, aggregate_by_key, union_by_name
from backshop.operators.slicing import SLICE, split_hot_keys
from backshop.plans.lineage import scratch_table
from backshop.plans.session import broadcast_if_small, prevent_broadcast

_ARRIVAL_ORDER = ("seq", "action", "order_id")
_RESERVATION_KEY = ["product_id", "order_id"]
_MAX_INT = 2**31 - 1

# Multiplier on the hot-key threshold: convergence takes several passes, so slicing only pays off for heavy skew.
_PATIENCE = 4


def commands(
    df: DataFrame, action: int | Column, *passthrough_cols: str | Column
) -> DataFrame:
    """Convert rows to ledger commands. `passthrough_cols` are preserved unchanged in the log."""
    return df.select(
        "seq",
        "ts",
        "product_id",
        "order_id",
        "quantity",
        lit(action).alias("action"),
        *passthrough_cols,
    )


def apply_commands(
    log: DataFrame,
    stock: DataFrame,
    reservations: DataFrame,
    max_rows: int | None = None,
) -> DataFrame:
    """Evaluate commands against the initial stock and reservations.

    Adds each command's `outcome` (only OK changes state), the product's resulting `on_hand` and
    `reserved`, and the `prior_status` and `prior_units` of its order's reservation.
    `max_rows` is a known upper bound on the number of commands, which avoids counting them.
    """
    stock_state = stock.selectExpr("product_id", "(quantity, reserved) AS _stock")
    reservation_state = reservations.selectExpr(
        "order_id", "(status, quantity) AS _hold"
    )
    initial_state = {
        "_stock": _stock(
            isnotnull("_stock"),
            zero_if_null("_stock.quantity"),
            zero_if_null("_stock.reserved"),
        ),
        "_hold": _hold(col("_hold.status"), zero_if_null("_hold.quantity")),
    }

    def join_reservations(df: DataFrame) -> DataFrame:
        return df.join(prevent_broadcast(reservation_state), "order_id", "left")

    regular_df, hot_df, num_slices = split_hot_keys(
        log, ["product_id"], _ARRIVAL_ORDER, _PATIENCE, max_rows
    )
    partitioned = repartition_by_key(
        join_reservations(regular_df), "product_id", beside=stock_state
    )
    result_dfs = [
        _evaluate_slices(
            partitioned.withColumns(initial_state).withColumn(SLICE, lit(0))
        )
    ]
    if hot_df is not None:
        hot_with_state = (
            join_reservations(hot_df)
            .join(stock_state, "product_id", "left")
            .withColumns(initial_state)
        )
        result_dfs += _evaluate_until_converged(
            _with_next_slice(hot_with_state, hot_df), num_slices
        )
    return union_by_name(*result_dfs).drop(SLICE, "_next_slice", "_stock", "_hold")


def get_changed_stock(evaluated: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the final row of each updated or inserted stock item. Each change increments `version`.

    Closing a stored reservation with a negative quantity increases the counters. They are clamped to the
    int range here, while the log keeps the exact values.
    """
    arrival_key = struct(*_ARRIVAL_ORDER)
    updates = aggregate_by_key(
        evaluated.where("outcome = 'OK'"),
        ["product_id"],
        changes=count("*"),
        first_ts=min_by("ts", arrival_key),
        last=max_by(struct("on_hand", "reserved", "ts"), arrival_key),
    )
    return updates.join(
        stock.select("product_id", "version", "created_at"), "product_id", "left"
    ).selectExpr(
        "product_id",
        f"int(greatest(least(last.on_hand, {_MAX_INT}), {~_MAX_INT})) AS quantity",
        f"int(greatest(least(last.reserved, {_MAX_INT}), {~_MAX_INT})) AS reserved",
        "coalesce(version, -1) + changes AS version",
        "coalesce(created_at, first_ts) AS created_at",
        "last.ts AS updated_at",
    )


def get_changed_reservations(
    evaluated: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Return the final row of each inserted or updated reservation."""
    arrival_key = struct(*_ARRIVAL_ORDER)
    # A reservation changes at most three times, so one shuffle by order serves both the aggregate and the join.
    updates = aggregate_by_key(
        evaluated.where(_changes_reservation()).repartition("order_id"),
        _RESERVATION_KEY,
        first_ts=min_by("ts", arrival_key),
        last=max_by(struct(_reservation_after().alias("hold"), "ts"), arrival_key),
    )
    return updates.join(
        reservations.select("order_id", "created_at"), "order_id", "left"
    ).selectExpr(
        "order_id",
        "product_id",
        "int(last.hold.units) AS quantity",
        "last.hold.status AS status",
        "coalesce(created_at, first_ts) AS created_at",
        "last.ts AS updated_at",
    )


def _changes_reservation() -> Column:
    return (col("outcome") == "OK") & (col("action") != SET_STOCK)


def _reservation_after() -> Column:
    is_reserve = col("action") == RESERVE
    status = (
        when(is_reserve, "RESERVED")
        .when(col("action") == CONFIRM, "CONFIRMED")
        .otherwise("CANCELLED")
    )
    return _hold(
        status, when(is_reserve, col("quantity")).otherwise(col("prior_units"))
    )


def _hold(status: Column, units: Column) -> Column:
    return struct(status.alias("status"), units.cast("bigint").alias("units"))


def _stock(stocked: Column, on_hand: Column, reserved: Column) -> Column:
    return struct(
        stocked.alias("stocked"),
        on_hand.cast("bigint").alias("on_hand"),
        reserved.cast("bigint").alias("reserved"),
    )


def _evaluate_slices(log: DataFrame) -> DataFrame:
    """Evaluate a log whose partitions each contain complete slices. A non-skewed product is a single slice."""
    schema = StructType([*log.schema, *StructType.fromDDL(RESULT_SCHEMA)])
    return log.sortWithinPartitions("product_id", *_ARRIVAL_ORDER).mapInArrow(
        judge, schema
    )


def _with_next_slice(df: DataFrame, hot_df: DataFrame) -> DataFrame:
    """Add `_next_slice`, the next slice containing the order, to each order's last row in a slice."""
    arrival_key = struct(*_ARRIVAL_ORDER)
    next_slice = lead(SLICE).over(Window.partitionBy(*_RESERVATION_KEY).orderBy(SLICE))
    links = aggregate_by_key(
        hot_df, [*_RESERVATION_KEY, SLICE], _last=F.max(arrival_key)
    ).withColumn("_next_slice", next_slice)
    joined = df.join(
        links.where("_next_slice IS NOT NULL"), [*_RESERVATION_KEY, SLICE], "left"
    )
    return joined.withColumn(
        "_next_slice", when(arrival_key == col("_last"), col("_next_slice"))
    ).drop("_last")


def _evaluate_until_converged(hot_df: DataFrame, num_slices: int) -> list[DataFrame]:
    """Evaluate the slices of hot products until each has started from its true initial state.

    That state consists of the product's counters and the reservations carried over from earlier slices. Only
    one summary row per slice is collected to the driver; commands and reservations stay in tables.
    """
    staged = scratch_table(hot_df.repartitionById(num_slices, SLICE), SLICE)
    products = (
        staged.groupBy("product_id").agg(first("_stock"), collect_set(SLICE)).collect()
    )
    trackers = {
        product: ConvergenceTracker(StockCounters(*stock), sorted(slice_ids))
        for product, stock, slice_ids in products
    }
    estimate_schema = to_arrow_schema(
        staged.select("product_id", SLICE, "_stock").schema
    )
    pass_dfs = []

    def select_slice_rows(results: list[SliceResult]) -> list[DataFrame]:
        slice_groups = {}
        for result in results:
            slice_groups.setdefault((result.made_in, result.product), []).append(
                result.slice
            )
        product_dfs = (
            pass_dfs[pass_index].where(col("product_id") == product)
            for pass_index, product in slice_groups
        )
        return [
            df.where(col(SLICE).isin(slice_ids))
            for df, slice_ids in zip(product_dfs, slice_groups.values())
        ]

    while estimates := [
        {"product_id": product, SLICE: slice_id, "_stock": stock}
        for product, tracker in trackers.items()
        for slice_id, stock in tracker.guesses()
    ]:
        estimates_df = hot_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(estimates, estimate_schema)
        )
        pending = staged.where(
            col(SLICE).isin([estimate[SLICE] for estimate in estimates])
        ).drop("_stock")
        if upstream_dfs := select_slice_rows(
            [result for tracker in trackers.values() for result in tracker.senders()]
        ):
            pending = _with_carried_reservations(
                pending, union_by_name(*upstream_dfs)
            ).withColumn("_hold", coalesce("_handed", "_hold"))
        pending = pending.drop("_handed").join(
            broadcast_if_small(estimates_df, len(estimates)), ["product_id", SLICE]
        )
        pass_dfs.append(
            scratch_table(
                _evaluate_slices(pending.repartitionById(len(estimates), SLICE))
            )
        )

        summaries = _summarize_slices(pass_dfs[-1]).collect()
        for product, tracker in trackers.items():
            tracker.learn(
                [
                    SliceResult(len(pass_dfs) - 1, *row)
                    for row in summaries
                    if row.product_id == product
                ]
            )
    return select_slice_rows(
        [result for tracker in trackers.values() for result in tracker.trials.values()]
    )


def _with_carried_reservations(df: DataFrame, evaluated: DataFrame) -> DataFrame:
    """Add `_handed`, the reservation state carried over from the order's previous slice in `evaluated`."""
    end_state = when(_changes_reservation(), _reservation_after()).otherwise(
        _hold(col("prior_status"), col("prior_units"))
    )
    carried = evaluated.select(
        *_RESERVATION_KEY, col("_next_slice").alias(SLICE), end_state.alias("_handed")
    )
    return df.join(carried, [*_RESERVATION_KEY, SLICE], "left")


def _summarize_slices(evaluated: DataFrame) -> DataFrame:
    """Compute the `SliceResult` fields for each slice of each product."""
    end_state = struct(col("_stock.stocked"), "on_hand", "reserved")
    return (
        _with_carried_reservations(evaluated, evaluated)
        .groupBy("product_id", SLICE, "_stock")
        .agg(
            max_by(end_state, struct(*_ARRIVAL_ORDER)),
            bool_or((col("outcome") == "OK") & (col("action") == SET_STOCK)),
            bool_or(is_true(col("_handed") != col("_hold"))),
            F.max(zero_if_null("_next_slice")),
        )
    )
