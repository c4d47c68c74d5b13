"""Classify orders by whether their reservation result was on time, late or missing."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, unix_micros, when

from backshop.functions.times import micros
from backshop.operators.keyed import union_by_name
from backshop.sources.outputs import Commit
from backshop.sources.topics import INVENTORY_RESERVED, ORDER_CREATED, complete

RESPONSE_TIMEOUT = timedelta(minutes=5)


def aggregate_order_timings(records: DataFrame) -> DataFrame:
    """Return each order's earliest `created_at` and `answered_at`, and its latest event time as `seen_at`."""

    def min_event_time(topic: str) -> Column:
        return F.min(when(col("topic") == topic, col("ts")))

    return (
        complete(records, ORDER_CREATED, INVENTORY_RESERVED)
        .groupBy("order_id")
        .agg(
            min_event_time(ORDER_CREATED).alias("created_at"),
            min_event_time(INVENTORY_RESERVED).alias("answered_at"),
            F.max("ts").alias("seen_at"),
        )
    )


def update_watch_list(
    updated: DataFrame, commit: Commit, within: timedelta = RESPONSE_TIMEOUT
) -> None:
    """Advance the event-time clock from a batch's timings, upsert state changes into `watch_list` and overwrite `waiting`.

    An on-time order is upserted only if its deadline passed before this batch, since it may already be listed.
    """
    previous_clock = commit.position.get("clock")
    commit.position["clock"] = updated.agg(
        greatest(unix_micros(F.max("seen_at")), lit(previous_clock))
    ).first()[0]
    if "waiting" in commit.output.tables:
        updated = union_by_name(
            updated,
            commit.output.read("waiting").join(updated, "order_id", "left_anti"),
        )
    states = classify_response_states(updated, commit.position["clock"], within)
    was_past_deadline = unix_micros("created_at") + micros(within) < lit(previous_clock)
    commit.replace("waiting", states.where("state = 'WAITING'").drop("state"))
    commit.append(
        "watch_list",
        states.where(col("state").isin("UNANSWERED", "LATE") | was_past_deadline),
        keys=["order_id"],
    )


def classify_response_states(
    timings: DataFrame, now_micros: int | None, within: timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Return each created order's `state` as of `now_micros`: ANSWERED, LATE, UNANSWERED or WAITING (not yet timed out)."""
    deadline = unix_micros("created_at") + micros(within)
    state = (
        when(unix_micros("answered_at") <= deadline, "ANSWERED")
        .when(isnotnull("answered_at"), "LATE")
        .when(deadline < lit(now_micros), "UNANSWERED")
        .otherwise("WAITING")
    )
    created_orders = timings.where("created_at IS NOT NULL")
    return created_orders.select(
        "order_id", "created_at", "answered_at", state.alias("state")
    )
