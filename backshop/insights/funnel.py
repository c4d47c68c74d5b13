"""Order funnel and signup cohort metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnull,
    min_by,
    trunc,
    unix_micros,
    when,
)

from backshop.functions.logic import zero_if_null
from backshop.functions.times import floor_div, add_duration, utc_day
from backshop.operators.keyed import aggregate_by_key
from backshop.operators.running import with_running_aggregates, total
from backshop.plans.lineage import materialize
from backshop.sources.topics import (
    INVENTORY_RESERVED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    complete,
)

FIRST_ORDER_WINDOW = timedelta(days=30)


def build_daily_order_funnel(records: DataFrame) -> DataFrame:
    """Compute reservation outcome counts and exact reservation latency percentiles per order date.

    Percentiles come from cumulative counts per distinct latency, which avoids collecting a day's values.
    """
    topic = col("topic")

    def first_topic_value(topic_name: str, column_name: str) -> Column:
        return min_by(column_name, when(topic == topic_name, col("seq")))

    orders = (
        complete(records, ORDER_CREATED, INVENTORY_RESERVED, ORDER_STATUS_CHANGED)
        .groupBy("order_id")
        .agg(
            first_topic_value(ORDER_CREATED, "ts").alias("created_at"),
            first_topic_value(INVENTORY_RESERVED, "ts").alias("answered_at"),
            first_topic_value(INVENTORY_RESERVED, "success").alias("success"),
            bool_or(
                (topic == ORDER_STATUS_CHANGED) & (col("status") == "CANCELLED")
            ).alias("cancelled"),
        )
    )
    latency_ms = floor_div(
        unix_micros("answered_at") - unix_micros("created_at"), 1_000
    )
    counts = {
        "created": F.count("*"),
        "reserved": count_if("success"),
        "refused": count_if(~col("success")),
        "unanswered": count_if(isnull("success")),
        "cancelled_after_reserve": count_if(col("success") & col("cancelled")),
    }
    latency_histogram = materialize(
        orders.where("created_at IS NOT NULL")
        .groupBy(
            utc_day("created_at").alias("day"),
            when(latency_ms < 0, 0).otherwise(latency_ms).alias("wait"),
        )
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    daily_counts = aggregate_by_key(
        latency_histogram, ["day"], **{name: F.sum(name) for name in counts}
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_longer") * 100 >= col("answered") * percent, col("wait"))
        )

    cumulative = with_running_aggregates(
        latency_histogram.where("wait IS NOT NULL"),
        ["day"],
        ["wait"],
        no_longer=total(col("created")),
    )
    cumulative = cumulative.join(
        daily_counts.selectExpr("day", "reserved + refused AS answered"), "day"
    )
    return daily_counts.join(
        aggregate_by_key(
            cumulative, ["day"], p50_ms=percentile(50), p95_ms=percentile(95)
        ),
        "day",
        "left",
    )


def build_monthly_cohorts(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Count verified accounts, buyers and repeat buyers (who ordered on multiple days) per signup month."""
    signups = accounts.selectExpr(
        "user_id", "email_verified", "created_at AS signed_up_at"
    )
    purchases = (
        orders.where("status != 'CANCELLED'")
        .join(signups, "user_id")
        .where("created_at >= signed_up_at")
    )
    buyers = aggregate_by_key(
        purchases,
        ["user_id"],
        orders=F.count("*"),
        first_at=F.min("created_at"),
        last_at=F.max("created_at"),
    )
    return (
        signups.join(buyers, "user_id", "left")
        .groupBy(trunc(utc_day("signed_up_at"), "month").alias("cohort_month"))
        .agg(
            F.count("*").alias("signups"),
            count_if("email_verified").alias("verified"),
            F.count("orders").alias("buyers"),
            count_if(
                col("first_at") <= add_duration("signed_up_at", FIRST_ORDER_WINDOW)
            ).alias("buyers_in_30_days"),
            count_if(utc_day("first_at") < utc_day("last_at")).alias("repeat_buyers"),
            zero_if_null(F.sum("orders")).alias("order_count"),
        )
    )
