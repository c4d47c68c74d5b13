"""Caller analytics from the gateway log: sessions, accounts linked by IP address, and request latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
)

from backshop.functions.logic import is_true
from backshop.functions.text import is_blank
from backshop.functions.times import micros, utc_day
from backshop.operators.graphs import connected_components
from backshop.operators.keyed import aggregate_by_key
from backshop.operators.runs import runs
from backshop.plans.lineage import materialize, scratch_table
from backshop.traffic.callers import caller_key
from backshop.traffic.routing import API_ROOT, api_area

VISIT_TIMEOUT = timedelta(minutes=30)
MAX_USERS_PER_ADDRESS = 10
LATENCY_TARGET_MS = 150


def sessionize_requests(
    log_df: DataFrame, timeout: timedelta = VISIT_TIMEOUT
) -> DataFrame:
    """Group each caller's requests into sessions that end after `timeout` of inactivity.

    A session is `converted` if an order request follows a catalog read.
    """
    is_catalog_read = (col("method") == "GET") & (api_area() == "products")
    is_order_post = (col("method") == "POST") & (col("path") == f"{API_ROOT}orders")
    requests = log_df.select(
        "request_id",
        "ts",
        caller_key().alias("caller"),
        is_catalog_read.alias("reads"),
        is_order_post.alias("posts"),
    )
    sessions = runs(
        requests.distinct(),
        ["caller"],
        unix_micros("ts"),
        micros(timeout) - 1,
        requests=(F.sum, lit(1)),
        catalog_reads=(F.sum, col("reads").cast("int")),
        order_posts=(F.sum, col("posts").cast("int")),
        first_read=(F.min, when(col("reads"), col("ts"))),
        last_post=(F.max, when(col("posts"), col("ts"))),
    )
    return sessions.select(
        "caller",
        timestamp_micros("first_tick").alias("started_at"),
        timestamp_micros("last_tick").alias("ended_at"),
        "requests",
        "catalog_reads",
        "order_posts",
        is_true(col("last_post") > col("first_read")).alias("converted"),
    )


def link_users(
    log_df: DataFrame, max_users_per_address: int = MAX_USERS_PER_ADDRESS
) -> DataFrame:
    """Group users into connected components by shared IP address, using the lowest user ID as `group_id`.

    Addresses with more than `max_users_per_address` users are treated as shared gateways and create no links.
    """
    user_ips = materialize(
        log_df.where(~is_blank("user_id") & ~is_blank("ip"))
        .select("user_id", "ip")
        .distinct()
    )
    ip_stats = aggregate_by_key(
        user_ips, ["ip"], users=count("*"), lowest=F.min("user_id")
    )
    links = user_ips.join(
        ip_stats.where(col("users").between(2, max_users_per_address)), "ip"
    )
    edges = scratch_table(
        links.where("user_id != lowest").select("user_id", "lowest").distinct()
    )
    members = connected_components(edges).selectExpr(
        "node AS user_id", "root AS group_id"
    )
    return (
        user_ips.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
        .join(
            aggregate_by_key(members, ["group_id"], others=count("*")),
            "group_id",
            "left",
        )
        .selectExpr("user_id", "group_id", "coalesce(others, 0) + 1 AS group_size")
    )


def latency_by_area(log_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute request counts and latency percentiles per API area and day, with rank error at most n / `accuracy`."""
    area = coalesce(nullif(api_area(), lit("")), lit("other"))
    timed_requests = log_df.where("duration_ms IS NOT NULL")
    requests = timed_requests.select(
        "request_id", "duration_ms", area.alias("area"), utc_day("ts").alias("day")
    ).distinct()
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "duration_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return requests.groupBy("area", "day").agg(
        count("*").alias("requests"),
        count_if(col("duration_ms") > LATENCY_TARGET_MS).alias("slow_requests"),
        *(
            quantiles[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
    )
