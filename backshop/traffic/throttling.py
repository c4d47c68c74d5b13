"""Per-caller token bucket rate limiting.

Buckets refill on whole seconds, so requests are first counted per caller and second. A clamped
running sum over these counts gives the tokens available at the start of each second. A request is
allowed if its zero-based rank within that second is less than the available token count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from backshop.functions.logic import zero_if_null
from backshop.operators.clamped import with_clamped_balance
from backshop.operators.keyed import distinct_keys, aggregate_by_key, union_by_name
from backshop.operators.running import highest, rank_from_zero, with_running_aggregates
from backshop.plans.lineage import materialize
from backshop.traffic.callers import caller_key, with_claims
from backshop.traffic.routing import resolve_route

DEFAULT_RATE, DEFAULT_BURST = 20, 40

BUCKETS_SCHEMA = """
    bucket_key string, allowed bigint, throttled bigint, first_throttled_id bigint, tokens_left int, second bigint
"""


@dataclass(frozen=True)
class RateLimit:
    """Token bucket settings: starts at its `burst` capacity, refills `rate` tokens per second; a request costs one."""

    rate: int = DEFAULT_RATE
    burst: int = DEFAULT_BURST


def throttle_log(requests: DataFrame, limit: RateLimit) -> DataFrame:
    """Add `allowed` and `tokens_left` to deduplicated requests with a `bucket_key`, evaluated in event-time order."""
    return _throttle(
        requests.withColumn("second", unix_seconds("ts")), ["ts", "request_id"], limit
    )


def throttle_arrivals(
    requests: DataFrame, buckets: DataFrame, limit: RateLimit
) -> DataFrame:
    """Rate-limit new, deduplicated requests in arrival order, resuming from the state in `buckets`.

    Each caller's clock is the maximum event second seen so far, so late requests never move it backwards.
    """
    bucket_clocks = buckets.selectExpr("bucket_key", "second AS stored_second")
    new_requests = materialize(requests.join(bucket_clocks, "bucket_key", "left"))
    max_second = highest(greatest(unix_seconds("ts"), "stored_second"))
    timestamped_df = with_running_aggregates(
        new_requests, ["bucket_key"], ["request_id"], second=max_second
    ).select("request_id", "bucket_key", "second")
    # Model each stored bucket as a full bucket whose missing tokens were consumed in its last recorded second.
    consumed_tokens = buckets.select(
        "bucket_key", "second", (limit.burst - col("tokens_left")).alias("count")
    )
    return _throttle(
        materialize(timestamped_df), ["request_id"], limit, consumed_tokens
    )


def update_buckets(verdicts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return updated state rows for the buckets that appear in `verdicts`."""
    batch_stats = aggregate_by_key(
        verdicts,
        ["bucket_key"],
        passed=count_if("allowed"),
        refused=count_if(~col("allowed")),
        first_refused=F.min(when(~col("allowed"), col("request_id"))),
        last=F.max(struct("request_id", "second", "tokens_left")),
    )
    return batch_stats.join(buckets, "bucket_key", "left").select(
        "bucket_key",
        (zero_if_null("allowed") + col("passed")).alias("allowed"),
        (zero_if_null("throttled") + col("refused")).alias("throttled"),
        least("first_throttled_id", "first_refused").alias("first_throttled_id"),
        "last.tokens_left",
        "last.second",
    )


def evaluate_gateway_requests(
    log_df: DataFrame, limit: RateLimit, issuer: str
) -> DataFrame:
    """Return each request's `decision` and `bucket_key` after routing, token validation and rate limiting."""
    route = col("route")
    is_unauthorized = route["needs_token"] & (col("verdict") != "VALID")
    decision = (
        when(route["route"].isNull(), "NOT_FOUND")
        .when(is_unauthorized, "UNAUTHORIZED")
        .otherwise("PASSED")
    )
    subject_key = concat(lit("user:"), "subject")
    bucket_key = when(route["needs_token"], subject_key).when(
        route["rate_limited"], caller_key()
    )
    routed_df = log_df.withColumn("route", resolve_route())
    claims_df = with_claims(
        routed_df.withColumn(
            "claims_json", when(route["needs_token"], col("claims_json"))
        ),
        issuer,
    )
    auth_decisions = claims_df.select(
        "request_id", "ts", decision.alias("decision"), bucket_key.alias("bucket_key")
    )
    auth_decisions = materialize(auth_decisions.distinct())

    rate_limited_df = throttle_log(
        auth_decisions.where("bucket_key IS NOT NULL"), limit
    )
    rate_limited_df = rate_limited_df.withColumn(
        "decision", when(col("allowed"), "PASSED").otherwise("THROTTLED")
    )
    return union_by_name(
        rate_limited_df, auth_decisions.where("bucket_key IS NULL")
    ).select("request_id", "decision", "bucket_key")


def _throttle(
    requests: DataFrame,
    order_by: Sequence[str],
    limit: RateLimit,
    consumed_tokens: DataFrame | None = None,
) -> DataFrame:
    group_keys = ["bucket_key", "second"]
    new_counts = requests.groupBy(*group_keys).count().withColumn("is_new", lit(True))
    # Track tokens net of all refills since the epoch so each second's update is independent of the previous one.
    cumulative_refills = col("second") * limit.rate
    balance_updates = {
        "change": -col("count"),
        "floor": -cumulative_refills,
        "ceiling": greatest(limit.burst - col("count"), lit(0)) - cumulative_refills,
    }
    counts_per_second = materialize(
        new_counts
        if consumed_tokens is None
        else union_by_name(new_counts, consumed_tokens)
    )
    # Skip buckets that start full and never exceed the refill rate: they are full at the start of every second.
    draining_keys = distinct_keys(
        counts_per_second.where((col("count") > limit.rate) | isnull("is_new")),
        "bucket_key",
    )
    draining_df = counts_per_second.join(
        draining_keys, "bucket_key", "left_semi"
    ).withColumns(balance_updates)
    balances = with_clamped_balance(
        draining_df,
        "bucket_key",
        ["second", "is_new"],
        at_most=counts_per_second.count(),
    )
    below_capacity_df = balances.select(
        *group_keys, (col("balance") + cumulative_refills).alias("tokens")
    ).where(col("tokens") < limit.burst)

    tokens_left = coalesce("tokens", lit(limit.burst)) - col("ahead") - 1
    verdict_cols = {
        "allowed": tokens_left >= 0,
        "tokens_left": greatest(tokens_left, lit(0)).cast("int"),
    }
    ranked_df = with_running_aggregates(
        requests, group_keys, order_by, ahead=rank_from_zero()
    ).join(below_capacity_df, group_keys, "left")
    return ranked_df.withColumns(verdict_cols).drop("ahead", "tokens")
