"""Batch jobs over the gateway log. Every job deduplicates request rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.traffic.behaviour import (
    MAX_USERS_PER_ADDRESS,
    latency_by_area,
    link_users,
    sessionize_requests,
)
from backshop.traffic.callers import JWT_ISSUER, caller_key, with_claims, with_principal
from backshop.traffic.permissions import authorize
from backshop.traffic.routing import resolve_route
from backshop.traffic.throttling import (
    DEFAULT_BURST,
    DEFAULT_RATE,
    RateLimit,
    evaluate_gateway_requests,
    throttle_log,
)


def gateway_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rate: int = DEFAULT_RATE,
    burst: int = DEFAULT_BURST,
    issuer: str = JWT_ISSUER,
) -> DataFrame:
    """Replay gateway routing, token validation and rate limiting, in that order. Write and return `decisions`."""
    decisions = evaluate_gateway_requests(
        _read_gateway_requests(spark, input_dir), RateLimit(rate, burst), issuer
    )
    with Output(spark, output_dir).commit() as commit:
        return commit.replace("decisions", decisions).result()


def classify_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tag each request with its route, its service, and whether it needs a token and is rate limited."""
    routed_df = _read_gateway_requests(spark, input_dir).select(
        "request_id", resolve_route().alias("taken")
    )
    return routed_df.select("request_id", "taken.*").distinct()


def audit_claims(
    spark: SparkSession, input_dir: str, issuer: str = JWT_ISSUER
) -> DataFrame:
    """Flag missing, malformed, expired and wrong-issuer JWT claims, and extract the caller from valid ones."""
    audited_df = with_claims(
        _read_gateway_requests(spark, input_dir), issuer
    ).withColumn("roles", array_join("roles", ","))
    return audited_df.select(
        "request_id", "verdict", "subject", "email", "roles"
    ).distinct()


def request_principals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each request's principal and roles from its identity headers."""
    principals = with_principal(_read_gateway_requests(spark, input_dir)).withColumn(
        "roles", array_join("roles", ",")
    )
    return principals.select(
        "request_id", "authenticated", "principal", "roles", "privileged"
    ).distinct()


def authorize_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each request as allowed or denied based on its endpoint's required roles."""
    return (
        authorize(_read_gateway_requests(spark, input_dir))
        .select("request_id", "endpoint", "decision")
        .distinct()
    )


def throttle_requests(
    spark: SparkSession,
    input_dir: str,
    rate: int = DEFAULT_RATE,
    burst: int = DEFAULT_BURST,
) -> DataFrame:
    """Mark each request as allowed or throttled using its caller's token bucket, regardless of route."""
    requests = _read_gateway_requests(spark, input_dir).select(
        "request_id", "ts", caller_key().alias("bucket_key")
    )
    verdicts = throttle_log(materialize(requests.distinct()), RateLimit(rate, burst))
    return verdicts.select("request_id", "bucket_key", "allowed", "tokens_left")


def caller_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each caller's requests and flag sessions that converted from browsing to ordering."""
    return sessionize_requests(_read_gateway_requests(spark, input_dir))


def linked_accounts(
    spark: SparkSession,
    input_dir: str,
    max_users_per_address: int = MAX_USERS_PER_ADDRESS,
) -> DataFrame:
    """Group users who are linked by shared IP addresses and could evade per-user rate limits."""
    return link_users(_read_gateway_requests(spark, input_dir), max_users_per_address)


def latency_percentiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate request latency percentiles per API area and day."""
    return latency_by_area(_read_gateway_requests(spark, input_dir))


def _read_gateway_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).table("gateway_requests")
