"""Metrics derived from multiple series: request rates, error ratio, latency and heap usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    try_divide,
    when,
)

from backshop.monitoring.series import label, resample_to_steps

# Metric names as exported by the services.
REQUEST_COUNT = "http_server_requests_seconds_count"
REQUEST_BUCKETS = "http_server_requests_seconds_bucket"
MEMORY_USED = "jvm_memory_used_bytes"
MEMORY_MAX = "jvm_memory_max_bytes"
UP, UPTIME = "up", "process_uptime_seconds"
CONSUMER_LAG = "kafka_consumer_fetch_manager_records_lag"
PENDING_CONNECTIONS = "hikaricp_connections_pending"

_INFINITY = float("inf")
_BUCKET_BOUND_PATTERN = r"\A(\+Inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\z"

# Prevents floating-point error in the rates from skipping a bucket that exactly reaches the quantile.
_ROUNDING_TOLERANCE = 1e-12


def is_server_error(status: Column) -> Column:
    """Return true for a 5xx status."""
    return status.like("5__")


def is_heap() -> Column:
    """Return true for the used-bytes and max-bytes metrics of heap memory pools."""
    return col("metric").isin(MEMORY_USED, MEMORY_MAX) & (label("area") == "heap")


def with_labels(df: DataFrame, *names: str) -> DataFrame:
    """Add a column for each of the named labels."""
    return df.withColumns({name: label(name) for name in names})


def sum_rates(rates: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Sum `rate` by application, step and the given labels."""
    return (
        with_labels(rates, *labels)
        .groupBy("application", *labels, "step")
        .agg(F.sum("rate").alias("rate"))
    )


def compute_error_ratio(request_rates: DataFrame) -> DataFrame:
    """Compute the `ratio` of the 5xx rate to the total rate for each application and step with traffic."""
    error_rate = when(is_server_error(label("status")), col("rate")).otherwise(0.0)
    return (
        request_rates.groupBy("application", "step")
        .agg(F.sum("rate").alias("total_rate"), F.sum(error_rate).alias("error_rate"))
        .where("total_rate > 0")
        .withColumn("ratio", try_divide("error_rate", "total_rate"))
    )


def histogram_quantile(
    bucket_rates: DataFrame, quantile: float, labels: Sequence[str] = ()
) -> DataFrame:
    """Estimate a latency quantile in `seconds` by application, step and the given labels.

    Interpolates linearly within the first cumulative bucket that reaches the quantile. If that is the
    +Inf bucket, returns the highest finite bound.
    """
    group_cols = ["application", *labels, "step"]
    buckets = (
        with_labels(bucket_rates, *labels)
        .withColumn("bound", _parse_bucket_bound())
        .where("bound IS NOT NULL")
    )
    bucket_totals = buckets.groupBy(*group_cols, "bound").agg(
        F.sum("rate").alias("below")
    )
    with_bounds, quantile_expr = _locate_quantile(bucket_totals, group_cols, quantile)
    return (
        with_bounds.groupBy(*group_cols)
        .agg(quantile_expr.alias("seconds"))
        .where("seconds IS NOT NULL")
    )


def compute_request_health(rates: DataFrame, quantile: float) -> DataFrame:
    """Compute `ratio` (see `compute_error_ratio`) and `seconds` (see `histogram_quantile`) in a single pass."""
    group_cols = ["application", "step"]
    rate = col("rate")
    is_count = col("metric") == REQUEST_COUNT
    bound = when(col("metric") == REQUEST_BUCKETS, _parse_bucket_bound())
    bucket_totals = (
        rates.withColumn("bound", bound)
        .groupBy(*group_cols, "bound")
        .agg(
            F.sum(when(isnotnull("bound"), rate)).alias("below"),
            F.sum(when(is_count, rate)).alias("total"),
            F.sum(
                when(is_count & is_server_error(label("status")), rate).otherwise(0.0)
            ).alias("errors"),
        )
    )
    with_bounds, quantile_expr = _locate_quantile(bucket_totals, group_cols, quantile)
    ratio = when(F.sum("total") > 0, try_divide(F.sum("errors"), F.sum("total")))
    return with_bounds.groupBy(*group_cols).agg(
        ratio.alias("ratio"), quantile_expr.alias("seconds")
    )


def compute_heap_usage(samples: DataFrame) -> DataFrame:
    """Compute used and maximum bytes per heap pool and step. `ratio` is null for a pool without a limit."""
    used_bytes = _metric_value(MEMORY_USED).alias("used_bytes")
    max_bytes = _metric_value(MEMORY_MAX).alias("max_bytes")
    return (
        resample_to_steps(samples.where(is_heap()))
        .groupBy("application", "instance", "labels", "step")
        .agg(used_bytes, max_bytes, heap_usage_ratio().alias("ratio"))
        .where("used_bytes IS NOT NULL AND max_bytes IS NOT NULL")
    )


def heap_usage_ratio() -> Column:
    """Return an aggregate expression for used / max bytes of one pool at one step, null if it has no limit."""
    return when(
        _metric_value(MEMORY_MAX) > 0,
        try_divide(_metric_value(MEMORY_USED), _metric_value(MEMORY_MAX)),
    )


def _metric_value(metric: str) -> Column:
    return F.max(when(col("metric") == metric, col("value")))


def _parse_bucket_bound() -> Column:
    return when(
        label("le").rlike(_BUCKET_BOUND_PATTERN), label("le").try_cast("double")
    )


def _locate_quantile(
    buckets: DataFrame, group_cols: Sequence[str], quantile: float
) -> tuple[DataFrame, Column]:
    """Return the buckets (`bound`, `below`) with interpolation columns, and the aggregate for a group's quantile."""
    upper_bound = col("bound")
    cumulative_rate = col("below")
    bound_window = Window.partitionBy(*group_cols).orderBy("bound")
    full_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = buckets.withColumns(
        {
            "target": F.max(when(upper_bound == _INFINITY, cumulative_rate)).over(
                full_window
            )
            * quantile,
            "lower": lag("bound").over(bound_window),
            "below_lower": coalesce(lag("below").over(bound_window), lit(0.0)),
        }
    )
    lower_bound = coalesce("lower", lit(0.0))
    target = col("target")
    fraction = try_divide(
        target - col("below_lower"), cumulative_rate - col("below_lower")
    )
    seconds = when(upper_bound == _INFINITY, col("lower")).otherwise(
        lower_bound + (upper_bound - lower_bound) * least(fraction, lit(1.0))
    )
    return with_bounds, min_by(
        seconds,
        when(
            (target > 0) & (cumulative_rate >= target * (1 - _ROUNDING_TOLERANCE)),
            upper_bound,
        ),
    )
