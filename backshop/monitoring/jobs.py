"""Batch jobs over the full history of metrics and logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from backshop.monitoring import anomalies, logs, series, signals
from backshop.monitoring.alerts import DEFAULT_RULES, AlertRule, alert_history
from backshop.monitoring.dashboard import compute_panel_points, summarize_panels
from backshop.monitoring.series import (
    FIVE_MINUTES,
    ONE_MINUTE,
    SERIES_KEY,
    with_step_times,
)
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Layout, Output
from backshop.traffic.behaviour import LATENCY_TARGET_MS


def evaluate_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate alert rules over the metric history, write the episodes to `alert_history` and return them."""
    with Output(spark, output_dir).commit() as commit:
        return commit.replace(
            "alert_history", alert_history(_read_samples(spark, input_dir), rules)
        ).result()


def service_dashboard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute the twelve dashboard panels for every application.

    Writes `points`, partitioned by panel and sorted by application and step. Returns a summary of each
    panel at each step.
    """
    points = with_step_times(compute_panel_points(_read_samples(spark, input_dir)))
    with Output(spark, output_dir).commit() as commit:
        points = commit.replace(
            "points",
            points,
            Layout(partition_by=["panel"], sort_by=["application", "step"]),
        )
    return summarize_panels(points.result())


def metric_anomalies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_score: float = anomalies.MIN_SCORE,
    min_steps: int = anomalies.MIN_STEPS,
) -> DataFrame:
    """Learn each series' baseline and flag intervals that deviate from it without breaching any alert rule.

    Writes `baselines` and `anomalies`, and returns the anomalies.
    """
    values = materialize(
        anomalies.compute_monitored_values(_read_samples(spark, input_dir))
    )
    with Output(spark, output_dir).commit() as commit:
        baselines = commit.replace(
            "baselines", anomalies.learn_baselines(values)
        ).result()
        return commit.replace(
            "anomalies",
            anomalies.detect_anomalies(values, baselines, min_score, min_steps),
        ).result()


def counter_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the reset-aware per-second rates of all counters over one and five minutes."""
    rates = series.rates(
        _read_samples(spark, input_dir).where(series.is_counter()),
        [ONE_MINUTE, FIVE_MINUTES],
    )
    return with_step_times(rates).select(
        *SERIES_KEY, "range_seconds", "step", "samples", "resets", "rate"
    )


def gauge_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample every gauge to 15-second steps, forward-filling for up to five minutes."""
    return with_step_times(
        series.resample_to_steps(
            _read_samples(spark, input_dir).where(series.is_gauge())
        )
    )


def request_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute requests per second by application, URI, method and status, flagging server errors."""
    rates = series.rates(
        _read_samples(spark, input_dir, signals.REQUEST_COUNT), [ONE_MINUTE]
    )
    total_rates = signals.sum_rates(
        rates, ["uri", "method", "status"]
    ).withColumnRenamed("rate", "requests_per_second")
    return with_step_times(total_rates).withColumn(
        "server_error", signals.is_server_error(col("status"))
    )


def error_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each application's ratio of server errors to requests over a five-minute window."""
    rates = series.rates(
        _read_samples(spark, input_dir, signals.REQUEST_COUNT), [FIVE_MINUTES]
    )
    return with_step_times(signals.compute_error_ratio(rates))


def latency_quantile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each application's p95 latency from histogram buckets over a five-minute window."""
    rates = series.rates(
        _read_samples(spark, input_dir, signals.REQUEST_BUCKETS), [FIVE_MINUTES]
    )
    return with_step_times(signals.histogram_quantile(rates, 0.95)).withColumnRenamed(
        "seconds", "p95_seconds"
    )


def heap_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ratio of used to maximum heap for every memory pool and instance."""
    return with_step_times(signals.compute_heap_usage(_read_samples(spark, input_dir)))


def label_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct values per metric and label, for dashboard selectors and cardinality checks."""
    return series.distinct_label_values(_read_samples(spark, input_dir))


def trace_logs(
    spark: SparkSession, input_dir: str, target_ms: int = LATENCY_TARGET_MS
) -> DataFrame:
    """Return the log lines for every request that exceeded the latency target."""
    inputs = Inputs(spark, input_dir)
    slow_lines = logs.get_slow_request_lines(
        inputs.table("log_lines"), inputs.table("gateway_requests"), target_ms
    )
    return slow_lines.select(
        "application",
        "host",
        "ts",
        "level",
        "line",
        "trace_id",
        "duration_ms",
        "message",
    )


def trace_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each trace across services: its time range, service path and first failing application."""
    return logs.summarize_traces(Inputs(spark, input_dir).table("log_lines"))


def _read_samples(
    spark: SparkSession, input_dir: str, metric: str | None = None
) -> DataFrame:
    samples = Inputs(spark, input_dir).table("metric_samples")
    return samples.where(col("metric") == metric) if metric else samples
