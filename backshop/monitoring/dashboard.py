"""The twelve service dashboard panels, computed over one-minute windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from backshop.functions.logic import case_when
from backshop.monitoring import signals
from backshop.monitoring.series import (
    ONE_MINUTE,
    is_finite,
    label,
    rates,
    resample_to_steps,
)
from backshop.operators.keyed import union_by_name
from backshop.plans.lineage import materialize

# Panels that plot one line per series, mapped to their metrics. The heap panel also plots one line per series.
RATE_PANELS = {
    "gc": ("jvm_gc_pause_seconds_sum",),
    "consumed": ("kafka_consumer_fetch_manager_records_consumed_total",),
}
READING_PANELS = {
    "threads": (
        "jvm_threads_live_threads",
        "jvm_threads_daemon_threads",
        "jvm_threads_peak_threads",
    ),
    "cpu": ("process_cpu_usage", "system_cpu_usage"),
    "lag": (signals.CONSUMER_LAG,),
    "uptime": (signals.UPTIME,),
    "files": ("process_files_open_files",),
    "pool": (
        "hikaricp_connections_active",
        signals.PENDING_CONNECTIONS,
        "hikaricp_connections_max",
    ),
}


def compute_panel_points(samples: DataFrame) -> DataFrame:
    """Compute the `value` of every `line` in every `panel` per application and step, dropping non-finite values."""
    metric = col("metric")
    rate_panel = _panel_of(RATE_PANELS)
    gauge_panel = _panel_of(READING_PANELS).when(signals.is_heap(), "heap")
    counters = samples.where(
        rate_panel.isNotNull()
        | metric.isin(signals.REQUEST_COUNT, signals.REQUEST_BUCKETS)
    )
    counter_rates = materialize(
        rates(counters, [ONE_MINUTE]).drop("range_seconds", "samples", "resets")
    )

    requests = counter_rates.where(metric == signals.REQUEST_COUNT)
    errors = requests.where(signals.is_server_error(label("status")))
    latency = signals.histogram_quantile(
        counter_rates.where(metric == signals.REQUEST_BUCKETS), 0.95, ["uri"]
    )
    series_cols = ["metric", "instance", "labels"]
    request_labels = ["uri", "method", "status"]
    error_labels = ["uri", "status"]
    points = union_by_name(
        _points(
            signals.sum_rates(requests, request_labels),
            lit("requests"),
            request_labels,
            col("rate"),
        ),
        _points(
            signals.sum_rates(errors, error_labels),
            lit("errors"),
            error_labels,
            col("rate"),
        ),
        _points(latency, lit("latency"), ["uri"], col("seconds") * 1_000),
        _points(
            counter_rates.where(rate_panel.isNotNull()),
            rate_panel,
            series_cols,
            col("rate"),
        ),
        _points(
            resample_to_steps(samples.where(gauge_panel.isNotNull())),
            gauge_panel,
            series_cols,
            col("value"),
        ),
    )
    return points.where(is_finite("value"))


def summarize_panels(points: DataFrame) -> DataFrame:
    """Compute the line count and the minimum, maximum and total value per application, panel and step."""
    return points.groupBy("application", "panel", "step").agg(
        count("*").alias("line_count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.sum("value").alias("total"),
    )


def _panel_of(panels: dict[str, tuple[str, ...]]) -> Column:
    return case_when(
        (col("metric").isin(*metrics), panel) for panel, metrics in panels.items()
    )


def _points(
    df: DataFrame, panel: Column, legend_cols: list[str], value: Column
) -> DataFrame:
    line = concat_ws(" ", *legend_cols)
    return df.select(
        "application",
        panel.alias("panel"),
        line.alias("line"),
        "step",
        value.alias("value"),
    )
