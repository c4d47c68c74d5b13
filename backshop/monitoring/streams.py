"""Streaming jobs for metrics and logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if

from backshop.monitoring import logs
from backshop.monitoring.alerts import DEFAULT_RULES, GAUGE_RULES, AlertRule
from backshop.monitoring.live_alerts import track_alerts
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Layout, Output
from backshop.streaming.runner import (
    CATCH_UP,
    StreamPipeline,
    TriggerConfig,
    run_stream,
)


def live_alerting_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
    source: DataFrame | None = None,
) -> DataFrame:
    """Evaluate all alert rules on the metric stream, correcting alerts affected by late-arriving samples.

    Maintains `alerts` and appends to `alert_events`. Returns all alerts to date. Open alerts are
    reported as they would end if no further samples arrived.
    """
    samples = source or Inputs(spark, input_dir).stream(
        "metric_samples", pace.files_per_batch
    )
    return track_alerts(
        samples, rules, StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    ).drop("peak", "state")


def alert_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    rules: Sequence[AlertRule] = GAUGE_RULES,
    source: DataFrame | None = None,
) -> DataFrame:
    """Fire and resolve the gauge-based alerts: outage, consumer lag and connection pool.

    Behaves like `live_alerting_stream`, but also returns each alert's peak value.
    """
    samples = source or Inputs(spark, input_dir).stream(
        "metric_samples", pace.files_per_batch
    )
    return track_alerts(
        samples, rules, StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    ).drop("state")


def log_ingest_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Ingest service logs into a parsed table, dropping duplicate lines no matter how late they arrive.

    Appends to `lines`, partitioned by day and application and sorted by trace ID. Returns counts of
    stored lines and traces per application, level and day.
    """
    output = Output(spark, output_dir)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        layout = Layout(partition_by=["day", "application"], sort_by=["trace_id"])
        commit.append(
            "lines",
            logs.with_json_fields(batch).withColumn("trace_id", logs.trace_id()),
            layout,
        )

    lines = logs.with_dedup_key(
        source or Inputs(spark, input_dir).stream("log_lines", pace.files_per_batch)
    )
    run_stream(
        lines.dropDuplicates(["digest"]), process_batch, output, checkpoint_dir, pace
    )

    # An empty partition value is read back as null.
    stored = output.read("lines").fillna({"application": ""})
    return stored.groupBy("application", "level", "day").agg(
        count("*").alias("line_count"),
        count_if("parsed").alias("parsed"),
        count("trace_id").alias("traced"),
        count_distinct("trace_id").alias("traces"),
    )
