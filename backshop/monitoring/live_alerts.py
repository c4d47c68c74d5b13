"""Streaming alert evaluation over out-of-order samples, using two streaming queries.

Time is divided into periods, and each sample is assigned to every period with a step whose lookback window
includes it. The first query re-evaluates the rules for only the periods and applications affected by a
micro-batch. The second converts those evaluations into alerts, so late samples correct earlier results.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from backshop.functions.logic import null_unless
from backshop.functions.times import floor_div, micros
from backshop.monitoring.alert_states import CHANGE_SCHEMA, INTERVALS_FIELD, AlertStates
from backshop.monitoring.alerts import (
    ALERT_KEY,
    AlertRule,
    find_breaches,
    group_into_episodes,
    is_signal_input,
    compute_signal_values,
)
from backshop.monitoring.series import (
    LOOKBACK,
    SERIES_KEY,
    STEP,
    timestamp_to_step,
    step_to_timestamp,
)
from backshop.operators.keyed import distinct_keys, aggregate_by_key, union_by_name
from backshop.plans.lineage import materialize
from backshop.sources.files import Folder
from backshop.sources.outputs import Commit, Layout, Output, read_log_stream
from backshop.streaming.runner import StreamPipeline, TriggerConfig, run_stream

_PERIOD_STEPS = 120
_PERIOD_KEY = ["application", "period"]
_EVALUATION_KEY = [*ALERT_KEY, "period"]
_FIRING_KEY = [*ALERT_KEY, "fired_at"]

_EVALUATION_SCHEMA = f"""
    alert string, application string, instance string, labels string, period bigint, {INTERVALS_FIELD},
    version bigint, newest timestamp
"""


def track_alerts(
    samples: DataFrame, rules: Sequence[AlertRule], pipeline: StreamPipeline
) -> DataFrame:
    """Maintain and return the `alerts` table: one row per episode that fires, assuming no more samples arrive.

    An alert's `state` is PENDING, FIRING or RESOLVED as of the last step before the latest sample. Each
    transition to FIRING or RESOLVED is appended to `alert_events`. Late samples produce a CORRECTED event
    if they change an alert's reported outcome, or a WITHDRAWN event if it should not have fired.
    """
    evaluations = read_log_stream(
        pipeline.spark, pipeline.folder("conditions"), "evaluations", _EVALUATION_SCHEMA
    )
    pipeline.run(
        lambda: _evaluate_rules(samples, rules, *pipeline.place("conditions")),
        lambda: _raise_alerts(evaluations, rules, *pipeline.place()),
    )
    return pipeline.output().read("alerts").where("state != 'WITHDRAWN'")


def _evaluate_rules(
    samples: DataFrame,
    rules: Sequence[AlertRule],
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Append to `evaluations` all breach intervals for each rule, series and affected period that has ever had any.

    Every row carries the latest sample timestamp so far in `newest`. Each batch also emits one heartbeat row
    that only reports this timestamp.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        affected_periods = materialize(
            aggregate_by_key(batch_df, _PERIOD_KEY, newest=unix_micros(F.max("ts")))
        )
        prev_max_ts = lit(commit.position.get("newest", micros(STEP)))
        max_ts, periods = affected_periods.agg(
            greatest(F.max("newest"), prev_max_ts), collect_set("period")
        ).first()
        commit.position["newest"] = max_ts

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(affected_periods, _PERIOD_KEY, "left_semi")

        period_samples = filter_affected(
            _append_and_read_periods(batch_df, f"{output.path}/samples", periods)
        )
        breaches = find_breaches(compute_signal_values(period_samples, signals), rules)
        intervals = group_into_episodes(
            filter_affected(
                breaches.withColumn("period", floor_div(col("step"), _PERIOD_STEPS))
            ),
            "period",
        )
        sorted_intervals = sort_array(collect_list(struct("since", "step", "peak")))
        intervals = materialize(
            aggregate_by_key(intervals, _EVALUATION_KEY, stretches=sorted_intervals)
        )
        breached_keys = filter_affected(
            _append_and_read_periods(
                intervals.select(_EVALUATION_KEY), f"{output.path}/breached", periods
            )
        )
        evaluations = distinct_keys(breached_keys, *_EVALUATION_KEY).join(
            intervals, _EVALUATION_KEY, "left"
        )

        heartbeat = output.spark.range(1).select(
            *(lit("").alias(name) for name in ALERT_KEY)
        )
        metadata_cols = {
            "version": lit(commit.number).cast("bigint"),
            "newest": timestamp_micros(lit(max_ts)),
        }
        commit.append(
            "evaluations",
            union_by_name(evaluations, heartbeat).withColumns(metadata_cols),
        )

    signals = [rule.signal for rule in rules]
    first_step = timestamp_to_step("ts")
    sample_periods = sequence(
        *(floor_div(first_step + n, _PERIOD_STEPS) for n in (0, LOOKBACK // STEP - 1))
    )
    source = samples.where(is_signal_input(signals)).select(
        *SERIES_KEY, "ts", "value", explode(sample_periods).alias("period")
    )
    run_stream(source, process_batch, output, checkpoint_dir, pace)


def _raise_alerts(
    evaluations: DataFrame,
    rules: Sequence[AlertRule],
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Convert rule evaluations into `alerts` and `alert_events`.

    Event time is the latest sample timestamp rather than the row's own, so the watermark drives state
    transitions without dropping late data.
    """

    def process_batch(changes: DataFrame, commit: Commit) -> None:
        alerts = changes.withColumns(
            {
                "fired_at": step_to_timestamp(col("fires")),
                "resolved_at": step_to_timestamp(col("resolves")),
            }
        )
        commit.append(
            "alerts",
            alerts.select(*_FIRING_KEY, "resolved_at", "peak", "state"),
            keys=_FIRING_KEY,
        )
        resolution_cols = null_unless(
            expr("state = 'RESOLVED' AND event != 'FIRING'"),
            resolved_at="resolved_at",
            peak="peak",
        )
        events = alerts.withColumn("event", explode("events"))
        commit.append(
            "alert_events", events.select("event", *_FIRING_KEY, *resolution_cols)
        )

    hold_steps = {rule.name: rule.hold_seconds // STEP.seconds for rule in rules}
    processor = AlertStates(
        hold_steps, _PERIOD_STEPS, STEP // timedelta(milliseconds=1)
    )
    grouped = evaluations.withWatermark("newest", "1 millisecond").groupBy(*ALERT_KEY)
    run_stream(
        grouped.transformWithState(processor, CHANGE_SCHEMA, "Update", "EventTime"),
        process_batch,
        output,
        checkpoint_dir,
        pace,
    )


def _append_and_read_periods(df: DataFrame, path: str, periods: list[int]) -> DataFrame:
    """Append rows to a Parquet table partitioned by period, then read back the partitions for the given periods.

    A retried batch appends its rows again, which is safe because duplicates count only once downstream.
    """
    Layout(partition_by=["period"]).write(df, path)
    partitions = filter(
        Folder(df.sparkSession, path).exists, (f"period={period}" for period in periods)
    )
    reader = df.sparkSession.read.schema(df.schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{partition}" for partition in partitions))
