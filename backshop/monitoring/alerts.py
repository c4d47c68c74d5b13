"""Alert rules. An alert is pending while its condition is met and fires once the hold duration has elapsed."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, when

from backshop.functions.logic import case_when
from backshop.monitoring import signals
from backshop.monitoring.series import (
    FIVE_MINUTES,
    SERIES_KEY,
    STEP,
    is_finite,
    rates,
    resample_to_steps,
    step_to_timestamp,
)
from backshop.operators.keyed import union_by_name
from backshop.operators.runs import runs

# Signals computed from multiple series. Any other signal is a gauge identified by its metric name.
HEAP_RATIO = "heap_ratio"
ERROR_RATIO = "error_ratio"
LATENCY_P95 = "latency_p95_seconds"
COMPUTED_SIGNALS = (HEAP_RATIO, ERROR_RATIO, LATENCY_P95)
_RATE_SOURCE_METRICS = {
    ERROR_RATIO: signals.REQUEST_COUNT,
    LATENCY_P95: signals.REQUEST_BUCKETS,
}

ALERT_KEY = ["alert", "application", "instance", "labels"]

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


@dataclass(frozen=True)
class AlertRule:
    """A rule of the form `signal <comparison> threshold`, evaluated for each of the signal's series."""

    name: str
    signal: str
    comparison: str
    threshold: float
    hold_seconds: int
    severity: str

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"{self.name}: the comparison must be one of {', '.join(_COMPARISONS)}"
            )
        if self.hold_seconds < 0 or self.hold_seconds % STEP.seconds:
            raise ValueError(
                f"{self.name}: the hold must be a multiple of {STEP.seconds} seconds"
            )

    def is_met(self) -> Column:
        """Return a predicate for rows whose `metric` matches the signal and whose `value` meets the condition."""
        return (col("metric") == self.signal) & _COMPARISONS[self.comparison](
            col("value"), self.threshold
        )


DEFAULT_RULES = (
    AlertRule("ServiceDown", signals.UP, "==", 0, 60, "critical"),
    AlertRule("HighErrorRate", ERROR_RATIO, ">", 0.05, 120, "critical"),
    AlertRule("HighLatency", LATENCY_P95, ">", 0.15, 120, "warning"),
    AlertRule("HighHeapUsage", HEAP_RATIO, ">", 0.85, 300, "warning"),
    AlertRule("CriticalHeapUsage", HEAP_RATIO, ">", 0.95, 60, "critical"),
    AlertRule("KafkaConsumerLagHigh", signals.CONSUMER_LAG, ">", 1_000, 300, "warning"),
    AlertRule(
        "DBConnectionPoolExhausted",
        signals.PENDING_CONNECTIONS,
        ">",
        5,
        120,
        "critical",
    ),
)
GAUGE_RULES = tuple(
    rule for rule in DEFAULT_RULES if rule.signal not in COMPUTED_SIGNALS
)


def compute_signal_values(samples: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the finite `value` of each named signal at each step, with the signal name in `metric`.

    Samples are scanned once for gauges and once for rates. Computed values are rounded to nine
    decimal places so that floating-point summation order cannot affect a threshold comparison.
    """
    metric = col("metric")
    gauges = [name for name in names if name not in COMPUTED_SIGNALS]
    values = resample_to_steps(
        samples.where(
            is_signal_input(
                [name for name in names if name not in _RATE_SOURCE_METRICS]
            )
        )
    )
    if HEAP_RATIO in names:
        is_heap_input = metric.isin(signals.MEMORY_USED, signals.MEMORY_MAX) & (
            ~metric.isin(gauges) | signals.is_heap()
        )
        target_signals = array(
            when(metric.isin(gauges), metric), when(is_heap_input, HEAP_RATIO)
        )
        value = when(
            col("signal") == HEAP_RATIO, F.round(signals.heap_usage_ratio(), 9)
        ).otherwise(F.max("value"))
        values = values.withColumn("signal", explode(target_signals)).where(
            "signal IS NOT NULL"
        )
        values = (
            values.groupBy("signal", *SERIES_KEY[1:], "step")
            .agg(value)
            .toDF(*SERIES_KEY, "step", "value")
        )
    if rate_signals := [name for name in names if name in _RATE_SOURCE_METRICS]:
        health = signals.compute_request_health(
            rates(samples.where(is_signal_input(rate_signals)), [FIVE_MINUTES]), 0.95
        )
        value_cols = [
            F.round("ratio", 9).alias(ERROR_RATIO),
            F.round("seconds", 9).alias(LATENCY_P95),
        ]
        values = union_by_name(
            values,
            health.unpivot(["application", "step"], value_cols, "metric", "value"),
        )
    return (
        values.select(*SERIES_KEY, "step", "value").fillna("").where(is_finite("value"))
    )


def is_signal_input(names: Sequence[str]) -> Column:
    """Return a predicate for the samples needed to compute the named signals."""
    matches_metric = col("metric").isin(
        [_RATE_SOURCE_METRICS.get(name, name) for name in names if name != HEAP_RATIO]
    )
    return matches_metric | signals.is_heap() if HEAP_RATIO in names else matches_metric


def find_breaches(values: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per alert, series and step at which the condition is met."""
    breached_rules = array_compact(
        array(*(when(rule.is_met(), rule.name) for rule in rules))
    )
    return values.withColumn("alert", explode(breached_rules)).select(
        *ALERT_KEY, "step", "value"
    )


def group_into_episodes(breaches: DataFrame, *extra_keys: str) -> DataFrame:
    """Group consecutive breaches by alert key and `extra_keys` into episodes with a first step, last step and peak."""
    episodes = runs(
        breaches, [*ALERT_KEY, *extra_keys], col("step"), 1, peak=(F.max, "value")
    )
    return episodes.withColumnsRenamed({"first_tick": "since", "last_tick": "step"})


def firing_step(rules: Sequence[AlertRule]) -> Column:
    """Return the step at which an episode's hold duration elapses. The episode may end before then."""
    hold_cases = (
        (col("alert") == rule.name, rule.hold_seconds // STEP.seconds) for rule in rules
    )
    return col("since") + case_when(hold_cases)


def alert_history(
    samples: DataFrame, rules: Sequence[AlertRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per alert episode with its start, last-seen and firing times (null if it never fired)."""
    episodes = group_into_episodes(
        find_breaches(
            compute_signal_values(samples, [rule.signal for rule in rules]), rules
        )
    )
    fire_step = firing_step(rules)
    return episodes.select(
        *ALERT_KEY,
        step_to_timestamp(col("since")).alias("pending_at"),
        step_to_timestamp(col("step")).alias("last_at"),
        when(fire_step <= col("step"), step_to_timestamp(fire_step)).alias("fired_at"),
        case_when((col("alert") == rule.name, rule.severity) for rule in rules).alias(
            "severity"
        ),
    )
