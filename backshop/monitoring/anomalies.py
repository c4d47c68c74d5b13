"""Anomaly detection: intervals in which a series deviates from its baseline without breaching any alert rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from backshop.functions.logic import any_of
from backshop.monitoring import signals
from backshop.monitoring.alerts import (
    COMPUTED_SIGNALS,
    DEFAULT_RULES,
    AlertRule,
    compute_signal_values,
)
from backshop.monitoring.series import (
    ONE_MINUTE,
    SERIES_KEY,
    is_counter,
    is_finite,
    is_gauge,
    label,
    last_per_step,
    rates,
    step_to_timestamp,
)
from backshop.operators.keyed import aggregate_by_key, union_by_name
from backshop.operators.runs import runs

MIN_SCORE = 4.0
MIN_STEPS = 4

# Allow an interval to span one missed scrape.
_MAX_STEP_GAP = 2
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bounds on the spread of a near-constant series, as fractions of its median and of its range.
_MIN_SPREAD_OF_LEVEL = 0.02
_MIN_SPREAD_OF_RANGE = 0.05


def compute_monitored_values(samples: DataFrame) -> DataFrame:
    """Compute the values to monitor at each step: gauges, counter rates and computed alert signals.

    Heap bytes, 5xx counters and latency buckets are monitored through their derived signals, since
    alert thresholds apply to those. Uptime is excluded because it grows with time and has no baseline.
    """
    gauge_samples = samples.where(
        is_gauge() & ~signals.is_heap() & (col("metric") != signals.UPTIME)
    )
    gauges = last_per_step(gauge_samples).withColumnRenamed("cell", "step")
    is_5xx_counter = (col("metric") == signals.REQUEST_COUNT) & signals.is_server_error(
        label("status")
    )
    counters = rates(
        samples.where(is_counter() & ~is_5xx_counter), [ONE_MINUTE]
    ).withColumnRenamed("rate", "value")
    values = union_by_name(
        gauges, counters, compute_signal_values(samples, COMPUTED_SIGNALS)
    )
    return values.select(*SERIES_KEY, "step", "value").where(is_finite("value"))


def learn_baselines(values: DataFrame) -> DataFrame:
    """Estimate each series' median (`usual`) and `spread` from quartiles, which are robust to outliers."""
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], 1_000)
    stats = aggregate_by_key(
        values, SERIES_KEY, quartiles=quartiles, extent=F.max("value") - F.min("value")
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    spread = greatest(
        (q3 - q1) / _NORMAL_IQR,
        F.abs(median) * _MIN_SPREAD_OF_LEVEL,
        col("extent") * _MIN_SPREAD_OF_RANGE,
    )
    return stats.select(*SERIES_KEY, median.alias("usual"), spread.alias("spread"))


def detect_anomalies(
    values: DataFrame,
    baselines: DataFrame,
    min_score: float = MIN_SCORE,
    min_steps: int = MIN_STEPS,
    rules: Sequence[AlertRule] = DEFAULT_RULES,
) -> DataFrame:
    """Find intervals of at least `min_steps` outliers in the same direction that breach no alert rule.

    An outlier is a value at least `min_score` times the spread away from its baseline.
    """
    score = try_divide(col("value") - col("usual"), "spread")
    outliers = (
        values.join(baselines, SERIES_KEY)
        .withColumns(
            {
                "score": F.abs(score),
                "direction": when(score > 0, "ABOVE").otherwise("BELOW"),
            }
        )
        .where(col("score") >= min_score)
    )
    intervals = runs(
        outliers,
        [*SERIES_KEY, "direction", "usual"],
        col("step"),
        _MAX_STEP_GAP,
        steps=(F.sum, lit(1)),
        furthest=(F.max, struct("score", "value")),
        alerting=(F.max, any_of(rule.is_met() for rule in rules)),
    )
    return intervals.where((col("steps") >= min_steps) & ~col("alerting")).select(
        *SERIES_KEY,
        step_to_timestamp(col("first_tick")).alias("started_at"),
        step_to_timestamp(col("last_tick")).alias("ended_at"),
        "steps",
        "direction",
        "usual",
        col("furthest.value").alias("peak"),
        "furthest.score",
    )
