"""Resample irregular metric samples to 15-second steps, as values or as rates.

Steps are numbered from the epoch. Samples are pre-aggregated to one row per series and step, and windows
are partitioned by series and one-hour block, so dense or long series do not cause oversized tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    first,
    flatten,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from backshop.functions.logic import any_of
from backshop.functions.times import ceil_div, floor_div, micros

SERIES_KEY = ["metric", "application", "instance", "labels"]
STEP = timedelta(seconds=15)
ONE_MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
LOOKBACK = FIVE_MINUTES

_BLOCK_STEPS = 240
# The hash is redundant in the key, but sorting by it first avoids most comparisons of long strings.
_BLOCK_SERIES_KEY = ("block_hash", "block", *SERIES_KEY)


def is_counter() -> Column:
    """Return true for counter metrics, excluding histogram buckets."""
    return any_of(
        col("metric").endswith(suffix) for suffix in ("_count", "_sum", "_total")
    )


def is_gauge() -> Column:
    """Return true for metrics that are neither counters nor histogram buckets."""
    return ~is_counter() & ~col("metric").endswith("_bucket")


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and positive or negative infinity."""
    return F.abs(value) < float("inf")


def label(name: str) -> Column:
    """Extract a label's value from `labels`, or an empty string if the label is absent."""
    return regexp_extract("labels", rf'\A(?:[^"]*+"[^"]*+",)*?{name}="([^"]*)"', 1)


def timestamp_to_step(timestamp: Column | str) -> Column:
    """Return the number of the first step at or after the timestamp."""
    return ceil_div(unix_micros(timestamp), micros(STEP))


def step_to_timestamp(step: Column) -> Column:
    """Convert a step number to its timestamp."""
    return timestamp_micros(step * micros(STEP))


def with_step_times(df: DataFrame) -> DataFrame:
    """Convert the `step` column from a step number to a timestamp."""
    return df.withColumn("step", step_to_timestamp(col("step")))


def last_per_step(samples: DataFrame) -> DataFrame:
    """Return the latest sample (`ts`, `value`) per series in each 15-second interval ending at step `cell`."""
    return samples.groupBy(*SERIES_KEY, timestamp_to_step("ts").alias("cell")).agg(
        F.max("ts").alias("ts"), max_by("value", "ts").alias("value")
    )


def resample_to_steps(samples: DataFrame) -> DataFrame:
    """Return the latest `value` per series within the lookback of each `step`. Non-finite values become null."""
    lookback_steps = LOOKBACK // STEP
    filled = _forward_fill_steps(
        _replicate_to_blocks(last_per_step(samples), lookback_steps), lookback_steps
    )
    value = when(is_finite("value"), col("value"))
    return _filter_to_block_steps(filled).select(
        *SERIES_KEY, "step", col("ts").alias("sampled_at"), value.alias("value")
    )


def rates(samples: DataFrame, ranges: Sequence[timedelta]) -> DataFrame:
    """Compute the per-second `rate` per series for each range ending at a `step` with at least two finite samples.

    A decrease is treated as a counter reset to zero and counted in `resets`. There is no extrapolation: the
    increase is divided by the time between the first and last samples in the range.

    The increase is the last value minus the first, plus the peak value before each reset between them. Running
    totals are used only for counts, so values outside the range cannot reduce floating-point precision.
    """
    lookback_steps = max(ranges) // STEP
    filled = _forward_fill_steps(
        _with_running_totals(
            _replicate_to_blocks(_aggregate_counter_cells(samples), lookback_steps)
        ),
        lookback_steps,
    )
    step_window = Window.partitionBy(*_BLOCK_SERIES_KEY).orderBy("step")

    def build_range_struct(duration: timedelta) -> Column:
        start = coalesce(lag("at_next", duration // STEP).over(step_window), "at_first")
        return struct(
            lit(int(duration.total_seconds())).alias("range_seconds"),
            start.alias("start"),
        )

    with_ranges = _filter_to_block_steps(
        filled.withColumn("ranges", array(*map(build_range_struct, ranges)))
    )
    resets = expr("at_last.resets - start.resets")
    peaks = col("peaks")
    first_value = col("start.value")
    last_value = col("at_last.value")
    prior_resets = col("start.resets")
    remaining_peaks = F.slice(peaks, prior_resets + 2, resets - 1)
    adjusted_increase = (
        aggregate(
            remaining_peaks,
            get(peaks, prior_resets) - first_value,
            lambda acc, peak: acc + peak,
        )
        + last_value
    )
    increase = when(resets > 0, adjusted_increase).otherwise(last_value - first_value)
    return (
        with_ranges.select(*SERIES_KEY, "step", "at_last", "peaks", inline("ranges"))
        .select(
            *SERIES_KEY,
            "step",
            "range_seconds",
            expr("at_last.samples - start.samples AS samples"),
            resets.cast("bigint").alias("resets"),
            try_divide(increase, expr("(at_last.micros - start.micros) / 1e6")).alias(
                "rate"
            ),
        )
        .where("samples >= 2")
    )


def distinct_label_values(samples: DataFrame) -> DataFrame:
    """Return the distinct non-empty label values per metric, with series counts and first and last seen times."""
    series = samples.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    label_pattern = lit('([^",]*)="([^"]*)"')
    names = concat(
        lit(["application", "instance"]), regexp_extract_all("labels", label_pattern, 1)
    )
    values = concat(
        array("application", "instance"), regexp_extract_all("labels", label_pattern, 2)
    )
    return (
        series.select(
            "*",
            inline(array_distinct(arrays_zip(names, values))).alias(
                "label_name", "label_value"
            ),
        )
        .where("label_value != ''")
        .groupBy("metric", "label_name", "label_value")
        .agg(
            count("*").alias("series_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _replicate_to_blocks(cells: DataFrame, lookback_steps: int) -> DataFrame:
    """Replicate each cell to every block with a step whose lookback covers it, and add `next_cell` per block."""
    cell = col("cell")
    blocks = sequence(
        floor_div(cell, _BLOCK_STEPS),
        floor_div(cell + (lookback_steps - 1), _BLOCK_STEPS),
    )
    next_cell = lead("cell").over(
        Window.partitionBy(*_BLOCK_SERIES_KEY).orderBy("cell")
    )
    replicated = cells.withColumn("block", explode(blocks)).withColumn(
        "block_hash", xxhash64("block", *SERIES_KEY)
    )
    return replicated.withColumn("next_cell", next_cell)


def _forward_fill_steps(cells: DataFrame, lookback_steps: int) -> DataFrame:
    """Forward-fill each cell, one row per `step`, until the next cell or until the lookback expires."""
    last_step = least("next_cell", col("cell") + lookback_steps) - 1
    return cells.withColumn("step", explode(sequence("cell", last_step)))


def _filter_to_block_steps(df: DataFrame) -> DataFrame:
    return df.where(floor_div(col("step"), _BLOCK_STEPS) == col("block"))


def _aggregate_counter_cells(samples: DataFrame) -> DataFrame:
    """Aggregate distinct finite samples per series and 15-second cell into `first`, `last` and pre-reset `peaks`."""
    points = sort_array(collect_set(struct(unix_micros("ts").alias("micros"), "value")))
    cells = (
        samples.where(is_finite("value"))
        .groupBy(timestamp_to_step("ts").alias("cell"), *SERIES_KEY)
        .agg(points.alias("points"))
    )
    sample_count = size("points")
    values = col("points.value")
    pre_reset_values = zip_with(
        values,
        F.slice(values, 2, sample_count),
        lambda prev, curr: when(curr < prev, prev),
    )
    return cells.select(
        *SERIES_KEY,
        "cell",
        element_at("points", 1).alias("first"),
        element_at("points", -1).alias("last"),
        sample_count.alias("samples"),
        when(sample_count == 1, array())
        .otherwise(array_compact(pre_reset_values))
        .alias("peaks"),
    )


def _with_running_totals(cells: DataFrame) -> DataFrame:
    """Add the block's cumulative `peaks` and the counter states `at_first`, `at_last` and `at_next` to each cell."""
    cell_window = Window.partitionBy(*_BLOCK_SERIES_KEY).orderBy("cell")
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_is_reset = col("next.value") < col("last.value")
    inner_peaks = when(size("peaks") > 0, col("peaks"))
    cell_peaks = when(
        next_is_reset, array_append("peaks", col("last.value"))
    ).otherwise(inner_peaks)
    totals = {
        "all_peaks": flatten(collect_list(cell_peaks).over(running_window)),
        "seen": F.sum("samples").over(running_window),
    }
    running_resets = size("all_peaks")
    running_samples = col("seen")

    def build_state(point: Column, sample_count: Column, reset_count: Column) -> Column:
        return point.withField("samples", sample_count.cast("bigint")).withField(
            "resets", reset_count
        )

    return (
        cells.withColumns(
            {
                "next": lead("first").over(cell_window),
                "opening": first("first").over(running_window),
            }
        )
        .withColumns(totals)
        .select(
            *_BLOCK_SERIES_KEY,
            "cell",
            "next_cell",
            col("all_peaks").alias("peaks"),
            build_state(col("opening"), lit(0), lit(0)).alias("at_first"),
            build_state(
                col("last"),
                running_samples,
                when(next_is_reset, running_resets - 1).otherwise(running_resets),
            ).alias("at_last"),
            build_state(
                coalesce("next", "last"), running_samples, running_resets
            ).alias("at_next"),
        )
    )
