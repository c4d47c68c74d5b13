"""Running totals, maxima, ranks and as-of values per key, with hot keys split across tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from backshop.functions.logic import zero_if_null
from backshop.operators.keyed import union_by_name
from backshop.operators.slicing import SLICE, split_hot_keys
from backshop.plans.session import broadcast_if_small


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over a key's rows up to the current row, which is excluded if `before` is set.

    `accumulate` is the window function, `summarize` aggregates a whole slice given each row's position,
    and `combine` merges the result of preceding slices with the result within the current slice.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    before: bool


def total(value: Column, before: bool = False) -> RunningAggregate:
    """Define a running sum that is 0 when there are no values."""
    return RunningAggregate(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda a, b: zero_if_null(a) + zero_if_null(b),
        before,
    )


def rank_from_zero() -> RunningAggregate:
    """Define a zero-based row number of type bigint."""
    return total(lit(1), before=True)


def highest(value: Column) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), greatest, before=False)


def latest(value: Column, before: bool = False) -> RunningAggregate:
    """Define a forward fill of the last non-null value."""
    return RunningAggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda v, position: max_by(v, when(v.isNotNull(), position)),
        lambda previous, current: coalesce(current, previous),
        before,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    at_most: int | None = None,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key in ascending `order`, which must have no ties.

    Non-skewed keys use a plain window. A hot key uses one window per slice, combined with the carry-over
    from preceding slices, which is computed from one summary row per slice. `at_most` is a known
    upper bound on the row count; passing it avoids a count.
    """
    non_skewed, skewed, num_slices = split_hot_keys(df, keys, order, at_most=at_most)
    result = non_skewed.withColumns(
        {
            name: spec.combine(lit(None), _window_aggregate(spec, keys, order))
            for name, spec in aggregates.items()
        }
    )
    if skewed is None:
        return result

    skewed = skewed.withColumn("_key", struct(*keys))
    summaries = skewed.groupBy("_key", SLICE).agg(
        *(
            spec.summarize(spec.value, struct(*order)).alias(name)
            for name, spec in aggregates.items()
        )
    )
    preceding_slices = (
        Window.partitionBy("_key")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_exprs = [
        spec.accumulate(col(name)).over(preceding_slices).alias(name)
        for name, spec in aggregates.items()
    ]
    carry = summaries.select("_key", SLICE, struct(*carry_exprs).alias("_carry"))
    combined = {
        name: spec.combine(
            col("_carry")[name], _window_aggregate(spec, [*keys, SLICE], order)
        )
        for name, spec in aggregates.items()
    }
    sliced = skewed.repartitionById(num_slices, SLICE).join(
        broadcast_if_small(carry, 2 * num_slices), ["_key", SLICE]
    )
    return result.unionByName(
        sliced.withColumns(combined).drop("_key", "_carry", SLICE)
    )


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, after_col: str
) -> DataFrame:
    """Add `next`: a struct of the key's first event whose `seq` is greater than the row's `after_col`.

    This is a forward as-of join. A null in `after_col` sorts before all events.
    """
    timeline = union_by_name(
        df, events.select(key, col("seq").alias(after_col), struct("*").alias("_event"))
    )
    desc_order = {
        "_at_start": isnull(after_col),
        "_countdown": bitwise_not(after_col),
        "_is_event": isnotnull("_event"),
    }
    filled = with_running_aggregates(
        timeline.withColumns(desc_order),
        [key],
        list(desc_order),
        next=latest(col("_event")),
    )
    return filled.where("NOT _is_event").select(*df.columns, "next")


def _window_aggregate(
    spec: RunningAggregate, keys: Sequence[str], order: Sequence[str]
) -> Column:
    frame_end = -1 if spec.before else Window.currentRow
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return spec.accumulate(spec.value).over(window)
