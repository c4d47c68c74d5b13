"""Gap-based sessionization for visits, bursts and alert episodes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from backshop.functions.times import floor_div

Measure = tuple[Callable[[Column | str], Column], Column | str]


def runs(
    df: DataFrame, keys: Sequence[str], tick: Column, max_gap: int, **measures: Measure
) -> DataFrame:
    """Return one row per key and session: a maximal run in which consecutive ticks are at most `max_gap` apart.

    The result has the keys, `first_tick`, `last_tick` and the measures. Each measure pairs an aggregate
    function that can merge its own partial results (sum, min, max) with the value to aggregate.

    A bucket of `max_gap + 1` ticks cannot contain a session break, so rows are pre-aggregated by bucket.
    Each key's window size is then bounded by the time range, regardless of the key's row count.
    """
    measures = {"first_tick": (F.min, tick), "last_tick": (F.max, tick), **measures}
    buckets = df.groupBy(*keys, floor_div(tick, max_gap + 1).alias("_bucket")).agg(
        *(aggregate(value).alias(name) for name, (aggregate, value) in measures.items())
    )
    window = Window.partitionBy(*keys).orderBy("_bucket")
    exceeds_gap = col("first_tick") - lag("last_tick").over(window) > max_gap
    return (
        buckets.withColumn("_breaks", exceeds_gap)
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(
            *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items())
        )
        .drop("_run")
    )
