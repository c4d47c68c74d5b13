"""Detect hot keys and split their rows into contiguous slices of bounded size."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from backshop.plans.lineage import materialize
from backshop.plans.session import (
    broadcast_if_small,
    get_max_task_rows,
    get_shuffle_partitions,
    get_task_rows,
)

SLICE = "_slice"

# Sample size for a key at the hot key threshold, which estimates its row count to about 3 percent.
_SAMPLE_PER_HOT_KEY = 1_000
# Number of slices for a key at the hot key threshold.
_MIN_SLICES = 2


class HotKeySplit(NamedTuple):
    """Non-skewed rows, and hot key rows with a `SLICE` index below `slices` (None if there are no hot keys)."""

    ordinary: DataFrame
    hot: DataFrame | None = None
    slices: int = 0


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    skew_factor: int = 1,
    at_most: int | None = None,
) -> HotKeySplit:
    """Separate keys that are too large for one task and range partition them into slices numbered by `order`.

    A key is hot if its row count exceeds both the average shuffle partition size and `skew_factor` times
    `get_task_rows`. A key that exceeds `get_max_task_rows` is always hot.

    `df` is scanned several times; materialize it first if it is expensive to compute. Pass a known
    upper bound on its row count as `at_most` to avoid a count.
    """
    spark = df.sparkSession
    num_rows = df.count() if at_most is None else at_most
    threshold = min(
        max(
            skew_factor * get_task_rows(spark),
            num_rows // get_shuffle_partitions(spark),
        ),
        get_max_task_rows(spark),
    )
    if num_rows <= threshold:
        return HotKeySplit(df)

    keyed = df.withColumn("_key", struct(*keys))
    fraction = min(1.0, _SAMPLE_PER_HOT_KEY / threshold)
    sample_counts = (
        keyed.select("_key").sample(fraction, seed=0).groupBy("_key").count()
    )
    hot_keys = materialize(sample_counts.where(col("count") > threshold * fraction))
    hot_sample_count = hot_keys.agg(F.sum("count")).first()[0]
    if hot_sample_count is None:
        return HotKeySplit(df)

    num_slices = math.ceil(_MIN_SLICES * hot_sample_count / fraction / threshold)
    hot_keys = broadcast_if_small(hot_keys.select("_key"), num_slices)
    skewed, non_skewed = (
        keyed.join(hot_keys, "_key", how).drop("_key")
        for how in ("left_semi", "left_anti")
    )
    # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
    skewed = materialize(
        skewed.repartitionByRange(num_slices, *keys, *order).withColumn(
            SLICE, spark_partition_id()
        )
    )
    return HotKeySplit(non_skewed, skewed, num_slices)
