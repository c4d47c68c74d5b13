"""Weighted interleaving of sources with Pfair scheduling, using only built-in Spark functions.

Each source's documents are shuffled and split into blocks, and each block occupies one slot of a `pfair`
schedule. After t slots, the block count of a source with weight w differs from w * t by less than one,
until the source is exhausted. Only existing blocks are scheduled, so very small weights add no extra work.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from backshop.llm.pfair import MAX_SLOT, MAX_PERIOD, div, build_stream_table, schedule
from backshop.llm.tasks import add_fields, unused_column_name
from backshop.plans.session import (
    broadcast_if_small,
    get_shuffle_partitions,
    get_task_rows,
)

# Weights such as 0.7 and 0.3 are treated as exactly 7:3. A ratio is rounded to a fraction within this
# denominator limit if the difference is within floating-point error.
_SIMPLE_DENOMINATOR = 10**6
_FLOAT_ERROR = Fraction(1, 2**51)

_DRAW_BITS = 62


def compute_temperature_weights(
    documents: DataFrame,
    temperature: float,
    source: str = "source",
    max_sources: int = 500_000,
) -> dict[str | None, float]:
    """Return `row_count ** (1 / temperature)` for each source. Temperatures above 1 upweight small sources.

    The weights are collected to the driver, so more than `max_sources` distinct sources raises ValueError.
    """
    counts = (
        documents.groupBy(col(source).cast("string").alias("name"))
        .count()
        .limit(max_sources + 1)
        .collect()
    )
    if len(counts) > max_sources:
        raise ValueError(
            f"There are more than {max_sources} sources; group them, or raise max_sources"
        )
    return {name: count ** (1 / temperature) for name, count in counts}


def interleave(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    block_size: int = 8,
    size: str | None = None,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a `position` such that sorting by it interleaves the sources at their target weights.

    A block holds `block_size` rows, or `block_size` units of the `size` column (each row counts as at least 1
    and belongs to the block it starts in). Adds or overwrites `weight` (normalised), `block`, `release`, `deadline`,
    `slot`, `position` and `on_target`. `on_target` is true until the first slot whose source is exhausted.
    After that, some slots are empty and the remaining sources continue at their weights.

    A null source uses the weight for None. Rows from sources without a positive weight are kept with a null
    position. The seed and key determine the order within a source; null and duplicate keys fall back to a row
    hash, and duplicate rows each get their own position. Deadline ties are broken by source name. No text column
    is required, and empty input gives empty output. Raises ValueError if a weight is so small that positions
    would overflow a bigint.
    """
    spark = documents.sparkSession
    shares = to_integer_shares(weights)
    period = sum(shares.values())
    row_hash = xxhash64(struct("*").cast("string"))
    sources_df = build_stream_table(
        spark,
        "name string, weight double",
        shares,
        [share / period for share in shares.values()],
    )
    shuffle_hash = xxhash64(lit(seed), col(key), when(isnull(key), row_hash))
    df = documents.select(
        struct("*").alias("row"),
        col(source).cast("string").alias("source"),
        shiftrightunsigned(shuffle_hash, 64 - _DRAW_BITS).alias("draw"),
        row_hash.alias("tie"),
        greatest(col(size) if size else lit(1), lit(1)).cast("bigint").alias("size"),
    )
    df = df.join(
        broadcast_if_small(sources_df, len(shares)),
        col("source").eqNullSafe(col("name")),
        "left",
    )
    df = df.drop("source", "name").fillna({"stream": 0, "weight": 0.0})
    totals = {
        row.stream: row
        for row in df.groupBy("stream").agg(F.count("*"), F.sum("size")).collect()
    }
    counts, sizes = (
        [totals[n][field] if n in totals else 0 for n in range(len(shares) + 1)]
        for field in (1, 2)
    )

    # Schedule one extra block per source; its slot marks where the source is exhausted.
    slot_counts = [-(-total_size // block_size) + 1 for total_size in sizes[1:]]
    if any(
        (count * period // share + 1) * block_size > MAX_SLOT
        for count, share in zip(slot_counts, shares.values())
    ):
        raise ValueError(
            "A weight is too small for the positions of its source to fit a bigint"
        )
    slots_df = schedule(spark, list(shares.values()), slot_counts).withColumnRenamed(
        "turn", "block"
    )
    first_empty_slot = (
        slots_df.groupBy("stream")
        .agg(F.max("slot").alias("end"))
        .agg(F.min("end"))
        .first()[0]
    )

    scheduled_df = _with_offsets(df, counts).withColumn(
        "block", div(col("offset"), lit(block_size))
    )
    scheduled_df = scheduled_df.join(
        broadcast_if_small(slots_df, sum(slot_counts)), ["stream", "block"], "left"
    )
    schedule_struct = struct(
        "weight",
        when(col("stream") > 0, col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        (col("slot") * block_size + col("offset") % block_size).alias("position"),
        coalesce(col("slot") < lit(first_empty_slot), lit(False)).alias("on_target"),
    )
    temp_col = unused_column_name(documents)
    return add_fields(
        scheduled_df.select("row.*", schedule_struct.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def to_integer_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Convert positive weights to proportional integers, accurate to 24 decimal places and sorted by source name."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Give weights that are all finite and none negative")
    names = sorted(
        (name for name in weights if weights[name]),
        key=lambda name: (name is not None, name),
    )
    exact_weights = [Fraction(float(weights[name])) for name in names]
    min_weight = min(exact_weights, default=1)
    total = sum(exact_weights)
    ratios, scale = [], 1
    for weight in exact_weights:
        ratios.append((weight / min_weight).limit_denominator(_SIMPLE_DENOMINATOR))
        scale = math.lcm(scale, ratios[-1].denominator)
        if (
            abs(ratios[-1] * min_weight / weight - 1) > _FLOAT_ERROR
            or 2 * scale * total / min_weight > MAX_PERIOD
        ):
            return {
                name: math.ceil(w / total * (MAX_PERIOD - len(names)))
                for name, w in zip(names, exact_weights)
            }
    return {name: int(ratio * scale) for name, ratio in zip(names, ratios)}


def _with_offsets(df: DataFrame, row_counts: list[int]) -> DataFrame:
    """Add `offset`, the cumulative size of all preceding rows in the same stream.

    The `draw` hash is uniform, so equal-width ranges split a stream of any length into buckets of predictable size.
    The running sum is windowed per bucket, then added to the total of the preceding buckets.
    """
    spark = df.sparkSession
    rows_per_bucket = min(
        get_task_rows(spark), 1 + sum(row_counts) // (8 * get_shuffle_partitions(spark))
    )
    bucket_counts = [1 + count // rows_per_bucket for count in row_counts]
    widths_df = build_stream_table(
        spark, "width bigint", [2**_DRAW_BITS // n + 1 for n in bucket_counts], first=0
    )
    df = df.join(broadcast_if_small(widths_df, len(bucket_counts)), "stream")
    df = df.withColumn("bucket", div(col("draw"), col("width"))).drop("width")

    def sum_preceding_sizes(keys: list[str], *order_by: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    sizes_df = df.groupBy("stream", "bucket").agg(F.sum("size").alias("size"))
    bucket_offsets_df = sizes_df.select(
        "stream", "bucket", sum_preceding_sizes(["stream"], "bucket").alias("carried")
    )
    local_offsets_df = df.withColumn(
        "offset", sum_preceding_sizes(["stream", "bucket"], "draw", "tie")
    )
    joined_df = local_offsets_df.join(
        broadcast_if_small(bucket_offsets_df, sum(bucket_counts)), ["stream", "bucket"]
    )
    return joined_df.withColumn("offset", col("offset") + col("carried"))
