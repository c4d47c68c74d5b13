"""Distributed Pfair scheduling for arbitrary lengths and weights, using only built-in Spark functions.

For a stream of weight w, turn j (zero-based) is released at slot floor(j / w) and must run before slot
ceil((j + 1) / w). Released turns are scheduled earliest deadline first (EDF). This meets every deadline,
so after any t slots, the allocation of each stream with turns remaining differs from w * t by less than one
(Baruah, Cohen, Plaxton and Varvel, 1996).

No task scans all slots sequentially. Higher-priority turns never wait for lower-priority ones, and the *set* of
slots occupied by a group of turns is independent of their order: it follows from a running total of releases
minus slots. Turns are therefore partitioned by priority, each partition is assigned the slots it occupies, and
partitions are split recursively down to single turns. Total work is O(turns * log(streams)).
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    row_number,
)

from backshop.operators.keyed import union_by_name
from backshop.operators.running import highest, rank_from_zero, with_running_aggregates
from backshop.plans.lineage import scratch_table

# Limits on the sum of shares and on turns per stream, chosen so that their product fits in a decimal.
MAX_PERIOD, MAX_TURNS = 10**24, 10**12 - 1
MAX_SLOT = 2**63 - 1

_PARTS = 16
# Minimum frame capacity per stream, so that few turns cross a frame boundary.
_TURNS_PER_STREAM = 8
_TURN_COLUMNS = ["stream", "turn", "release", "deadline"]


def schedule(
    spark: SparkSession,
    shares: Sequence[int],
    turn_counts: Sequence[int],
    frame_turns: int = 4_096,
) -> DataFrame:
    """Compute the `release`, `deadline` and `slot` for every `turn` of each `stream` (numbered from 1).

    Deadline ties go to the lower stream ID, and a slot stays idle if no turn is pending. Each window partition
    holds about `frame_turns` turns, or a few per stream if that is larger. This setting does not affect the result.
    """
    if sum(shares) > MAX_PERIOD or max(turn_counts, default=0) > MAX_TURNS:
        raise ValueError(
            f"Shares may add up to {MAX_PERIOD}, and a stream may have {MAX_TURNS} turns"
        )
    num_streams = max(len(shares), 1)
    capacity = max(frame_turns, _TURNS_PER_STREAM * num_streams)

    def schedule_frames(
        pending_df: DataFrame, slots_df: DataFrame, count: int, frame_length: int
    ) -> DataFrame:
        """Assign turns to slots by *frame*: the turns whose deadlines fall in a range of `frame_length` slots.

        Each frame first reserves the slots occupied by its locally released turns. Cross-frame turns (at most one
        per stream and frame) are scheduled recursively into the remaining slots using longer frames, and their
        slots are then added to the frame in which they are due.
        """
        frame_span = lit(min(frame_length, MAX_SLOT) if count > capacity else MAX_SLOT)
        deadline_frame = div(col("deadline") - 1, frame_span).alias("frame")
        pending_df = pending_df.select(*_TURN_COLUMNS, deadline_frame)
        slots_df = slots_df.select("slot", div(col("slot"), frame_span).alias("frame"))
        if count > capacity:
            is_local = div(col("release"), frame_span) == col("frame")
            occupancy_df = _with_misses(
                union_by_name(pending_df.where(is_local), slots_df), "frame", ["true"]
            )
            occupancy_df = scratch_table(
                occupancy_df.where("slot IS NOT NULL").select("slot", "frame", "misses")
            )
            cross_frame_df = pending_df.where(~is_local)
            assigned_df = schedule_frames(
                cross_frame_df,
                occupancy_df.where("misses > 0"),
                cross_frame_df.count(),
                frame_length * (capacity // num_streams),
            )
            slots_df = (
                occupancy_df.where("misses = 0")
                .select("slot", "frame")
                .union(assigned_df.select("slot", deadline_frame))
            )
        return scratch_table(_assign_slots(pending_df, slots_df, min(count, capacity)))

    windows_df = scratch_table(
        _build_turn_windows(spark, shares, turn_counts, capacity).withColumn(
            "queue", lit(0)
        )
    )
    return schedule_frames(
        windows_df,
        _find_busy_slots(windows_df, sum(turn_counts)),
        sum(turn_counts),
        capacity - num_streams,
    )


def build_stream_table(
    spark: SparkSession, fields: str, *columns: Sequence, first: int = 1
) -> DataFrame:
    """Build a DataFrame with a `stream` ID and the given fields, from one sequence of values per field.

    The data is embedded as a single JSON literal, so reading it needs no Python worker.
    """
    column_names = ["stream", *(field.split()[0] for field in fields.split(", "))]
    rows = [
        dict(zip(column_names, (stream, *values)))
        for stream, values in enumerate(zip(*columns), first)
    ]
    parsed = from_json(
        lit(json.dumps(rows)),
        f"array<struct<stream int, {fields}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def div(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without losing precision on large values."""
    return call_function("div", dividend, divisor)


def _build_turn_windows(
    spark: SparkSession,
    shares: Sequence[int],
    turn_counts: Sequence[int],
    chunk_size: int,
) -> DataFrame:
    """Generate each turn with its release and deadline. Long streams are chunked to spread them across tasks."""
    streams_df = build_stream_table(
        spark, "share decimal(25,0), turns bigint", shares, turn_counts
    ).where("turns > 0")
    chunks_df = streams_df.selectExpr(
        "*", f"explode(sequence(0L, turns - 1, {chunk_size}L)) AS start"
    )
    turns_df = chunks_df.repartition("stream", "start").selectExpr(
        "stream",
        "share",
        f"explode(sequence(start, least(start + {chunk_size}, turns) - 1)) AS turn",
    )
    return turns_df.selectExpr(
        "stream",
        "turn",
        f"CAST(turn AS decimal(12,0)) * {sum(shares)}BD div share AS release",
        f"(CAST(turn + 1 AS decimal(12,0)) * {sum(shares)}BD - 1) div share + 1 AS deadline",
    )


def _find_busy_slots(windows_df: DataFrame, count: int) -> DataFrame:
    """Return the occupied slots, which are the same as under FIFO scheduling by release time."""
    ranked_df = with_running_aggregates(
        windows_df, ["queue"], ["release", "stream"], count, ahead=rank_from_zero()
    )
    offsets_df = with_running_aggregates(
        ranked_df,
        ["queue"],
        ["ahead"],
        count,
        empty=highest(col("release") - col("ahead")),
    )
    return offsets_df.selectExpr("ahead + empty AS slot")


def _assign_slots(
    turns_df: DataFrame, slots_df: DataFrame, max_frame_size: int
) -> DataFrame:
    """Assign a slot to each turn using a single shuffle.

    Each `frame` must have equally many slots and turns, and at most `max_frame_size` of each.
    """
    priority_window = Window.partitionBy("frame").orderBy(
        asc_nulls_last("deadline"), "stream"
    )
    events_df = union_by_name(turns_df, slots_df).withColumns(
        {"rank": row_number().over(priority_window) - 1, "part": lit(0)}
    )
    # Each `part` is identified by the rank of its highest-priority turn.
    part_sizes = [1]
    while part_sizes[-1] * _PARTS < max_frame_size:
        part_sizes.append(part_sizes[-1] * _PARTS)
    for size in reversed(part_sizes):
        rank_conditions = [
            f"rank < part + {boundary}"
            for boundary in range(size, min(size * _PARTS, max_frame_size), size)
        ]
        part = expr(f"if(slot IS NULL, rank - rank % {size}, part + misses * {size})")
        events_df = (
            _with_misses(events_df, "frame, part", rank_conditions)
            .withColumn("part", part)
            .drop("misses")
        )
    assignments_df = events_df.groupBy("frame", "part").agg(
        *(F.max(name).alias(name) for name in (*_TURN_COLUMNS, "slot"))
    )
    return assignments_df.drop("frame", "part")


def _with_misses(
    events_df: DataFrame, partition_keys: str, conditions: list[str]
) -> DataFrame:
    """Add `misses` to a union of turns and slots: per slot, the number of conditions whose turns leave it idle.

    A slot is idle when the running balance of matching releases minus slots reaches a new minimum.
    """
    window_prefix = f"PARTITION BY {partition_keys} ORDER BY moment, slot NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    deltas = [f"if(slot IS NULL, int({condition}), -1)" for condition in conditions]
    balances = [
        f"sum({delta}) OVER ({window_prefix} CURRENT ROW) AS balance_{i}"
        for i, delta in enumerate(deltas)
    ]
    idle_flags = [
        f"int(balance_{i} < least(0, min(balance_{i}) OVER ({window_prefix} 1 PRECEDING)))"
        for i in range(len(deltas))
    ]
    timeline_df = events_df.withColumn("moment", coalesce("slot", "release"))
    return timeline_df.selectExpr("*", *balances).selectExpr(
        *events_df.columns, f"{' + '.join(idle_flags) or 0} AS misses"
    )
