"""Minimum-cost repair of chat logs so that roles alternate, with an audit trail of every edit.

Spark sorts the turns, detects defects and applies the edits; `turn_edits` receives one symbol per turn and
no text. A conversation takes one shuffle unless it is too long for one row. In that case it is split into
chunks, numbered by the `piece` column, that are solved in parallel. Only a cost matrix and a state per
chunk are processed sequentially.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    get,
    greatest,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from backshop.llm import turn_edits
from backshop.llm.tasks import TEXT_DEFAULTS
from backshop.llm.turn_edits import (
    START_STATE,
    SYMBOLS,
    EditCosts,
    find_min_cost_steps,
    closing_costs,
)
from backshop.operators.keyed import aggregate_by_key
from backshop.operators.running import latest, rank_from_zero, with_running_aggregates
from backshop.plans.lineage import materialize, scratch_table
from backshop.plans.session import apply_defaults, broadcast_if_small

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_NEW_ROLES = {"u": "user", "a": "assistant"}

_SORT_COLUMNS = ("turn", "role", "text")
_CHUNK_KEY = ["conversation", "piece"]
_PLAN_SCHEMA = "audit string, cost bigint, kept array<struct<place: int, role: string>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    piece_turns: int = 2_000,
    key: str = "conv_id",
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user/assistant pairs, or delete all its turns.

    `turns` has the columns `key`, turn, role and text; others are ignored. The result has one row per chunk of
    up to `piece_turns` turns: the chunk number (`piece`), whether it is the `whole` conversation, its repaired
    `messages` (role, text and original turn number), its `audit` string and its `COUNT_COLUMNS` subtotals.

    Turns are sorted by number, nulls first, with ties broken by role and text. Roles are identified by their
    first letter, and a null role or text is treated as empty. Each turn gets the first defect that applies:
    *blank*, *duplicate* (same role and text as an earlier turn, including duplicate rows), or *truncated* (ends
    mid-sentence). Blank and duplicate turns are always deleted. `gaps` counts missing turn numbers, and `illegal`
    counts invalid role transitions between adjacent turns. Texts are preserved in full regardless of length,
    rows with a null key form one conversation, and empty input gives empty output.
    """
    if piece_turns < 1 or min(costs) < 0 or not costs.insert:
        raise ValueError(
            "A piece needs a turn, no cost may be negative, and insertions cannot be free"
        )
    apply_defaults(turns.sparkSession, TEXT_DEFAULTS)
    normalized = turns.select(
        struct(col(key).alias("id")).alias("conversation"),
        col("turn").cast("bigint"),
        *(
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    turn_counts = aggregate_by_key(normalized, ["conversation"], turns=F.count("*"))
    long_conversations = materialize(
        turn_counts.where(col("turns") > piece_turns).select("conversation")
    )
    if num_long := long_conversations.count():
        long_conversations = broadcast_if_small(long_conversations, num_long)
        short_df, long_df = (
            normalized.join(long_conversations, "conversation", how)
            for how in ("left_anti", "left_semi")
        )
        chunks = _build_single_chunks(short_df, costs).unionByName(
            _build_linked_chunks(long_df, costs, piece_turns)
        )
    else:
        chunks = _build_single_chunks(normalized, costs)

    def build_message(planned_turn: Column) -> Column:
        original = get("turns", planned_turn.place)
        role = coalesce(planned_turn.role, original.role)
        text = coalesce(original.text, lit(""))
        return struct(
            role.alias("role"), text.alias("text"), original.turn.alias("turn")
        )

    plan = _apply_chunk_udf(
        partial(_plan_repair, costs),
        _PLAN_SCHEMA,
        "symbols",
        "state",
        "ahead",
        "is_last",
    )
    return chunks.withColumn("plan", plan).select(
        col("conversation.id").alias(key),
        "piece",
        "whole",
        transform("plan.kept", build_message).alias("messages"),
        *COUNT_COLUMNS[:-1],
        "plan.cost",
        "plan.audit",
    )


def explode_repaired_turns(chunks: DataFrame, key: str = "conv_id") -> DataFrame:
    """Explode repaired conversations into one row per turn, numbered from 0. `old_turn` is null for inserted turns."""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    single_chunks = chunks.where("whole").withColumn("first", lit(0))
    linked_chunks = chunks.where("NOT whole").withColumn("conversation", struct(key))
    offsets = linked_chunks.select(
        *_CHUNK_KEY,
        coalesce(F.sum(size("messages")).over(preceding_window), lit(0)).alias("first"),
    )
    with_offsets = single_chunks.unionByName(
        linked_chunks.join(offsets, _CHUNK_KEY).drop("conversation")
    )
    return with_offsets.select(key, "first", posexplode("messages")).select(
        key,
        expr("first + pos AS turn"),
        "col.role",
        "col.text",
        col("col.turn").alias("old_turn"),
    )


def build_repair_report(chunks: DataFrame, key: str = "conv_id") -> DataFrame:
    """Return one row per conversation with `COUNT_COLUMNS`, `audit` and the `repaired_sha256` of its `role:text` lines.

    Partial digests cannot be merged, so the chunks of a long conversation are hashed sequentially.
    """
    lines = transform(
        "messages", lambda message: concat(message.role, lit(":"), message.text)
    )
    transcripts = chunks.withColumn(
        "transcript", array_join(lines, "\n").cast("binary")
    )
    single_chunks = transcripts.where("whole").select(
        key, *COUNT_COLUMNS, "audit", sha2("transcript", 256).alias("repaired_sha256")
    )
    linked_chunks = (
        transcripts.where("NOT whole")
        .drop("messages")
        .repartition(key)
        .sortWithinPartitions(key, "piece")
    )
    return single_chunks.union(
        linked_chunks.mapInArrow(
            partial(_merge_chunks, key, to_arrow_schema(single_chunks.schema)),
            single_chunks.schema,
        )
    )


def _build_single_chunks(turns: DataFrame, costs: EditCosts) -> DataFrame:
    """Build one chunk per short conversation. Both windows and the aggregation share a single shuffle."""
    turn_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    dedup_key = ["conversation", "role", "text"]
    ranked = turns.withColumns(
        {
            "place": row_number().over(turn_window),
            "previous": lag(_turn_summary()).over(turn_window),
        }
    )
    annotated = ranked.withColumns(
        {
            "first_place": F.min("place").over(Window.partitionBy(dedup_key)),
            "piece": lit(0),
        }
    )
    boundary_values = {
        "whole": True,
        "is_last": True,
        "state": START_STATE,
        "ahead": list(map(float, closing_costs(costs))),
    }
    return _aggregate_chunks(annotated).withColumns(
        {name: lit(value) for name, value in boundary_values.items()}
    )


def _build_linked_chunks(
    turns: DataFrame, costs: EditCosts, piece_turns: int
) -> DataFrame:
    """Split long conversations into chunks, each with its remaining costs (`ahead`) and optimal entry `state`."""
    turns = scratch_table(turns.withColumn("copy", monotonically_increasing_id()))
    running_aggs = {
        "place": rank_from_zero(),
        "previous": latest(_turn_summary(), before=True),
    }
    ranked = with_running_aggregates(
        turns, ["conversation"], [*_SORT_COLUMNS, "copy"], **running_aggs
    ).withColumn("digest", sha2("text", 256))
    ranked = scratch_table(ranked)
    dedup_key = ["conversation", "role", "digest"]
    annotated = ranked.join(
        aggregate_by_key(ranked, dedup_key, first_place=F.min("place")), dedup_key
    )
    chunks = scratch_table(
        _aggregate_chunks(
            annotated.withColumn("piece", expr(f"place div {piece_turns}"))
        )
    )

    cost_matrix = _apply_chunk_udf(
        partial(turn_edits.transition, costs=costs), "array<array<double>>", "symbols"
    )
    remaining_costs = _carry(
        chunks,
        cost_matrix,
        turn_edits.before,
        closing_costs(costs),
        "array<double>",
        desc("piece"),
    )
    remaining_costs = materialize(remaining_costs.toDF(*_CHUNK_KEY, "ahead", "is_last"))
    exit_states = _apply_chunk_udf(
        partial(_compute_exit_states, costs), "array<int>", "symbols", "ahead"
    )
    entry_states = _carry(
        chunks.join(remaining_costs, _CHUNK_KEY),
        exit_states,
        list.__getitem__,
        START_STATE,
        "int",
        asc("piece"),
    )
    boundaries = remaining_costs.join(
        entry_states.selectExpr(*_CHUNK_KEY, "carried AS state"), _CHUNK_KEY
    )
    return chunks.join(boundaries, _CHUNK_KEY).withColumn("whole", lit(False))


def _turn_summary() -> Column:
    return struct("turn", substring("role", 1, 1).alias("initial"))


def _aggregate_chunks(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per chunk with its sorted `turns`, their `symbols` and the defect counts."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    role_initial = _turn_summary().initial
    defect = (
        when(last_char == "", "blank")
        .when(col("first_place") < col("place"), "duplicate")
        .when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )
    turn_status = (
        when(isnull("fault"), turn_edits.SOUND)
        .when(col("fault") == "truncated", turn_edits.TRUNCATED)
        .otherwise(turn_edits.UNUSABLE)
    )
    symbol = get(
        lit(list(SYMBOLS)),
        (3 * array_position(lit(list("sua")), role_initial) + turn_status).cast("int"),
    )
    gap_size = greatest(try_subtract("turn", "previous.turn") - 1, lit(0))
    grouped = turns.withColumn("fault", defect).groupBy(
        "conversation", col("piece").cast("bigint").alias("piece")
    )
    chunks = grouped.agg(
        sort_array(
            collect_list(
                struct(
                    "place",
                    symbol.alias("symbol"),
                    struct(*_SORT_COLUMNS).alias("turn"),
                )
            )
        ),
        try_sum(gap_size),
        *(count_if(col("fault") == name) for name in DEFECT_TYPES),
        count_if(
            ~concat("previous.initial", role_initial).isin(*_VALID_ROLE_TRANSITIONS)
        ),
    ).toDF(*_CHUNK_KEY, "turns", *COUNT_COLUMNS[:-1])
    return chunks.withColumns(
        {"symbols": array_join("turns.symbol", ""), "turns": col("turns.turn")}
    )


def _apply_chunk_udf(compute: Callable, type_ddl: str, *columns: str) -> Column:
    return_type = DataType.fromDDL(type_ddl)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compute, *(values.to_pylist() for values in arrays))), arrow_type
        )

    return arrow_udf(process_batch, return_type)(*columns)


def _plan_repair(
    costs: EditCosts, symbols: str, state: int, ahead: list[float], is_last: bool
) -> tuple:
    """Return a chunk's audit string, its cost, and each output turn's original position and new role, if any."""
    steps, state = find_min_cost_steps(symbols, state, tuple(ahead), costs)
    steps += turn_edits.closing_steps(state) if is_last else ""
    positions = iter(range(len(symbols)))
    source_positions = [None if step in "UA" else next(positions) for step in steps]
    planned_turns = [
        (pos, _NEW_ROLES.get(step.lower()))
        for step, pos in zip(steps, source_positions)
        if step != "D"
    ]
    num_truncated = sum(
        SYMBOLS.index(symbols[pos]) % 3 == turn_edits.TRUNCATED
        for pos, _ in planned_turns
        if pos is not None
    )
    audit = turn_edits.to_audit_string(steps)
    return (
        audit,
        sum(
            cost * count
            for cost, count in zip(costs, [*map(audit.count, "RDI"), num_truncated])
        ),
        planned_turns,
    )


def _compute_exit_states(
    costs: EditCosts, symbols: str, ahead: list[float]
) -> list[int]:
    """Return the exit state of a chunk's minimum-cost repair for each possible entry state."""
    return [
        find_min_cost_steps(symbols, state, tuple(ahead), costs)[1]
        for state in range(len(ahead))
    ]


def _carry(
    chunks: DataFrame,
    summary: Column,
    update: Callable,
    initial: Any,
    type_ddl: str,
    order: Column,
) -> DataFrame:
    """Run an exclusive scan per conversation: each chunk receives `carried` and passes on `update(summary, carried)`."""
    schema = chunks.selectExpr(
        *_CHUNK_KEY, f"CAST(NULL AS {type_ddl}) AS carried", "true AS is_first"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, acc = None, initial
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row["is_first"], current_key = (
                    row["conversation"] != current_key,
                    row["conversation"],
                )
                row["carried"] = initial if row["is_first"] else acc
                acc = update(row["summary"], row["carried"])
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    summaries = chunks.select(*_CHUNK_KEY, summary.alias("summary")).repartition(
        "conversation"
    )
    return summaries.sortWithinPartitions("conversation", order).mapInArrow(
        scan_partition, schema
    )


def _merge_chunks(
    key: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conversation, chunks in groupby(rows, itemgetter(key)):
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for chunk in chunks:
            counts = {
                name: count + (chunk[name] or 0) for name, count in counts.items()
            }
            audits.append(chunk["audit"])
            if chunk["transcript"]:
                digest.update(separator + chunk["transcript"])
                separator = b"\n"
        report = {
            key: conversation,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([report], schema)
