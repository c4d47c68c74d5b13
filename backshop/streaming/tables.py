"""Keyed tables for streaming lookups and upserts, backed by Spark's state store.

A stream appends changed rows to the table's changelog and reads that changelog back as an additional source. An
update-mode aggregation keeps the latest row per key and emits it when a batch looks up that key. Batch cost
therefore scales with the batch's keys rather than table size, and hot keys are pre-aggregated before the shuffle.

Business logic runs afterwards as batch operators. Unlike a per-key stateful function, these can distribute
a hot product across many tasks and handle cross-key dependencies, such as an order with two products.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from backshop.operators.keyed import union_by_name
from backshop.sources.outputs import BATCH, TEXT_OPTIONS, Commit, Output
from backshop.streaming.runner import TriggerConfig, run_stream


@dataclass(frozen=True)
class StateTable:
    """A table with one row per key, initialized from `opening`.

    If `insert_only` is set, the changelog is the table itself and the state store holds only the keys.
    `asked_by` is a SQL predicate that selects which batch rows look up their keys in this table.
    """

    name: str
    keys: Sequence[str]
    opening: DataFrame
    insert_only: bool = False
    asked_by: str = "true"

    def upsert(self, commit: Commit, df: DataFrame) -> None:
        """Insert or replace rows by key. `df` must have at most one row per key."""
        typed_df = df.select(
            *(col(name).cast(dtype) for name, dtype in self.opening.dtypes)
        )
        commit.append(self.name, typed_df, keys=() if self.insert_only else self.keys)


def initialize_tables(output: Output, *tables: StateTable) -> None:
    """Write the initial rows of each table that has no changelog yet."""
    if missing_tables := [table for table in tables if table.name not in output.tables]:
        with output.commit() as commit:
            for table in missing_tables:
                table.upsert(commit, table.opening)


def run_with_tables(
    source: DataFrame,
    process_batch: Callable[..., None],
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
    *tables: StateTable,
    asking: DataFrame | None = None,
) -> None:
    """Like `run_stream`, but also pass `process_batch` each table's rows that match the batch's keys.

    Lookup keys come from `source` or, if given, from `asking`, another stream over the same input.
    """

    def process_with_state(
        batch: DataFrame, commit: Commit, state_df: DataFrame
    ) -> None:
        process_batch(
            batch,
            commit,
            *(
                state_df.where(isnotnull(table.name)).select(f"{table.name}.*")
                for table in tables
            ),
        )

    initialize_tables(output, *tables)
    state_df = _lookup_state_rows(asking or source, output, tables)
    run_stream(
        source,
        process_with_state,
        output,
        checkpoint_dir,
        pace,
        state_df,
        feeds_itself=True,
    )


def track_min_seq_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the row with the lowest `seq` per key whenever it changes; `is_first` flags a key's first emission.

    `dropDuplicates` would keep an arbitrary row within a batch. This also pre-aggregates before the shuffle.
    """
    timestamped_df = df.select(
        *keys, "seq", struct("*").alias("row"), current_timestamp().alias("batch_time")
    )
    min_seq_df = timestamped_df.groupBy(*keys).agg(
        min_by(struct("row", "batch_time"), "seq").alias("lowest"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_first"),
    )
    return min_seq_df.where(col("lowest.batch_time") == current_timestamp()).select(
        "lowest.row.*", "is_first"
    )


def _lookup_state_rows(
    asking: DataFrame, output: Output, tables: Sequence[StateTable]
) -> DataFrame:
    """Return a stream of the state rows matching each batch's lookup keys, with one struct column per table."""

    def build_state_key(table: StateTable) -> Column:
        return concat(
            lit(table.name), to_json(struct(*table.keys), TEXT_OPTIONS)
        ).alias("key")

    def read_changelog(table: StateTable) -> DataFrame:
        state_cols = table.keys if table.insert_only else table.opening.columns
        # Make the struct nullable, or the state schema would differ in a batch with only changelog rows.
        row = when(isnotnull(BATCH), struct(*state_cols))
        return output.follow(table.name).select(
            build_state_key(table), BATCH, row.alias(table.name)
        )

    # In a streaming query this is the batch timestamp, which stays the same on replay.
    batch_time = current_timestamp()
    lookup_keys = array(
        *(when(expr(table.asked_by), build_state_key(table)) for table in tables)
    )
    lookups = asking.select(
        explode(lookup_keys).alias("key"), batch_time.alias("asked_at")
    ).where("key IS NOT NULL")
    latest = max_by(struct(*(table.name for table in tables)), BATCH).alias("latest")
    state_df = (
        union_by_name(lookups, *map(read_changelog, tables))
        .groupBy("key")
        .agg(latest, F.max("asked_at").alias("asked_at"))
    )
    return state_df.where((col("asked_at") >= batch_time) & isnotnull("latest")).select(
        "latest.*"
    )
