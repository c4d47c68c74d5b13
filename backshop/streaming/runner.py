"""Run batch operators on streaming micro-batches, with one output commit per batch."""

from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from backshop.operators.keyed import union_by_name
from backshop.plans.lineage import materialize
from backshop.plans.session import apply_defaults
from backshop.sources.inputs import empty_table
from backshop.sources.outputs import Output

STATE_DEFAULTS = {
    # Keys are never evicted, so keep state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the changed state rows for each batch instead of whole RocksDB files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise a union would run two stateful operators in one task, which their state stores do not support.
    "spark.sql.unionOutputPartitioning": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    With an `interval` such as "30 seconds", the query runs until stopped; without one, it processes
    the available input and returns. `files_per_batch` splits a backlog into multiple micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None


CATCH_UP = TriggerConfig()


def run_stream(
    source: DataFrame,
    process_batch: Callable[..., None],
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
    *side_streams: DataFrame,
    output_mode: str = "update",
    feeds_itself: bool = False,
) -> None:
    """Call `process_batch(batch, commit)` for each micro-batch of `source`, with exactly-once semantics.

    `side_streams`, such as aggregates of the source, run in the same micro-batches and are passed to
    `process_batch` as extra arguments. Set `feeds_itself` if they read what it writes. The batch ID is
    committed with each batch's writes, so a batch replayed after a restart is detected and not written again.
    """
    spark = output.spark
    streams = {
        f"stream_{index}": df for index, df in enumerate((source, *side_streams))
    }
    packed_df = union_by_name(
        *(df.select(struct("*").alias(name)) for name, df in streams.items())
    )
    empty_df = empty_table(spark, packed_df.schema)

    def unpack_streams(df: DataFrame) -> list[DataFrame]:
        return [df.where(isnotnull(name)).select(f"{name}.*") for name in streams]

    def on_batch(df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if output.position.get("query_id", query_id) != query_id:
            raise ValueError(f"{output.path} was written under another checkpoint")
        # Materialize replayed batches too, because stateful operators must process them. The union moves the
        # batch from the streaming session, where adaptive query execution is disabled, to the job's session.
        batch, *side_batches = unpack_streams(empty_df.union(materialize(df)))
        last_batch_id = output.position.get("batch_id")
        if (
            last_batch_id is None
            or batch_id > last_batch_id
            and not (feeds_itself and batch.isEmpty())
        ):
            with output.commit() as commit:
                commit.position.update(query_id=query_id, batch_id=batch_id)
                process_batch(batch, commit, *side_batches)

    writer = packed_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    run_query(spark, writer, output.path, checkpoint_dir, pace, until_idle=feeds_itself)

    if "batch_id" not in output.position:
        # No input has arrived yet. Process an empty batch so the tables exist for downstream readers.
        batch, *side_batches = unpack_streams(empty_df)
        with output.commit() as commit:
            commit.position.update(batch_id=-1)
            process_batch(batch, commit, *side_batches)


def run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
    until_idle: bool = False,
) -> None:
    """Run the query that writes to `output_dir`. In catch-up mode, `until_idle` polls for files before each batch."""
    apply_defaults(spark, STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has a state store, and Spark's default of 200 is far too many for one machine.
        apply_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    is_polling = until_idle and not pace.interval
    interval = "0 seconds" if is_polling else pace.interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = str(checkpoint_dir or f"{output_dir}/_checkpoint")
    query = (
        writer.queryName(f"{output_dir}/")
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        if is_polling:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


class StreamPipeline:
    """A group of streams that write under one `root` directory and read each other's output.

    Each stream has its own checkpoint, so it can be stopped and resumed independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        checkpoint_root: str | None = None,
        pace: TriggerConfig = CATCH_UP,
    ):
        self.spark = spark
        self.root = Output(spark, root).path
        self.pace = pace
        self._checkpoints = checkpoint_root

    def folder(self, name: str = "") -> str:
        """Return a stream's output directory. One stream may be unnamed and write directly to the root."""
        return f"{self.root}/{name}".rstrip("/")

    def output(self, name: str = "") -> Output:
        """Return a stream's committed output."""
        return Output(self.spark, self.folder(name))

    def checkpoint(self, name: str = "") -> str | None:
        """Return a stream's checkpoint directory, or None to use the default inside its output directory."""
        return self._checkpoints and f"{self._checkpoints}/{name or 'main'}"

    def place(self, name: str = "") -> tuple[Output, str | None, TriggerConfig]:
        """Return the output, checkpoint directory and trigger config for a stream."""
        return self.output(name), self.checkpoint(name), self.pace

    def run(self, *streams: Callable[[], None]) -> None:
        """Run the streams. Catch-up mode is sequential, so list a stream twice if it needs a later one's responses.

        With a trigger interval, they run concurrently until one stops or fails, which stops the rest.
        """
        if not self.pace.interval:
            for stream in streams:
                stream()
            return
        with ThreadPoolExecutor(len(streams)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(stream))
                for stream in dict.fromkeys(streams)
            ]
            try:
                wait(futures, return_when=FIRST_COMPLETED)
            finally:
                while wait(futures, timeout=1).not_done:
                    for query in self.spark.streams.active:
                        if (query.name or "").startswith(f"{self.root}/"):
                            query.stop()
        for future in futures:
            future.result()
