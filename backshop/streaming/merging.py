"""Merge sources that arrive at different rates into a single stream ordered by `seq`."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, floor, greatest, lit

from backshop.functions.logic import is_true
from backshop.operators.keyed import union_by_name
from backshop.sources.outputs import Commit, Output, read_log_stream
from backshop.streaming.runner import StreamPipeline, run_stream

_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class OrderedMerge:
    """A pipeline stage that appends rows matching the `wanted` filter to the `merged` log, tagged with their `source`.

    No row is emitted before one with a lower `seq`. Rows ahead of the slowest source's watermark are written
    once to the `held_back` log and stay buffered there, across runs, until every source catches up. An idle topic
    would block the others, so `publishers` maps it to its upstream stream, whose progress advances its watermark.
    """

    flow: StreamPipeline
    name: str
    sources: Mapping[str, DataFrame]
    wanted: str = "true"
    publishers: Mapping[str, str] = field(default_factory=dict)

    def run(self, end_of_input: bool) -> None:
        """Run the stream, then flush all buffered rows if `end_of_input` is set."""
        run_stream(self._arrivals(), self._release, *self.flow.place(self.name))
        output = self.flow.output(self.name)
        if end_of_input and output.position["waiting"]:
            with output.commit() as commit:
                commit.append(
                    "merged", union_by_name(*_read_buffered_rows(output, _AFTER_ALL))
                )
                commit.position["waiting"] = []

    def follow(self) -> DataFrame:
        """Read the merged log as a stream."""
        return read_log_stream(
            self.flow.spark,
            self.flow.folder(self.name),
            "merged",
            self._arrivals().schema,
        )

    def follow_without_ties(self) -> DataFrame:
        """Stream the merged log, adding a fraction to `seq` to break ties by source order. Undo with `restore_source_seq`."""
        source_rank = array_position(lit(list(self.sources)), col("source")).cast(
            "decimal(2,0)"
        )
        return self.follow().withColumn("seq", col("seq") + source_rank * expr("0.01"))

    def held(self) -> DataFrame | None:
        """Return the rows that are still buffered, or None if nothing is pending."""
        buffered_dfs = _read_buffered_rows(self.flow.output(self.name), _AFTER_ALL)
        return union_by_name(*buffered_dfs) if buffered_dfs else None

    def _arrivals(self) -> DataFrame:
        return union_by_name(
            *(df.withColumn("source", lit(name)) for name, df in self.sources.items())
        )

    def _release(self, batch_df: DataFrame, commit: Commit) -> None:
        seq_ranges = (
            batch_df.groupBy("source")
            .agg(F.min("seq"), F.max("seq"))
            .dropna()
            .collect()
        )
        max_seq_by_source = commit.position.get(
            "seen", dict.fromkeys(self.sources, _BEFORE_ALL)
        )
        max_seq_by_source = max_seq_by_source | {
            name: max(max_seq_by_source[name], max_seq)
            for name, _, max_seq in seq_ranges
        }
        watermark = min(
            self._reach(name, max_seq) for name, max_seq in max_seq_by_source.items()
        )

        filtered_df = batch_df.where(self.wanted)
        is_early = is_true(col("seq") > watermark)
        commit.append(
            "merged",
            union_by_name(
                filtered_df.where(~is_early),
                *_read_buffered_rows(commit.output, watermark)
            ),
        )
        commit.append("held_back", filtered_df.where(is_early))
        pending = [
            *commit.position.get("waiting", []),
            *([commit.number, *seq_range] for seq_range in seq_ranges),
        ]
        pending = [
            [commit_id, name, max(min_seq, watermark + 1), max_seq]
            for commit_id, name, min_seq, max_seq in pending
            if max_seq > watermark
        ]
        commit.position.update(seen=max_seq_by_source, waiting=pending)

    def _reach(self, source: str, max_seq: int) -> int:
        """Return a source's watermark: the `seq` up to which all of its rows have arrived."""
        progress = (
            self.flow.output(self.publishers[source]).position
            if source in self.publishers
            else {}
        )
        return (
            max(max_seq, progress["read_up_to"])
            if progress.get("published_up_to", _AFTER_ALL) <= max_seq
            else max_seq
        )


def record_progress(
    commit: Commit, input_df: DataFrame, published_df: DataFrame
) -> None:
    """Record the highest `seq` a publisher has read and published, for downstream merges that wait on its topic."""
    for key, df in {"read_up_to": input_df, "published_up_to": published_df}.items():
        previous_max_seq = lit(commit.position.get(key, _BEFORE_ALL))
        commit.position[key] = (
            restore_source_seq(df)
            .agg(greatest(F.max("seq"), previous_max_seq))
            .first()[0]
        )


def restore_source_seq(df: DataFrame) -> DataFrame:
    """Restore the original `seq` by removing the fractional tiebreaker."""
    return df.withColumn("seq", floor("seq").cast("bigint"))


def _read_buffered_rows(output: Output, max_seq: int) -> list[DataFrame]:
    """Read buffered rows up to and including `max_seq`, scanning only log partitions with pending rows."""
    return [
        output.read_addition("held_back", commit_id).where(
            (col("source") == name) & col("seq").between(min_seq, max_seq)
        )
        for commit_id, name, min_seq, _ in output.position.get("waiting", [])
        if min_seq <= max_seq
    ]
