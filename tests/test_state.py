"""Tests for keyed streaming state: per-batch state lookups and write amplification."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backshop.inventory.streams import reservation_stream
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.streaming.runner import TriggerConfig, run_stream
from backshop.streaming.tables import StateTable, track_min_seq_rows, run_with_tables
from tests.support import add_rows, assert_same_rows, frame, collect_rows

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def test_each_batch_reads_latest_state_for_its_keys_even_after_crash(tight, tmp_path):
    rng = random.Random(0)
    expected = Counter({"0": 7, "unused": 1})
    observed_states = []
    counters = StateTable(
        "counters",
        ["order_id"],
        frame(tight, expected.items(), "order_id string, count bigint"),
    )
    batches = [[str(rng.randrange(6)) for _ in range(size)] for size in (3, 20, 1, 4)]
    for keys in batches:
        input_dir = add_rows(
            tmp_path / "in", topic_events=[{"order_id": key} for key in keys]
        )

    def process_batch(batch_df, commit, state_df):
        counters.upsert(
            commit,
            batch_df.groupBy("order_id")
            .count()
            .union(state_df)
            .groupBy("order_id")
            .sum()
            .toDF(*columns),
        )
        observed_states.append(dict(collect_rows(state_df)))
        assert len(observed_states) != 3, "stopped on purpose"

    def run_query():
        source_df = (
            Inputs(tight, input_dir).stream("topic_events", 1).select("order_id")
        )
        run_with_tables(
            source_df,
            process_batch,
            Output(tight, tmp_path / "out"),
            None,
            ONE_FILE_PER_BATCH,
            counters,
        )

    columns = counters.opening.columns
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_query()
    run_query()
    assert observed_states.pop(2) == observed_states[2]
    for keys, state in zip(batches, observed_states, strict=True):
        assert state == {key: expected[key] for key in keys if key in expected}
        expected.update(keys)
    Output(tight, tmp_path / "out").export(tmp_path / "whole")
    assert_same_rows(
        collect_rows(tight.read.parquet(str(tmp_path / "whole" / "counters.parquet"))),
        expected.items(),
    )


def test_write_volume_scales_with_batch_size_not_state_size(tight, tmp_path):
    def measure_writes():
        files = [
            file
            for file in (tmp_path / "out").rglob("*")
            if file.suffix in (".parquet", ".changelog")
        ]
        parquet_rows = sum(
            pq.read_metadata(file).num_rows
            for file in files
            if file.suffix == ".parquet"
        )
        return parquet_rows, sum(
            file.stat().st_size for file in files if file.suffix == ".changelog"
        )

    input_dir = add_rows(tmp_path / "in")
    columns = ("string(id) order_id", "string(id) product_id", "5 quantity")
    for name, row_count in {
        "reservations": 2_000_000,
        "inventory_items": 20_000,
    }.items():
        seed_df = tight.range(row_count).selectExpr(
            *columns, "0 reserved", "0L version", "'RESERVED' status"
        )
        seed_df.write.mode("append").parquet(f"{input_dir}/{name}.parquet")
    reservation_stream(tight, input_dir, tmp_path / "out")
    rows_before, bytes_before = measure_writes()

    order = {"topic": "order.created", "user_id": "u", "quantity": 1}
    orders = [
        order | {"seq": n, "order_id": str(40_000 * n), "product_id": str(199 * n)}
        for n in range(100)
    ]
    results_df = reservation_stream(
        tight, add_rows(input_dir, topic_events=orders), tmp_path / "out"
    )
    assert Counter(collect_rows(results_df, "reason")) == {
        ("",): 50,
        ("duplicate - already reserved",): 50,
    }
    rows_after, bytes_after = measure_writes()
    assert (
        rows_after - rows_before == 300
        and 0 < bytes_after - bytes_before < bytes_before / 1_000
    )


def test_min_seq_is_emitted_only_for_new_key_or_lower_seq(tight, tmp_path):
    for seqs in ([8, 5, 7], [9], [2]):
        input_dir = add_rows(
            tmp_path / "in",
            topic_events=[{"order_id": "o", "seq": seq} for seq in seqs],
        )
    min_seq_df = track_min_seq_rows(
        Inputs(tight, input_dir).stream("topic_events", 1), ["order_id"]
    )
    output = Output(tight)
    run_stream(
        min_seq_df,
        lambda batch_df, commit: commit.append("lowest", batch_df),
        output,
        None,
        ONE_FILE_PER_BATCH,
    )
    assert sorted(collect_rows(output.read("lowest"), "seq", "is_first")) == [
        (2, False),
        (5, True),
    ]
