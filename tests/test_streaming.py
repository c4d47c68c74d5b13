"""Tests for stream startup, shutdown, continuous execution and ordered merging of two sources."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from backshop.identity.streams import sync_roles_stream
from backshop.notifications.streams import cache_emails_stream
from backshop.orders.streams import order_status_stream
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.streaming.merging import OrderedMerge
from backshop.streaming.runner import (
    CATCH_UP,
    StreamPipeline,
    TriggerConfig,
    run_stream,
)
from backshop.traffic.streams import throttle_stream
from tests.support import add_rows, collect_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def count_batches(
    spark, folder, output_dir, checkpoint_dir=None, pace=CATCH_UP, fail=False
):
    def process_batch(batch_df, commit):
        commit.append("sizes", batch_df.agg(F.count("*").alias("rows"))).result()
        assert not fail, "stopped on purpose"

    output = Output(spark, output_dir)
    run_stream(
        Inputs(spark, folder).stream("topic_events", pace.files_per_batch),
        process_batch,
        output,
        checkpoint_dir,
        pace,
    )
    return sorted(size for (size,) in collect_rows(output.read("sizes")))


def test_failed_batch_is_replayed_without_duplicates(spark, tmp_path):
    input_dir = add_rows(tmp_path / "in", topic_events=[{"seq": 1}])
    add_rows(input_dir, topic_events=[{"seq": 2}, {"seq": 3}])
    single_file_trigger = TriggerConfig(files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        count_batches(
            spark, input_dir, tmp_path / "out", pace=single_file_trigger, fail=True
        )
    assert count_batches(
        spark, input_dir, tmp_path / "out", pace=single_file_trigger
    ) == [1, 2]

    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        count_batches(spark, input_dir, tmp_path / "out", tmp_path / "new-checkpoint")


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "in" / "topic_events.parquet").mkdir(parents=True)
    assert count_batches(spark, tmp_path / "in", tmp_path / "out") == [0]
    add_rows(tmp_path / "in", topic_events=[{"seq": 1}])
    assert count_batches(spark, tmp_path / "in", tmp_path / "out") == [0, 1]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    input_dir = add_rows(tmp_path / "in", topic_events=[{"seq": 1}])

    def wait_for_commits(count):
        deadline = time.monotonic() + 120
        while (
            Output(session, tmp_path / "out").commits < count
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        stream_future = pool.submit(
            count_batches,
            session,
            input_dir,
            tmp_path / "out",
            pace=TriggerConfig(interval="1 second"),
        )
        wait_for_commits(1)
        add_rows(input_dir, topic_events=[{"seq": 2}, {"seq": 3}])
        wait_for_commits(2)
        for query in session.streams.active:
            query.stop()
    assert stream_future.result() == [1, 2]


def test_cancellation_is_buffered_across_runs_and_applied_after_earlier_reservation(
    spark, tmp_path
):
    def run_order_stream(**options):
        changes_df = order_status_stream(
            spark, input_dir, tmp_path / "out", **options
        ).orderBy("cause_seq")
        releases_df = Output(spark, tmp_path / "out").read("release_requests")
        return collect_rows(changes_df, "status", "release_stock"), releases_df.count()

    order = {
        "order_id": "o",
        "user_id": "u",
        "product_id": "p",
        "quantity": 1,
        "ts": NOON,
    }
    cancellation = order | {"seq": 20, "op": "cancel_order", "caller_id": "u"}
    input_dir = add_rows(
        tmp_path / "in",
        shop_orders=[order | {"status": "NEW"}],
        service_calls=[cancellation],
    )
    assert run_order_stream() == ([("CANCELLED", False)], 0)
    add_rows(
        input_dir,
        topic_events=[
            order | {"seq": 10, "topic": "inventory.reserved", "success": True}
        ],
    )
    assert run_order_stream() == ([("RESERVED", False), ("CANCELLED", True)], 0)
    assert run_order_stream(end_of_input=True) == (
        [("RESERVED", False), ("CANCELLED", True)],
        1,
    )


def test_out_of_order_requests_get_exactly_one_verdict(spark, tmp_path):
    for request_ids in (range(5, 10), range(7)):
        input_dir = add_rows(
            tmp_path / "in",
            gateway_requests=[
                {"request_id": n, "ts": NOON, "ip": "a"} for n in request_ids
            ],
        )
        buckets_df = throttle_stream(spark, input_dir, tmp_path / "out", burst=8)
    assert collect_rows(buckets_df) == [("ip:a", 8, 2, 3, 0)]
    assert sorted(
        collect_rows(Output(spark, tmp_path / "out").read("verdicts"), "request_id")
    ) == [(n,) for n in range(10)]


def test_stale_record_does_not_overwrite_higher_seq(spark, tmp_path):
    input_dir = add_rows(tmp_path / "in", accounts=[{"user_id": "u", "roles": []}])
    for seq in (9, 4):
        record = {
            "seq": seq,
            "ts": NOON,
            "user_id": "u",
            "email": f"{seq}@x",
            "roles": [f"R{seq}"],
        }
        record["verification_token"] = "t"
        add_rows(
            input_dir,
            topic_events=[
                record | {"topic": topic}
                for topic in ("user.created", "user.role-changed")
            ],
        )
        addresses_df = cache_emails_stream(spark, input_dir, tmp_path / "addresses")
        roles_df = sync_roles_stream(spark, input_dir, tmp_path / "roles")
    assert collect_rows(addresses_df, "email", "last_seq") == [("9@x", 9)]
    assert collect_rows(roles_df, "roles", "records", "last_seq") == [("R9", 2, 9)]


def test_rows_buffered_for_lagging_source_are_written_once(spark, tmp_path):
    leading_rows = [{"seq": seq} for seq in range(10, 20)]
    inputs = Inputs(spark, add_rows(tmp_path / "in", service_calls=leading_rows))
    pipeline = StreamPipeline(spark, tmp_path / "out")
    merge = OrderedMerge(
        pipeline,
        "both",
        {
            name: inputs.stream(name).select("seq")
            for name in ("service_calls", "topic_events")
        },
    )
    for seq, expected_buffered in {5: 10, 13: 6, 17: 2}.items():
        add_rows(tmp_path / "in", topic_events=[{"seq": seq}])
        merge.run(end_of_input=False)
        assert (
            merge.held().count(),
            pipeline.output("both").read("held_back").count(),
        ) == (expected_buffered, 10)
    merge.run(end_of_input=True)
    merged_seqs = sorted(
        seq for (seq,) in collect_rows(pipeline.output("both").read("merged"), "seq")
    )
    assert merge.held() is None and merged_seqs == sorted([5, 13, 17, *range(10, 20)])
