"""Tests for topic-linked consumers, run individually and together. Email addresses and tokens are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from backshop.identity.consumers import maintain_accounts, maintain_profiles
from backshop.identity.jobs import change_roles, register_accounts
from backshop.identity.streams import linked_user_streams
from backshop.inventory.consumers import process_inventory_requests
from backshop.inventory.streams import reservation_stream
from backshop.notifications.streams import mail_delivery_stream
from backshop.orders.consumers import run_consumer, take_orders
from backshop.orders.jobs import cancel_orders, order_intake
from backshop.orders.streams import linked_order_streams, order_compensation_streams
from backshop.quality.streams import publish_topics_stream
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output
from backshop.sources.topics import (
    INVENTORY_REQUESTED,
    ORDER_CREATED,
    USER_CREATED,
    USER_ROLE_CHANGED,
    read_topic_stream,
)
from backshop.streaming.runner import CATCH_UP, StreamPipeline, TriggerConfig
from tests.support import add_rows, frame, collect_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def order(seq, quantity):
    arguments = {
        "caller_id": "u",
        "order_id": f"o{seq}",
        "product_id": "p",
        "quantity": quantity,
    }
    return {"seq": seq, "op": "create_order", "ts": NOON} | arguments


def stocked_shop(tmp_path):
    user = {
        "topic": "user.created",
        "user_id": "u",
        "email": "u@example.com",
        "roles": [],
        "verification_token": "t",
    }
    return add_rows(
        tmp_path / "in",
        inventory_items=[
            {"product_id": "p", "quantity": 10, "reserved": 0, "version": 0}
        ],
        notifications=[{"reference_id": "o4", "type": "ORDER_CREATED"}],
        topic_events=[user | {"seq": 2, "ts": NOON}],
        service_calls=[order(1, 6)],
    )


def test_consumers_resume_independently_and_reject_undecodable_record(spark, tmp_path):
    input_dir = stocked_shop(tmp_path)
    output_dir = str(tmp_path / "out")
    for name in ("notification", "intake", "status"):
        run_consumer(name, Inputs(spark, input_dir), StreamPipeline(spark, output_dir))
    with Output(spark, f"{output_dir}/intake").commit() as commit:
        # This record is deliberately malformed.
        commit.append(
            ORDER_CREATED,
            frame(spark, [("x", "{oops", 2)], "key string, value string, seq bigint"),
        )
    add_rows(
        input_dir, service_calls=[order(3, 5), order(4, 4), order(5, 11), order(6, 0)]
    )

    assert collect_rows(
        linked_order_streams(spark, input_dir, output_dir)
        .orderBy("seq")
        .drop("product_id", "quantity")
    ) == [
        ("o1", 1, "RESERVED", "RESERVED", None, 0),
        ("o3", 3, "INSUFFICIENT_STOCK", "CANCELLED", "u@example.com", 2),
        ("o4", 4, "RESERVED", "RESERVED", "u@example.com", 1),
    ]
    intake, *downstream = (
        Output(spark, f"{output_dir}/{name}")
        for name in ("intake", "reservation", "status", "notification")
    )
    assert sorted(collect_rows(intake.read("rejects"), "seq", "rejection")) == [
        (5, "OUT_OF_STOCK"),
        (6, "BAD_QUANTITY"),
    ]
    for output in downstream:
        assert collect_rows(output.read("rejects"), "raw", "rejection") == [
            ("{oops", "UNDECODABLE")
        ]
    assert collect_rows(
        downstream[0].read("inventory_items"), "quantity", "reserved"
    ) == [(10, 10)]
    assert downstream[2].read("outbox").count() == 3


def test_consumer_accepts_caller_provided_stream(spark, tmp_path):
    input_dir = stocked_shop(tmp_path)
    calls = Inputs(
        spark, add_rows(tmp_path / "elsewhere", service_calls=[order(7, 1)])
    ).stream("service_calls")
    output = Output(spark, tmp_path / "out")
    take_orders(calls, Inputs(spark, input_dir), output, None, CATCH_UP)
    assert collect_rows(output.read(ORDER_CREATED), "key", "seq") == [("o7", 7)]


def test_interval_trigger_runs_consumers_concurrently_until_one_stops(spark, tmp_path):
    input_dir = stocked_shop(tmp_path)
    session = spark.newSession()
    deadline = time.monotonic() + 180
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            linked_order_streams,
            session,
            input_dir,
            tmp_path / "out",
            pace=TriggerConfig(interval="1 second"),
        )
        while not future.done() and time.monotonic() < deadline:
            notification_output = Output(session, tmp_path / "out" / "notification")
            if (
                "outcomes" in notification_output.tables
                and notification_output.read("outcomes").count() == 2
            ):
                break
            time.sleep(0.5)
        for query in session.streams.active[:1]:
            query.stop()
    assert (
        collect_rows(future.result(), "order_id", "status") == [("o1", "RESERVED")]
        and not session.streams.active
    )


def make_order_event(seq, quantity):
    return order(seq, quantity) | {"topic": ORDER_CREATED, "user_id": "u"}


def make_cancel_call(seq, order_id, caller_id="u"):
    return {
        "seq": seq,
        "op": "cancel_order",
        "ts": NOON,
        "order_id": order_id,
        "caller_id": caller_id,
    }


def make_user_call(seq, op, **overrides):
    registration = {"email": "u@example.com", "password_length": 9, "new_token": "t"}
    return {"seq": seq, "op": op, "ts": NOON, "user_id": "u"} | registration | overrides


def sold_out_shop(tmp_path):
    """Write input tables in which all ten units are reserved for the existing order o0."""
    existing_order = make_order_event(0, 10) | {"status": "RESERVED"}
    stock = {"product_id": "p", "quantity": 10, "reserved": 10, "version": 0}
    return add_rows(
        tmp_path / "in",
        inventory_items=[stock],
        shop_orders=[existing_order],
        reservations=[existing_order],
    )


def test_stock_released_before_restart_is_reallocated_only_once(spark, tmp_path):
    input_dir = sold_out_shop(tmp_path)
    calls = [make_cancel_call(2, "o0", "stranger"), make_cancel_call(3, "o0")]
    add_rows(
        input_dir,
        topic_events=[make_order_event(1, 1), make_order_event(4, 0)],
        service_calls=calls,
    )
    order_compensation_streams(spark, input_dir, tmp_path / "out")
    assert collect_rows(
        Output(spark, tmp_path / "out" / "inventory").read("inventory_items"),
        "reserved",
    ) == [(0,)]

    calls = [
        make_cancel_call(6, "o0"),
        make_cancel_call(8, "o5"),
        make_cancel_call(9, "o7"),
    ]
    add_rows(
        input_dir,
        topic_events=[
            make_order_event(5, 7),
            make_order_event(7, 4),
            make_order_event(10, 6),
        ],
        service_calls=calls,
    )
    result = order_compensation_streams(
        spark, input_dir, tmp_path / "out", end_of_input=True
    )
    assert collect_rows(result.drop("product_id").orderBy("last_seq")) == [
        ("o1", "CANCELLED", "NO_STOCK", 1, 0),
        ("o0", "CANCELLED", "CALLER", 3, 10),
        ("o7", "CANCELLED", "NO_STOCK", 7, 0),
        ("o5", "CANCELLED", "CALLER", 8, 7),
        ("o10", "RESERVED", None, 10, 0),
    ]
    orders, inventory = (
        Output(spark, tmp_path / "out" / name) for name in ("orders", "inventory")
    )
    assert sorted(collect_rows(orders.read("rejects"), "seq", "rejection")) == [
        (2, "FORBIDDEN"),
        (4, "BAD_QUANTITY"),
        (6, "NO_OP"),
    ]
    assert collect_rows(inventory.read("rejects"), "seq", "rejection") == [
        (9, "NOT_FOUND")
    ]
    final_state = Inputs(spark, f"{input_dir},{orders.path},{inventory.path}")
    assert collect_rows(
        final_state.table("inventory_items"), "reserved", "version"
    ) == [(6, 4)]
    assert collect_rows(
        final_state.table("reservations").where("status = 'RESERVED'"), "order_id"
    ) == [("o10",)]
    assert (
        final_state.table("shop_orders").count() == 5
        and orders.read("order.status-changed").count() == 6
    )


def test_running_inventory_consumer_processes_releases_on_arrival(spark, tmp_path):
    input_dir = sold_out_shop(tmp_path)
    session = spark.newSession()
    deadline = time.monotonic() + 240
    add_rows(
        input_dir,
        topic_events=[make_order_event(2, 3)],
        service_calls=[make_cancel_call(1, "o0"), make_cancel_call(3, "unknown")],
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            order_compensation_streams,
            session,
            input_dir,
            tmp_path / "out",
            pace=TriggerConfig("1 second"),
        )
        while not future.done() and time.monotonic() < deadline:
            orders = Output(session, tmp_path / "out" / "orders")
            if (
                "status_changes" in orders.tables
                and orders.read("status_changes").count() == 2
            ):
                break
            time.sleep(1)
        for query in session.streams.active[:1]:
            query.stop()
    assert sorted(collect_rows(future.result(), "status", "released_units")) == [
        ("CANCELLED", 10),
        ("RESERVED", 0),
    ]


def test_failure_report_after_restart_updates_log_and_early_report_is_buffered(
    spark, tmp_path
):
    input_dir = stocked_shop(tmp_path)

    def make_report(seq, reference_id, mail_type, error):
        call = {"seq": seq, "op": "mail_result", "ts": NOON, "error": error}
        return call | {"reference_id": reference_id, "mail_type": mail_type}

    def run_and_collect():
        attempts = mail_delivery_stream(spark, input_dir, tmp_path / "out")
        return sorted(
            collect_rows(
                attempts, "reference_id", "status", "failure_reason", "report_seq"
            )
        )

    add_rows(
        input_dir,
        service_calls=[
            make_report(3, "o9", "ORDER_CREATED", ""),
            make_report(4, None, "USER_CREATED", "lost"),
        ],
    )
    assert run_and_collect() == [("u", "SENT", None, None)]
    late_reports = [
        make_report(7, "u", "USER_CREATED", "bounced"),
        make_report(8, "u", "USER_CREATED", None),
    ]
    add_rows(
        input_dir,
        topic_events=[make_order_event(9, 1)],
        service_calls=[*late_reports, make_report(10, "o9", "ORDER_CREATED", None)],
    )
    assert run_and_collect() == [("o9", "FAILED", "", 3), ("u", "FAILED", "bounced", 7)]
    assert (
        Inputs(spark, f"{input_dir},{tmp_path / 'out'}").table("notifications").count()
        == 3
    )
    assert collect_rows(
        Output(spark, tmp_path / "out" / "relay").read("rejects"), "seq"
    ) == [(4,)]


def test_role_edit_waits_for_lagging_registration(spark, tmp_path):
    def run_and_collect(**options):
        return collect_rows(
            linked_user_streams(spark, input_dir, tmp_path / "out", **options)
        )

    input_dir = add_rows(
        tmp_path / "in",
        topic_events=[make_order_event(99, 1)],
        service_calls=[make_user_call(1, "login")],
    )
    assert run_and_collect() == []
    early_edit = make_user_call(2, "add_role", role="ROLE_ADMIN")
    valid_edit = make_user_call(4, "add_role", role="ROLE_MANAGER")
    add_rows(
        input_dir,
        service_calls=[
            early_edit,
            make_user_call(3, "register"),
            valid_edit,
            make_user_call(5, "register", user_id="v"),
        ],
    )
    assert run_and_collect(only="edits,profiles") == []
    assert run_and_collect() == [("u", "ROLE_MANAGER", "ROLE_MANAGER", 1, 2)]

    pipeline = StreamPipeline(spark, tmp_path / "out")
    assert collect_rows(
        pipeline.output("profiles").read("rejects"), "seq", "rejection"
    ) == [(2, "UNKNOWN_USER")]
    assert collect_rows(
        pipeline.output("registration").read("rejects"), "seq", "rejection"
    ) == [(5, "EMAIL_TAKEN")]
    assert collect_rows(
        pipeline.output("mails").read("outbox").where("seq = 4"), "detail"
    ) == [("ROLE_MANAGER",)]
    accounts = Inputs(spark, f"{input_dir},{pipeline.folder('accounts')}").table(
        "accounts"
    )
    assert collect_rows(accounts, "email", "verification.token") == [
        ("u@example.com", "t")
    ]


def test_streams_read_order_topics_published_by_batch_jobs(spark, tmp_path):
    input_dir = sold_out_shop(tmp_path)
    add_rows(
        input_dir,
        service_calls=[
            order(1, 4) | {"check_unavailable": True},
            make_cancel_call(2, "o0"),
        ],
    )
    for _ in range(2):
        order_intake(spark, input_dir, tmp_path / "intake")
    results = reservation_stream(
        spark,
        input_dir,
        source=read_topic_stream(spark, tmp_path / "intake", ORDER_CREATED),
    )
    assert collect_rows(results, "order_id", "success") == [("o1", False)]

    cancel_orders(spark, input_dir, tmp_path / "cancelled")
    requests = read_topic_stream(spark, tmp_path / "cancelled", INVENTORY_REQUESTED)
    output = Output(spark)
    process_inventory_requests(
        requests, Inputs(spark, input_dir), output, None, CATCH_UP
    )
    assert collect_rows(output.read("inventory_items"), "reserved") == [(0,)]


def test_streams_read_user_topics_published_by_batch_jobs(spark, tmp_path):
    account = {
        "user_id": "old",
        "email": "old@example.com",
        "roles": ["ROLE_USER"],
        "profile_roles": [],
    }
    calls = [
        make_user_call(1, "register"),
        make_user_call(2, "add_role", user_id="old", role="ROLE_ADMIN"),
    ]
    input_dir = add_rows(tmp_path / "in", accounts=[account], service_calls=calls)
    topics_dir = tmp_path / "published"
    register_accounts(spark, input_dir, topics_dir)
    change_roles(spark, input_dir, topics_dir)
    inputs = Inputs(spark, input_dir)
    profiles = Output(spark)
    accounts = Output(spark)
    maintain_profiles(
        read_topic_stream(spark, topics_dir, USER_CREATED),
        inputs,
        profiles,
        None,
        CATCH_UP,
    )
    maintain_accounts(
        read_topic_stream(spark, topics_dir, USER_ROLE_CHANGED),
        inputs,
        accounts,
        None,
        CATCH_UP,
    )
    assert sorted(collect_rows(profiles.read("profiles"), "user_id")) == [
        ("old",),
        ("u",),
    ]
    assert collect_rows(accounts.read("accounts"), "roles") == [(["ROLE_ADMIN"],)]
