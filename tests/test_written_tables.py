"""Tests that each job's output tables, topics and returned rows are consistent with each other."""

import json
from collections import Counter
from dataclasses import dataclass, replace

import pytest
from pyspark.sql import DataFrame

from backshop.registry import find_jobs
from backshop.sources.outputs import Output
from tests.replay.common import (
    blank,
    calls,
    get_complete_records,
    digest,
    is_complete,
    records,
)
from tests.replay.orders import STATUSES
from tests.support import Tables, collect_rows

CHECKS = {}


@dataclass
class Run:
    """The inputs and outputs of a job run on the edge-case dataset."""

    result: DataFrame
    output: Output
    given: Tables
    folder: str

    def returned(self, *columns, where="true"):
        return Counter(collect_rows(self.result.where(where).selectExpr(*columns)))

    def table(self, name, *columns, where="true"):
        return Counter(
            collect_rows(self.output.read(name).where(where).selectExpr(*columns))
        )

    def size(self, name):
        return self.output.read(name).count()

    def topic(self, name, *fields):
        messages = [
            (key, json.loads(value))
            for key, value in collect_rows(self.output.read(name), "key", "value")
        ]
        return Counter(
            (key, *(str(value[field]) for field in fields)) for key, value in messages
        )

    def part(self, name):
        return replace(
            self, output=Output(self.output.spark, f"{self.output.path}/{name}")
        )

    def again(self, job_name, input_dir=None):
        return find_jobs()[job_name](
            self.output.spark, input_dir or self.folder, self.output.path
        )


def checks(*job_names):
    def register(check):
        CHECKS.update(dict.fromkeys(job_names, check))
        return check

    return register


@checks("order_saga", "order_saga_stream")
def stock_is_held_for_exactly_the_reserved_orders(run):
    reserved_orders = run.table(
        "new_shop_orders",
        "order_id",
        "product_id",
        "quantity",
        where="status = 'RESERVED'",
    )
    assert (
        run.table(
            "new_reservations",
            "order_id",
            "product_id",
            "quantity",
            where="status = 'RESERVED'",
        )
        == reserved_orders
    )
    expected_reserved = Counter(
        {item.product_id: item.reserved for item in run.given.inventory_items}
    )
    for _, product_id, quantity in reserved_orders:
        expected_reserved[product_id] += quantity
    for product_id, quantity, reserved in run.table(
        "inventory_items", "product_id", "quantity", "reserved"
    ):
        assert reserved == expected_reserved[product_id]
        assert reserved <= quantity or all(
            product_id != row[1] for row in reserved_orders
        )

    accepted = run.returned("order_id", where="status != 'REJECTED'")
    assert run.topic("order.created") == run.topic("inventory.reserved") == accepted
    initially_reserved = run.returned(
        "order_id", "'RESERVED'", where="cause = 'CALLER'"
    )
    final_statuses = run.returned("order_id", "status", where="status != 'REJECTED'")
    assert (
        initially_reserved
        and run.topic("order.status-changed", "status")
        == initially_reserved + final_statuses
    )
    assert run.size("rejects") > 0 and not run.table(
        "rejects", "seq", where="rejection IS NULL"
    )


@checks("order_intake")
def admitted_orders_are_stored_and_announced_once(run):
    run.again("order_intake")
    accepted = run.returned("order_id", where="status = 'NEW'")
    assert run.topic("order.created") == accepted
    assert run.table("shop_orders", "order_id") == accepted + Counter(
        (row.order_id,) for row in run.given.shop_orders
    )


@checks("apply_reservation_results")
def applied_results_are_stored_and_announced(run):
    applied = run.returned("order_id", "status_after", where="outcome = 'APPLIED'")
    assert (
        run.topic("order.status-changed", "status")
        == applied
        <= run.table("shop_orders", "order_id", "status")
    )
    assert set(run.table("rejects", "rejection")) >= {
        ("UNKNOWN_ORDER",),
        ("MISSING_FIELD",),
    }


@checks("cancel_orders")
def cancellations_name_the_owner_and_release_stock(run):
    assert run.topic("order.status-changed", "user_id") == run.returned(
        "order_id", "owner_id", where="owner_id IS NOT NULL"
    )
    assert run.table("release_requests", "order_id") == run.returned(
        "order_id", where="release_stock"
    )
    cancelled = run.returned("order_id", "outcome", where="outcome = 'CANCELLED'")
    assert cancelled <= run.table("shop_orders", "order_id", "status")
    assert run.size("shop_orders") == len(run.given.shop_orders)


@checks("order_status_stream")
def each_change_is_announced_once(run):
    assert run.topic("order.status-changed", "status") == run.returned(
        "order_id", "status"
    )
    assert run.table("release_requests", "order_id") == run.returned(
        "order_id", where="release_stock"
    )
    latest_statuses = {
        order_id: status
        for _, order_id, status in sorted(
            run.returned("release_stock", "order_id", "status")
        )
    }
    assert Counter(latest_statuses.items()) <= run.table(
        "shop_orders", "order_id", "status"
    )
    topics = ("order.created", "inventory.reserved")
    assert run.size("rejects") == len(records(run.given, *topics)) - len(
        get_complete_records(run.given, *topics)
    )


@checks("publish_order_events")
def a_second_run_publishes_nothing(run):
    assert Counter(collect_rows(run.again("publish_order_events"))) == run.returned("*")
    payload = json.loads(run.output.read("order.created").first().value)
    assert list(payload) == [
        "order_id",
        "user_id",
        "product_id",
        "quantity",
        "created_at",
    ]


@checks("reserve_stock", "reservation_stream", "confirm_reservations")
def counters_move_with_the_reservations(run):
    def sum_reserved_units(reservations):
        return sum(
            quantity
            for quantity, status in reservations
            if status not in ("CONFIRMED", "CANCELLED")
        )

    units_before = sum_reserved_units(
        (row.quantity, row.status) for row in run.given.reservations
    )
    units_after = sum_reserved_units(
        run.table("reservations", "quantity", "status").elements()
    )
    ((reserved,),) = run.table("inventory_items", "sum(reserved)")
    assert (
        units_after - units_before
        == reserved - sum(item.reserved for item in run.given.inventory_items)
        != 0
    )


@checks("cancel_reservations", "release_leaked_stock")
def released_reservations_are_cancelled_and_give_back_their_units(run):
    released_ids = {
        order_id
        for (order_id,) in run.returned(
            "order_id", where="outcome RLIKE '^(OK|RELEASED)'"
        )
    }
    expected_statuses = Counter(
        (r.order_id, "CANCELLED" if r.order_id in released_ids else r.status)
        for r in run.given.reservations
    )
    assert (
        released_ids
        and run.table("reservations", "order_id", "status") == expected_statuses
    )
    released_units = Counter()
    for row in run.given.reservations:
        released_units[row.product_id] += row.quantity * (row.order_id in released_ids)
    expected_stock = Counter(
        (i.product_id, i.quantity, i.reserved - released_units[i.product_id])
        for i in run.given.inventory_items
    )
    assert (
        run.table("inventory_items", "product_id", "quantity", "reserved")
        == expected_stock
    )


@checks("set_stock")
def unusable_and_too_low_counts_are_rejected(run):
    reserved_by_product = {
        item.product_id: item.reserved for item in run.given.inventory_items
    }

    def should_reject(call):
        min_quantity = max(reserved_by_product.get(call.product_id, 0), 0)
        return (
            blank(call.product_id)
            or call.quantity is None
            or call.quantity < min_quantity
        )

    expected_rejects = Counter(
        (call.seq,) for call in calls(run.given, "set_stock") if should_reject(call)
    )
    assert (
        expected_rejects
        and run.table("rejects", "seq", where="rejection IS NOT NULL")
        == expected_rejects
    )


@checks("patch_products")
def every_patch_is_applied_or_rejected(run):
    ((applied_count,),) = run.returned("sum(patches)")
    assert applied_count + run.size("rejects") == len(calls(run.given, "patch_product"))
    product_ids = {product.product_id for product in run.given.products}
    unmatched = Counter(
        (call.seq,)
        for call in calls(run.given, "patch_product")
        if call.product_id not in product_ids
    )
    assert unmatched and unmatched <= run.table("rejects", "seq")


@checks("gallery_maintenance")
def every_call_has_an_outcome_and_removed_images_are_off_their_lists(run):
    assert run.table("outcomes", "seq") == Counter(
        (c.seq,) for c in calls(run.given, "add_image", "remove_image")
    )
    removals = set(
        run.table("outcomes", "product_id", "image_id", where="outcome = 'REMOVED'")
    )
    net_removals = Counter(removals - set(run.returned("product_id", "image_id")))
    assert (
        net_removals
        and run.table("removed_images", "product_id", "image_id") == net_removals
    )


def check_rejects(run, topics, is_invalid=lambda row: False):
    expected = Counter(
        (row.seq,)
        for row in records(run.given, *topics)
        if not is_complete(row) or is_invalid(row)
    )
    assert (
        expected
        and run.table("rejects", "seq", where="rejection IS NOT NULL") == expected
    )


@checks("notification_stream")
def incomplete_notices_are_rejected(run):
    check_rejects(
        run,
        ["user.created", "user.role-changed", "order.created", "order.status-changed"],
    )


@checks("sync_roles_stream")
def roles_of_unknown_users_are_rejected(run):
    user_ids = {account.user_id for account in run.given.accounts}
    check_rejects(run, ["user.role-changed"], lambda row: row.user_id not in user_ids)


@checks("order_upsert_stream")
def records_that_break_the_order_tables_rules_are_rejected(run):
    def is_invalid(row):
        return (
            row.quantity < 1
            or row.topic == "order.status-changed"
            and row.status not in STATUSES
        )

    check_rejects(run, ["order.created", "order.status-changed"], is_invalid)


@checks("order_valuation")
def versions_follow_each_other_and_hold_the_prices_that_orders_met_after_a_rerun(run):
    run = Run(
        run.again("order_valuation"),
        Output(run.output.spark, run.output.path),
        run.given,
        run.folder,
    )
    rows = run.table(
        "product_history", "product_id", "version", "from_seq", "to_seq", "price"
    )
    versions = {row[:2]: row[2:] for row in rows}
    assert len(versions) == rows.total() > len(run.given.products)
    for (product_id, version), (_, to_seq, _) in versions.items():
        assert to_seq == versions.get((product_id, version + 1), [None])[0]
    for *version_key, seq, unit_price in run.table(
        "valued_orders", "product_id", "version", "seq", "unit_price"
    ):
        valid_from, valid_to, list_price = versions.get(tuple(version_key), [None] * 3)
        assert (
            list_price == unit_price
            and (valid_from is None or valid_from < seq)
            and (valid_to is None or seq <= valid_to)
        )


@checks("order_compensation_streams")
def stock_moves_by_what_was_reserved_and_released_and_each_step_is_published_once(run):
    orders = run.part("orders")
    inventory = run.part("inventory")
    existing_ids = {row.order_id for row in run.given.reservations}
    newly_reserved = sum(
        units
        for order_id, units in inventory.table("reservations", "order_id", "quantity")
        if order_id not in existing_ids
    )
    ((released,),) = run.returned("sum(released_units)")
    ((reserved,),) = inventory.table("inventory_items", "sum(reserved)")
    assert (
        newly_reserved
        and released
        and reserved - sum(item.reserved for item in run.given.inventory_items)
        == newly_reserved - released
    )
    assert run.returned("order_id", "status") <= orders.table(
        "shop_orders", "order_id", "status"
    )
    published = orders.topic("inventory.requested", "release") + orders.topic(
        "order.status-changed", "status"
    )
    assert set((published + inventory.topic("inventory.reserved")).values()) == {1}


@checks("sales_mart")
def each_order_is_one_fact_in_the_folder_of_its_day_after_a_rerun(run):
    run.again("sales_mart")
    (table_dir,) = Output(run.output.spark, run.output.path).folders("order_facts")
    facts = Counter(
        collect_rows(run.output.spark.read.parquet(table_dir), "order_id", "day")
    )
    assert facts == Counter(
        (order.order_id, order.created_at.date()) for order in run.given.shop_orders
    )


@checks("register_accounts")
def new_accounts_are_unverified_and_cannot_register_again(run):
    new_accounts = run.returned(
        "user_id", "email", "verification_token", where="outcome = 'REGISTERED'"
    )
    assert run.topic("user.created", "email", "verification_token") == new_accounts
    assert new_accounts <= run.table(
        "accounts",
        "user_id",
        "email",
        "verification.token",
        where="enabled AND NOT email_verified",
    )
    assert (
        run.again("register_accounts", f"{run.folder},{run.output.path}")
        .where("outcome = 'REGISTERED'")
        .isEmpty()
    )


@checks("user_onboarding")
def every_new_user_gets_a_profile_an_address_and_a_mail(run):
    users = run.returned("user_id", "email")
    assert (
        run.table("profiles", "user_id", "email", where="size(roles) = 0")
        == users
        == run.topic("user.created", "email")
    )
    assert (
        run.table("addresses", "user_id", "email")
        == users
        == run.table("outbox", "user_id", "recipient_email")
    )
    assert run.table("new_accounts", "email", "email_verified") == run.returned(
        "email", "verified_at IS NOT NULL"
    )


@checks("verify_emails")
def verified_tokens_are_spent(run):
    verified = run.returned("user_id", "confirmed_at", where="outcome = 'VERIFIED'")
    assert verified and verified <= run.table(
        "accounts", "user_id", "verification.confirmed_at", where="email_verified"
    )


@checks("change_roles")
def only_changes_are_announced(run):
    assert run.topic("user.role-changed") == run.returned(
        "user_id", where="outcome = 'CHANGED'"
    )
    latest_roles = {
        user_id: roles
        for _, user_id, roles in sorted(run.returned("seq", "user_id", "roles_after"))
        if roles is not None
    }
    assert Counter(latest_roles.items()) <= run.table(
        "profile_roles", "user_id", "array_join(roles, ',')"
    )


@checks("role_replication")
def a_user_gets_one_role_mail_at_most(run):
    assert run.table("outbox", "reference_id") == run.returned(
        "user_id", where="mailed_roles IS NOT NULL"
    )


@checks("session_ledger", "open_sessions")
def each_hash_is_stored_once_and_no_raw_token(run):
    raw_tokens = {call.new_token for call in calls(run.given, "login", "refresh")} - {
        None
    }
    hashes = run.table("refresh_tokens", "token_hash")
    assert set(hashes.values()) == {1} and any(
        (digest(token),) in hashes for token in raw_tokens
    )
    for name in run.output.tables:
        assert raw_tokens.isdisjoint(
            value for row in run.table(name, "*") for value in row
        )


@checks("create_profiles_stream")
def no_two_profiles_share_a_user_or_an_email(run):
    assert (
        set(run.table("profiles", "user_id").values())
        == set(run.table("profiles", "email").values())
        == {1}
    )
    email_conflicts = run.returned("seq", where="outcome = 'EMAIL_TAKEN'")
    assert (
        email_conflicts
        and run.table("rejects", "seq", where="rejection = 'EMAIL_TAKEN'")
        == email_conflicts
    )


@checks("render_notifications")
def mails_hold_their_values_escaped(run):
    emails = run.returned("type", "reference_id", "detail", "subject", "body")
    for email_type, reference_id, detail, subject, body in emails:
        assert detail in body and "<&" not in body and "<AUDIT>" not in body
        assert not email_type.startswith("ORDER_") or reference_id in subject
    assert len(
        {(email_type, subject) for email_type, _, _, subject, _ in emails}
    ) == len({email[3] for email in emails})


@checks("orphan_image_cleanup")
def survivors_keep_their_bytes_and_are_not_orphans(run):
    deleted_ids = {image_id for (image_id,) in run.returned("image_id")}
    retained_blobs = Counter(
        (blob.image_id, blob.content)
        for blob in run.given.image_blobs
        if blob.image_id not in deleted_ids
    )
    assert (
        retained_blobs
        and run.table("image_blobs", "image_id", "content") == retained_blobs
    )
    assert run.again(
        "orphan_image_cleanup", f"{run.folder},{run.output.path}"
    ).isEmpty()


@checks("delete_products")
def the_tables_lose_what_the_calls_report(run):
    ((products_deleted, blobs_deleted),) = run.returned(
        "count_if(outcome = 'DELETED')", "sum(blobs_deleted)"
    )
    assert run.size("products") == len(run.given.products) - products_deleted
    assert run.size("image_blobs") == len(run.given.image_blobs) - blobs_deleted


@checks("catalog_maintenance")
def the_images_of_deleted_products_are_listed(run):
    deleted_products = run.table(
        "outcomes", "product_id", where="op = 'delete_product' AND outcome = 'APPLIED'"
    )
    galleries = [
        row.images or []
        for row in run.given.products
        if (row.product_id,) in deleted_products
    ]
    image_ids = {
        entry["image_id"] for gallery in galleries for entry in gallery if entry
    } - {None}
    assert run.table("removed_images", "image_id") == Counter(
        (image_id,) for image_id in image_ids
    )


@checks("lookup_images")
def each_requested_image_is_written_once(run):
    assert run.table("images", "image_id") == Counter(
        set(run.returned("image_id", where="found"))
    )


@pytest.mark.parametrize("job", CHECKS)
def test_written_tables(job, spark, awkward_dir, tmp_path_factory, side_by_side):
    def check_job(job_name):
        output_dir = str(tmp_path_factory.mktemp(job_name))
        result_df = find_jobs()[job_name](spark, awkward_dir, output_dir)
        CHECKS[job_name](
            Run(result_df, Output(spark, output_dir), Tables(awkward_dir), awkward_dir)
        )

    side_by_side(check_job)
