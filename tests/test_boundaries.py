"""Boundary cases with hand-computed results, for jobs otherwise checked against SQL or replay references."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from backshop.catalog.jobs import catalog_search, validate_images
from backshop.identity.jobs import stale_access_audit
from backshop.insights.jobs import sales_mart
from backshop.inventory.jobs import check_stock
from backshop.orders.jobs import order_topic_audit, serve_order_pages
from tests.support import add_rows, collect_rows

MIDNIGHT = datetime(2025, 3, 4, tzinfo=UTC)
TICK = timedelta(microseconds=1)


def test_stock_check_passes_up_to_available_quantity(spark, tmp_path):
    requests = [("p", 3), ("p", 4), ("unknown", 1)]
    calls = [
        {"seq": n, "op": "check_stock", "product_id": p, "quantity": q}
        for n, (p, q) in enumerate(requests)
    ]
    item = {"product_id": "p", "quantity": 5, "reserved": 2}
    result_df = check_stock(
        spark, add_rows(tmp_path, inventory_items=[item], service_calls=calls)
    )
    assert collect_rows(result_df.orderBy("seq"), "available", "in_stock") == [
        (True, 3),
        (False, 3),
        (False, 0),
    ]


def test_price_bounds_are_inclusive_and_only_category_is_case_sensitive(
    spark, tmp_path
):
    prices = {"a": Decimal("9.99"), "b": Decimal("10.00"), "c": None}
    base_product = {"name": "Grüner TEE", "category": "Tea", "visible": True}
    searches = [
        ({"min_price": prices["b"]}, "b"),
        ({"max_price": prices["b"]}, "a,b"),
        ({"min_price": prices["b"], "max_price": prices["a"]}, ""),
        ({"phrase": "GRÜNER t"}, "a,b,c"),
        ({"phrase": "grüner T", "page": 1, "page_size": 2}, "c"),
        ({"phrase": "gruner"}, ""),
        ({"category": "tea"}, ""),
    ]
    input_dir = add_rows(
        tmp_path,
        products=[
            base_product | {"product_id": key, "price": price}
            for key, price in prices.items()
        ],
        service_calls=[
            {"seq": n, "op": "search_products"} | search
            for n, (search, _) in enumerate(searches)
        ],
    )
    assert collect_rows(
        catalog_search(spark, input_dir).orderBy("seq"), "product_ids"
    ) == [(ids,) for _, ids in searches]


def test_buyer_counts_as_new_on_first_purchase_date(spark, tmp_path):
    orders = [
        ("CANCELLED", "p", MIDNIGHT - TICK),
        ("PAID", "p", MIDNIGHT),
        ("SHIPPED", "x", MIDNIGHT + timedelta(1)),
    ]
    input_dir = add_rows(
        tmp_path,
        products=[{"product_id": "p", "price": Decimal("0.10")}],
        reservations=[{"order_id": "PAID", "status": "CONFIRMED", "quantity": 9}],
        shop_orders=[
            {
                "order_id": status,
                "user_id": "u",
                "product_id": key,
                "quantity": 3,
                "status": status,
                "created_at": ts,
            }
            for status, key, ts in orders
        ],
    )
    assert sorted(collect_rows(sales_mart(spark, input_dir))) == [
        (date(2025, 3, 3), "", 1, 1, 0, 0, 0, 0, 0, 0, 0),
        (date(2025, 3, 4), "", 1, 0, 3, Decimal("0.30"), 0, 3, 1, 1, 1),
        (date(2025, 3, 5), "", 1, 0, 3, 0, 1, 0, 1, 0, 1),
    ]


def test_order_pages_include_orders_created_at_request_time(spark, tmp_path):
    orders = {
        "b": ("u", MIDNIGHT),
        "a": ("u", MIDNIGHT),
        "c": ("other", MIDNIGHT - TICK),
    }
    requests = [
        ("my", "ROLE_USER", 0),
        ("my", "ROLE_USER", 1),
        ("all", "x, ROLE_ADMIN", 0),
        ("my", "ROLE_ADMIN", 0),
    ]
    input_dir = add_rows(
        tmp_path,
        shop_orders=[
            {"order_id": key, "user_id": user, "created_at": ts}
            for key, (user, ts) in orders.items()
        ],
        gateway_requests=[
            {
                "request_id": n,
                "method": "GET",
                "path": f"/api/v1/orders/{scope}",
                "ts": MIDNIGHT - ticks * TICK,
            }
            | {"user_id": "u", "roles_header": roles}
            for n, (scope, roles, ticks) in enumerate(requests)
        ],
    )
    responses = [
        row[2:] for row in sorted(collect_rows(serve_order_pages(spark, input_dir)))
    ]
    assert responses == [
        (True, 2, "a,b"),
        (True, 0, ""),
        (True, 3, "a,b,c"),
        (False, None, None),
    ]


def test_role_becomes_stale_at_removal_time(spark, tmp_path):
    # The token claims are synthetic test data.
    claims = json.dumps(
        {
            "sub": "u",
            "iss": "auth-service",
            "roles": ["B", "A", 7],
            "exp": int(MIDNIGHT.timestamp()),
        }
    )
    input_dir = add_rows(
        tmp_path,
        accounts=[{"user_id": "u", "enabled": True, "roles": ["A", "B"]}],
        topic_events=[
            {
                "seq": 1,
                "topic": "user.role-changed",
                "ts": MIDNIGHT,
                "user_id": "u",
                "roles": [],
            }
        ],
        gateway_requests=[
            {"request_id": n, "ts": MIDNIGHT + n * TICK, "claims_json": claims}
            for n in (-1, 0, 0, 1)
        ],
    )
    assert collect_rows(stale_access_audit(spark, input_dir)) == [
        (0, "u", "STALE_ROLE", "A,B", MIDNIGHT)
    ]


def test_only_a_strictly_later_failure_withdraws_a_success(spark, tmp_path):
    results = [
        ("tie", True, 0),
        ("tie", False, 0),
        ("late", False, 1),
        ("late", True, 0),
    ]
    base_event = {"topic": "inventory.reserved", "product_id": "p", "quantity": 1}
    rows = [
        base_event | {"order_id": key, "success": ok, "ts": MIDNIGHT + ticks * TICK}
        for key, ok, ticks in results
    ]
    findings_df = order_topic_audit(spark, add_rows(tmp_path, topic_events=rows))
    common_findings = {
        (key, finding)
        for key in ("tie", "late")
        for finding in ("NO_CREATION", "UNANNOUNCED")
    }
    assert set(collect_rows(findings_df, "order_id", "finding")) == common_findings | {
        ("late", "SUCCESS_WITHDRAWN")
    }
