"""Small tables of edge-case rows. All addresses, tokens and malformed strings are synthetic test data.

IDs are drawn from small pools so that calls collide, one hot key of each kind accounts for a third of
the rows, and every nullable column contains some nulls.
"""

import json
import math
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.replay.common import digest

START = datetime(2025, 3, 8, 23, 40, tzinfo=UTC)
INT_MAX = 2**31 - 1

ROLES = [
    "ROLE_USER",
    "ROLE_USER",
    "ROLE_MANAGER",
    "ROLE_ADMIN",
    "role_admin",
    "ROLE_<AUDIT>",
    " ",
]
STATUSES = [
    "NEW",
    "NEW",
    "RESERVED",
    "RESERVED",
    "CANCELLED",
    "PAID",
    "SHIPPED",
    "COMPLETED",
    "new",
    "",
]
MAIL_TYPES = [
    "USER_CREATED",
    "ROLE_CHANGED",
    "ORDER_CREATED",
    "ORDER_RESERVED",
    "ORDER_CANCELLED",
]
CATEGORIES = ["tools", "tools", "tools", "Tools", "tools ", "посуда", "", " ", "*"]
NAMES = [
    "Red Kettle",
    "red kettles",
    "ЧАЙНИК 軽量",
    "Café 🎁 press",
    "100% a_b .*",
    "",
    " \t",
    "🎁" * 255,
    "x" * 256,
]
DESCRIPTIONS = [
    "A kettle,\nin red.",
    'Say "hi" \\ <b>',
    "",
    "cafe",
    "é" * 2000,
    "y" * 2001,
]
PHRASES = [
    "kettle",
    "RED K",
    "чайник",
    "é",
    "🎁 p",
    "%",
    ".*",
    "e,\ni",
    "軽量",
    " ",
    "",
    "no such thing",
    "d ",
]
PRICES = [
    Decimal(text)
    for text in (
        "0.01",
        "19.99",
        "20.00",
        "20.00",
        "99.99",
        "100.00",
        "9999999999999.99",
    )
]
PRICES += [Decimal("0.00"), Decimal("-1.00")]
TOPICS = ["order.created"] * 4 + ["inventory.reserved", "order.status-changed"] * 3
TOPICS += ["user.created", "user.created", "user.role-changed", "Order.Created"]
OPS = ["create_order"] * 6 + ["cancel_order", "login", "refresh", "refresh"] * 3
OPS += [
    "confirm_reservation",
    "cancel_reservation",
    "add_image",
    "remove_image",
    "search_products",
] * 2
OPS += ["add_role", "remove_role", "create_product", "register", "verify_email"] * 2
OPS += [
    "get_order",
    "set_stock",
    "check_stock",
    "patch_product",
    "publish_product",
    "hide_product",
]
OPS += [
    "delete_product",
    "get_product",
    "get_image",
    "logout",
    "revoke_all",
    "mail_result",
    "unknown",
]
# Maps each follow-up operation to the recent operation it often references and the arguments it copies.
FOLLOW_UP_OPS = {
    "cancel_order": ("create_order", "order_id", "caller_id"),
    "verify_email": ("register", "token"),
    "login": ("register", "email"),
    "remove_image": ("add_image", "product_id", "image_id"),
}
PATHS = [
    "products",
    "products/",
    "products/7",
    "products/images/7",
    "products/7/images",
    "products/7/images/8",
]
PATHS += [
    "products/7/hide",
    "productsX",
    "orders",
    "orders",
    "orders\n",
    "orders/my",
    "orders/all",
    "orders/7",
]
PATHS += [
    "orders//cancel",
    "orders/7/cancel",
    "auth/login",
    "auth/logout",
    "users/7",
    "users/7/roles",
]
PATHS += ["inventory/7/stock", "inventory/reservations", "notifications", "Orders"]
PATHS = [f"/api/v1/{path}" for path in PATHS] + [
    "/openapi/user-service",
    "/openapi/notification-service",
    "",
]


class EdgeCaseShopGenerator:
    """Generates the twelve shop tables from a seed; `tables()` returns them as lists of dictionaries."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def tables(self):
        names = "products image_blobs accounts shop_orders reservations inventory_items notifications"
        names += " topic_events service_calls gateway_requests log_lines metric_samples"
        return {name: list(getattr(self, name)()) for name in names.split()}

    def pick(self, *options):
        return self.random.choice(options)

    def chance(self, probability):
        return self.random.random() < probability

    def with_nulls(self, row, null_rate=0.05):
        return {
            name: None if self.chance(null_rate) else value
            for name, value in row.items()
        }

    def key(self, prefix, pool_size, hot_share=1 / 3):
        if self.chance(0.02):
            return self.pick("", " ", f"{prefix}<&'\">,\n")
        return f"{prefix}{0 if self.chance(hot_share) else self.random.randrange(pool_size)}"

    def email(self):
        if self.chance(0.1):
            return self.pick(
                "",
                "a@b@c",
                "@shop.example",
                "a b@shop.example",
                "a@shop.example\n",
                "U1@shop.example",
            )
        return f"{self.key('u', 45, hot_share=0.2)}@shop.example"

    def roles(self):
        return [self.pick(*ROLES) for _ in range(self.pick(0, 1, 1, 2, 3))]

    def quantity(self):
        return (
            self.pick(0, -1, INT_MAX)
            if self.chance(0.07)
            else self.pick(1, 1, 2, 3, 5, 9)
        )

    def time(self, minute):
        """Return a timestamp near `minute` minutes after START, often on a minute boundary and sometimes an outlier."""
        minute += self.pick(
            0, 0, 0, 0, 0, 0, 0, 1, -2, 5, -24 * 60, 24 * 60, 7 * 24 * 60
        )
        return START + timedelta(
            minutes=minute, microseconds=self.pick(0, 0, 1, -1, 1500)
        )

    def audit(self):
        return {
            "created_at": self.time(-24 * 60 * self.pick(1, 1, 20, 31, 50, 61)),
            "updated_at": self.time(-10),
        }

    def images(self):
        for _ in range(self.pick(0, 0, 1, 2, 3, 5)):
            image = {
                "image_id": self.key("i", 14),
                "sort_order": self.pick(0, 1, 7),
                "is_primary": self.chance(0.3),
            }
            yield None if self.chance(0.05) else self.with_nulls(image)

    def product_fields(self):
        return {
            "name": self.pick(*NAMES),
            "description": self.pick(None, *DESCRIPTIONS),
            "price": self.pick(*PRICES),
            "category": self.pick(*CATEGORIES),
            "visible": self.chance(0.7),
        }

    def products(self):
        for i in [*range(10), *range(100, 140)]:
            fields = (
                self.product_fields() | self.audit() | {"images": list(self.images())}
            )
            yield {"product_id": f"p{i}"} | self.with_nulls(fields, 0.1)

    def image_blobs(self):
        content_types = [
            "image/png",
            "image/png",
            "image/jpeg",
            "image/jpeg",
            "image/webp",
            "IMAGE/PNG",
            None,
        ]
        for i in [*range(12), *range(50, 60)]:
            yield {
                "image_id": f"i{i}",
                "filename": self.pick("a.png", "../b c.png", "", None),
                "content_type": self.pick(*content_types),
                "length": self.pick(1, 900, 900, 900, 900, 5242880, 5242881, 0),
                "content": self.random.randbytes(self.pick(0, 1, 40)),
                "uploaded_at": self.time(0),
            }

    def accounts(self):
        for i in range(25):
            verification = {
                "token": f"t{i}",
                "expires_at": self.time(60),
                "confirmed_at": self.pick(None, None, START),
            }
            refresh_tokens = [
                {
                    "token_hash": digest(f"s{j}"),
                    "expires_at": self.time(90),
                    "revoked": self.chance(0.2),
                    "created_at": START,
                }
                for j in range(i, 40, 25)
            ]
            yield self.audit() | {
                "user_id": f"u{i}",
                "email": (
                    f"u{i}@shop.example" if i < 24 else "l" * 250 + "@shop.example"
                ),
                "email_verified": self.chance(0.85),
                "enabled": self.chance(0.85),
                "roles": self.roles(),
                "profile_roles": (
                    self.roles() + self.pick([], [], [], [None]) if i % 4 != 3 else None
                ),
                "verification": self.pick(
                    verification, verification, verification, None
                ),
                "refresh_tokens": refresh_tokens if i != 5 else [],
            }

    def order_content(self):
        return {
            "user_id": self.key("u", 35),
            "product_id": self.key("p", 12),
            "quantity": self.quantity(),
        }

    def shop_orders(self):
        for order_id in ["", ' o"1,\r\n', *(f"o{i}" for i in range(5, 75))]:
            yield {
                "order_id": order_id,
                "status": self.pick(*STATUSES),
            } | self.order_content() | self.audit()

    def reservations(self):
        for i in range(20, 90):
            status = self.pick(
                "RESERVED",
                "RESERVED",
                "RESERVED",
                "CONFIRMED",
                "CANCELLED",
                "NEW",
                "reserved",
            )
            yield {
                "order_id": f"o{i}",
                "status": status,
            } | self.order_content() | self.audit()

    def inventory_items(self):
        stock_levels = [
            (70, 30),
            (10, 0),
            (0, 0),
            (3, 9),
            (INT_MAX, 0),
            (25, 8),
            (-1, 0),
            (12, -4),
            (40, 12),
        ]
        for i, (quantity, reserved) in zip([*range(8), 11], stock_levels):
            yield {
                "product_id": f"p{i}",
                "quantity": quantity,
                "reserved": reserved,
                "version": 3,
            } | self.audit()

    def notifications(self):
        keys = {
            (self.pick(self.key("o", 120), self.key("u", 35)), self.pick(*MAIL_TYPES))
            for _ in range(150)
        }
        for reference_id, mail_type in sorted(keys):
            yield {
                "reference_id": reference_id,
                "type": mail_type,
                "status": self.pick("SENT", "SENT", "FAILED", "sent"),
                "recipient_email": self.email(),
                "failure_reason": self.pick(None, "", "mailbox full"),
                "sent_at": self.time(0),
            }

    def topic_events(self):
        # Use even sequence numbers, as service_calls does, so that the two logs have ties.
        for seq in range(0, 3000, 4):
            fields = self.order_content() | {
                "order_id": self.key("o", 200, hot_share=0.1),
                "success": self.chance(0.7),
                "status": self.pick(*STATUSES),
                "email": self.email(),
                "roles": self.roles(),
                "verification_token": self.key("t", 40),
            }
            fields = self.with_nulls(fields, self.pick(*[0.03] * 30, 1))
            yield {
                "seq": seq,
                "topic": self.pick(*TOPICS),
                "ts": self.time(seq // 150),
            } | fields

    def service_calls(self):
        tokens, calls_by_op = ["s0"], defaultdict(list)
        for seq in range(0, 3000, 2):
            op = self.pick(*OPS)
            verifying = op in ("register", "verify_email")
            fields = self.order_content() | self.product_fields()
            fields |= {
                "caller_id": self.key("u", 35),
                "caller_roles": self.roles() + self.pick([], [], [], [None]),
                "order_id": self.key("o", 200, hot_share=0.1),
                "quantity": (
                    self.pick(-1, 0, 8, seq // 30, seq // 12)
                    if op == "set_stock"
                    else self.quantity()
                ),
                "check_unavailable": self.chance(0.3),
                "category": (
                    self.pick(None, *CATEGORIES[2:])
                    if op == "search_products"
                    else fields["category"]
                ),
                "image_id": self.key("i", 14),
                "phrase": self.pick(None, self.pick(*PHRASES), self.pick(*PHRASES)),
                "min_price": self.pick(None, None, self.pick(*PRICES)),
                "max_price": self.pick(None, None, self.pick(*PRICES)),
                "page": self.pick(None, 0, 0, 1, 1, 2, -1, INT_MAX),
                "page_size": self.pick(None, 1, 2, 3, 7, 0, INT_MAX),
                "user_id": self.key(
                    "u", 35, hot_share=0.05 if op == "revoke_all" else 1 / 3
                ),
                "email": self.email(),
                "password_length": self.pick(0, 7, 8, 12, 12, 12, 128, 129),
                "password_ok": self.chance(0.5),
                "token": (
                    self.key("t", 30)
                    if verifying
                    else self.pick(*tokens[-2:], tokens[-1], self.key("s", 45, 0))
                ),
                "new_token": (
                    self.key("t", 30)
                    if verifying
                    else self.pick(*[f"n{seq}"] * 12, "s1", tokens[-1])
                ),
                "role": self.pick(*ROLES),
                "reference_id": self.pick(self.key("o", 200), self.key("u", 35)),
                "mail_type": self.pick(*MAIL_TYPES),
                "error": self.pick(None, "", "relay refused"),
            }
            source_op, *copied_fields = FOLLOW_UP_OPS.get(op, [None])
            if calls_by_op[source_op] and self.chance(0.45):
                source_call = self.pick(*calls_by_op[source_op][-12:])
                fields |= {
                    name: source_call["new_token" if name == "token" else name]
                    for name in copied_fields
                }
            calls_by_op[op].append(fields)
            if op in ("login", "refresh"):
                tokens.append(fields["new_token"])
            yield {"seq": seq, "op": op, "ts": self.time(seq // 75)} | self.with_nulls(
                fields, 0.04
            )
        clock = START
        for seq in range(3000, 3150):
            clock += timedelta(seconds=self.pick(*[0, 1, 20] * 5, 300, 300.000001, 900))
            attempt = {
                "email": self.pick(*["u0@shop.example"] * 2, "x@shop.example"),
                "password_ok": self.chance(0.08),
            }
            yield {"seq": seq, "op": "login", "ts": clock} | attempt

    def claims(self, ts):
        claims = {
            "sub": self.pick(*[self.key("u", 5)] * 9, 7, None),
            "iss": self.pick(*["auth-service"] * 8, "Auth-Service", ["auth-service"]),
            "email": self.pick("a&b@shop.example", None),
            "roles": self.pick(
                *[self.roles()] * 8, ["ROLE_USER", 1, None, ["x"]], "ROLE_USER"
            ),
            "exp": self.pick(
                *[int(ts.timestamp()) + self.pick(0, 1, 900)] * 8,
                10**20,
                1.9e9,
                "1999999999",
            ),
        }
        text = json.dumps(
            {name: value for name, value in claims.items() if self.chance(0.97)}
        )
        return self.pick(
            *[text] * 16,
            None,
            " ",
            text[:-1],
            text + "x",
            f"[{text}]",
            text.replace('"', "'"),
            "null",
        )

    def gateway_requests(self):
        clock = START
        for request_id in range(900):
            in_burst = request_id % 450 < 260
            clock += (
                timedelta(milliseconds=self.pick(0, 3, 60))
                if in_burst
                else timedelta(minutes=self.pick(0, 1, 10))
            )
            ts = clock - timedelta(seconds=self.pick(*[0] * 12, 1, 3))
            fields = {
                "ip": self.key("10.0.0.", 150),
                "user_id": self.pick(self.key("u", 120), self.key("u", 120), None),
                "roles_header": self.pick(
                    ",".join(self.roles()), " ROLE_ADMIN\t,, ROLE_USER ", ",,"
                ),
                "claims_json": self.claims(ts),
                "trace_id": self.key("trace_", 40),
                "duration_ms": (
                    self.pick(3, 20, 75, 150, 150) if request_id % 30 else request_id
                ),
            }
            row = {
                "method": self.pick(
                    "GET", "GET", "POST", "POST", "PUT", "DELETE", "PATCH", "get"
                ),
                "path": self.pick(*PATHS),
            }
            row |= {"request_id": request_id, "ts": ts} | self.with_nulls(fields)
            if in_burst and self.chance(0.85):
                row |= {
                    "method": "GET",
                    "path": "/api/v1/products",
                    "user_id": None,
                    "ip": "10.9.9.9",
                }
            yield from [row] * self.pick(1, 1, 1, 1, 2, 3)

    def log_lines(self):
        rows = []
        for i in range(250):
            entry = {
                "logger": "shop",
                "traceId": self.key("trace_", 40),
                "message": self.pick("saved", "запись\n", 7, None),
            }
            text = json.dumps(
                entry, separators=self.pick(*[(",", ":")] * 5, (", ", ": "))
            )
            row = {
                "ts": self.time(i // 10),
                "application": self.pick(
                    "orders", "orders", "auth", "склад", "a/b=c", "007", ""
                ),
                "host": self.pick("h1", "h2"),
                "level": self.pick("INFO", "INFO", "ERROR", "error"),
                "line": self.pick(
                    *[text] * 8,
                    None,
                    "",
                    "plain text",
                    text[:-5],
                    text + " tail",
                    f"[{text}]",
                ),
            }
            rows += [row, self.pick(row, *rows)] if self.chance(0.2) else [row]
        return rows

    def samples(self, metric, source, labels, levels=None):
        """Yield a time series crossing an hour boundary: a gauge over `levels` if given, otherwise a counter."""
        clock = START + timedelta(minutes=8)
        value = levels[0] if levels else 0.0
        for _ in range(70):
            clock += timedelta(
                seconds=self.pick(*[15] * 40, 0.5, 2, 14.999999, 7.500001, 45, 300, 420)
            )
            if levels:
                value = self.pick(*levels) if self.chance(0.07) else value
            else:
                value = 1.0 if self.chance(0.03) else value + self.pick(0, 1, 4, 9)
            reported = (
                self.pick(math.nan, math.inf, -math.inf)
                if self.chance(0.015)
                else float(value)
            )
            row = dict(
                zip(("application", "instance"), source),
                metric=metric,
                labels=labels,
                ts=clock,
                value=reported,
            )
            yield from [row] * self.pick(*[1] * 9, 2)

    def metric_samples(self):
        gauges = {
            ("up", ""): (0, 1),
            ("kafka_consumer_fetch_manager_records_lag", 'topic="a, b"'): (
                5000,
                1001,
                1000,
            ),
            ("hikaricp_connections_pending", 'instance="h1",pool=""'): (6, 9, 5),
            ("process_cpu_usage", ""): (0.1, 0.7),
            ("jvm_memory_used_bytes", 'area="heap",id="Old Space"'): (96, 90, 85),
            ("jvm_memory_max_bytes", 'area="heap",id="Old Space"'): (
                100,
                100,
                100,
                -1,
                0,
            ),
            ("jvm_memory_used_bytes", 'area="nonheap",subarea="heap"'): (99,),
            ("jvm_memory_max_bytes", 'area="nonheap",subarea="heap"'): (100,),
        }
        counters = [
            ("jvm_gc_pause_seconds_sum", ""),
            ("kafka_consumer_fetch_manager_records_consumed_total", ""),
        ]
        for labels in (
            'method="GET",status="200",uri="/a"',
            'note=",status=",status="503"',
            'status="5000"',
        ):
            counters.append(("http_server_requests_seconds_count", labels))
        for bound in ("0.1", "0.10", "2.5e-1", "+Inf", "many"):
            counters.append(
                ("http_server_requests_seconds_bucket", f'le="{bound}",uri="/a"')
            )
        rows = [
            row
            for source in (("orders", "h1"), ("orders", "h2"), ("", "h1"))
            for metric, labels in [*gauges, *counters]
            for row in self.samples(
                metric, source, labels, gauges.get((metric, labels))
            )
        ]
        return sorted(rows, key=lambda row: row["ts"])
