"""Shared helpers for the reference implementations."""

import hashlib

REQUIRED = {
    "order.created": ("order_id", "user_id", "product_id", "quantity"),
    "order.status-changed": ("order_id", "user_id", "product_id", "quantity", "status"),
    "inventory.reserved": ("order_id", "product_id", "quantity", "success"),
    "user.created": ("user_id", "email", "roles", "verification_token"),
    "user.role-changed": ("user_id", "roles"),
}
WHITE_SPACE = "".join(map(chr, range(0x21)))


def blank(text):
    return text is None or not text.strip(WHITE_SPACE)


def digest(text):
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def is_complete(record):
    return all(getattr(record, name) is not None for name in REQUIRED[record.topic])


def calls(tables, *ops):
    return sorted(
        (call for call in tables.service_calls if call.op in ops),
        key=lambda call: call.seq,
    )


def records(tables, *topics):
    return sorted(
        (row for row in tables.topic_events if row.topic in topics),
        key=lambda row: row.seq,
    )


def get_complete_records(tables, *topics):
    return list(filter(is_complete, records(tables, *topics)))


def interleave_by_seq(topic_records, service_calls):
    """Return (topic or op, row) pairs sorted by seq, with records before calls on a tie."""
    tagged = [(row.topic, row) for row in topic_records] + [
        (call.op, call) for call in service_calls
    ]
    return sorted(tagged, key=lambda pair: pair[1].seq)


def can_access(call, owner_id):
    return call.caller_id == owner_id or bool(
        {"ROLE_MANAGER", "ROLE_ADMIN"} & set(call.caller_roles or ())
    )
