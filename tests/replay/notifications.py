import html

from tests.replay.common import calls, get_complete_records

MAIL_TYPE_BY_TOPIC = {
    "user.created": "USER_CREATED",
    "user.role-changed": "ROLE_CHANGED",
    "order.created": "ORDER_CREATED",
}


def _due_notifications(tables):
    for row in get_complete_records(
        tables, *MAIL_TYPE_BY_TOPIC, "order.status-changed"
    ):
        if row.topic in MAIL_TYPE_BY_TOPIC or row.status in ("RESERVED", "CANCELLED"):
            reference_id = (
                row.user_id if row.topic.startswith("user.") else row.order_id
            )
            yield row, (
                reference_id,
                MAIL_TYPE_BY_TOPIC.get(row.topic, f"ORDER_{row.status}"),
            )


def resolve_recipients(tables):
    sent_keys = {(row.reference_id, row.type) for row in tables.notifications}
    email_by_user = {}
    for row, key in _due_notifications(tables):
        if row.topic == "user.created":
            email_by_user[row.user_id] = row.email
        outcome = (
            "ALREADY_SENT"
            if key in sent_keys
            else "QUEUED" if row.user_id in email_by_user else "NO_ADDRESS"
        )
        if outcome == "QUEUED":
            sent_keys.add(key)
        yield row.seq, *key, email_by_user.get(row.user_id), outcome


def notification_stream(tables):
    errors = {
        (call.reference_id, call.mail_type): call.error
        for call in reversed(calls(tables, "mail_result"))
    }
    for seq, reference_id, mail_type, email, outcome in resolve_recipients(tables):
        if outcome == "QUEUED":
            error = errors.get((reference_id, mail_type))
            yield reference_id, mail_type, seq, email, (
                "SENT" if error is None else "FAILED"
            ), error


def mail_delivery_stream(tables):
    reports = {
        (call.reference_id, call.mail_type): (call.seq, call.ts)
        for call in calls(tables, "mail_result")[::-1]
    }
    return [
        (*row, *reports.get(row[:2], (None, None)))
        for row in notification_stream(tables)
    ]


def render_notifications(tables):
    """Yield each notification's key, user ID and HTML-escaped detail, omitting the template text."""
    for key, row in {
        key: row for row, key in reversed(list(_due_notifications(tables)))
    }.items():
        if row.topic == "user.created":
            detail = (
                "https://shop.example/api/v1/auth/verify?token="
                + row.verification_token
            )
        else:
            detail = (
                ", ".join(row.roles)
                if row.topic == "user.role-changed"
                else row.product_id
            )
        yield *key, row.user_id, html.escape(detail).replace("&#x27;", "&#39;")
