"""Render the subject and HTML body for each email type."""

from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, lit, when

from backshop.functions.logic import case_when
from backshop.functions.text import escape_html

VERIFY_URL = "https://shop.example/api/v1/auth/verify?token="


class Template(NamedTuple):
    """Email template with {id}, {detail} and {quantity} placeholders, filled from a notice."""

    subject: str
    body: str


TEMPLATES = {
    "USER_CREATED": Template(
        "Please confirm your email address",
        '<p>Welcome! One click activates your account: <a href="{detail}">{detail}</a></p>',
    ),
    "ROLE_CHANGED": Template(
        "Your access rights have changed",
        "<p>From now on your account has these roles: <b>{detail}</b></p>",
    ),
    "ORDER_CREATED": Template(
        "We have received order {id}",
        "<p>Thank you for order {id}. We are checking our stock for {quantity} of {detail}.</p>",
    ),
    "ORDER_RESERVED": Template(
        "Order {id} is reserved for you",
        "<p>Good news: we have set aside {quantity} of {detail} for order {id}.</p>",
    ),
    "ORDER_CANCELLED": Template(
        "Order {id} has been cancelled",
        "<p>Order {id}, for {quantity} of {detail}, is cancelled and will not be shipped.</p>",
    ),
}

# Columns that only some notice types have.
_OPTIONAL_COLUMN_TYPES = {
    "verification_token": "string",
    "roles": "array<string>",
    "product_id": "string",
    "quantity": "int",
}


def render(
    notices: DataFrame, *passthrough_cols: str, verify_url: str = VERIFY_URL
) -> DataFrame:
    """Render notices as outbox rows: the key, `user_id`, `passthrough_cols`, `detail`, `subject` and `body`.

    `detail` is the verification link, the roles or the product. Values are HTML-escaped in the body; the
    subject is plain text.
    """
    missing_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_COLUMN_TYPES.items()
        if name not in notices.columns
    }
    mail_type = col("type")
    detail = (
        when(mail_type == "USER_CREATED", concat(lit(verify_url), "verification_token"))
        .when(mail_type == "ROLE_CHANGED", array_join("roles", ", "))
        .otherwise(col("product_id"))
    )
    escaped_cols = {
        "detail": escape_html(detail),
        "safe_id": escape_html("reference_id"),
    }
    subject = case_when(
        (mail_type == name, _fill_template(template.subject, id="reference_id"))
        for name, template in TEMPLATES.items()
    )
    body = case_when(
        (
            mail_type == name,
            _fill_template(f"<html><body>{template.body}</body></html>", id="safe_id"),
        )
        for name, template in TEMPLATES.items()
    )
    return (
        notices.withColumns(missing_cols)
        .withColumns(escaped_cols)
        .select(
            "reference_id",
            "type",
            "user_id",
            *passthrough_cols,
            "detail",
            subject.alias("subject"),
            body.alias("body"),
        )
    )


def render_for_users(users: DataFrame, mail_type: str) -> DataFrame:
    """Render an outbox with one account email of the given type per user, addressed to their `email`."""
    notice_cols = {
        "reference_id": col("user_id"),
        "type": lit(mail_type),
        "recipient_email": col("email"),
    }
    return render(users.withColumns(notice_cols), "recipient_email")


def _fill_template(template: str, **column_overrides: str) -> Column:
    """Replace each {field} placeholder with the column of that name, or the one mapped in `column_overrides`."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field:
            parts.append(col(column_overrides.get(field, field)).cast("string"))
    return concat(*parts)
