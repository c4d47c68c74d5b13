"""Batch jobs for notifications. They write outbox tables and never send email."""

from pyspark.sql import DataFrame, SparkSession

from backshop.notifications.history import find_missing, summarize_recipients
from backshop.notifications.notices import (
    MAIL_KEY,
    NOTIFYING_TOPICS,
    explain,
    extract_notices,
)
from backshop.notifications.rendering import VERIFY_URL, render
from backshop.operators.keyed import first_per_key
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Output


def render_notifications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    verify_url: str = VERIFY_URL,
) -> DataFrame:
    """Render one email per reference and type from the topic records. Writes and returns `outbox`."""
    notices = extract_notices(Inputs(spark, input_dir).records(*NOTIFYING_TOPICS))
    deduplicated = first_per_key(
        notices.drop("topic", "ts", "order_id", "status", "email"), MAIL_KEY
    )
    with Output(spark, output_dir).commit() as commit:
        return commit.replace(
            "outbox", render(deduplicated, verify_url=verify_url)
        ).result()


def resolve_recipients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay topic history to resolve each notice's point-in-time address and give the reason for any skipped email."""
    inputs = Inputs(spark, input_dir)
    return explain(
        extract_notices(inputs.records(*NOTIFYING_TOPICS)),
        inputs.table("notifications"),
    )


def notification_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize notifications per recipient, including failures and the latest email."""
    return summarize_recipients(Inputs(spark, input_dir).table("notifications"))


def missing_notifications(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the account and order notifications that were never delivered, for resending."""
    read_table = Inputs(spark, input_dir).table
    return find_missing(
        read_table("accounts"), read_table("shop_orders"), read_table("notifications")
    )
