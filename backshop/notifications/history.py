"""Query the notification log for delivery history and missing notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from backshop.notifications.notices import MAIL_KEY
from backshop.operators.keyed import distinct_keys
from backshop.orders.status import ACTIVE_STATUSES


def filter_by_recipients(
    notification_log: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Return the log rows whose `recipient_email` appears in `recipients`."""
    return notification_log.join(
        distinct_keys(recipients, "recipient_email"), "recipient_email", "left_semi"
    )


def filter_by_mail_keys(notification_log: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the log rows whose (`reference_id`, `type`) pair appears in `keys`."""
    return notification_log.join(distinct_keys(keys, *MAIL_KEY), MAIL_KEY, "left_semi")


def summarize_recipients(notification_log: DataFrame) -> DataFrame:
    """Return attempted, sent and failed counts per recipient, with the latest email and the latest failure."""
    is_failed = col("status") == "FAILED"
    newest_first = struct((-unix_micros("sent_at")).alias("age"), *MAIL_KEY)
    return notification_log.groupBy("recipient_email").agg(
        count("*").alias("attempts"),
        count_if(col("status") == "SENT").alias("sent"),
        count_if(is_failed).alias("failed"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        *(
            min_by(name, newest_first).alias(f"last_{name}")
            for name in (*MAIL_KEY, "status")
        ),
        min_by("failure_reason", when(is_failed, newest_first)).alias(
            "last_failure_reason"
        ),
    )


def find_missing(
    accounts: DataFrame, orders: DataFrame, notification_log: DataFrame
) -> DataFrame:
    """Return the emails expected for the stored accounts and orders that failed or were never attempted."""
    status = col("status")
    follow_up_type = when(status.isin(*ACTIVE_STATUSES), "ORDER_RESERVED").when(
        status == "CANCELLED", "ORDER_CANCELLED"
    )
    mail_types = array_compact(array(lit("ORDER_CREATED"), follow_up_type))
    expected = orders.select(
        col("order_id").alias("reference_id"),
        explode(mail_types).alias("type"),
        "user_id",
    )
    expected = expected.union(
        accounts.selectExpr(
            "user_id AS reference_id", "'USER_CREATED' AS type", "user_id"
        )
    )
    return (
        expected.join(notification_log, MAIL_KEY, "left")
        .where(~status.eqNullSafe("SENT"))
        .join(accounts.select("user_id", "email"), "user_id", "left")
        .withColumn("gap", when(status.isNull(), "NEVER_ATTEMPTED").otherwise("FAILED"))
        .select(*MAIL_KEY, "user_id", "email", "gap", "failure_reason")
    )
