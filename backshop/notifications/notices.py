"""Derive at most one email per reference and type from topic records.

Recipients are resolved before deduplication, so a notice without an address does not suppress
later notices with the same key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from backshop.functions.logic import case_when, is_true
from backshop.operators.keyed import last_per_key, mark_preceded, aggregate_by_key
from backshop.operators.running import latest, with_running_aggregates
from backshop.orders.status import PUBLISHED_STATUSES
from backshop.plans.lineage import materialize
from backshop.sources.topics import (
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
    USER_CREATED,
    USER_ROLE_CHANGED,
    complete,
)

NOTIFYING_TOPICS = (
    USER_CREATED,
    USER_ROLE_CHANGED,
    ORDER_CREATED,
    ORDER_STATUS_CHANGED,
)
MAIL_KEY = ["reference_id", "type"]
_TOPIC_TYPES = {
    USER_CREATED: "USER_CREATED",
    USER_ROLE_CHANGED: "ROLE_CHANGED",
    ORDER_CREATED: "ORDER_CREATED",
}
_STATUS_TYPES = {status: f"ORDER_{status}" for status in PUBLISHED_STATUSES}
_CONTENT_COLUMNS = ("user_id", "verification_token", "roles", "product_id", "quantity")


def extract_notices(records: DataFrame) -> DataFrame:
    """Return the complete records that trigger an email, adding `type` and `reference_id`.

    `email` is set to null on all but user.created records.
    """
    topic, status = col("topic"), col("status")
    status_type_expr = case_when(
        (status == name, mail_type) for name, mail_type in _STATUS_TYPES.items()
    )
    type_expr = case_when(
        (topic == name, mail_type) for name, mail_type in _TOPIC_TYPES.items()
    ).otherwise(status_type_expr)
    is_user_event = topic.isin(USER_CREATED, USER_ROLE_CHANGED)
    columns = {
        "type": type_expr,
        "reference_id": when(is_user_event, col("user_id")).otherwise(col("order_id")),
        "email": when(topic == USER_CREATED, col("email")),
    }
    return (
        complete(records, *NOTIFYING_TOPICS)
        .withColumns(columns)
        .where("type IS NOT NULL")
    )


def with_recipients(df: DataFrame) -> DataFrame:
    """Add `recipient_email` by forward-filling `email` per user in `seq` order."""
    return with_running_aggregates(
        df, ["user_id"], ["seq", "email"], recipient_email=latest(col("email"))
    )


def get_latest_addresses(records: DataFrame) -> DataFrame:
    """Each user's address from the last user.created record to arrive."""
    addresses = complete(records, USER_CREATED).selectExpr(
        "user_id", "email", "ts AS cached_at", "seq AS last_seq"
    )
    return last_per_key(addresses, ["user_id"], "last_seq")


def explain(notices: DataFrame, notification_log: DataFrame) -> DataFrame:
    """Return each notice with its recipient and `outcome`: QUEUED, ALREADY_SENT or NO_ADDRESS."""
    resolved = materialize(
        with_recipients(notices.select("seq", "user_id", "email", *MAIL_KEY))
    )
    outcome = (
        when(col("logged") | col("preceded"), "ALREADY_SENT")
        .when(isnull("recipient_email"), "NO_ADDRESS")
        .otherwise("QUEUED")
    )
    return (
        mark_preceded(resolved, MAIL_KEY, isnotnull("recipient_email"))
        .join(
            notification_log.selectExpr(*MAIL_KEY, "true AS logged"), MAIL_KEY, "left"
        )
        .select("seq", *MAIL_KEY, "recipient_email", outcome.alias("outcome"))
    )


def find_new_mails(
    notices: DataFrame, cached_addresses: DataFrame, notification_log: DataFrame
) -> DataFrame:
    """Return the first notice with a recipient for each key not in the log. Failed emails are not retried.

    `cached_addresses` holds the addresses known before any of the notices, whose types must be those produced
    by `extract_notices`. Emails for the same reference share most values. They are shuffled once, as a single
    row, and emitted as adjacent rows, so those values compress well in the shuffle and in the output tables.
    """
    resolved = (
        with_recipients(notices)
        .join(
            cached_addresses.selectExpr("user_id", "email AS cached"), "user_id", "left"
        )
        .withColumn("recipient_email", coalesce("recipient_email", "cached"))
        .selectExpr(
            *MAIL_KEY, "seq", "recipient_email", "ts AS sent_at", *_CONTENT_COLUMNS
        )
    )
    mail_struct = struct(*resolved.drop("reference_id").columns)
    mail_types = [*_TOPIC_TYPES.values(), *_STATUS_TYPES.values()]
    first_per_type = array(
        *(
            min_by("mail", when(col("mail.type") == mail_type, col("mail.seq")))
            for mail_type in mail_types
        )
    )
    logged_types = notification_log.groupBy("reference_id").agg(
        collect_set("type").alias("logged")
    )
    return (
        resolved.where("recipient_email IS NOT NULL")
        .select("reference_id", mail_struct.alias("mail"))
        .groupBy("reference_id")
        .agg(first_per_type.alias("mails"))
        .join(logged_types, "reference_id", "left")
        .select("reference_id", "logged", inline("mails"))
        .where(isnotnull("type") & ~is_true(array_contains("logged", col("type"))))
        .drop("logged")
    )


def find_address_updates(records: DataFrame, cached_addresses: DataFrame) -> DataFrame:
    """Return each user's latest address in `records`, unless the cached one has an equal or higher `seq`."""
    cached_seqs = cached_addresses.selectExpr("user_id", "last_seq AS cached_seq")
    candidates = get_latest_addresses(records).join(cached_seqs, "user_id", "left")
    return candidates.where("cached_seq IS NULL OR cached_seq < last_seq").drop(
        "cached_seq"
    )


def find_failed_deliveries(reports: DataFrame) -> DataFrame:
    """Return the emails whose first mail_result call from the relay has an error, as `failure_reason`."""
    reports = reports.withColumnRenamed("mail_type", "type")
    return aggregate_by_key(
        reports, MAIL_KEY, failure_reason=min_by("error", "seq")
    ).where("failure_reason IS NOT NULL")


def with_status(mails: DataFrame) -> DataFrame:
    """Add `status`: SENT if `failure_reason` is null, otherwise FAILED."""
    return mails.withColumn(
        "status", when(isnull("failure_reason"), "SENT").otherwise("FAILED")
    )
