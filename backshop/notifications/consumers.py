"""Source-agnostic stream consumers for notifications and the relay's delivery reports. No email is sent here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, struct

from backshop.functions.logic import present
from backshop.notifications.notices import (
    MAIL_KEY,
    NOTIFYING_TOPICS,
    find_new_mails,
    find_address_updates,
    extract_notices,
    with_status,
)
from backshop.notifications.rendering import render
from backshop.operators.keyed import (
    first_per_key_partitioned,
    union_by_name,
    add_missing_columns,
)
from backshop.plans.lineage import materialize
from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import get_incomplete_records, select_topic_records
from backshop.streaming.merging import restore_source_seq
from backshop.streaming.runner import TriggerConfig, run_stream
from backshop.streaming.tables import (
    StateTable,
    track_min_seq_rows,
    initialize_tables,
    run_with_tables,
)

ATTEMPT_SCHEMA = "reference_id string, type string, seq bigint, recipient_email string, sent_at timestamp"
REPORT_SCHEMA = "reference_id string, type string, report_seq bigint, reported_at timestamp, failure_reason string"
_ADDRESS_SCHEMA = "user_id string, email string, cached_at timestamp, last_seq bigint"


def queue_mails(
    records: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
    failures: DataFrame | None = None,
) -> None:
    """Append the first notice with a recipient to `outbox` for each reference and type not yet logged.

    State consists of the `addresses` table and the keys of `notifications`. That log is append-only: an email
    is logged as SENT unless it appears in `failures`. Incomplete records are written to `rejects`.
    """
    addresses = StateTable(
        "addresses", ["user_id"], empty_table(inputs.spark, _ADDRESS_SCHEMA)
    )
    notification_log = StateTable(
        "notifications",
        MAIL_KEY,
        add_missing_columns(inputs.table("notifications"), ATTEMPT_SCHEMA),
        insert_only=True,
    )
    failures = failures or empty_table(inputs.spark, REPORT_SCHEMA)

    def process_batch(
        batch: DataFrame,
        commit: Commit,
        cached_addresses: DataFrame,
        logged_keys: DataFrame,
    ) -> None:
        commit.append(
            "rejects",
            restore_source_seq(get_incomplete_records(batch, *NOTIFYING_TOPICS)),
        )
        addresses.upsert(commit, find_address_updates(batch, cached_addresses))
        mails = materialize(
            restore_source_seq(
                find_new_mails(extract_notices(batch), cached_addresses, logged_keys)
            )
        )
        commit.append("outbox", render(mails, "seq", "recipient_email", "sent_at"))
        notification_log.upsert(
            commit, with_status(mails.join(failures, MAIL_KEY, "left"))
        )

    records = select_topic_records(records, *NOTIFYING_TOPICS)
    run_with_tables(
        records,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        addresses,
        notification_log,
        asking=extract_notices(records),
    )


def collect_reports(
    calls: DataFrame, output: Output, checkpoint_dir: str | None, pace: TriggerConfig
) -> None:
    """Deduplicate the relay's mail_result calls, appending the one with the lowest `seq` per email to `reports`."""

    def process_batch(
        invalid_reports: DataFrame, commit: Commit, earliest_reports: DataFrame
    ) -> None:
        commit.append(
            "rejects", invalid_reports.withColumn("rejection", lit("MISSING_FIELD"))
        )
        commit.append(
            "reports",
            earliest_reports.drop("is_first").toDF(
                *MAIL_KEY, "report_seq", "reported_at", "failure_reason"
            ),
        )

    reports = calls.where("op = 'mail_result'").selectExpr(
        "reference_id", "mail_type AS type", "seq", "ts", "error"
    )
    earliest_reports = track_min_seq_rows(reports.where(present(*MAIL_KEY)), MAIL_KEY)
    run_stream(
        reports.where(~present(*MAIL_KEY)),
        process_batch,
        output,
        checkpoint_dir,
        pace,
        earliest_reports,
    )


def log_deliveries(
    attempts: DataFrame,
    reports: DataFrame,
    inputs: Inputs,
    output: Output,
    checkpoint_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Upsert each attempt into `notifications` as SENT immediately, and update it once its report is matched.

    The stream-stream join has no watermark, so state for both sides is retained indefinitely.
    """
    notification_log = StateTable(
        "notifications",
        MAIL_KEY,
        add_missing_columns(
            add_missing_columns(inputs.table("notifications"), ATTEMPT_SCHEMA),
            REPORT_SCHEMA,
        ),
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        deduplicated = first_per_key_partitioned(
            batch, MAIL_KEY, struct(isnull("report_seq"), "report_seq")
        )
        notification_log.upsert(commit, with_status(deduplicated))

    initialize_tables(output, notification_log)
    updates = union_by_name(attempts, attempts.join(reports, MAIL_KEY))
    run_stream(
        updates, process_batch, output, checkpoint_dir, pace, output_mode="append"
    )
