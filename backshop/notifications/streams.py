"""Streaming jobs for notifications."""

from pyspark.sql import DataFrame, SparkSession

from backshop.notifications.consumers import (
    ATTEMPT_SCHEMA,
    REPORT_SCHEMA,
    collect_reports,
    log_deliveries,
    queue_mails,
)
from backshop.notifications.notices import (
    MAIL_KEY,
    find_failed_deliveries,
    get_latest_addresses,
)
from backshop.plans.lineage import scratch_table
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output, read_log_stream
from backshop.streaming.runner import (
    CATCH_UP,
    StreamPipeline,
    TriggerConfig,
    run_stream,
)

_LOG_COLUMNS = (*MAIL_KEY, "seq", "recipient_email", "status", "failure_reason")


def notification_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Consume the four notification topics, queue at most one email per reference and type, and log its status.

    Delivery status comes from the relay's mail_result calls, which are read once per run; `mail_delivery_stream`
    consumes them as a stream. Maintains `addresses` and appends to `outbox`, `notifications` and `rejects`.
    Returns the attempts logged by the stream.
    """
    inputs = Inputs(spark, input_dir)
    output = Output(spark, output_dir)
    records = source or inputs.stream("topic_events", pace.files_per_batch)
    failures = scratch_table(find_failed_deliveries(inputs.calls("mail_result")))
    queue_mails(records, inputs, output, checkpoint_dir, pace, failures)
    return output.read("notifications").where("seq IS NOT NULL").select(*_LOG_COLUMNS)


def mail_delivery_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
    calls: DataFrame | None = None,
) -> DataFrame:
    """Join the email and delivery report streams, so failures are logged no matter how late they are reported.

    Emails are queued under the `mails` directory and reports collected under `relay`, each with its own `rejects`.
    The join maintains the full `notifications` log. Returns the new attempts with their delivery reports.
    """
    inputs = Inputs(spark, input_dir)
    pipeline = StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    records = source or inputs.stream("topic_events", pace.files_per_batch)
    calls = calls or inputs.stream("service_calls", pace.files_per_batch)
    attempts = read_log_stream(
        spark, pipeline.folder("mails"), "outbox", ATTEMPT_SCHEMA
    )
    reports = read_log_stream(spark, pipeline.folder("relay"), "reports", REPORT_SCHEMA)
    pipeline.run(
        lambda: queue_mails(records, inputs, *pipeline.place("mails")),
        lambda: collect_reports(calls, *pipeline.place("relay")),
        lambda: log_deliveries(attempts, reports, inputs, *pipeline.place()),
    )
    return (
        pipeline.output()
        .read("notifications")
        .where("seq IS NOT NULL")
        .select(*_LOG_COLUMNS, "report_seq", "reported_at")
    )


def cache_emails_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Maintain each user's latest email address in `addresses` and return that table."""
    output = Output(spark, output_dir)

    def process_batch(updates: DataFrame, commit: Commit) -> None:
        commit.append("addresses", updates, keys=["user_id"])

    records = source or Inputs(spark, input_dir).stream(
        "topic_events", pace.files_per_batch
    )
    run_stream(
        get_latest_addresses(records), process_batch, output, checkpoint_dir, pace
    )
    return output.read("addresses")
