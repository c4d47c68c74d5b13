"""Streaming jobs over the gateway log."""

from pyspark.sql import DataFrame, SparkSession

from backshop.sources.inputs import Inputs, empty_table
from backshop.sources.outputs import Commit, Output
from backshop.streaming.runner import CATCH_UP, TriggerConfig
from backshop.streaming.tables import StateTable, run_with_tables
from backshop.traffic.callers import caller_key
from backshop.traffic.throttling import (
    BUCKETS_SCHEMA,
    DEFAULT_BURST,
    DEFAULT_RATE,
    RateLimit,
    update_buckets,
    throttle_arrivals,
)


def throttle_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    rate: int = DEFAULT_RATE,
    burst: int = DEFAULT_BURST,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply per-caller token buckets to requests as they arrive.

    Requests are deduplicated without a watermark, so late arrivals are still processed.
    Appends one row per request to `verdicts`, upserts `buckets` and returns each bucket's totals.
    """
    output = Output(spark, output_dir)
    buckets = StateTable("buckets", ["bucket_key"], empty_table(spark, BUCKETS_SCHEMA))

    def process_batch(
        new_requests: DataFrame, commit: Commit, bucket_state: DataFrame
    ) -> None:
        verdicts = commit.append(
            "verdicts",
            throttle_arrivals(new_requests, bucket_state, RateLimit(rate, burst)),
        ).result()
        buckets.upsert(commit, update_buckets(verdicts, bucket_state))

    log_df = source or Inputs(spark, input_dir).stream(
        "gateway_requests", pace.files_per_batch
    )
    requests = log_df.select("request_id", "ts", caller_key().alias("bucket_key"))
    deduplicated_df = requests.dropDuplicates(["request_id"])
    run_with_tables(
        deduplicated_df,
        process_batch,
        output,
        checkpoint_dir,
        pace,
        buckets,
        asking=requests,
    )
    return output.read(buckets.name).drop("second")
