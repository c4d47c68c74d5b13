"""Service log parsing and trace analysis. Exact duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from backshop.functions.json_fields import parse_json_object, json_string
from backshop.functions.text import sha256
from backshop.functions.times import utc_day
from backshop.operators.keyed import distinct_keys, aggregate_by_key
from backshop.traffic.behaviour import LATENCY_TARGET_MS

# Matched against the raw text so that trace ids are also found in truncated lines.
TRACE_ID_PATTERN = r'"traceId":"(\w+)"'


def trace_id() -> Column:
    """Extract the first trace id from `line`, or null if there is none."""
    return nullif(regexp_extract("line", TRACE_ID_PATTERN, 1), lit(""))


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Add a `parsed` flag for lines that are valid JSON objects, and extract their `logger` and `message`."""
    parsed = lines.withColumn("_json", parse_json_object("line", "logger", "message"))
    fields = {name: json_string(col("_json")[name]) for name in ("logger", "message")}
    return parsed.withColumns({"parsed": isnotnull("_json"), **fields}).drop("_json")


def with_dedup_key(lines: DataFrame) -> DataFrame:
    """Add the `day` and a `digest` of all five columns, used to deduplicate lines without comparing their text."""
    columns = struct(
        unix_micros("ts").alias("ts"), "application", "host", "level", "line"
    )
    return lines.withColumns(
        {"day": utc_day("ts"), "digest": unhex(sha256(to_json(columns)))}
    )


def get_trace_lines(lines: DataFrame, traces: DataFrame) -> DataFrame:
    """Return the parsed log lines for the (`application`, `trace_id`) pairs in `traces`."""
    join_keys = ["application", "trace_id"]
    matched_lines = lines.withColumn("trace_id", trace_id()).join(
        distinct_keys(traces, *join_keys), join_keys, "left_semi"
    )
    return with_json_fields(matched_lines.distinct())


def get_slow_request_lines(
    lines: DataFrame, requests: DataFrame, target_ms: int = LATENCY_TARGET_MS
) -> DataFrame:
    """Return the parsed log lines and maximum `duration_ms` of each trace with a request slower than the target."""
    slow_traces = aggregate_by_key(
        requests.where(col("duration_ms") > target_ms),
        ["trace_id"],
        duration_ms=F.max("duration_ms"),
    )
    return with_json_fields(
        lines.withColumn("trace_id", trace_id())
        .join(slow_traces, "trace_id")
        .distinct()
    )


def summarize_traces(lines: DataFrame) -> DataFrame:
    """Summarize each trace: its line counts, time range, ordered service path and first failing application."""
    is_error = col("level") == "ERROR"
    application_spans = (
        lines.withColumn("trace_id", trace_id())
        .where("trace_id IS NOT NULL")
        .distinct()
        .groupBy("trace_id", "application")
        .agg(
            count("*").alias("lines"),
            count_if(is_error).alias("errors"),
            F.min("ts").alias("entered_at"),
            F.max("ts").alias("left_at"),
            F.min(when(is_error, col("ts"))).alias("failed_at"),
        )
    )
    service_path = sort_array(collect_list(struct("entered_at", "application")))[
        "application"
    ]
    first_failure = F.min(
        when(isnotnull("failed_at"), struct("failed_at", "application"))
    )
    return application_spans.groupBy("trace_id").agg(
        F.sum("lines").alias("line_count"),
        F.min("entered_at").alias("started_at"),
        F.max("left_at").alias("ended_at"),
        F.sum("errors").alias("error_lines"),
        array_join(service_path, ">").alias("service_path"),
        first_failure["application"].alias("first_error_application"),
    )
