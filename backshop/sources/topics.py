"""Message topic definitions, record validation and key/value serialization."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    to_json,
    try_multiply,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from backshop.functions.logic import all_of, any_of, case_when, present
from backshop.operators.keyed import union_by_name
from backshop.sources.outputs import Commit, Output, read_log_stream

ORDER_CREATED = "order.created"
ORDER_STATUS_CHANGED = "order.status-changed"
INVENTORY_RESERVED = "inventory.reserved"
INVENTORY_REQUESTED = "inventory.requested"
USER_CREATED = "user.created"
USER_ROLE_CHANGED = "user.role-changed"


@dataclass(frozen=True)
class Topic:
    """A topic's required, optional and event-time fields. The first required field is the record key."""

    required: tuple[str, ...]
    time_field: str
    optional: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """All field names except the event-time field."""
        return self.required + self.optional


# Topics published by the shop's services.
TOPICS = {
    ORDER_CREATED: Topic(
        ("order_id", "user_id", "product_id", "quantity"), "created_at"
    ),
    ORDER_STATUS_CHANGED: Topic(
        ("order_id", "user_id", "product_id", "quantity", "status"), "changed_at"
    ),
    INVENTORY_RESERVED: Topic(
        ("order_id", "product_id", "quantity", "success"), "reserved_at", ("reason",)
    ),
    USER_CREATED: Topic(
        ("user_id", "email", "roles", "verification_token"), "created_at"
    ),
    USER_ROLE_CHANGED: Topic(("user_id", "roles"), "changed_at"),
}

# The jobs add an internal topic for requests to reserve or release stock for an order.
_ALL_TOPICS = TOPICS | {
    INVENTORY_REQUESTED: Topic(
        ("order_id", "product_id", "release"), "requested_at", ("quantity",)
    )
}

# Schema of a published record. Consumers process records in order of `seq`, inherited from the triggering event.
RECORD_SCHEMA = "key string, value string, seq bigint"

# Data types of the non-string fields.
_FIELD_TYPES = {
    "quantity": "int",
    "success": "boolean",
    "release": "boolean",
    "roles": "array<string>",
}


def select_topic_records(df: DataFrame, *topics: str) -> DataFrame:
    """Filter to the given topics and select their fields, plus `raw` if present. Keeps incomplete records."""
    fields = dict.fromkeys(
        field for name in topics for field in _ALL_TOPICS[name].fields
    )
    raw_cols = {"raw"}.intersection(df.columns)
    return df.where(col("topic").isin(*topics)).select(
        "seq", "topic", "ts", *fields, *raw_cols
    )


def is_complete(*topics: str) -> Column:
    """Return whether a record belongs to one of the given topics and has all of its required fields."""
    return any_of(
        (col("topic") == name) & present(*_ALL_TOPICS[name].required) for name in topics
    )


def complete(df: DataFrame, *topics: str) -> DataFrame:
    """Return the records of the given topics that have all required fields."""
    return df.where(is_complete(*topics))


def record_rejection_reason(*topics: str) -> Column:
    """Return a record's rejection reason for a consumer of the given topics, or null if it is valid."""

    def build_rejection_reason(topic: Topic) -> Column:
        is_undecodable = all_of(isnull(name) for name in topic.required)
        reason = when(is_undecodable, "UNDECODABLE").when(
            ~present(*topic.required), "MISSING_FIELD"
        )
        return (
            reason.when(col("quantity") < 1, "BAD_QUANTITY")
            if "quantity" in topic.required
            else reason
        )

    return case_when(
        (col("topic") == name, build_rejection_reason(_ALL_TOPICS[name]))
        for name in topics
    ).otherwise("UNKNOWN_TOPIC")


def get_incomplete_records(df: DataFrame, *topics: str) -> DataFrame:
    """Return the records of the given topics that are missing a required field, with a `rejection` column."""
    incomplete_df = df.where(col("topic").isin(*topics) & ~is_complete(*topics))
    return incomplete_df.withColumn("rejection", record_rejection_reason(*topics))


def encode(
    df: DataFrame, topic_name: str, time_col: str = "ts", order: Column | str = "seq"
) -> DataFrame:
    """Serialize rows as topic records: `key`, a JSON `value` with the event time in epoch milliseconds, and `seq`."""
    topic = _ALL_TOPICS[topic_name]
    payload = struct(*topic.fields, unix_millis(time_col).alias(topic.time_field))
    value = to_json(payload, {"ignoreNullFields": "false"})
    return df.select(topic.required[0], value, order).toDF("key", "value", "seq")


def decode(df: DataFrame) -> DataFrame:
    """Parse the JSON `value` of records with a `topic` column, replacing it with `ts` and all topic fields.

    Malformed values produce null fields, so consumers can quarantine them and continue processing.
    """
    fields = list(
        dict.fromkeys(name for topic in _ALL_TOPICS.values() for name in topic.fields)
    )
    time_fields = list(
        dict.fromkeys(topic.time_field for topic in _ALL_TOPICS.values())
    )
    schema = [f"{name} {_FIELD_TYPES.get(name, 'string')}" for name in fields]
    schema += [f"{name} bigint" for name in time_fields]
    value = col("value")
    epoch_millis = coalesce(*(value[name] for name in time_fields))
    return df.withColumn(
        "value", from_json(value.cast("string"), ", ".join(schema))
    ).select(
        *(name for name in df.columns if name != "value"),
        timestamp_micros(try_multiply(epoch_millis, lit(1_000))).alias("ts"),
        *(value[name].alias(name) for name in fields),
    )


def read_topic_stream(
    spark: SparkSession, output_dir: str, topic_name: str
) -> DataFrame:
    """Stream and decode a topic in a job's output directory from the beginning.

    Each commit becomes visible atomically, so no record arrives ahead of an earlier one. The original
    value is kept in `raw`, and records with a null `seq` are treated as undecodable.
    """
    df = read_log_stream(spark, output_dir, topic_name, RECORD_SCHEMA)
    value = when(isnotnull("seq"), col("value")).alias("value")
    return decode(
        df.select(
            "seq", lit(topic_name).alias("topic"), col("value").alias("raw"), value
        )
    )


def topic_sink(df: DataFrame, output_dir: str, topic_name: str) -> DataStreamWriter:
    """Configure a Spark file sink that publishes a stream to a topic in the output directory exactly once."""
    return (
        encode(df, topic_name)
        .writeStream.format("parquet")
        .option("path", f"{output_dir}/{topic_name}")
    )


def publish(commit: Commit, topic_name: str, encoded_df: DataFrame) -> None:
    """Append encoded records that are not already in the topic, making batch job reruns idempotent."""
    commit.append(
        topic_name,
        commit.output.not_yet_in(topic_name, encoded_df, *encoded_df.columns),
    )


def publish_once(output: Output, records_by_topic: dict[str, DataFrame]) -> DataFrame:
    """Idempotently append encoded records to each topic, then return the topics' full decoded contents."""
    with output.commit() as commit:
        for topic, encoded_df in records_by_topic.items():
            publish(commit, topic, encoded_df)
    return decode(
        union_by_name(
            *(
                output.read(topic).withColumn("topic", lit(topic))
                for topic in records_by_topic
            )
        )
    )
