"""Streaming jobs that ingest the combined event feed into tables and split it into keyed topics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, lit

from backshop.functions.times import utc_day
from backshop.operators.keyed import union_by_name
from backshop.sources.inputs import Inputs
from backshop.sources.outputs import Commit, Output
from backshop.sources.topics import (
    RECORD_SCHEMA,
    TOPICS,
    decode,
    is_complete,
    record_rejection_reason,
    select_topic_records,
    topic_sink,
)
from backshop.streaming.runner import (
    CATCH_UP,
    StreamPipeline,
    TriggerConfig,
    run_query,
    run_stream,
)


def topic_ingest_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Ingest each topic into a typed table, quarantining invalid records without stopping the stream.

    Appends to one table per topic and to `rejects`. Returns counts of the records written so far by
    topic, day and verdict.
    """
    output = Output(spark, output_dir)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append("rejects", batch_df.where("rejection IS NOT NULL"))
        for topic in TOPICS:
            commit.append(
                topic,
                select_topic_records(batch_df.where("rejection IS NULL"), topic).drop(
                    "topic"
                ),
            )

    source = source or Inputs(spark, input_dir).stream(
        "topic_events", pace.files_per_batch
    )
    run_stream(
        source.withColumn("rejection", record_rejection_reason(*TOPICS)),
        process_batch,
        output,
        checkpoint_dir,
        pace,
    )

    written_df = union_by_name(
        output.read("rejects"),
        *(output.read(name).withColumn("topic", lit(name)) for name in TOPICS)
    )
    verdict = coalesce("rejection", lit("ACCEPTED"))
    return written_df.groupBy(
        "topic", utc_day("ts").alias("day"), verdict.alias("verdict")
    ).agg(
        count("*").alias("records"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def publish_topics_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
    source: DataFrame | None = None,
) -> DataFrame:
    """Split the combined event feed into five keyed topics so that each consumer reads only its own.

    Each topic is a file sink with its own checkpoint. Incomplete records are also published, for consumers
    to quarantine. Reads the topics back and returns record counts by topic and day.
    """
    pipeline = StreamPipeline(spark, output_dir, checkpoint_dir, pace)
    source = source or Inputs(spark, input_dir).stream(
        "topic_events", pace.files_per_batch
    )

    def publish_topic(name: str) -> None:
        sink = topic_sink(select_topic_records(source, name), pipeline.root, name)
        run_query(spark, sink, pipeline.folder(name), pipeline.checkpoint(name), pace)

    pipeline.run(*(partial(publish_topic, name) for name in TOPICS))
    topic_dfs = (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(pipeline.folder(name))
        .withColumn("topic", lit(name))
        for name in TOPICS
    )
    return (
        decode(union_by_name(*topic_dfs))
        .groupBy("topic", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("records"),
            count_if(is_complete(*TOPICS)).alias("complete"),
            count_distinct("key").alias("record_keys"),
            F.max("seq").alias("last_seq"),
        )
    )
