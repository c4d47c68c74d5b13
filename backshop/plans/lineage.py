"""Truncate lineage by writing to shared cluster storage, so results survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions may fall back to a temp directory."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="backshop-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application ID."""
    return f"{get_checkpoint_dir(spark)}/backshop-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table, optionally partitioned by the given columns.

    This costs more to write than `materialize`, but gives the optimizer accurate size statistics. That matters
    for the small side of a join, and in loops, where size estimates would compound across iterations.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection on the driver so Spark cleans up unused shuffle files promptly."""
    spark.sparkContext._jvm.System.gc()
