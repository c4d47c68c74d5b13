"""Helpers for reading the tables of a corpus directory and splitting documents into folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from backshop.llm.tasks import TEXT_DEFAULTS
from backshop.plans.session import apply_defaults

FOLDS = 5


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Apply the session defaults for text processing and read `<name>.parquet` from `input_dir`."""
    apply_defaults(spark, TEXT_DEFAULTS)
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return a predicate for documents in the given fold, assigned deterministically by hashing `doc_id`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == fold
