"""Read and write bucketed Parquet directories, so that aggregations and joins on the bucket key avoid a shuffle.

Spark stores bucketing metadata in its catalog. A table is registered only while the directory is being written
or opened. Because the table is external, dropping it leaves the data files in place.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from backshop.sources.files import Folder


def write_buckets(
    df: DataFrame, path: str, num_buckets: int, bucket_col: str, sort_col: str
) -> None:
    """Write a new bucketed directory, sorting files by `sort_col`. Each task writes one file per bucket it has rows for."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.format("parquet").options(
            path=Folder(df.sparkSession, path).address, compression="zstd"
        )
        writer.bucketBy(num_buckets, bucket_col).sortBy(sort_col).saveAsTable(
            table_name
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, num_buckets: int, bucket_col: str
) -> DataFrame:
    """Read a directory written by `write_buckets`. The bucket count and column must match those used to write it."""
    location = Folder(spark, path).address.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        storage_clause = (
            f"USING parquet CLUSTERED BY ({bucket_col}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {storage_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"backshop_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
