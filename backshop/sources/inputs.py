"""Batch and streaming readers for input tables, always using the declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from backshop.operators.keyed import upsert
from backshop.plans.session import apply_defaults
from backshop.sources.outputs import Output
from backshop.sources.schemas import SCHEMAS
from backshop.sources.topics import select_topic_records


class Inputs:
    """Reader for a directory that stores each table as `<name>.parquet`, either a file or a directory of files.

    To chain jobs, list upstream output directories after the input directory, separated by commas.
    An upstream table called `<name>` replaces that input table, and one called `new_<name>` is upserted into it.
    """

    def __init__(self, spark: SparkSession, folders: str):
        apply_defaults(spark)
        self.spark, self.folders = spark, str(folders)
        self.folder, *upstream_folders = (
            folder.rstrip("/") for folder in self.folders.split(",")
        )
        self._outputs = [Output(spark, folder) for folder in upstream_folders]
        for output in self._outputs:
            if not output.commits:
                raise FileNotFoundError(
                    f"No job has committed anything to {output.path}"
                )

    def table(self, name: str) -> DataFrame:
        """Read a table, applying upstream replacements and upserts in order."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        for output in self._outputs:
            if name in output.tables:
                df = _select_declared_columns(df, output, name)
            elif f"new_{name}" in output.tables:
                df = upsert(
                    df,
                    _select_declared_columns(df, output, f"new_{name}"),
                    df.columns[:1],
                )
        return df

    def calls(self, *ops: str) -> DataFrame:
        """Read the service calls for the given operations."""
        return self.table("service_calls").where(col("op").isin(*ops))

    def records(self, *topics: str) -> DataFrame:
        """Read the records for the given topics, including incomplete ones."""
        return select_topic_records(self.table("topic_events"), *topics)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table in the base input directory from the beginning, in file arrival order."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a directory; a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


def _select_declared_columns(
    reference_df: DataFrame, output: Output, name: str
) -> DataFrame:
    """Select the declared columns from an output table. Raises `TypeError` on a missing column or type mismatch."""
    df = output.read(name)
    if mismatched_columns := [
        column for column in reference_df.dtypes if column not in df.dtypes
    ]:
        raise TypeError(f"{output.path}/{name} lacks the columns {mismatched_columns}")
    return df.select(reference_df.columns)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )
