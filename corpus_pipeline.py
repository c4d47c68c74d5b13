"""Training corpus pipeline: toxicity filtering, deduplication, decontamination, secret redaction and source mixing.

Each stage takes a Spark session, the previous stage's documents and the corpus directory, which also
contains `labels` and `benchmark`. Extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from backshop.llm.decontamination import drop_contaminated
from backshop.llm.jaccard import drop_near_duplicates
from backshop.llm.mixing import interleave, compute_temperature_weights
from backshop.llm.secret_scan import REDACTION, redact_secrets, train_secret_model
from backshop.llm.tables import in_fold, read_table
from backshop.llm.toxicity import drop_toxic, train_toxicity
from backshop.plans.lineage import scratch_table

# Sources are weighted by the square root of their size.
MIX_TEMPERATURE = 2.0


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic, using a model trained with a fifth of the labels held out for evaluation.

    Scores depend only on the full, untruncated text. Null and empty texts are kept, and duplicates get the same result.
    """
    return drop_toxic(
        docs,
        train_toxicity(docs, read_table(spark, sf_dir, "labels").where(~in_fold(0))),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates.

    Texts are compared without truncation. Rows with no ID or no words are kept, but identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item anywhere in their text, regardless of length.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for the redacted texts.

    All rows are kept, including duplicates. Long texts are scanned in full; null and empty texts are unchanged.
    """
    redacted_df = redact_secrets(docs, train_secret_model(), path="source")
    n_chars = when(col("text").contains(REDACTION), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort all rows into training order and add the `interleave` columns, overwriting any with the same names.

    Rows flagged `on_target` come first and match the target source weights. Null counts as its own source.
    Text is ignored, whether null, empty or long, and each duplicate row gets its own position.
    """
    return interleave(docs, compute_temperature_weights(docs, MIX_TEMPERATURE)).orderBy(
        "position"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing intermediate results as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, scratch_table(docs) if index else docs, sf_dir)
    return docs
