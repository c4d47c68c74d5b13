"""Corpus jobs, each applying one operator to a full table in the input directory."""

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    size,
    sort_array,
)

from backshop.llm.alignment import (
    TokenizerPair,
    count_links,
    encode_texts,
    score_alignments,
)
from backshop.llm.conversations import repair_conversations, explode_repaired_turns
from backshop.llm.decontamination import find_leaks
from backshop.llm.fingerprints import add_fingerprints
from backshop.llm.jaccard import JaccardJoinConfig, cluster_near_duplicates
from backshop.llm.language_model import score_texts, train_language_model
from backshop.llm.license_templates import BASE_STATEMENTS
from backshop.llm.licenses import scan_licenses
from backshop.llm.main_text import extract_main_text, learn_token_weights
from backshop.llm.mixing import interleave, compute_temperature_weights
from backshop.llm.neighbours import build_index, find_nearest_neighbours
from backshop.llm.pseudonyms import pseudonymize
from backshop.llm.secret_scan import find_secrets, train_secret_model
from backshop.llm.tables import in_fold, read_table
from backshop.llm.toxicity import score_toxicity, train_toxicity
from backshop.plans.lineage import scratch_table

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.backshop.pseudonymSecret"
_DEMO_SECRET = "a public key for trial runs"


def near_duplicate_classes(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by five-word shingle similarity and return each document's cluster and link count."""
    return cluster_near_duplicates(
        read_table(spark, input_dir, "documents"), JaccardJoinConfig(threshold)
    ).drop("n_rows")


def source_mix(
    spark: SparkSession, input_dir: str, temperature: float = 2.0
) -> DataFrame:
    """Assign each document a position in the training order, balancing sources with temperature-scaled weights."""
    documents = read_table(spark, input_dir, "documents").select("doc_id", "source")
    return interleave(documents, compute_temperature_weights(documents, temperature))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained on `labels` with a 20% holdout."""
    documents = read_table(spark, input_dir, "documents")
    held_out = in_fold(0)
    model = train_toxicity(
        documents, read_table(spark, input_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _join_distinct(col("hits.term")).alias("terms"),
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint each document so that later versions can be compared without the original text."""
    documents = read_table(spark, input_dir, "documents")
    return add_fingerprints(documents, fingerprint="text").select(
        "doc_id", "fingerprint"
    )


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licenses detected in each document, and count and locate its MIT, Apache and CC BY-NC statements."""
    scanned = scan_licenses(read_table(spark, input_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(BASE_STATEMENTS))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _join_distinct(col("base.label")).alias("base_labels"),
        _join_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def pseudonymized_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace PII (card, phone and other personal numbers, dates, emails) with format-preserving pseudonyms.

    The key is read from spark.backshop.pseudonymSecret. If unset, a publicly known demo key is used.
    """
    secret_key = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if secret_key is None:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(
        read_table(spark, input_dir, "documents"),
        _DEMO_SECRET if secret_key is None else secret_key,
    )
    return pseudonymized.select(
        "doc_id", "text", size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the `benchmark` items found in each document, with their similarity and location."""
    scanned = find_leaks(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return scanned.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def language_model_scores(
    spark: SparkSession, input_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained with a 20% holdout.

    The model grows with the corpus, so the job uses the same plan at any scale: only frequent counts are broadcast.
    """
    documents = read_table(spark, input_dir, "documents")
    held_out = in_fold(1)
    model = train_language_model(documents.where(~held_out), order)
    return score_texts(documents, model, max_broadcast_bytes=0).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_findings(
    spark: SparkSession, input_dir: str, findings_dir: str | None = None
) -> DataFrame:
    """Detect credentials in each document, optionally training on a Parquet directory of reviewed findings."""
    model = train_secret_model(
        spark.read.parquet(findings_dir) if findings_dir else None
    )
    scanned = find_secrets(
        read_table(spark, input_dir, "documents"), model, path="source"
    )
    return scanned.select(
        "doc_id", "n_candidates", size("secrets").alias("n_secrets"), "secrets"
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages that explicitly mark up their article."""
    pages = read_table(spark, input_dir, "pages")
    extracted = extract_main_text(pages, learn_token_weights(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair conversations into alternating user and assistant turns at minimum edit cost; return one row per turn."""
    return explode_repaired_turns(
        repair_conversations(read_table(spark, input_dir, "conversations"))
    )


def token_alignments(
    spark: SparkSession,
    input_dir: str,
    a: str = "byte_bpe_50k.json",
    b: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency.

    Relative tokenizer paths are resolved against the TOKENIZER_DIR environment variable.
    """
    tokenizers = TokenizerPair.read(
        spark, *(Path(os.environ.get("TOKENIZER_DIR", ""), file) for file in (a, b))
    )
    encoded = encode_texts(read_table(spark, input_dir, "documents"), tokenizers)
    encoded = scratch_table(encoded.select("doc_id", "a_ids", "b_ids"))
    return score_alignments(
        encoded, tokenizers, count_links(encoded, tokenizers)
    ).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )


def nearest_vectors(
    spark: SparkSession,
    input_dir: str,
    query_every: int = 20,
    k: int = 20,
    relaxation: float = 2.0,
) -> DataFrame:
    """Run maximum inner product search over `embeddings` for vectors whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, input_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % query_every == 0)
    return find_nearest_neighbours(
        queries, build_index(embeddings), k, relaxation
    ).withColumnRenamed("id", "vec_id")


def _join_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
