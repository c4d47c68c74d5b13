"""Test all operators and stages on nulls, empty and long texts, duplicates, column name conflicts and empty input."""

from functools import cache

import pytest
from pyspark.sql.functions import col, expr, lit, md5

import corpus_pipeline
from backshop.llm.decontamination import find_leaks
from backshop.llm.fingerprints import add_fingerprints, add_signatures
from backshop.llm.jaccard import cluster_near_duplicates
from backshop.llm.language_model import score_texts, train_language_model
from backshop.llm.licenses import scan_licenses
from backshop.llm.main_text import extract_main_text, learn_token_weights
from backshop.llm.mixing import interleave, compute_temperature_weights
from backshop.llm.pseudonyms import pseudonymize
from backshop.llm.secret_scan import find_secrets, train_secret_model
from backshop.llm.tables import read_table
from backshop.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import DOCUMENT_SCHEMA, prose
from tests.support import assert_same_rows, frame, collect_rows

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (None, "no id at all", "en", "a", None),
    (3, "said twice", "en", "", 10),
    (3, "said twice", "en", "", 10),
    (4, prose(120_000, 0), None, "b", 1),
    (5, "x" * 300_000, "en", "b", 300_000),
    (-(2**63), " \n\t\x00😀 İß́", "en", "b", 9),
]
# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = "id row score hits leaks matches position block secrets pseudonyms size draw counts _ __ a.b".split()

get_secret_model = cache(train_secret_model)


def toxicity(rows):
    return score_toxicity(
        rows,
        train_toxicity(rows, rows.selectExpr("doc_id", "int(doc_id = 3) AS toxic")),
    )


def leaks(rows):
    return find_leaks(
        rows, rows.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    )


def main_text(rows):
    pages_df = rows.withColumn("html", col("text"))
    return extract_main_text(pages_df, learn_token_weights(pages_df))


# Row-preserving operators, each paired with a SQL predicate its output must satisfy for null and empty text.
OPERATORS = {
    "toxicity": (toxicity, "score BETWEEN 0 AND 0.5 AND size(hits) = 0"),
    "mixing": (
        lambda rows: interleave(rows, compute_temperature_weights(rows, 2)),
        "position >= 0",
    ),
    "fingerprints": (
        lambda rows: add_fingerprints(rows, fingerprint="text"),
        "fingerprint = repeat('0', 272)",
    ),
    "signatures": (add_signatures, "size(signatures) = 0"),
    "licenses": (scan_licenses, "n_words = 0 AND size(matches) = 0"),
    "pseudonyms": (
        lambda rows: pseudonymize(rows, "key"),
        "size(pseudonyms) = 0 AND isnull(text) = (doc_id = 1)",
    ),
    "leaks": (leaks, "size(leaks) = 0"),
    "language model": (
        lambda rows: score_texts(rows, train_language_model(rows)),
        "n_tokens = 1 AND score < 0",
    ),
    "sharded model": (
        lambda rows: score_texts(rows, train_language_model(rows), -1),
        "n_known = 1 AND score < 0",
    ),
    "secrets": (
        lambda rows: find_secrets(rows, get_secret_model(), path="source"),
        "n_candidates + size(secrets) = 0",
    ),
    "main text": (main_text, "text = ''"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    # The text of the last row is deliberately not valid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 6L, string(X'61FF20C3'), 'en', 'a', 3L")
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, expr("map(1, 2)"))
    tables = {
        "documents": frame(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
        .union(invalid_utf8_df)
        .withColumns(extra_columns),
        "labels": frame(
            spark,
            [(1, 1), (2, None), (None, 0), (3, 0), (3, 1)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": frame(
            spark,
            [(None, prose(20, 1)), (1, None), (1, "")],
            "item_id bigint, text string",
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return corpus_dir


@pytest.mark.parametrize("job", OPERATORS)
def test_operators_preserve_all_rows_and_columns(job, spark, folder, side_by_side):
    def check_operator(job):
        (operator, empty_predicate), df = OPERATORS[job], read_table(
            spark, folder, "documents"
        )
        output_df = operator(df)
        passthrough = [
            "doc_id",
            "source",
            expr("string(struct(id, row, size, _, `a.b`))"),
        ]
        actual = collect_rows(
            output_df,
            *passthrough,
            expr(f"doc_id NOT IN (1, 2) OR doc_id IS NULL OR {empty_predicate}"),
        )
        assert_same_rows(actual, collect_rows(df, *passthrough, lit(True)))
        assert output_df.columns[: len(df.columns)] == df.columns and len(
            set(output_df.columns)
        ) == len(output_df.columns)
        assert operator(df.where("doc_id = 0")).collect() == []

    side_by_side(check_operator)


def test_similarity_join_returns_one_row_per_key(spark, folder):
    df = read_table(spark, folder, "documents")
    expected = [
        (key, key, 0, 0, 1 + (key == 3)) for key in (-(2**63), 1, 2, 3, 4, 5, 6)
    ]
    assert_same_rows(collect_rows(cluster_near_duplicates(df)), expected)


@pytest.mark.parametrize("job", dict(corpus_pipeline.STAGES))
def test_stages_preserve_clean_rows_and_all_columns(job, spark, folder, side_by_side):
    def check_stage(job):
        stage = dict(corpus_pipeline.STAGES)[job]
        df = read_table(spark, folder, "documents")
        output_df = stage(spark, df, folder)
        expected = collect_rows(df, "doc_id", md5("text"), "n_chars")
        actual = collect_rows(output_df, "doc_id", md5("text"), "n_chars")
        assert_same_rows(
            actual, set(expected) if job == "near_duplicates" else expected
        )
        assert job == "mixing" or output_df.dtypes == df.dtypes
        assert stage(spark, df.where("doc_id = 0"), folder).collect() == []

    side_by_side(check_stage)
