"""Test Bloom filter error bounds and compare the language model with exact counts computed in pure Python."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from backshop.llm.bloom import build_filter, estimate_counts, read_levels
from backshop.llm.jobs import language_model_scores
from backshop.llm.language_model import score_texts, train_language_model
from backshop.llm.packing import pack, pack_keys, unpack, unpack_keys
from tests.llm.corpus import column, documents, prose
from tests.support import assert_same_rows, collect_rows, session_with


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def grams(text, order):
    padded = ["start"] * (order - 1) + tokens(text)
    return list(zip(*(padded[offset:] for offset in range(order))))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    phrases = [prose(4, seed) for seed in range(60)]
    edge_cases = [None, "", "\t \r\n", "É é E e e a\x00b \x00 \x1c 😀 😁", "end </s>"]
    return [" ".join(rng.choices(phrases, k=12)) for _ in range(300)] + edge_cases * 3


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = rng.zipf(1.5, 40_000) - 1
    cells = build_filter(keys, counts, 2)
    estimates = estimate_counts(
        read_levels(
            cells, np.zeros(len(keys), int), np.full(len(keys), len(cells)), keys
        ),
        2,
    )
    stored_counts = np.where(counts >= 2, counts, 0)
    assert (estimates >= stored_counts / 1.42).all() and (
        estimates > stored_counts * 1.42
    ).mean() < 0.01


@pytest.mark.parametrize("count", [1, 2, 128, 129, 5_000])
@pytest.mark.parametrize("bits", [1, 20, 64])
def test_packing_round_trips_and_compresses_near_entropy_bound(count, bits):
    numbers = np.random.default_rng(count).integers(
        2**bits, size=count, dtype=np.uint64
    )
    keys = np.sort(numbers) << (64 - bits)
    assert (unpack(pack(numbers)) == numbers).all() and (
        unpack_keys(pack_keys(keys)) == keys
    ).all()
    assert (
        count < 5_000
        or 8 * len(pack_keys(keys)) / count < max(bits - math.log2(count), 0) + 3
    )


def test_counts_and_base_scores_are_exact(spark, texts, tmp_path):
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens(text)
    )
    total, expected = counts.total(), []
    for i, doc_tokens in enumerate(map(tokens, texts)):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected.append(
            (
                i,
                held_out[i],
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                score,
            )
        )
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        collect_rows(language_model_scores(spark, tmp_path).drop("score")), expected
    )


@pytest.mark.parametrize("min_count", [1, 2])
def test_scores_approximate_exact_model_and_favor_original_word_order(
    spark, texts, min_count
):
    train_texts, held_out = texts[10:300], texts[:10]
    counts = Counter(
        ngram
        for text in train_texts
        for order in (1, 2, 3)
        for ngram in grams(text, order)
    )
    total = sum(len(tokens(text)) for text in train_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    counts.update({("start",): len(train_texts), ("start", "start"): len(train_texts)})

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (total + 0.5 * (vocab_size + 1))
        weight = 0.3 * (counts[ngram[:-1]] >= min_count)
        pruned_count = counts[ngram] * (counts[ngram] >= min_count)
        return weight * pruned_count / max(counts[ngram[:-1]], 1) + (
            1 - weight
        ) * compute_probability(ngram[1:])

    model = train_language_model(
        documents(spark, train_texts), interpolation=0.3, min_count=min_count
    )
    scored_df = score_texts(
        documents(
            spark, held_out + [" ".join(sorted(text.split())) for text in held_out]
        ),
        model,
    )
    scores = column(scored_df, "score")
    base_scores = column(scored_df, "base_score")
    exact_scores = [
        sum(math.log10(compute_probability(ngram)) for ngram in grams(text, 3))
        for text in held_out
    ]
    assert scores[:10] == pytest.approx(exact_scores, rel=0.06)
    assert all(
        original > base > reordered
        for original, base, reordered in zip(scores[:10], base_scores, scores[10:])
    )


def test_singleton_ngrams_contribute_to_score(spark):
    df = documents(spark, ["each of these words occurs once"])
    unigram = 1.5 / (7 + 0.5 * 8)
    trigram = 0.15 + 0.85 * (0.15 + 0.85 * unigram)
    assert column(score_texts(df, train_language_model(df)), "score") == pytest.approx(
        [7 * math.log10(trigram)]
    )


def test_sharded_model_scores_match_broadcast_model(spark, texts):
    df = documents(spark, texts)
    model = train_language_model(df.where("doc_id % 2 = 0"))
    assert_same_rows(
        collect_rows(score_texts(df, model, max_broadcast_bytes=0)),
        collect_rows(score_texts(df, model)),
    )


@pytest.mark.parametrize(
    "order, training", [(1, "true"), (4, "doc_id = 7"), (2, "false")]
)
def test_sharded_scoring_handles_multiple_batches_and_empty_shards(
    spark, texts, order, training
):
    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    df = documents(session, texts).selectExpr(
        "*", "1 AS id", "2 AS row", "3 AS batch", "'old' AS score"
    )
    model = train_language_model(df.where(training), order, min_count=1)
    repeated_df = df.union(df)
    assert_same_rows(
        collect_rows(score_texts(repeated_df, model, -1)),
        collect_rows(score_texts(repeated_df, model)),
    )
    assert score_texts(df.limit(0), model, -1).count() == 0
