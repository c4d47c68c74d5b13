"""Scoring texts by an n-gram language model whose counts live in a log-frequency Bloom filter.

A word's own probability is (c + 0.5) / (N + 0.5 * (V + 1)), for its count c among N training tokens
of V kinds. Each longer n-gram whose context is known is then interpolated with the probability so far
(Jelinek and Mercer, 1980), using counts probed from the filter.

The counts of frequent n-grams are broadcast, and have a bounded size for any corpus. For the rest, texts are
dealt into batches of a few megabytes that ask the shards. A small model can be broadcast whole instead, so that
texts are scored where they lie; the scores are the same.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from backshop.llm.hashing import bounds_of
from backshop.llm.ngram_counts import (
    MAX_BUFFERED_KEYS,
    TieredCounts,
    CountConfig,
    CountTable,
    Tokens,
    count_into_shards,
    required_key_bits,
    tokenize,
)
from backshop.llm.shard_lookup import (
    REQUEST_SCHEMA,
    BatchCounts,
    look_up_counts,
    build_lookup_requests,
    read_lookup_responses,
)
from backshop.llm.tasks import (
    TEXT_DEFAULTS,
    add_fields,
    chunks,
    map_texts,
    unused_column_name,
    text_bytes,
)
from backshop.plans.lineage import release_shuffles, new_scratch_path
from backshop.plans.session import apply_defaults, get_shuffle_partitions
from backshop.sources.buckets import read_buckets, write_buckets

_BYTES_PER_TOKEN = 6
_BROADCAST_BYTES = 256 * 2**20
_BATCHES_PER_BUCKET, _MAX_BUCKETS = 4, 100_000
# Larger chunks contain more duplicate n-grams, and each distinct n-gram is looked up only once.
_SCORING_BATCH_CHARS = 512 * 1024
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_SCORE_COLUMNS = [field.split()[0] for field in _SCORE_SCHEMA.split(",")]


class SmoothingParams(NamedTuple):
    """Model parameters other than the counts: training corpus statistics and interpolation settings."""

    texts: int
    tokens: int
    vocabulary: int
    order: int
    interpolation: float
    min_count: int
    key_bits: int


@dataclass(frozen=True)
class LanguageModel:
    """Persisted count shards and their smoothing parameters. `cells` is the total number of Bloom filter cells."""

    shards: DataFrame
    counting: CountConfig
    cells: int
    smoothing: SmoothingParams

    @property
    def size(self) -> int:
        """In-memory size of the counts, in bytes."""
        return 8 * self.cells + 16 * self.smoothing.vocabulary


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    interpolation: float = 0.15,
    min_count: int = 1,
    text: str = "text",
) -> LanguageModel:
    """Train a model by counting all n-grams up to `order`. `interpolation` is the weight of each higher order.

    By default every n-gram is added to the filter, so training texts score far higher than unseen texts.
    A higher `min_count` prunes rare n-grams of two or more words. Null text is treated as empty, which is a
    single end token. Duplicate rows are counted each time, and empty input produces an empty model.
    """
    if order < 1 or min_count < 1 or not 0 <= interpolation < 1:
        raise ValueError(
            "The order and min_count must be at least 1, and interpolation from 0 to below 1"
        )
    spark = documents.sparkSession
    texts = documents.select(text_bytes(text).alias("text"))
    apply_defaults(spark, TEXT_DEFAULTS)
    num_rows, total_bytes = (
        texts.agg(F.count("*"), F.sum(length("text"))).fillna(0).first()
    )
    key_bits = required_key_bits(
        (order - 1) * (num_rows + total_bytes // _BYTES_PER_TOKEN)
    )
    frequent_level = _min_broadcast_level(
        2 * num_rows + total_bytes // 2, order, min_count
    )
    count_config = CountConfig(
        order,
        key_bits,
        min_count,
        frequent_level,
        _estimate_num_partitions(spark, total_bytes, order),
    )
    shards = count_into_shards(texts, count_config)
    totals = (
        shards.agg(F.sum("tokens"), F.sum(length("words")), F.sum(length("cells")))
        .fillna(0)
        .first()
    )
    smoothing = SmoothingParams(
        num_rows, totals[0], totals[1] // 8, order, interpolation, min_count, key_bits
    )
    return LanguageModel(shards, count_config, totals[2] // 8, smoothing)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = _BROADCAST_BYTES,
    text: str = "text",
) -> DataFrame:
    """Add `score`, the log10 probability of the full text, and `base_score`, its unigram-only equivalent.

    Also adds `n_tokens` and `n_known` (in-vocabulary tokens), replacing any existing columns with these four names.
    Null and empty texts are a single end token, and long texts are not truncated. All rows are kept, including
    duplicates; empty input produces empty output. Models up to `max_broadcast_bytes` are broadcast in full.
    """
    frequent_tier = _broadcast_tier(model, is_frequent=True)
    if model.size <= max_broadcast_bytes:
        score_fn = partial(
            _score_by_tables,
            model.smoothing,
            (frequent_tier, _broadcast_tier(model, is_frequent=False)),
        )
        return add_fields(
            documents,
            map_texts(score_fn, _SCORE_SCHEMA, text, chunk_chars=_SCORING_BATCH_CHARS),
        )

    batched_rows = _assign_batches(documents, text, model.smoothing.order)
    temp_col = unused_column_name(documents)
    texts = batched_rows.select(
        "batch", "id", col("row")[text].alias("text")
    ).withColumn("text", text_bytes("text"))
    scores = _score_in_batches(texts, model, frequent_tier)
    scored = batched_rows.join(scores, "id").select(
        "row.*", struct(*_SCORE_COLUMNS).alias(temp_col)
    )
    return add_fields(scored, col(temp_col)).drop(temp_col)


def _estimate_num_partitions(
    spark: SparkSession, total_bytes: int | None, order: int
) -> int:
    """Estimate the partition count for `total_bytes` of text so that each partition's keys fit in one task."""
    return max(
        get_shuffle_partitions(spark),
        order * (total_bytes or 0) // (_BYTES_PER_TOKEN * MAX_BUFFERED_KEYS),
    )


def _min_broadcast_level(max_tokens: int, order: int, min_count: int) -> int:
    """Return the lowest level above 1 whose keys are guaranteed to fit in a broadcast, given at most `max_tokens`.

    Per order, at most max_tokens / c keys have count c. A word takes 16 bytes, and an n-gram 2 bytes per level.
    """
    sizes = (
        (level, max_tokens // (min_count << level - 1) * (16 + 2 * level * (order - 1)))
        for level in count(2)
    )
    return next(level for level, size in sizes if size <= _BROADCAST_BYTES)


def _broadcast_tier(model: LanguageModel, is_frequent: bool) -> Broadcast:
    """Broadcast one tier of all shards, collecting a partition at a time to avoid two copies in driver memory."""
    shards = model.shards.where(col("is_frequent") == is_frequent)
    sizes = np.zeros((2, model.counting.shards), np.int64)
    for shard, *lengths in shards.select(
        "shard", length("words"), length("cells")
    ).collect():
        sizes[:, shard] = lengths
    word_bounds, cell_bounds = map(bounds_of, sizes // 8)
    words = np.empty(word_bounds[-1], np.uint64)
    counts = np.empty(word_bounds[-1], np.int64)
    cells = np.empty(cell_bounds[-1], np.uint64)
    for shard, *buffers in shards.select(
        "shard", "words", "counts", "cells"
    ).toLocalIterator():
        for target, bounds, buffer in zip(
            (words, counts, cells), (word_bounds, word_bounds, cell_bounds), buffers
        ):
            target[bounds[shard] : bounds[shard + 1]] = np.frombuffer(
                buffer, target.dtype
            )
    counts = counts.astype(np.min_scalar_type(-counts.max(initial=0) - 1))
    level_params = model.counting.min_count, (
        model.counting.frequent_level if is_frequent else 1
    )
    return shards.sparkSession.sparkContext.broadcast(
        (words, counts, cells, cell_bounds, *level_params)
    )


def _assign_batches(documents: DataFrame, text: str, order: int) -> DataFrame:
    """Give each `row` an `id` and hash it to a `batch`, so that duplicates and long texts are evenly distributed.

    The result is stored bucketed by batch, so lookup requests and responses can use it without reshuffling it.
    """
    spark = documents.sparkSession
    path = new_scratch_path(documents.sparkSession, "batches")
    num_batches = _estimate_num_partitions(
        spark, documents.agg(F.sum(length(text_bytes(text)))).first()[0], order
    )
    num_buckets = min(
        max(get_shuffle_partitions(spark), num_batches // _BATCHES_PER_BUCKET),
        _MAX_BUCKETS,
    )
    rows = documents.select(
        monotonically_increasing_id().alias("id"), struct("*").alias("row")
    )
    rows = rows.withColumn("batch", pmod(xxhash64("id"), lit(num_batches)))
    release_shuffles(spark)
    write_buckets(
        rows.repartition(num_buckets, "batch"), path, num_buckets, "batch", "batch"
    )
    bucketed_rows = read_buckets(
        spark, path, rows.schema.toNullable().toDDL(), num_buckets, "batch"
    )
    release_shuffles(spark)
    return bucketed_rows


def _score_in_batches(
    texts: DataFrame, model: LanguageModel, frequent_tier: Broadcast
) -> DataFrame:
    """Return the scores for each `id`, looking up rare counts in the shards batch by batch."""
    smoothing = model.smoothing
    rare_shards = model.shards.where("NOT is_frequent")
    batches = texts.groupBy("batch")

    def tokenize_batch(rows: pa.Table) -> list[Tokens]:
        return [
            tokenize(chunk, smoothing.order, smoothing.key_bits)
            for chunk in chunks(rows["text"], _SCORING_BATCH_CHARS)
        ]

    def build_requests(rows: pa.Table) -> pa.Table:
        return build_lookup_requests(
            rows["batch"][0].as_py(),
            tokenize_batch(rows),
            CountTable(*frequent_tier.value),
        )

    def score_batch(rows: pa.Table, responses: pa.Table) -> pa.Table:
        token_chunks = tokenize_batch(rows)
        table = read_lookup_responses(
            token_chunks, responses, CountTable(*frequent_tier.value)
        )
        results = [
            result
            for tokens in token_chunks
            for result in _score(smoothing, table, tokens)
        ]
        return pa.table(
            [rows["id"], *map(pa.array, zip(*results))], ["id", *_SCORE_COLUMNS]
        )

    responses = look_up_counts(
        batches.applyInArrow(build_requests, REQUEST_SCHEMA),
        rare_shards,
        smoothing.min_count,
    )
    return batches.cogroup(responses.groupBy("batch")).applyInArrow(
        score_batch, f"id bigint, {_SCORE_SCHEMA}"
    )


def _score_by_tables(
    smoothing: SmoothingParams, tiers: tuple[Broadcast, Broadcast], texts: list[str]
) -> list[tuple]:
    table = TieredCounts(*(CountTable(*tier.value) for tier in tiers))
    return _score(
        smoothing, table, tokenize(texts, smoothing.order, smoothing.key_bits)
    )


def _score(
    smoothing: SmoothingParams, table: TieredCounts | BatchCounts, tokens: Tokens
) -> list[tuple]:
    (words, *ngrams), bounds = tokens
    starts = bounds[:-1]
    counts = _lookup_deduplicated(table.count_words, words)
    is_known = counts > 0
    unigram_probs = (counts + 0.5) / (
        smoothing.tokens + 0.5 * (smoothing.vocabulary + 1)
    )
    probs = unigram_probs
    for keys in ngrams:
        context_counts = np.roll(counts, 1).astype(float)
        context_counts[starts] = smoothing.texts
        # An n-gram's count is bounded by its prefix and suffix counts, which reduces lookups and false positives.
        max_counts = np.minimum(context_counts, counts)
        counts = np.zeros(len(keys))
        needs_lookup = max_counts >= smoothing.min_count
        counts[needs_lookup] = np.minimum(
            _lookup_deduplicated(table.count_grams, keys[needs_lookup]),
            max_counts[needs_lookup],
        )
        weights = smoothing.interpolation * (context_counts >= smoothing.min_count)
        probs = weights * counts / np.maximum(context_counts, 1) + (1 - weights) * probs
    totals = (
        np.add.reduceat(values, starts)
        for values in (is_known.astype(int), np.log10(unigram_probs), np.log10(probs))
    )
    return list(zip(np.diff(bounds).tolist(), *(values.tolist() for values in totals)))


def _lookup_deduplicated(
    count: Callable[[np.ndarray], np.ndarray], keys: np.ndarray
) -> np.ndarray:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return count(unique_keys)[inverse]
