"""Sharded word and n-gram counting and lookup.

Keys are 64-bit hashes, range-partitioned into shards. Higher-order n-gram keys keep only as many high bits
as the filter can distinguish, which cuts their shuffle size by more than half. Each shard stores exact word
counts and a log-frequency Bloom filter of higher-order n-grams. Map-side aggregation avoids hot keys, and the
number of shards scales with the corpus so that each shard fits in one task.
Each shard has two tiers with this layout: one for *frequent* keys and one for the rest.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from backshop.llm.bloom import build_filter, estimate_counts, read_levels
from backshop.llm.hashing import (
    GOLDEN_GAMMA,
    bounds_of,
    lookup_sorted,
    mix64,
    mark_run_starts,
)
from backshop.llm.packing import pack, pack_keys, unpack, unpack_keys
from backshop.llm.tasks import chunks
from backshop.llm.words import Words, ascii_alphabet
from backshop.plans.lineage import scratch_table

_WHITE_SPACE = " \t\n\v\f\r"
_END = np.uint64(GOLDEN_GAMMA)
_START = np.uint64(GOLDEN_GAMMA >> 1)

# Number of keys a task buffers before aggregating, and the approximate target number of keys per shard.
MAX_BUFFERED_KEYS = 1_500_000


class Tokens(NamedTuple):
    """Tokenized texts. `keys[n]` holds the (n + 1)-gram hash ending at each token; text `t` starts at `bounds[t]`."""

    keys: list[np.ndarray]
    bounds: np.ndarray


class CountTable(NamedTuple):
    """In-memory counts for some or all shards. The filter of shard `s` is `cells[cell_bounds[s]:cell_bounds[s + 1]]`.

    Every key in the filter has a level of at least `lowest_level`, so a lower level is a false positive.
    """

    words: np.ndarray
    word_counts: np.ndarray
    cells: np.ndarray
    cell_bounds: np.ndarray
    min_count: int
    lowest_level: int = 1

    def count_words(self, keys: np.ndarray) -> np.ndarray:
        """Return exact word counts."""
        return lookup_sorted(self.words, self.word_counts, keys)

    def count_grams(self, keys: np.ndarray) -> np.ndarray:
        """Return quantised counts of higher-order n-grams."""
        return estimate_counts(self.gram_levels(keys), self.min_count)

    def gram_levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the Bloom filter levels of higher-order n-grams, one byte per key."""
        shard_ids = shard_of(keys, len(self.cell_bounds) - 1)
        offsets = self.cell_bounds[shard_ids]
        levels = read_levels(
            self.cells, offsets, self.cell_bounds[shard_ids + 1] - offsets, keys
        )
        return levels * (levels >= self.lowest_level)


class TieredCounts(NamedTuple):
    """A complete in-memory model with frequent and rare tiers."""

    frequent: CountTable
    rare: CountTable

    def count_words(self, keys: np.ndarray) -> np.ndarray:
        """Return exact word counts."""
        return self.frequent.count_words(keys) + self.rare.count_words(keys)

    def count_grams(self, keys: np.ndarray) -> np.ndarray:
        """Return quantised counts of higher-order n-grams."""
        counts = self.frequent.count_grams(keys)
        counts[counts == 0] = self.rare.count_grams(keys[counts == 0])
        return counts


class CountConfig(NamedTuple):
    """N-gram counting settings. A key is frequent if its count reaches the filter's `frequent_level`."""

    order: int
    key_bits: int
    min_count: int
    frequent_level: int
    shards: int


def required_key_bits(num_ngrams: int) -> int:
    """Return the key width in bits that keeps the hash collision rate below the filter's false positive rate."""
    return min(max(num_ngrams.bit_length() + 8, 32), 64)


def tokenize(texts: list[str], order: int, key_bits: int) -> Tokens:
    """Split each text on ASCII whitespace, lowercase A-Z, append an end token and hash n-grams up to `order`."""
    words = Words(texts, ascii_alphabet(_WHITE_SPACE))
    keys = [np.insert(words.hashes, words.bounds[1:], _END)]
    bounds = bounds_of(words.counts + 1)
    while len(keys) < order:
        contexts = np.roll(keys[-1], 1)
        contexts[bounds[:-1]] = _START + len(keys)
        keys.append(mix64(contexts * GOLDEN_GAMMA + keys[0]))
    return Tokens(
        [
            keys[0],
            *(ngrams & np.uint64(2**64 - 2 ** (64 - key_bits)) for ngrams in keys[1:]),
        ],
        bounds,
    )


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id using range partitioning, which preserves key order."""
    return ((keys >> 32).view(np.int64) * num_shards) >> 32


def split_by_shard(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Return a (shard id, slice of `keys`) pair for each non-empty shard. Keys must be sorted."""
    shard_ids = shard_of(keys, num_shards)
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    return zip(
        shard_ids[starts].tolist(), map(slice, starts, np.append(starts[1:], len(keys)))
    )


def count_into_shards(texts_df: DataFrame, counting: CountConfig) -> DataFrame:
    """Store one row per non-empty shard and `is_frequent` tier, with sorted `words`, `counts`, `cells` and `tokens`."""
    partial_schema = "shard int, is_word boolean, keys binary, counts binary"
    shard_schema = "shard int, words binary, counts binary, cells binary, tokens bigint, is_frequent boolean"
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_partition, counting), partial_schema
    )

    def finalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _finalize_shard(batches, counting)

    return scratch_table(
        partial_counts_df.groupBy("shard").applyInArrow(finalize, shard_schema),
        "is_frequent",
    )


def _count_partition(
    counting: CountConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "is_word": pa.bool_(),
            "keys": pa.binary(),
            "counts": pa.binary(),
        }
    )
    buffers = {True: [], False: []}

    def flush(is_word: bool) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffers[is_word]), return_counts=True)
        buffers[is_word], shard_spans = [], split_by_shard(keys, counting.shards)
        rows = [
            (shard_id, is_word, pack_keys(keys[span]), pack(counts[span]))
            for shard_id, span in shard_spans
        ]
        return pa.record_batch(list(zip(*rows)), schema)

    for texts in (chunk for batch in batches for chunk in chunks(batch[0])):
        words, *ngrams = tokenize(texts, counting.order, counting.key_bits).keys
        buffers[True].append(words)
        buffers[False].extend(ngrams)
        yield from (
            flush(is_word)
            for is_word, keys in buffers.items()
            if sum(map(len, keys)) >= MAX_BUFFERED_KEYS
        )
    yield from (flush(is_word) for is_word, keys in buffers.items() if keys)


def _finalize_shard(
    batches: Iterable[pa.RecordBatch], counting: CountConfig
) -> Iterator[pa.RecordBatch]:
    counters = {True: _KeyCounter(), False: _KeyCounter()}
    for row in (row for batch in batches for row in batch.to_pylist()):
        counters[row["is_word"]].add(
            unpack_keys(row["keys"]), unpack(row["counts"]).view(np.int64)
        )
    totals = [counter.totals() for counter in counters.values()]
    threshold = counting.min_count << counting.frequent_level - 1
    for is_frequent in (True, False):
        (words, counts), ngrams = (
            [column[(pair[1] >= threshold) == is_frequent] for column in pair]
            for pair in totals
        )
        arrays = {
            "words": words,
            "counts": counts,
            "cells": build_filter(*ngrams, counting.min_count),
        }
        serialized = {name: [values.tobytes()] for name, values in arrays.items()}
        metadata = {"tokens": [int(counts.sum())], "is_frequent": [is_frequent]}
        yield pa.record_batch(
            {"shard": np.array([row["shard"]], np.int32), **serialized, **metadata}
        )


class _KeyCounter:
    """Accumulates counts by key, merging periodically so memory scales with the number of distinct keys."""

    def __init__(self):
        self._parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        self._unmerged = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._parts.append((keys, counts))
        self._unmerged += len(keys)
        if self._unmerged >= MAX_BUFFERED_KEYS:
            self._parts, self._unmerged = [self.totals()], 0

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*self._parts))
        order = np.argsort(keys)
        starts = np.flatnonzero(mark_run_starts(keys := keys[order]))
        return keys[starts], np.add.reduceat(counts[order], starts)
