"""Look up counts missing from the broadcast tier in the shards, one batch of texts at a time.

Each batch sends a shard the distinct rare keys that belong to it, sorted and packed into a single value. The shard
streams through the requests and responds with only the counts, in the same order. This avoids shuffling keys back
or creating a row per token.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from backshop.llm.bloom import estimate_counts
from backshop.llm.hashing import bounds_of, lookup_sorted, mark_run_starts
from backshop.llm.ngram_counts import CountTable, Tokens, split_by_shard
from backshop.llm.packing import pack, pack_keys, unpack, unpack_keys

REQUEST_SCHEMA = "shard int, batch bigint, is_word boolean, keys binary"
_REQUEST_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "batch": pa.int64(),
        "is_word": pa.bool_(),
        "keys": pa.binary(),
    }
)
_RESPONSE_SCHEMA = "shard int, batch bigint, is_word boolean, found binary"
_SHARD_DTYPES = {"words": np.uint64, "counts": np.int64, "cells": np.uint64}


class BatchCounts(NamedTuple):
    """The sorted word and n-gram keys of one batch, with their counts."""

    words: np.ndarray
    word_counts: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    def count_words(self, keys: np.ndarray) -> np.ndarray:
        """Return exact word counts."""
        return lookup_sorted(self.words, self.word_counts, keys)

    def count_grams(self, keys: np.ndarray) -> np.ndarray:
        """Return quantised counts of higher-order n-grams."""
        return lookup_sorted(self.grams, self.gram_counts, keys)


def build_lookup_requests(
    batch_id: int, tokens: Sequence[Tokens], frequent_counts: CountTable
) -> pa.Table:
    """Build `REQUEST_SCHEMA` rows for a batch's tokens that are not in the frequent tier, at most two per shard."""
    words, grams = _distinct_keys(tokens)
    rare_keys = {
        True: words[frequent_counts.count_words(words) == 0],
        False: grams[frequent_counts.gram_levels(grams) == 0],
    }
    rows = [
        dict(
            zip(
                _REQUEST_ARROW_SCHEMA.names,
                (shard, batch_id, is_word, pack_keys(keys[shard_selector])),
            )
        )
        for is_word, keys in rare_keys.items()
        for shard, shard_selector in split_by_shard(
            keys, len(frequent_counts.cell_bounds) - 1
        )
    ]
    return pa.Table.from_pylist(rows, _REQUEST_ARROW_SCHEMA)


def look_up_counts(
    requests_df: DataFrame, shards_df: DataFrame, min_count: int
) -> DataFrame:
    """Return one response per request, where `found` holds the packed word counts or n-gram Bloom filter levels."""
    combined_df = requests_df.unionByName(
        shards_df.select("shard", *_SHARD_DTYPES), allowMissingColumns=True
    )
    # A shard's data row has a null `is_word`, so it sorts before the requests for that shard.
    sorted_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", "is_word"
    )
    return sorted_df.mapInArrow(
        partial(_look_up_sorted_batches, min_count), _RESPONSE_SCHEMA
    )


def read_lookup_responses(
    tokens: Sequence[Tokens], responses: pa.Table, frequent_counts: CountTable
) -> BatchCounts:
    """Combine frequent-tier counts and shard responses into a batch's counts. Responses may arrive in any order."""
    responses, (words, grams) = responses.sort_by("shard"), _distinct_keys(tokens)
    is_word = responses["is_word"].to_numpy()
    counts = frequent_counts.count_words(words).astype(np.int64)
    levels = frequent_counts.gram_levels(grams)
    for values, mask in ((counts, is_word), (levels, ~is_word)):
        shard_values = map(unpack, responses["found"].filter(mask).to_pylist())
        values[values == 0] = np.concatenate([np.zeros(0, np.uint64), *shard_values])
    return BatchCounts(
        words,
        counts,
        grams[levels > 0],
        estimate_counts(levels[levels > 0], frequent_counts.min_count),
    )


def _distinct_keys(tokens: Sequence[Tokens]) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated keys: first for words, then for n-grams."""
    for orders in (slice(1), slice(1, None)):
        keys = np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(keys for chunk in tokens for keys in chunk.keys[orders]),
            ]
        )
        keys.sort()
        yield keys[mark_run_starts(keys)]


def _look_up_sorted_batches(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_cache = {}
    empty_table = _load_shard([b""] * len(_SHARD_DTYPES), min_count)
    for batch in filter(len, batches):
        row_types = batch["is_word"].cast(pa.int8()).fill_null(-1).to_numpy()
        run_starts = np.flatnonzero(
            mark_run_starts(batch["shard"].to_numpy()) | mark_run_starts(row_types)
        )
        for run in (
            batch[start:end] for start, end in pairwise([*run_starts, len(batch)])
        ):
            shard = run["shard"][0].as_py()
            is_word = run["is_word"][0].as_py()
            if is_word is None:
                shard_cache = {
                    shard: _load_shard(
                        [run[name][0].as_py() for name in _SHARD_DTYPES], min_count
                    )
                }
                continue
            table, request_keys = shard_cache.get(shard, empty_table), list(
                map(unpack_keys, run["keys"].to_pylist())
            )
            values = (table.count_words if is_word else table.gram_levels)(
                np.concatenate(request_keys)
            )
            packed = [
                pack(values[start:end])
                for start, end in pairwise(bounds_of(list(map(len, request_keys))))
            ]
            yield run.select(["shard", "batch", "is_word"]).append_column(
                "found", pa.array(packed, pa.binary())
            )


def _load_shard(buffers: list[bytes], min_count: int) -> CountTable:
    words, counts, cells = map(np.frombuffer, buffers, _SHARD_DTYPES.values())
    return CountTable(words, counts, cells, bounds_of([len(cells)]), min_count)
