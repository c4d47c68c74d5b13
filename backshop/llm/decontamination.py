"""Benchmark decontamination: detect exact and near-duplicate copies of benchmark items in documents.

A sliding window of an item's length, at any word of any document, is a leak if the weighted Jaccard similarity
between its shingles and the item's reaches the threshold. Windows are truncated at text boundaries.

Candidates come from SimHash fingerprints of the weighted words in windows of roughly the items' sizes. An index on
blocks of bits finds all fingerprints within a Hamming radius of an item's, and every window around such a candidate
is then verified exactly. Partial leaks are detected too: an item's overlapping passages are searched for in the
same way, and shorter verbatim n-grams are matched by hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from backshop.llm.hashing import bounds_of, find, lookup_sorted, mark_run_starts
from backshop.llm.leak_candidates import (
    SEGMENT_LENGTH,
    HashIndex,
    SimHashIndex,
    ShingleIndex,
    WeightedHashes,
    hash_word_ngrams,
)
from backshop.llm.tasks import (
    add_fields,
    chunks,
    filter_by_text,
    map_texts,
    unused_column_name,
    text_bytes,
)
from backshop.llm.words import Words, unicode_alphabet
from backshop.operators.keyed import union_by_name
from backshop.plans.lineage import scratch_table
from backshop.plans.session import broadcast_if_small

# A word's weight is 1, plus 1 for each threshold that its document frequency across the items is below.
_RARITY_THRESHOLDS = (1 / 4, 1 / 16, 1 / 64)
_RARE_WEIGHT = len(_RARITY_THRESHOLDS) + 1
_LEAKS_SCHEMA = "array<struct<item:string,similarity:double,start:bigint,end:bigint,is_whole:boolean>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for leak detection. Words are lowercased runs of letters and digits.

    In scripts without spaces, each letter is a word. Items shorter than `min_words` words are only matched verbatim,
    and items shorter than `exact_words` are ignored because they occur by chance. Any `verbatim_words` consecutive
    words of an item count as a leak. So does a near-duplicate of one of its passages, which are chosen so that every
    excerpt of `excerpt_words` words contains one.

    `radius` is the maximum Hamming distance between 64-bit fingerprints; the default finds nearly all leaks at the
    default threshold. With None, candidates come from a shingle index, which has full recall and is also faster for
    large benchmarks. At most about `block_bytes` of items are broadcast at once; a larger benchmark takes one pass
    per block.
    """

    threshold: float = 0.6
    shingle_words: int = 2
    min_words: int = 6
    block_bytes: int = 4_000_000
    excerpt_words: int = 50
    verbatim_words: int = 20
    exact_words: int = 3
    radius: int | None = 15

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.shingle_words <= self.min_words):
            raise ValueError(
                "Give a threshold in (0, 1] and shingles no longer than min_words"
            )
        if min(self.excerpt_words, self.verbatim_words) < self.min_words:
            raise ValueError("An excerpt needs at least min_words words")

    def window_size(self, num_words: int) -> int:
        """Round `num_words` down to one of the geometrically spaced window sizes, with `min_words` as the minimum."""
        size = self.min_words
        while (next_size := size * 4 // 3 + 1) <= num_words:
            size = next_size
        return size

    def passages(self, num_words: int) -> list[slice]:
        """Split an item of `num_words` words into overlapping passages so that every excerpt fully contains one."""
        size = self.window_size(self.excerpt_words * 3 // 4)
        if num_words <= size:
            return []
        starts = [
            *range(0, num_words - size, self.excerpt_words - size + 1),
            num_words - size,
        ]
        return [slice(start, start + size) for start in starts]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a `leaks` column with each matched item's key, best similarity and span in code points, sorted by key.

    `is_whole` is false for partial matches, which report the item's best passage or first verbatim n-gram.

    Texts of any length are scanned in full within their partition. Null and empty texts have no leaks, and null,
    empty and duplicate items are ignored. An item without a key is reported with a null key, and ties go to the
    first match. All rows are preserved, including duplicates, and an existing `leaks` column is replaced.
    Empty input produces empty output.
    """
    alphabet = unicode_alphabet()
    sc = documents.sparkSession.sparkContext
    items = benchmark.select(
        col(item_key).cast("string").alias("item"), text_bytes(item_text).alias("text")
    )
    items = scratch_table(items.distinct())
    count, total_bytes = items.agg(F.count("*"), F.sum(length("text"))).first()
    common_words = _find_common_words(items, count, alphabet)
    num_blocks = max(1, math.ceil((total_bytes or 0) / search.block_bytes))

    def scan_block(block_id: int) -> Column:
        block = items.where(
            pmod(xxhash64("item", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        scanner = _LeakScanner(sc.broadcast((block, common_words)), alphabet, search)
        return map_texts(scanner.scan, f"leaks {_LEAKS_SCHEMA}", text)

    df = documents
    leaks = scan_block(0).leaks
    temp_col = unused_column_name(documents)
    if num_blocks > 1:
        # For the remaining blocks, materialize only the hits, keyed by a digest of the document text.
        digest = sha2(text_bytes(text), 256)
        scans = (
            add_fields(documents.select(text), scan_block(block_id))
            for block_id in range(1, num_blocks)
        )
        block_hits = (
            scan.select(
                digest.alias("digest"), explode("leaks").alias("leak")
            ).distinct()
            for scan in scans
        )
        hits = union_by_name(*map(scratch_table, block_hits))
        leaks_by_digest = (
            hits.groupBy("digest")
            .agg(collect_list("leak").alias("leaks"))
            .select(struct("*").alias(temp_col))
        )
        df = df.join(
            broadcast_if_small(leaks_by_digest, hits.count()),
            digest == col(temp_col).digest,
            "left",
        )
        leaks = concat(leaks, coalesce(col(temp_col).leaks, array()))
    return add_fields(df, struct(sort_array(leaks).alias("leaks"))).drop(temp_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
    text: str = "text",
    item_text: str = "text",
) -> DataFrame:
    """Drop rows that contain a benchmark leak, leaving all columns unchanged."""
    items = benchmark.select(lit(None).alias("item_id"), col(item_text).alias("text"))
    return filter_by_text(
        documents,
        text,
        partial(find_leaks, benchmark=items, search=search),
        F.size("leaks") == 0,
    )


def _find_common_words(
    items: DataFrame, count: int, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and the weights of non-rare words. Their count is at most 64 times the mean item length."""

    def extract_distinct_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (chunk for batch in batches for chunk in chunks(batch["text"])):
            words = np.concatenate(
                [np.unique(hashes) for hashes in _words(texts, alphabet).by_text()]
            )
            yield pa.record_batch({"word": words.view(np.int64)})

    doc_frequency = (col("count") - 1) / max(count, 1)
    weight = sum(
        ((doc_frequency < threshold).cast("int") for threshold in _RARITY_THRESHOLDS),
        lit(1),
    )
    word_counts = (
        items.mapInArrow(extract_distinct_words, "word bigint").groupBy("word").count()
    )
    words, weights = (
        c.to_numpy()
        for c in word_counts.where(weight < _RARE_WEIGHT)
        .select("word", weight)
        .toArrow()
    )
    order = np.argsort(words.view(np.uint64))
    return words.view(np.uint64)[order], weights[order]


class _Target(NamedTuple):
    """A search target: the word hashes of a whole item or of one of its passages."""

    item: int
    is_whole: bool
    hashes: np.ndarray


class _LeakScanner:
    """Scans texts for one block of benchmark items, building the index lazily in each task."""

    def __init__(
        self, block: Broadcast, alphabet: np.ndarray, search: LeakSearchConfig
    ):
        self.block = block
        self.alphabet = alphabet
        self.search = search
        self.keys = []
        self.targets = []
        self.runs = {}
        self.proposer = None

    def scan(self, texts: list[str]) -> list[tuple]:
        """Return the leaks found in each text."""
        if self.proposer is None:
            self._index_items()
        words = _words(texts, self.alphabet)
        leaks = [{} for _ in texts]
        ranks = {}
        for text_id, target_id, low, high in sorted(self._candidates(words)):
            item, is_whole, hashes = self.targets[target_id]
            if (best_rank := ranks.get((text_id, item), (False, 0))) >= (is_whole, 1):
                continue
            similarity, first, last = self._best_window(hashes, words, low, high)
            if (
                similarity >= self.search.threshold
                and (is_whole, similarity) > best_rank
            ):
                ranks[text_id, item] = is_whole, similarity
                leaks[text_id][item] = (
                    self.keys[item],
                    similarity,
                    *words.span(first, last),
                    is_whole,
                )
        for size in self.runs:
            is_whole = size < self.search.min_words
            for text_id, item, first in self._verbatim_runs(words, size):
                if ranks.get((text_id, item), (False, 0)) < (is_whole, 1):
                    ranks[text_id, item] = is_whole, 1
                    leaks[text_id][item] = (
                        self.keys[item],
                        1.0,
                        *words.span(first, first + size - 1),
                        is_whole,
                    )
        return [(list(text_leaks.values()),) for text_leaks in leaks]

    def _weigh(self, hashes: np.ndarray) -> np.ndarray:
        return lookup_sorted(*self.block.value[1], hashes, _RARE_WEIGHT)

    def _index_items(self) -> None:
        table = self.block.value[0]
        self.keys = table["item"].to_pylist()
        items = [
            hashes
            for texts in chunks(table["text"])
            for hashes in _words(texts, self.alphabet).by_text()
        ]
        for item, hashes in enumerate(items):
            if len(hashes) >= self.search.min_words:
                self.targets.append(_Target(item, True, hashes))
                self.targets += [
                    _Target(item, False, hashes[passage])
                    for passage in self.search.passages(len(hashes))
                ]
        size = self.search.verbatim_words
        self.runs[size] = HashIndex(
            [np.unique(hash_word_ngrams(hashes, size)) for hashes in items]
        )
        for size in set(map(len, items)).intersection(
            range(max(1, self.search.exact_words), self.search.min_words)
        ):
            self.runs[size] = HashIndex(
                [
                    (
                        hash_word_ngrams(hashes, size)
                        if len(hashes) == size
                        else hashes[:0]
                    )
                    for hashes in items
                ]
            )

        search = self.search
        shingle_sets = [self._shingle_set(target.hashes) for target in self.targets]
        self.widths = np.array(
            [len(target.hashes) - search.shingle_words + 1 for target in self.targets],
            int,
        )
        if search.radius is None:
            self.proposer = ShingleIndex(shingle_sets, self.widths, search.threshold)
        else:
            weighted_words = [
                (target.hashes, self._weigh(target.hashes)) for target in self.targets
            ]
            self.proposer = SimHashIndex(
                weighted_words,
                shingle_sets,
                search.threshold,
                search.window_size,
                search.radius,
            )

    def _verbatim_runs(self, words: Words, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield the text, item and first word index of each exact n-gram match of `size` words, in order."""
        index = self.runs[size]
        ngrams = hash_word_ngrams(words.hashes, size)
        positions = np.flatnonzero(
            words.owners[: len(ngrams)] == words.owners[size - 1 :]
        )
        for offset in range(0, len(positions), SEGMENT_LENGTH):
            hits, entries = index.search(
                ngrams[positions[offset : offset + SEGMENT_LENGTH]]
            )
            starts = positions[offset + hits]
            yield from zip(
                words.owners[starts].tolist(),
                index.owners[entries].tolist(),
                starts.tolist(),
            )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Merge nearby candidate positions into ranges and yield each range's text, target, first and last word index."""
        weights = self._weigh(words.hashes)
        for target_ids, starts in self.proposer.propose(
            words, weights, self._shingles(words.hashes, weights)
        ):
            order = np.lexsort([starts, target_ids])
            target_ids, starts, text_ids = (
                target_ids[order],
                starts[order],
                words.owners[starts[order]],
            )
            is_first = (
                mark_run_starts(target_ids)
                | mark_run_starts(text_ids)
                | (np.diff(starts, prepend=0) > self.widths[target_ids])
            )
            ranges = (
                text_ids[is_first],
                target_ids[is_first],
                starts[is_first],
                starts[np.roll(is_first, -1)],
            )
            yield from zip(*(values.tolist() for values in ranges))

    def _best_window(
        self, target_hashes: np.ndarray, words: Words, low: int, high: int
    ) -> tuple[float, int, int]:
        """Return the similarity, first and last word index of the best window with a shingle starting in `[low, high]`."""
        text_id = words.owners[low]
        width = len(target_hashes) - self.search.shingle_words + 1
        offset = low - width + 1
        num_windows = high - low + width
        first = max(offset, words.bounds[text_id])
        end = min(high + len(target_hashes), words.bounds[text_id + 1])
        (target_shingles, target_weights), (shingles, weights) = self._shingle_set(
            target_hashes
        ), self._shingles(words.hashes[first:end])
        order = np.argsort(shingles, stable=True)
        shingles = shingles[order]
        weights = weights[order]
        positions = order + first - offset
        # Deduplicate per window: a shingle counts only in windows that don't contain its previous occurrence.
        first_windows = (
            np.maximum(
                np.where(mark_run_starts(shingles), -1, np.roll(positions, 1)),
                positions - width,
            )
            + 1
        )

        def sum_by_window(values: np.ndarray) -> np.ndarray:
            added, removed = (
                np.bincount(edges, values, num_windows)[:num_windows]
                for edges in (first_windows, positions + 1)
            )
            return np.cumsum(added - removed)

        intersection = sum_by_window(weights * (find(target_shingles, shingles) >= 0))
        similarities = intersection / (
            target_weights.sum() + sum_by_window(weights) - intersection
        )
        start = offset + int(similarities.argmax())
        return (
            float(similarities.max()),
            max(start, first),
            min(start + len(target_hashes), end) - 1,
        )

    def _shingles(
        self, hashes: np.ndarray, weights: np.ndarray | None = None
    ) -> WeightedHashes:
        """Return the shingle hashes in order, each weighted by the sum of its word weights."""
        size = self.search.shingle_words
        prefix_sums = bounds_of(self._weigh(hashes) if weights is None else weights)
        return hash_word_ngrams(hashes, size), prefix_sums[size:] - prefix_sums[:-size]

    def _shingle_set(self, hashes: np.ndarray) -> WeightedHashes:
        """Return the sorted distinct shingle hashes and their weights."""
        shingles, weights = self._shingles(hashes)
        distinct, first_indices = np.unique(shingles, return_index=True)
        return distinct, weights[first_indices]


def _words(texts: list[str], alphabet: np.ndarray) -> Words:
    return Words(texts, alphabet, split_unspaced=True)
