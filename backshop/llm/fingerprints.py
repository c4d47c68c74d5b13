"""Document fingerprints from locally consistent parsing (Sahinalp and Vishkin, 1994).

A text's characters are split into phrases of two to about ten symbols, each phrase is hashed, and the
hashes are parsed recursively until one remains. Deterministic coin tossing (Cole and Vishkin, 1986)
chooses each boundary from only a few neighbouring symbols. A substring is therefore parsed the same way at
any offset, except near its ends, and texts that contain it share the hashes of its interior phrases.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    lit,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    try_divide,
    when,
    zip_with,
)

from backshop.llm.hashing import GOLDEN_GAMMA, bounds_of, mark_run_starts, hash_spans
from backshop.llm.tasks import add_fields, map_texts
from backshop.llm.words import code_points

# Shorter phrases are common in unrelated texts. Texts under eight times this length use an eighth of their length instead.
MIN_PHRASE_CHARS = 12

_BIN_BITS = 6
_ROOT_DIGITS, _EMPTY_BIN = 16, "0000"


class ParseLevel(NamedTuple):
    """One level of the parse: the phrase hashes (`names`) and their spans in the concatenated texts.

    A run of identical phrases is collapsed into one phrase. `units` holds the hash of the repeated phrase for
    a run, and the phrase's own hash otherwise.
    """

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    units: np.ndarray


def add_fingerprints(documents: DataFrame, **texts: str) -> DataFrame:
    """Add a fingerprint column for each given text column, e.g. `add_fingerprints(documents, fingerprint="text")`.

    A fingerprint has 272 hex digits: the root hash of the whole text, which in practice matches only for identical
    texts, followed by 64 MinHash bins that each sample one phrase hash. Null is treated as the empty text, whose
    fingerprint is all zeros, and texts of any length are parsed in full. All rows are preserved, including
    duplicates, and existing columns with the output names are replaced. Empty input produces empty output.
    """
    fingerprints = (
        map_texts(_compute_fingerprints, "value string", text).value.alias(name)
        for name, text in texts.items()
    )
    return add_fields(documents, struct(*fingerprints))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints. Identical texts score 1."""

    def split_bins(fingerprint: Column) -> Column:
        return regexp_extract_all(
            substr(fingerprint, lit(_ROOT_DIGITS + 1)), lit("." * len(_EMPTY_BIN)), 0
        )

    matches = zip_with(
        split_bins(left),
        split_bins(right),
        lambda a, b: when((a != _EMPTY_BIN) | (b != _EMPTY_BIN), a == b),
    )
    match_rate = transform(
        array(array_compact(matches)),
        lambda flags: try_divide(size(array_remove(flags, False)), size(flags)),
    )
    return when(left == right, 1.0).otherwise(match_rate[0])


def add_signatures(
    documents: DataFrame, min_chars: int = 64, text: str = "text"
) -> DataFrame:
    """Add a `signatures` column with the hash (`name`) and span of every phrase of at least `min_chars` code points.

    Join on `name` to find passages that documents share at any offset. Null and short texts have no signatures.
    """
    schema = "signatures array<struct<name:bigint,start:bigint,end:bigint>>"
    return add_fields(
        documents, map_texts(partial(_compute_signatures, min_chars), schema, text)
    )


def parse(texts: list[str]) -> Iterator[ParseLevel]:
    """Yield the parse levels of all texts bottom-up from characters. A text is dropped once reduced to one phrase."""
    hashes = (code_points("".join(texts)) + np.uint64(1)) * np.uint64(GOLDEN_GAMMA)
    offsets = bounds_of([len(text) for text in texts])
    starts = np.arange(len(hashes), dtype=np.min_scalar_type(-len(hashes) - 1))
    ends = starts + 1
    is_text_start = np.zeros(len(hashes), bool)
    is_text_start[offsets[offsets < len(hashes)]] = True
    while len(hashes):
        # Coin tossing requires adjacent symbols to differ, so first collapse each run into a single symbol.
        first_idx = np.flatnonzero(mark_run_starts(hashes) | is_text_start)
        last_idx = np.append(first_idx[1:], len(is_text_start)) - 1
        units = hashes[first_idx]
        hashes = units + (last_idx - first_idx).view(np.uint64)
        starts = starts[first_idx]
        ends = ends[last_idx]
        is_text_start = is_text_start[first_idx]
        yield ParseLevel(hashes, starts, ends, units)

        is_text_end = np.append(is_text_start[1:], True)
        first_idx = np.flatnonzero(
            _find_landmarks(hashes, is_text_start, is_text_end) | is_text_start
        )
        last_idx = np.append(first_idx[1:], len(is_text_start)) - 1
        if (is_finished := first_idx == last_idx).any():
            first_idx = first_idx[~is_finished]
            last_idx = last_idx[~is_finished]
        hashes = hash_spans(hashes, first_idx, last_idx + 1)
        starts = starts[first_idx]
        ends = ends[last_idx]
        is_text_start = is_text_start[first_idx]


def _find_landmarks(
    hashes: np.ndarray, is_text_start: np.ndarray, is_text_end: np.ndarray
) -> np.ndarray:
    """Return a mask of phrase starts: the local maxima of the labels after coin tossing reduces them to six values.

    Each round relabels a symbol with the index and value of the lowest bit in which it differs from its
    predecessor. Adjacent labels stay distinct, and four rounds reduce 64 bits to the labels 0 to 5.
    """
    labels = hashes
    for _ in range(4):
        differences = labels ^ np.roll(labels, 1)
        differences[is_text_start] = 1
        lowest_bit = differences & -differences
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    return (
        (labels > np.roll(labels, 1))
        & (labels > np.roll(labels, -1))
        & ~np.roll(is_text_start, 1)
        & ~is_text_end
    )


def _compute_fingerprints(texts: list[str]) -> list[tuple]:
    lengths = np.array([len(text) for text in texts])
    offsets = bounds_of(lengths)
    min_sizes = np.minimum(MIN_PHRASE_CHARS, -(-lengths // 8))
    sentinel = np.iinfo(np.uint64).max
    roots = np.zeros(len(texts), ">u8")
    bins = np.full(len(texts) << _BIN_BITS, sentinel)
    for hashes, starts, ends, units in parse(texts):
        sizes = ends - starts
        candidate_idx = np.flatnonzero(sizes >= min_sizes.min())
        sizes = sizes[candidate_idx]
        text_ids = np.searchsorted(offsets, starts[candidate_idx], side="right") - 1
        is_root = sizes == lengths[text_ids]
        is_sampled = sizes >= min_sizes[text_ids]
        roots[text_ids[is_root]] = hashes[candidate_idx[is_root]]
        # Sample unit hashes so that texts repeating the same phrase stay similar regardless of the repeat count.
        units = units[candidate_idx[is_sampled]]
        text_ids = text_ids[is_sampled]
        np.minimum.at(
            bins,
            (text_ids << _BIN_BITS) + (units >> (64 - _BIN_BITS)).view(np.int64),
            units,
        )
    digits = (
        np.where(bins == sentinel, 0, bins % 0xFFFF + 1)
        .astype(">u2")
        .reshape(len(texts), -1)
    )
    return [
        (row.tobytes().hex(),)
        for row in np.hstack([roots[:, None].view(np.uint8), digits.view(np.uint8)])
    ]


def _compute_signatures(min_chars: int, texts: list[str]) -> list[tuple]:
    offsets = bounds_of([len(text) for text in texts])
    signatures_by_text = [[] for _ in texts]
    for level in parse(texts):
        hashes, starts, ends, _ = (
            values[level.ends - level.starts >= min_chars] for values in level
        )
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        spans = np.stack(
            [
                text_ids,
                hashes.view(np.int64),
                starts - offsets[text_ids],
                ends - offsets[text_ids],
            ],
            axis=1,
        )
        for text_id, *signature in spans.tolist():
            signatures_by_text[text_id].append(tuple(signature))
    return [(signatures,) for signatures in signatures_by_text]
