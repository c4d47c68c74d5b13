"""Test locally consistent parsing and fingerprint similarity."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from backshop.llm.fingerprints import (
    add_fingerprints,
    add_signatures,
    estimate_similarity,
    parse,
)
from backshop.llm.hashing import GOLDEN_GAMMA, hash_spans
from tests.llm.corpus import column, documents, edited, prose
from tests.support import frame, collect_rows


def phrases(texts, index=0):
    """Parse the texts as one batch and return (hash, start, end) for every phrase in `texts[index]`."""
    offset = sum(map(len, texts[:index]))
    parsed = (
        phrase
        for level in parse(texts)
        for phrase in zip(*(values.tolist() for values in level))
    )
    return {
        (hash_, a - offset, b - offset)
        for hash_, a, b, _ in parsed
        if 0 <= a - offset < len(texts[index])
    }


def reference_parse(text):
    level = [
        ((ord(char) + 1) * GOLDEN_GAMMA % 2**64, i, i + 1)
        for i, char in enumerate(text)
    ]
    while level:
        runs = (list(run) for _, run in groupby(level, lambda phrase: phrase[0]))
        level = [
            ((run[0][0] + len(run) - 1) % 2**64, run[0][1], run[-1][2]) for run in runs
        ]
        yield from level
        labels = [hash_ for hash_, _, _ in level]
        for _ in range(4):
            bits = [
                0,
                *(
                    next(bit for bit in range(64) if (a ^ b) >> bit & 1)
                    for a, b in pairwise(labels)
                ),
            ]
            labels = [2 * bit + (label >> bit & 1) for label, bit in zip(labels, bits)]
        local_maxima = [
            n
            for n in range(2, len(level) - 1)
            if labels[n - 1] < labels[n] > labels[n + 1]
        ]
        hashes = np.array([hash_ for hash_, _, _ in level], np.uint64)
        bounds = np.array([0, *local_maxima, len(level)])
        spans = zip(
            hash_spans(hashes, bounds[:-1], bounds[1:]).tolist(), bounds, bounds[1:]
        )
        level = [
            (hash_, level[start][1], level[end - 1][2])
            for hash_, start, end in spans
            if len(level) > 1
        ]


@settings(max_examples=100, deadline=None)
@given(st.text("abc 😀", max_size=300))
def test_parse_matches_deterministic_coin_tossing_reference(text):
    assert phrases([text]) == set(reference_parse(text))


def test_similarity_approximates_jaccard_index_of_long_phrases(spark):
    pairs = [(prose(600, n), edited(prose(600, n), 3 * n, n)) for n in range(40)]
    hash_sets = [
        [
            {hash_ for hash_, a, b in reference_parse(text) if b - a >= 12}
            for text in pair
        ]
        for pair in pairs
    ]
    df = frame(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, one string, other string",
    )
    df = add_fingerprints(df, a="one", b="other").withColumn(
        "near", estimate_similarity(col("a"), col("b"))
    )
    errors = np.subtract(
        column(df, "near"), [len(a & b) / len(a | b) for a, b in hash_sets]
    )
    assert errors.mean() == pytest.approx(0, abs=0.03) and errors.std() < 0.08


def test_each_level_is_contiguous_and_at_least_halves_phrase_count():
    levels = list(parse([prose(3_000, 0)]))
    assert all(np.array_equal(level.starts[1:], level.ends[:-1]) for level in levels)
    assert all(
        2 * len(upper.names) <= len(lower.names)
        for lower, upper in zip(levels, levels[1:])
    )


def test_interior_phrases_are_shift_invariant():
    passage = prose(1_000, 1)
    interior = {
        (hash_, a, b)
        for hash_, a, b in phrases([passage])
        if a > 800 and b < len(passage) - 800 and b - a < 30
    }
    for offset in (1, 2, 3, 17, 500):
        shifted = phrases([prose(200, offset)[:offset] + passage + "and more"])
        assert (
            len(interior) > 1_000
            and {(hash_, a + offset, b + offset) for hash_, a, b in interior} <= shifted
        )


def test_similarity_reflects_text_overlap(spark):
    text, other = prose(900, 1), prose(900, 2)
    pairs = [
        (text, text),
        (text, "Hi! " + text),
        (text, text[:2_800] + other[2_800:]),
        (text, other),
    ]
    pairs += [(None, ""), ("", "x"), ("buy now " * 300, "buy now " * 200)]
    df = frame(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, one string, other string",
    )
    df = add_fingerprints(df, a="one", b="other").withColumn(
        "near", estimate_similarity(col("a"), col("b"))
    )
    identical, shifted, partial, unrelated, both_empty, one_empty, periodic = column(
        df, "near"
    )
    assert (
        identical == both_empty == 1
        and shifted > 0.9
        and 0.3 < partial < 0.7
        and unrelated < 0.05
    )
    assert one_empty == 0 < periodic
    assert [
        is_equal for (is_equal,) in collect_rows(df.orderBy("doc_id"), expr("a = b"))
    ] == [1, 0, 0, 0, 1, 0, 0]


def test_signatures_locate_a_shared_passage(spark):
    texts = [
        f"{prose(count, count)} {prose(300, 0)} {prose(50, -count)}"
        for count in (10, 77)
    ]
    signatures = column(add_signatures(documents(spark, texts)), "signatures")
    left, right = (
        {s["name"]: text[s["start"] : s["end"]] for s in sigs}
        for text, sigs in zip(texts, signatures)
    )
    assert len(left.keys() & right.keys()) >= 5 and all(
        left[key] == right[key] for key in left.keys() & right.keys()
    )
