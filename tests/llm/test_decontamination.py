"""Test window fingerprints and Hamming search against brute force, and detection of injected benchmark items."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from backshop.llm.decontamination import LeakSearchConfig, find_leaks
from backshop.llm.simhash import HammingIndex, WindowHashes
from tests.llm.corpus import column, documents, edited, prose
from tests.support import frame

BENCHMARK_ITEMS = [prose(length, 1_000 + length) for length in (*range(6, 70), 400)]


@pytest.fixture(scope="module")
def benchmark(spark):
    edge_cases = [(None, None), (900, ""), (901, "the of"), (0, BENCHMARK_ITEMS[0])]
    return frame(
        spark, [*enumerate(BENCHMARK_ITEMS), *edge_cases], "item_id bigint, text string"
    )


@pytest.mark.parametrize("size", [1, 20, 63, 300])
def test_window_fingerprints_match_weighted_majority_vote(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=900, dtype=np.uint64)
    weights = rng.integers(1, 5, size=900)
    votes = (
        ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & 1).astype(int) * 2 - 1
    ) * weights[:, None]
    majority_bits = (
        np.flatnonzero(votes[start : start + size].sum(axis=0) > 0)
        for start in range(901 - size)
    )
    expected = [sum(1 << int(bit) for bit in bits) for bits in majority_bits]
    assert WindowHashes(hashes, weights, size).of_size(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10, 15])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 19, replace=False))
        for n in range(3_000)
    ]
    queries = rng.choice(fingerprints, 3_000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("block_bytes", [4_000_000, 6_000])
def test_detects_injected_items_at_correct_offsets_without_false_positives(
    spark, benchmark, block_bytes
):
    texts = [
        f"{prose(137 * n, n)} {item.upper()}, {prose(n % 3, -n)}"
        for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    halves = BENCHMARK_ITEMS[30].split()[:18], BENCHMARK_ITEMS[30].split()[18:]
    clean = [
        prose(3_000, 5_000),
        *map(" ".join, halves),
        " ".join(reversed(BENCHMARK_ITEMS[20].split())),
    ]
    leaks = column(
        find_leaks(
            documents(spark, texts + clean),
            benchmark,
            LeakSearchConfig(block_bytes=block_bytes),
        ),
        "leaks",
    )
    actual = [
        [
            (leak["item"], leak["similarity"], text[leak["start"] : leak["end"]])
            for leak in hits
        ]
        for text, hits in zip(texts, leaks)
    ]
    assert actual == [
        [(str(n), 1, item.upper())] for n, item in enumerate(BENCHMARK_ITEMS)
    ]
    assert leaks[len(texts) :] == [[]] * len(clean)


def test_detects_lightly_edited_items_with_high_recall(spark, benchmark):
    injected = [
        (n, edited(BENCHMARK_ITEMS[n], 1 + n // 40, seed))
        for n in range(10, len(BENCHMARK_ITEMS))
        for seed in range(4)
    ]
    texts = [
        f"{prose(40, i)} {item} {prose(40, -i)}" for i, (_, item) in enumerate(injected)
    ]
    leaks = column(find_leaks(documents(spark, texts), benchmark), "leaks")
    assert sum(
        [x["item"] for x in hits] == [str(n)] for (n, _), hits in zip(injected, leaks)
    ) >= 0.9 * len(injected)


@pytest.mark.parametrize(
    ("threshold", "radius", "recall"), [(0.3, None, 1), (0.6, None, 1), (0.6, 15, 0.95)]
)
def test_edited_item_detection_matches_brute_force_window_search(
    spark, threshold, radius, recall
):
    items = [*BENCHMARK_ITEMS[:54], " ".join([prose(5, 1)] * 4)]
    doc_freq = Counter(word for item in items for word in set(item.split()))

    def sum_weights(pairs):
        return sum(
            1 + sum((doc_freq[word] - 1) * n < len(items) for n in (4, 16, 64))
            for pair in pairs
            for word in pair
        )

    def compute_max_similarity(item, text):
        bigrams = set(pairwise(item))
        ends = range(2, len(text) + len(item))
        windows = (set(pairwise(text[max(end - len(item), 0) : end])) for end in ends)
        return max(
            sum_weights(bigrams & window) / sum_weights(bigrams | window)
            for window in windows
            if window
        )

    # The corrupted copies are synthetic; some are at the very start or end of their document.
    injected = [
        (n, edited(item, 1 + seed % 4, 8 * n + seed))
        for n, item in enumerate(items)
        for seed in range(8)
    ]
    texts = [
        f"{prose(i % 7, i)} {copy} {prose(i % 5, -i)}"
        for i, (_, copy) in enumerate(injected)
    ]
    scores = [
        (str(n), compute_max_similarity(items[n].split(), text.split()))
        for (n, _), text in zip(injected, texts)
    ]
    benchmark = frame(spark, list(enumerate(items)), "item_id bigint, text string")
    leaks = column(
        find_leaks(
            documents(spark, texts),
            benchmark,
            LeakSearchConfig(threshold, radius=radius),
        ),
        "leaks",
    )
    actual = [
        [(leak["item"], leak["similarity"]) for leak in hits if leak["is_whole"]]
        for hits in leaks
    ]
    expected = [
        [(item, similarity)] * (similarity >= threshold) for item, similarity in scores
    ]
    assert all(
        hits in ([], expected_hits) for hits, expected_hits in zip(actual, expected)
    )
    for edit_group in range(4):
        assert (
            sum(map(len, actual[edit_group::4]))
            >= recall * sum(map(len, expected[edit_group::4]))
            > 0
        )


def test_matches_short_items_verbatim_and_unspaced_scripts_by_character(spark):
    question = "《红楼梦》的作者是哪一位清代小说家？"
    benchmark = frame(
        spark,
        enumerate(["Who wrote Pride and Prejudice?", question, "Yes"]),
        "item_id int, text string",
    )
    cases = {
        "Quiz: who wrote Pride and Prejudice, and when?": ["0"],
        "Who wrote Pride and joy? Yes": [],
        f"今天的问题是{question}请回答": ["1"],
        f"今天的问题是{question.replace('位', '个')}请回答": ["1"],
        "今天的作者是一位诗人": [],
    }
    leaks = column(find_leaks(documents(spark, cases), benchmark), "leaks")
    assert [
        [leak["item"] for leak in hits if leak["is_whole"]] for hits in leaks
    ] == list(cases.values())


@pytest.mark.parametrize("excerpt_words", [20, 50])
def test_detects_all_excerpts_of_long_item_but_ignores_short_quote(
    spark, benchmark, excerpt_words
):
    item = BENCHMARK_ITEMS[-1].split()
    excerpts = [
        " ".join(item[start : start + excerpt_words])
        for start in range(len(item) - excerpt_words + 1)
    ]
    passages = [
        *excerpts,
        BENCHMARK_ITEMS[-1],
        " ".join(item[100 : 100 + excerpt_words // 3]),
    ]
    texts = [
        f"{prose(30, n)} {passage} {prose(n % 40, -n)}"
        for n, passage in enumerate(passages)
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        benchmark,
        LeakSearchConfig(excerpt_words=excerpt_words),
    )
    *excerpt_leaks, (full_leak,), quote_leaks = column(leaks_df, "leaks")
    for text, (leak,) in zip(texts, excerpt_leaks):
        assert (leak["item"], leak["similarity"], leak["is_whole"]) == (
            str(len(BENCHMARK_ITEMS) - 1),
            1,
            False,
        )
        assert text[leak["start"] : leak["end"]] in BENCHMARK_ITEMS[-1]
    assert full_leak["is_whole"] and quote_leaks == []


def test_detects_any_twenty_word_verbatim_excerpt(spark, benchmark):
    items = [item.split() for item in BENCHMARK_ITEMS[:-1]]
    injected = [
        (n, " ".join(item[i : i + 20]))
        for n, item in enumerate(items)
        for i in range(len(item) - 19)
    ]
    texts = [
        f"{'before ' * (n % 9)}{excerpt}{' after' * (n % 4)}"
        for n, (_, excerpt) in enumerate(injected)
    ]
    leaks = column(find_leaks(documents(spark, texts), benchmark), "leaks")
    for (n, excerpt), text, hits in zip(injected, texts, leaks):
        assert [
            (leak["item"], excerpt in text[leak["start"] : leak["end"]])
            for leak in hits
        ] == [(str(n), True)]


def test_detects_edited_passage_in_items_of_fifty_words_or_more(spark, benchmark):
    # The corrupted passages are synthetic test data.
    passages = [
        " ".join([*item[:17], "changed", *item[18:34]])
        for item in map(str.split, BENCHMARK_ITEMS[44:46])
    ]
    texts = [f"{prose(40, 1)} {passage} {prose(40, 2)}" for passage in passages]
    leaks = column(find_leaks(documents(spark, texts), benchmark), "leaks")
    assert [[(leak["item"], leak["is_whole"]) for leak in hits] for hits in leaks] == [
        [("44", False)],
        [("45", False)],
    ]
