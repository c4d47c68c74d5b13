"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations

import pytest

from backshop.llm import chosen_path, jaccard
from backshop.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from backshop.plans.session import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from tests.llm.corpus import documents, edited, prose, words
from tests.support import assert_same_rows, frame, collect_rows, session_with


def brute_force_clusters(texts, threshold=0.8):
    def get_shingles(text):
        tokens = (text or "").lower().split()
        return (
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, 1))
            }
            if tokens
            else set()
        )

    shingle_sets, cluster_ids = list(map(get_shingles, texts)), list(range(len(texts)))
    link_counts = [0] * len(texts)
    duplicate_counts = [0] * len(texts)
    for pair in combinations(range(len(texts)), 2):
        left, right = (shingle_sets[i] for i in pair)
        if left and len(left & right) / len(left | right) >= threshold:
            merged_ids = [cluster_ids[i] for i in pair]
            cluster_ids = [
                min(merged_ids) if label in merged_ids else label
                for label in cluster_ids
            ]
            for i in pair:
                link_counts[i], duplicate_counts[i] = link_counts[
                    i
                ] + 1, duplicate_counts[i] + (left == right)
    return list(zip(range(len(texts)), cluster_ids, link_counts, duplicate_counts))


@pytest.fixture(scope="module")
def texts():
    original = prose(150, 1)
    shared_prefix = prose(60, 2)
    window_words = words(400, 3)
    return [
        *(prose(80, seed) for seed in range(100, 130)),
        *(edited(original, seed % 5, seed) for seed in range(90)),
        *(f"{shared_prefix} {prose(25, seed)}" for seed in range(200, 260)),
        *(" ".join(window_words[start : start + 120]) for start in range(0, 280, 8)),
        *(
            None,
            "",
            " \n",
            "Two words",
            "two  WORDS",
            "two words more",
            original.upper(),
        ),
    ]


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(
        collect_rows(clusters_df.drop("n_rows")), brute_force_clusters(texts)
    )


def test_clusters_match_brute_force_with_split_buckets_tiled_groups_and_extra_runs(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(chosen_path, "_EXPECTED_DEPTH", 1)
    session = session_with(
        spark,
        {
            BROADCAST_ROWS_KEY: "0",
            TASK_ROWS_KEY: "300",
            "spark.sql.shuffle.partitions": "2",
        },
    )
    clusters_df = cluster_near_duplicates(
        documents(session, texts), JaccardJoinConfig(recall=0.99999, bucket_size=20)
    )
    assert_same_rows(
        collect_rows(clusters_df.drop("n_rows")), brute_force_clusters(texts)
    )


def test_links_near_duplicates_in_large_group_without_pairwise_comparison(
    spark, monkeypatch
):
    original = prose(200, 0)
    texts = [
        edited(original, 1 if seed < 600 else seed % 6, seed) for seed in range(624)
    ]
    captured, original_arrange = [], jaccard.arrange
    monkeypatch.setattr(
        jaccard,
        "arrange",
        lambda *args: captured.append(original_arrange(*args)) or captured[0],
    )

    session = session_with(spark, {"spark.sql.shuffle.partitions": "2"})
    clusters_df = cluster_near_duplicates(
        documents(session, texts), JaccardJoinConfig(bucket_size=30)
    )
    assert_same_rows(
        collect_rows(clusters_df.drop("n_rows")), brute_force_clusters(texts)
    )
    assert captured[0][0].count() < 2 * len(texts)


def test_links_pairs_at_threshold_but_not_below(spark):
    word_lists = [words(54, seed) for seed in range(100)]
    texts = [
        " ".join(tokens[:length])
        for i, tokens in enumerate(word_lists)
        for length in (54, 44 - i % 2)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(
        collect_rows(clusters_df, "doc_id", "n_links"),
        [(i, 1 - i // 2 % 2) for i in range(200)],
    )


def test_keeps_one_row_per_cluster_with_duplicate_keys(spark):
    text, other = prose(100, 1), prose(100, 2)
    rows = [
        (5, text),
        (5, text),
        (9, edited(text, 1, 0)),
        (7, other),
        (7, None),
        (8, other),
        (None, text),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, rows, "doc_id int, text string")
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        [(None, text), (3, None), (5, text), (7, other), (7, None)],
    )


def test_preserves_distinct_texts_with_same_key(spark):
    first, second = (
        [(2 * i, prose(30, sign * i)) for i in range(1, 21)] for sign in (1, -1)
    )
    rows = [*first, *second, *((key + 1, text) for key, text in first)]
    assert_same_rows(
        collect_rows(
            drop_near_duplicates(frame(spark, rows, "doc_id int, text string"))
        ),
        first + second,
    )
