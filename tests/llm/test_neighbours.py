"""Test vantage-point tree search against brute-force inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from backshop.llm.jobs import nearest_vectors
from backshop.llm.neighbours import build_index, find_nearest_neighbours, recall
from backshop.llm.vantage_tree import Search, build_tree
from tests.support import assert_same_rows, frame, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    """Yield (query, rank, id, score) for the top k neighbours of each query. `vectors` maps IDs to vectors."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort([ids, -scores])[: k + 1] if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def make_embeddings(kind, count):
    rng = np.random.default_rng(0)
    if kind == "uniform":
        return rng.normal(size=(count, 64))
    clustered = rng.normal(size=(30, 16))[
        rng.integers(30, size=count)
    ] + 0.15 * rng.normal(size=(count, 16))
    clustered /= np.linalg.norm(clustered, axis=1, keepdims=True)
    norms_by_kind = {
        "clustered": np.ones(count),
        "any length": rng.lognormal(size=count),
    }
    return (
        clustered * norms_by_kind.get(kind, np.append(1e4, np.ones(count - 1)))[:, None]
    )


@pytest.mark.parametrize("kind", ["uniform", "clustered", "any length", "one giant"])
def test_tree_search_is_exact_at_relaxation_one_and_has_high_recall_when_relaxed(kind):
    vectors = make_embeddings(kind, 8_000)
    ids = np.arange(8_000)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    queries = ids[::40]
    tree = build_tree(ids, vectors, max_norm)
    cutoffs = np.full(len(queries), -np.inf)
    exact, relaxed = (
        Search(tree, vectors[queries], cutoffs, queries, 20, max_norm).run(factor)
        for factor in (1, 2)
    )

    assert exact.ids.ravel().tolist() == [
        row[2] for row in brute_force_neighbours(dict(enumerate(vectors)), queries, 20)
    ]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact.ids, relaxed.ids)
            ]
        )
        >= 0.95
    )
    if kind == "clustered":
        assert relaxed.compared < exact.compared < 0.4 * len(queries) * len(ids)


def test_sharded_index_matches_brute_force_and_balances_duplicate_vectors(tight):
    vectors = dict(enumerate(make_embeddings("clustered", 1_500)))
    vectors |= dict.fromkeys(range(0, 1_500, 3), vectors[1])
    df = frame(
        tight,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
        VECTOR_SCHEMA,
    )
    index = build_index(df, shard_values=16 * 50)
    query_df = df.where("vec_id % 5 = 0")
    assert index.trees.selectExpr(
        "max(length(ids)) / 8 < 100", "sum(length(ids)) / 8"
    ).first() == (True, 1_500)

    exact_df = find_nearest_neighbours(query_df, index, relaxation=1)
    assert sorted(collect_rows(exact_df)) == list(
        brute_force_neighbours(vectors, range(0, 1_500, 5), 20)
    )
    assert recall(find_nearest_neighbours(query_df, index), exact_df) >= 0.95


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = dict(
        collect_rows(
            spark.read.parquet(str(data_dir / "sf0.1" / "embeddings.parquet")),
            "vec_id",
            "embedding",
        )
    )
    expected = set(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = collect_rows(nearest_vectors(spark, data_dir / "sf0.1"))
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.99 * len(expected)


def test_ignores_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [5.0, 5.0]),
        (2, [-3.0]),
        (-3, [1.0, -2.0]),
        (None, [9.0, 9.0]),
    ]
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "cell", "score", "a.b"], expr("map(1, 2)")
    )
    df = frame(spark, [*enumerate(invalid, 10), *valid], VECTOR_SCHEMA).withColumns(
        conflicting_columns
    )
    index = build_index(df)
    query_df = df.where("vec_id != -3")
    expected = [(1, 1, -3, -3.0), (1, 2, 2, -3.0), (2, 1, -3, -3.0), (2, 2, 1, -3.0)]
    assert_same_rows(collect_rows(find_nearest_neighbours(query_df, index)), expected)
    assert_same_rows(
        collect_rows(find_nearest_neighbours(query_df, index, 1, skip_own=False)),
        [(1, 1, 1, 5.0), (2, 1, 2, 9.0)],
    )
    assert (
        find_nearest_neighbours(df, build_index(df.where("vec_id >= 10"))).collect()
        == []
    )
