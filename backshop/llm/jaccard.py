"""Near-duplicate detection and removal using a Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated first. Chosen Path search assigns the distinct sets to buckets, where
sketches are compared by brute force. Candidates are then verified against their full shingle sets in *tiles*:
pairs of bounded-size blocks, compared as a matrix in one task. Buckets and tiles emit only link counts and
a spanning forest, so a large cluster never expands into one row per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    min_by,
    struct,
    when,
    xxhash64,
)

from backshop.llm.chosen_path import (
    NUM_MINHASHES,
    agreement_probabilities,
    build_leaf_buckets,
)
from backshop.llm.families import Shingler, arrange
from backshop.llm.hashing import mix64, mark_run_starts
from backshop.llm.tasks import (
    add_fields,
    chunks,
    map_texts,
    text_bytes,
    rebatch_by_group,
)
from backshop.llm.words import Words, unicode_alphabet
from backshop.operators.graphs import connected_components, find_component_roots
from backshop.operators.keyed import aggregate_by_key
from backshop.plans.lineage import scratch_table
from backshop.plans.session import broadcast_if_small

# Number of MinHash values per sketch; each contributes one byte.
_SKETCH_SIZE = 128
# False negative rate of the sketch filter for a pair at the similarity threshold.
_SKETCH_MISS_PROBABILITY = 1e-6
# Maximum number of distinct shingles per matrix multiplication.
_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking documents whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    Text is split on whitespace and lowercased. Every reported link is verified, and each true link is found
    with probability at least `recall`. `bucket_size` is the number of sets compared at once.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0.25 <= self.threshold <= 1
            and 0 < self.recall <= 1 - 10 * _SKETCH_MISS_PROBABILITY
        ):
            raise ValueError(
                "The threshold must be from 0.25 to 1, and the recall above 0 and at most 0.99999"
            )
        if self.shingle_words < 1 or self.bucket_size < 2:
            raise ValueError(
                "A shingle needs at least one word, and a bucket room for two sets"
            )


def cluster_near_duplicates(
    documents: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents into connected components of the similarity graph, returning one row per integer key.

    `class_id` is the smallest key in the cluster. `n_links` counts the other documents linked to this one,
    and `n_copies` counts those with identical shingles. `n_rows` counts the input rows with this key.

    Long texts are not truncated, texts shorter than a shingle form one shingle, and null or blank texts have no links.
    Rows with the same key are treated as one document (if their texts differ, the smallest digest is used),
    and rows with a null key are dropped. Other columns are ignored. Empty input produces empty output.
    """
    texts = documents.select(
        col(key).cast("bigint").alias("id"), text_bytes(text).alias("text")
    ).dropna(subset="id")
    shingle = partial(
        _shingle,
        alphabet=unicode_alphabet(lambda c: not c.isspace()),
        width=config.shingle_words,
    )
    sketch = map_texts(
        partial(_compute_sketches, shingle),
        "digest binary, size bigint, tokens binary, sketch binary",
        "text",
    )
    sketched = scratch_table(add_fields(texts, sketch).drop("text"))

    doc_digests = scratch_table(
        sketched.groupBy("id").agg(
            F.min("digest").alias("digest"), count("*").alias("n_rows")
        )
    )
    digest_groups = doc_digests.groupBy("digest").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    distinct_sets = scratch_table(
        sketched.join(digest_groups, ["id", "digest"]).dropDuplicates(["id", "digest"])
    )

    tiles, cliques = arrange(
        _candidates(distinct_sets, config),
        distinct_sets,
        texts,
        shingle,
        config.threshold,
        config.bucket_size,
    )
    tile_texts = texts.join(broadcast_if_small(tiles), "id")
    verify = partial(_verify_candidates, shingle, config.threshold)
    verified = _repartition_and_sort(tile_texts, "tile").mapInArrow(
        verify, "id bigint, anchor bigint, links bigint"
    )
    linked = scratch_table(verified.union(cliques))

    roots = connected_components(
        linked.select("anchor", "id").where("anchor != id").distinct()
    ).toDF("id", "root")
    maybe_broadcast = partial(broadcast_if_small, count=linked.count())
    clusters = (
        distinct_sets.join(maybe_broadcast(roots), "id", "left")
        .join(
            maybe_broadcast(linked.groupBy("id").agg(F.sum("links").alias("links"))),
            "id",
            "left",
        )
        .selectExpr(
            "digest",
            "coalesce(root, id) AS root",
            "copies - 1 AS others",
            "coalesce(links, 0) AS links",
        )
    )
    return doc_digests.join(clusters, "digest", "left").select(
        col("id").alias(key),
        coalesce("root", "id").alias("class_id"),
        expr("coalesce(links + others, 0)").alias("n_links"),
        expr("coalesce(others, 0)").alias("n_copies"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each `cluster_near_duplicates` cluster, preserving all columns.

    Rows with the same key are clustered by their own text, and ties are broken by a hash of the row.
    Rows with the same key and text are deduplicated. Otherwise, all rows with a null key or no words are kept.
    """
    rows = documents.select(
        col(key).cast("bigint").alias("key"), struct("*").alias("row")
    )
    has_duplicate_keys = (
        not rows.dropna(subset="key")
        .groupBy("key")
        .count()
        .where("count > 1")
        .isEmpty()
    )
    row_text = col("row")[text].alias("text")
    id_expr = (
        when(isnotnull("key"), xxhash64("key", row_text))
        if has_duplicate_keys
        else col("key")
    )
    rows = rows.withColumn("id", id_expr)
    clusters = cluster_near_duplicates(rows.select("id", row_text), config, "id")
    if has_duplicate_keys:
        keyed_clusters = scratch_table(
            clusters.join(rows.select("id", "key").distinct(), "id")
        )
        representatives = aggregate_by_key(
            keyed_clusters, ["class_id"], leader=F.min(struct("key", "id"))
        )
        clusters = keyed_clusters.join(representatives, "class_id").withColumn(
            "class_id", col("leader.id")
        )

    duplicate_ids = scratch_table(
        clusters.where("id != class_id OR n_rows > 1").selectExpr(
            "id", "id = class_id AS leads"
        )
    )
    deduplicated = rows.join(broadcast_if_small(duplicate_ids), "id", "left_anti").drop(
        "key"
    )
    tied_ids = duplicate_ids.where("leads")
    if num_tied_ids := tied_ids.count():
        tied_rows = rows.join(
            broadcast_if_small(tied_ids, num_tied_ids), "id", "left_semi"
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy("id").agg(
                min_by("row", xxhash64(col("row").cast("string")))
            )
        )
    return deduplicated.select("row.*")


def _candidates(distinct_sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return candidate (`id`, `anchor`) rows, where sets with similar sketches in the same bucket share an anchor.

    Nearly all sketches in an oversized bucket are similar, so its sets become candidates without comparison.
    """
    leaves = build_leaf_buckets(
        distinct_sets,
        config.threshold,
        config.recall + _SKETCH_MISS_PROBABILITY,
        config.bucket_size,
        config.seed,
    )
    is_small = col("members") <= config.bucket_size
    small_buckets = (
        leaves.where(is_small)
        .select("path", "id")
        .join(distinct_sets.select("id", "sketch"), "id")
    )
    min_matches = int(
        np.searchsorted(
            np.cumsum(agreement_probabilities(_SKETCH_SIZE, config.threshold)),
            _SKETCH_MISS_PROBABILITY,
        )
    )
    candidates = _repartition_and_sort(small_buckets, "path").mapInArrow(
        partial(_compare_sketches, min_matches), "id bigint, anchor bigint"
    )
    return scratch_table(
        candidates.union(leaves.where(~is_small).select("id", "lowest")).distinct()
    )


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, "id")


def _shingle(texts: list[str], alphabet: np.ndarray, width: int) -> list[np.ndarray]:
    shingles, bounds = Words(texts, alphabet).shingle_sets(width)
    return np.split(shingles, bounds[1:-1])


def _digest(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(), (shingles * (shingles >> 32)).sum()]).tobytes()


def _compute_sketches(shingle: Shingler, texts: list[str]) -> list[tuple]:
    shingle_sets = shingle(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes32 = np.concatenate(shingle_sets).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    minhashes = np.zeros((len(shingle_sets), _SKETCH_SIZE), np.uint32)
    for position, multiplier in enumerate(
        mix64(np.arange(1, _SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        minhashes[sizes > 0, position] = np.minimum.reduceat(
            hashes32 * multiplier, starts
        )
    sketches = mix64(minhashes.astype(np.uint64)).astype(np.uint8)
    return [
        (
            (
                _digest(shingles),
                len(shingles),
                signature[:NUM_MINHASHES].tobytes(),
                sketch.tobytes(),
            )
            if len(shingles)
            else (None, 0, None, None)
        )
        for shingles, signature, sketch in zip(shingle_sets, minhashes, sketches)
    ]


def _compare_sketches(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link sets in a bucket with at least `least` matching sketch bytes; anchor each component at its smallest id."""
    for rows, bounds in rebatch_by_group(batches, "path"):
        sketches = np.frombuffer(
            b"".join(rows["sketch"].to_pylist()), np.uint8
        ).reshape(-1, _SKETCH_SIZE)
        ids = rows["id"].to_numpy()
        anchors = np.arange(len(rows))
        for start, end in zip(bounds, bounds[1:]):
            byte_matches = sketches[start:end, None] == sketches[start:end]
            is_similar = (
                np.bitwise_count(byte_matches.view(np.uint64)).sum(
                    axis=2, dtype=np.uint8
                )
                >= least
            )
            anchors[start:end] = start + find_component_roots(
                end - start, np.array(np.nonzero(is_similar))
            )
        has_match = np.bincount(anchors)[anchors] > 1
        yield pa.record_batch({"id": ids[has_match], "anchor": ids[anchors[has_match]]})


def _verify_candidates(
    shingle: Shingler, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute exact Jaccard similarity per tile and yield each linked set's anchor and linked document count."""
    for rows, bounds in rebatch_by_group(batches, "tile"):
        ids, sides, copies = (
            rows[name].to_numpy() for name in ("id", "side", "copies")
        )
        shingle_sets = [
            shingles for chunk in chunks(rows["text"]) for shingles in shingle(chunk)
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        anchors = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for start, end in zip(bounds, bounds[1:]):
            tile = np.array(
                sorted(
                    range(start, end),
                    key=lambda i: (ids[i], not sizes[i], _digest(shingle_sets[i])),
                )
            )
            tile = tile[mark_run_starts(ids[tile])]
            left, right = (tile[side] for side in _split_sides(sides[tile]))
            intersections = _count_intersections(
                [shingle_sets[i] for i in tile], *_split_sides(sides[tile])
            )
            is_similar = (
                intersections / (sizes[left, None] + sizes[right] - intersections)
                >= threshold
            ) & (left[:, None] != right)
            link_counts[left], link_counts[right] = (
                is_similar @ copies[right],
                copies[left] @ is_similar,
            )
            left_idx, right_idx = np.nonzero(is_similar)
            anchors[start:end] = ids[
                start
                + find_component_roots(
                    end - start, np.array([left[left_idx], right[right_idx]]) - start
                )
            ]
        yield pa.record_batch(
            {"id": ids, "anchor": anchors, "links": link_counts}
        ).filter(link_counts > 0)


def _split_sides(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(sides <= 0), np.flatnonzero(sides >= 0)


def _count_intersections(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the left and right sets. Entries for self-pairs are not valid."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(shingle_sets)), [len(s) for s in shingle_sets])[
        order
    ]
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    block_bounds = np.append(
        np.flatnonzero(mark_run_starts(columns // _MATRIX_COLUMNS)), len(columns)
    )
    for start, end in zip(block_bounds, block_bounds[1:]):
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
