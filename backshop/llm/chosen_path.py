"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set is reduced to a signature of `NUM_MINHASHES` MinHash values. The fraction on which two sets agree
estimates their Jaccard similarity. A run starts with all sets in one bucket. A bucket samples 1/threshold
signature positions and splits into one child per value found there, so a similar pair is expected to collide
in at least one child while dissimilar pairs tend to separate. Splitting stops once a bucket is cheap to
compare by brute force.
"""

import math
from itertools import combinations, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from backshop.operators.keyed import aggregate_by_key, union_by_name
from backshop.plans.lineage import scratch_table
from backshop.plans.session import broadcast_if_small

NUM_MINHASHES = 64
MINHASH_BYTES = 4

# Tree depth assumed when choosing the initial number of runs; more runs are added if the trees are deeper.
_EXPECTED_DEPTH = 8
# Members sampled from a large bucket to detect whether its sets are too similar for splitting to shrink it.
_BUCKET_SAMPLE_SIZE = 4
_DENSE_SHARE_OF_THRESHOLD = 0.9


def build_leaf_buckets(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int, seed: int
) -> DataFrame:
    """Assign sets (`id`, `tokens`) to candidate buckets for comparison.

    Returns `path`, `id`, the bucket's size (`members`) and its minimum id (`lowest`). A pair at the threshold
    shares a bucket with probability at least `recall`. Every bucket has at least two members, and exceeds
    `bucket_size` only if nearly all of them are similar to each other.
    """
    leaves, completed_runs = [], 0
    missed_mass, depth = (
        agreement_probabilities(NUM_MINHASHES, threshold),
        _EXPECTED_DEPTH,
    )
    while missed_mass.sum() > 1 - recall:
        miss_probs = _miss_probabilities(threshold, depth)
        runs = next(
            runs
            for runs in count(1)
            if (missed_mass * miss_probs**runs).sum() <= 1 - recall
        )
        roots = sets.select(
            "id",
            "tokens",
            explode(
                sequence(lit(completed_runs + 1), lit(completed_runs + runs))
            ).alias("path"),
        )
        new_leaves, depth = _build_trees(
            roots.withColumn("path", xxhash64("path", lit(seed))),
            sets,
            threshold,
            bucket_size,
        )
        leaves += new_leaves
        missed_mass, completed_runs = (
            missed_mass * _miss_probabilities(threshold, depth) ** runs,
            completed_runs + runs,
        )
    return union_by_name(*leaves)


def agreement_probabilities(num_hashes: int, similarity: float) -> np.ndarray:
    """Return the binomial probabilities that two sets of this similarity agree on 0 to `num_hashes` MinHash values."""
    return np.array(
        [
            math.comb(num_hashes, k)
            * similarity**k
            * (1 - similarity) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        ]
    )


def _miss_probabilities(threshold: float, depth: int) -> np.ndarray:
    """Return the probabilities that one run of this depth misses a pair with 0 to `NUM_MINHASHES` matching values."""
    agreement = np.linspace(0, 1, NUM_MINHASHES + 1)
    collision_prob = 1.0
    num_children, extra_child_prob = divmod(1 / threshold, 1)
    for _ in range(depth):
        child_collision_prob = agreement * collision_prob
        collision_prob = 1 - (1 - child_collision_prob) ** num_children * (
            1 - extra_child_prob * child_collision_prob
        )
    return 1 - collision_prob


def _build_trees(
    roots: DataFrame, sets: DataFrame, threshold: float, bucket_size: int
) -> tuple[list[DataFrame], int]:
    """Build the trees of all runs level by level, and return their leaves and the depth reached."""
    # Most buckets are singletons after the first split, so shuffle only the ids, without their signatures.
    first_level = _split_buckets(roots, threshold).select("path", "id")
    bucket_aggs = {"members": F.count("*"), "lowest": F.min("id")}
    collisions = scratch_table(
        first_level.join(
            aggregate_by_key(first_level, ["path"], **bucket_aggs).where("members > 1"),
            "path",
        )
    )
    is_small = col("members") <= bucket_size
    leaves = [collisions.where(is_small)]
    oversized = collisions.where(~is_small).drop(*bucket_aggs)
    if not (num_rows := oversized.count()):
        return leaves, 1

    members = sets.select("id", "tokens").join(
        broadcast_if_small(oversized, num_rows), "id"
    )
    sampled_signatures = array(
        *(
            min_by("tokens", xxhash64("id", "path", lit(n)))
            for n in range(_BUCKET_SAMPLE_SIZE)
        )
    )
    is_leaf = is_small | (
        _mean_agreement(col("witnesses")) >= _DENSE_SHARE_OF_THRESHOLD * threshold
    )
    for depth in count(1):
        buckets = aggregate_by_key(
            members, ["path"], **bucket_aggs, witnesses=sampled_signatures
        ).where("members > 1")
        bucket_stats = broadcast_if_small(
            buckets.select("path", *bucket_aggs, is_leaf.alias("is_leaf")), num_rows
        )
        level = scratch_table(members.join(bucket_stats, "path"))
        leaves.append(level.where("is_leaf").select(collisions.columns))
        oversized = level.where("NOT is_leaf").select("path", "id", "tokens")
        if not (num_rows := oversized.count() * math.ceil(1 / threshold)):
            return leaves, depth
        members = _split_buckets(oversized, threshold)


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to one child bucket per sampled signature position. The path seeds the sampling."""

    def child_path(index: int) -> Column:
        position = pmod(xxhash64("path", lit(index)), lit(NUM_MINHASHES)).cast("int")
        return xxhash64(
            "path",
            lit(index),
            substring("tokens", position * MINHASH_BYTES + 1, MINHASH_BYTES),
        )

    rounding_offset = pmod(xxhash64("path"), lit(2**20)) / 2**20
    child_paths = array(*map(child_path, range(math.ceil(1 / threshold))))
    return members.withColumn(
        "path",
        explode(
            F.slice(child_paths, 1, floor(rounding_offset + 1 / threshold).cast("int"))
        ),
    )


def _mean_agreement(witnesses: Column) -> Column:
    pairs = list(combinations(range(_BUCKET_SAMPLE_SIZE), 2))

    def add_matches(acc: Column, offset: Column) -> Column:
        minhashes = [
            substring(witnesses[n], offset, MINHASH_BYTES)
            for n in range(_BUCKET_SAMPLE_SIZE)
        ]
        return sum(((minhashes[a] == minhashes[b]).cast("int") for a, b in pairs), acc)

    offsets = sequence(lit(1), lit(NUM_MINHASHES * MINHASH_BYTES), lit(MINHASH_BYTES))
    return aggregate(offsets, lit(0), add_matches) / (NUM_MINHASHES * len(pairs))
