"""Partition near-duplicate candidates so that each pair needing exact verification is compared once.

A *family* is a connected component of the candidate graph. Each family is split into blocks, and a *tile* is a
pair of blocks to compare. In a very large family, the shingle sets within half the maximum distance of its
consensus set form its *core*. Jaccard distance satisfies the triangle inequality, so the core is a clique and
its members never need to be compared with each other.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    signum,
    sort_array,
    when,
    xxhash64,
)

from backshop.llm.hashing import find
from backshop.llm.tasks import add_fields, chunks, map_texts
from backshop.operators.graphs import connected_components
from backshop.operators.keyed import aggregate_by_key
from backshop.plans.lineage import scratch_table
from backshop.plans.session import broadcast_if_small

_BLOCK_SHINGLES = 500_000
# Finding a core takes an extra pass over the texts, which only pays off above _MANY_BLOCKS blocks.
# The consensus set is a majority vote among _VOTERS sampled members.
_MANY_BLOCKS, _VOTERS = 8, 9

Shingler = Callable[[list[str]], list[np.ndarray]]


def arrange(
    candidates: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    shingle: Shingler,
    threshold: float,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assignments (`tile`, `side`, `id`, `copies`) and the links within cores (`id`, `anchor`, `links`).

    A set is only compared with the blocks of sets it shares an anchor with, so the cost of a long chain of similar
    texts scales with its number of links. A tile's two blocks have `side` -1 and 1, or 0 if they are the same block.
    """
    families = connected_components(
        candidates.select("anchor", "id").where("anchor != id")
    ).toDF("id", "family")
    families = families.union(families.select("family", "family").distinct())
    # The candidate count is an upper bound on the row counts of the member, family and anchor tables.
    maybe_broadcast = partial(broadcast_if_small, count=candidates.count())
    members = (
        sets.select("id", "size", "copies")
        .join(maybe_broadcast(families), "id")
        .withColumn("in_core", lit(False))
    )
    assignments = _assign_blocks(members, block_size, maybe_broadcast)
    large_family_members = assignments.where(col("blocks") > _MANY_BLOCKS).select(
        "id", "family"
    )
    if num_large_members := large_family_members.count():
        core_flags = _find_core_members(
            scratch_table(
                texts.join(
                    broadcast_if_small(large_family_members, num_large_members), "id"
                )
            ),
            shingle,
            threshold,
        )
        members = (
            assignments.drop("in_core", "blocks")
            .join(core_flags, "id", "left")
            .fillna({"in_core": False})
        )
        assignments = _assign_blocks(members, block_size, maybe_broadcast)

    # Core members are only compared with non-core blocks, so they are never joined to the long list of core blocks.
    candidate_blocks = candidates.join(maybe_broadcast(assignments), "id")
    partner_core_flags = when(col("in_core"), lit([False])).otherwise(
        lit([False, True])
    )
    target_blocks = candidate_blocks.select(
        "anchor", "block", explode(partner_core_flags).alias("in_core")
    )
    blocks_by_anchor = aggregate_by_key(
        target_blocks, ["anchor", "in_core"], others=sort_array(collect_set("block"))
    )
    comparisons = (
        candidate_blocks.join(blocks_by_anchor, ["anchor", "in_core"])
        .select("id", "family", "copies", "block", "others")
        .distinct()
    )
    tile = xxhash64(
        "family", least("block", "other"), greatest("block", "other")
    ).alias("tile")
    side = signum(col("block") - col("other")).cast("tinyint").alias("side")
    tiles = (
        comparisons.withColumn("other", explode("others"))
        .select(tile, side, "id", "copies")
        .distinct()
    )

    core = assignments.where("in_core") if num_large_members else assignments.limit(0)
    cliques = core.join(
        aggregate_by_key(core, ["family"], anchor=F.min("id"), total=F.sum("copies")),
        "family",
    )
    return scratch_table(tiles), cliques.selectExpr(
        "id", "anchor", "total - copies AS links"
    )


def _assign_blocks(
    members: DataFrame,
    block_size: int,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Hash-partition each (`family`, `in_core`) group, adding `blocks` (the count) and `block` (negative for cores)."""
    keys = ["family", "in_core"]
    num_blocks = ceil(
        greatest(count("*") / block_size, F.sum("size") / _BLOCK_SHINGLES)
    )
    block = pmod(xxhash64("id"), "blocks") - when(
        col("in_core"), col("blocks")
    ).otherwise(0)
    return scratch_table(
        members.join(
            maybe_broadcast(aggregate_by_key(members, keys, blocks=num_blocks)), keys
        ).withColumn("block", block)
    )


def _find_core_members(
    members: DataFrame, shingle: Shingler, threshold: float
) -> DataFrame:
    """Return an `in_core` flag per `id`, given rows of `id`, `family` and `text`."""

    @arrow_udf("binary")
    def compute_consensus(samples: pa.Array) -> pa.Array:
        sets_by_family = (
            [shingles for chunk in chunks(texts.values) for shingles in shingle(chunk)]
            for texts in samples
        )
        shingle_counts = (
            np.unique(np.concatenate(shingle_sets), return_counts=True)
            for shingle_sets in sets_by_family
        )
        return pa.array(
            [
                shingles[2 * counts > _VOTERS].tobytes()
                for shingles, counts in shingle_counts
            ],
            pa.binary(),
        )

    def is_near_consensus(texts: list[str], centres: pa.Array) -> list[tuple]:
        pairs = [
            (shingles, np.frombuffer(centre, np.uint64))
            for shingles, centre in zip(shingle(texts), centres.to_pylist())
        ]
        sizes = (
            ((find(centre, shingles) >= 0).sum(), len(shingles) + len(centre))
            for shingles, centre in pairs
        )
        return [
            (bool(2 * intersection > (1 + threshold) * (total - intersection) + 1e-9),)
            for intersection, total in sizes
        ]

    samples = array(
        *(min_by("text", xxhash64("id", lit(seed))) for seed in range(_VOTERS))
    )
    centres = scratch_table(
        aggregate_by_key(members, ["family"], centre=samples).withColumn(
            "centre", compute_consensus("centre")
        )
    )
    flagged = add_fields(
        members.join(centres, "family"),
        map_texts(is_near_consensus, "in_core boolean", "text", col("centre")),
    )
    return flagged.groupBy("id").agg(bool_and("in_core").alias("in_core"))
