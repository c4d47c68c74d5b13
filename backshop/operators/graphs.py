"""Scalable root finding, connected components and greedy matching, in far fewer iterations than the path length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, percentile_approx

from backshop.functions.logic import zero_if_null
from backshop.operators.keyed import (
    distinct_keys,
    first_per_key,
    aggregate_by_key,
    union_by_name,
)
from backshop.plans.lineage import materialize, scratch_table
from backshop.plans.session import get_task_rows, count_required_tasks


def find_roots(edges: DataFrame, order: str) -> DataFrame:
    """Return each node's `root` and `depth` in a forest of (`node`, `parent`) edges.

    `order` is a column that is lower for a parent's edge than for its child's. Edges are range
    partitioned by it and paths are compressed within each partition, leaving at most one hop per
    partition. Pointer doubling then needs at most log2(partitions) joins. The partition count
    scales with the edge count, so that each partition fits in a task's memory.
    """
    dtypes = dict(edges.dtypes)
    edges = materialize(edges)
    num_tasks = count_required_tasks(edges)
    paths = materialize(
        edges.repartitionByRange(num_tasks, order)
        .select("node", "parent")
        .mapInArrow(
            _compress_paths,
            f"node {dtypes['node']}, root {dtypes['parent']}, depth bigint",
        )
    )
    while True:
        next_hops = paths.toDF("root", "next_root", "further")
        if (
            num_tasks == 1
            or distinct_keys(paths, "root")
            .join(next_hops, "root", "left_semi")
            .isEmpty()
        ):
            return paths
        paths = scratch_table(
            paths.join(next_hops, "root", "left").select(
                "node",
                coalesce("next_root", "root").alias("root"),
                (col("depth") + zero_if_null("further")).alias("depth"),
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with `root`, the minimum node in its component, given distinct two-column edges.

    Roots themselves are omitted. Each iteration links every node to the minimum node reachable within
    any single partition, then contracts the resulting trees to their roots. Every node with a smaller
    neighbour is contracted, so the number of iterations is logarithmic.
    """
    node_type = edges.dtypes[0][1]
    edges = scratch_table(edges.toDF("one", "other"))
    labels = None
    while True:
        num_tasks = count_required_tasks(edges)
        local_roots = edges.repartitionByRange(num_tasks, "one", "other").mapInArrow(
            _link_to_local_roots, f"node {node_type}, root {node_type}"
        )
        if num_tasks == 1:
            roots = scratch_table(local_roots)
        else:
            roots = find_roots(
                local_roots.groupBy("node").agg(F.min("root").alias("parent")),
                order="node",
            ).drop("depth")
        labels = (
            roots
            if labels is None
            else scratch_table(union_by_name(_relabel(labels, "root", roots), roots))
        )
        if num_tasks == 1:
            return labels.select("node", "root")
        contracted = _relabel(_relabel(edges, "one", roots), "other", roots).where(
            "one != other"
        )
        edges = scratch_table(
            contracted.selectExpr(
                "least(one, other) AS one", "greatest(one, other) AS other"
            ).distinct()
        )


def find_component_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, given a (2, num_edges) array of zero-based endpoints."""
    roots = np.arange(num_nodes)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def match_greedily(candidates: DataFrame, left: str, right: str) -> DataFrame:
    """Return a greedy matching: in `seq` order, accept each candidate pair whose values are both unmatched.

    Each iteration accepts every pair that is the earliest for both of its values, which resolves nearly
    all real data at once. To keep a long conflict chain from costing one iteration per edge, it then
    matches the earliest remaining candidates sequentially, up to the row limit of one task.
    """
    matches = []
    row_limit = get_task_rows(candidates.sparkSession)

    def accept_matches(selected: DataFrame, remaining: DataFrame) -> DataFrame:
        matches.append(materialize(selected))
        return materialize(
            remaining.join(matches[-1], left, "left_anti").join(
                matches[-1], right, "left_anti"
            )
        )

    pending = materialize(aggregate_by_key(candidates, [left, right], seq=F.min("seq")))
    while True:
        pending = accept_matches(_earliest_on_both_sides(pending, left, right), pending)
        count = pending.count()
        if count <= row_limit:
            return (
                union_by_name(*matches, _match_sequentially(pending, left, right))
                if count
                else union_by_name(*matches)
            )
        cutoff_seq = pending.agg(
            percentile_approx("seq", row_limit / count, 10 * count // row_limit)
        ).first()[0]
        pending = accept_matches(
            _match_sequentially(pending.where(col("seq") <= cutoff_seq), left, right),
            pending,
        )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its nearest ancestor that has no parent edge in that partition."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    parent_idx = (
        pc.index_in(edges["parent"], value_set=edges["node"]).fill_null(-1).to_numpy()
    )
    ancestor_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
    hops = (parent_idx >= 0).astype(np.int64)
    for _ in range(len(ancestor_idx).bit_length()):
        hops = hops + hops[ancestor_idx]
        ancestor_idx = ancestor_idx[ancestor_idx]
    paths = {
        "node": edges["node"],
        "root": edges["parent"].take(ancestor_idx),
        "depth": hops + 1,
    }
    yield from pa.table(paths).to_batches()


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each non-root node to the minimum node reachable through this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = (
        pa.chunked_array(edges["one"].chunks + edges["other"].chunks).unique().sort()
    )
    endpoints = np.stack(
        [pc.index_in(column, value_set=nodes).to_numpy() for column in edges.columns]
    )
    root_idx = find_component_roots(len(nodes), endpoints)
    local_roots = pa.table({"node": nodes, "root": nodes.take(root_idx)})
    yield from local_roots.filter(root_idx != np.arange(len(nodes))).to_batches()


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    relabelled = df.join(roots.toDF(column, "_root"), column, "left")
    return relabelled.withColumn(column, coalesce("_root", column)).drop("_root")


def _earliest_on_both_sides(candidates: DataFrame, left: str, right: str) -> DataFrame:
    return first_per_key(candidates, [left]).join(
        aggregate_by_key(candidates, [right], seq=F.min("seq")), "seq", "left_semi"
    )


def _match_sequentially(candidates: DataFrame, left: str, right: str) -> DataFrame:
    """Greedily match a bounded number of candidates in `seq` order on a single partition."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matched_left, matched_right = set(), set()
        for batch in batches:
            mask = []
            for left_value, right_value in zip(
                batch[left].to_pylist(), batch[right].to_pylist()
            ):
                mask.append(
                    left_value not in matched_left and right_value not in matched_right
                )
                if mask[-1]:
                    matched_left.add(left_value)
                    matched_right.add(right_value)
            yield batch.filter(mask)

    return (
        candidates.repartition(1)
        .sortWithinPartitions("seq")
        .mapInArrow(match_partition, candidates.schema)
    )
