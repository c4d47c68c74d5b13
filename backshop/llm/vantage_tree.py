"""A vantage-point tree for batched maximum inner product search (MIPS).

Inner products do not satisfy the triangle inequality, so vectors are first projected onto a unit sphere: each is
divided by the maximum norm and given an extra coordinate that makes it unit length (Bachrach et al., 2014). Queries
lie on the equator, where that coordinate is zero, so their nearest neighbor has the largest inner product.

Each node stores the range of distances from its points to its parent's vantage point (Yianilos, 1993). Node `n`
has children `2n + 1` and `2n + 2`, which hold the nearer and the farther half of its rows.
"""

from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128

# Distances on the unit sphere come from square roots, which can magnify rounding errors to about 1e-7.
_DISTANCE_TOLERANCE = 1e-6
_PRODUCT_TOLERANCE = 1e-12
_MAX_BATCH_VALUES = 2**20
_VANTAGE_TRIALS = 8


class Tree(NamedTuple):
    """`ids` and `vectors` in leaf order, internal nodes' vantage points, and each node's distance range (`shells`)."""

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray


def project_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Scale indexed vectors by `max_norm` and append the coordinate that puts them on the unit sphere."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))]
    )


def project_to_equator(queries: np.ndarray) -> np.ndarray:
    """Normalize queries to unit length and append a zero coordinate."""
    return np.column_stack(
        [
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        ]
    )


def distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def can_prune(
    longer: np.ndarray, shorter: np.ndarray, radius: np.ndarray, relaxation: float
) -> np.ndarray:
    """Check whether the triangle inequality lower bound, `longer - shorter`, exceeds the search radius.

    A `relaxation` above 1 also prunes when dividing the radius by it and dividing `shorter` by it would each allow
    pruning. The second condition protects tight clusters far from a query, where small differences decide the ranking.
    """
    lower_bound = np.minimum(
        (longer - shorter - _DISTANCE_TOLERANCE) * relaxation,
        longer - shorter / relaxation,
    )
    return lower_bound > radius


def build_tree(ids: np.ndarray, vectors: np.ndarray, max_norm: float) -> Tree:
    """Build a balanced tree independent of row order, picking the sampled vantage points with the widest spread."""
    points = project_to_sphere(vectors, max_norm)
    order = np.argsort(ids)
    rng = np.random.default_rng(0)
    num_internal = 2 ** ((len(ids) - 1) // LEAF_ROWS).bit_length() - 1
    vantages = np.zeros((num_internal, points.shape[1]))
    shells = np.zeros((2 * num_internal + 1, 2))
    for node, rows in enumerate(_node_slices(len(ids), num_internal)[:num_internal]):
        node_points = points[order[rows]]
        candidates = node_points[rng.integers(len(node_points), size=_VANTAGE_TRIALS)]
        distances = distance(candidates @ node_points.T)
        best = distances.std(axis=1).argmax()
        by_distance = np.argsort(distances[best], kind="stable")
        order[rows], vantages[node], mid = (
            order[rows][by_distance],
            candidates[best],
            len(node_points) // 2,
        )
        shells[2 * node + 1 : 2 * node + 3] = distances[best][
            by_distance[[[0, mid - 1], [mid, -1]]]
        ]
    return Tree(ids[order], vectors[order], vantages, shells)


class Search:
    """Top-`k` search for each query, limited to rows whose inner product meets the query's minimum score.

    `scores` and `ids` have one row per query, sorted by descending score and then ascending id. Empty slots score
    -inf. `compared` counts the inner products evaluated. A query never returns its entry in `excluded_ids`.
    """

    def __init__(
        self,
        tree: Tree,
        queries: np.ndarray,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
        max_norm: float,
    ):
        self._tree = tree
        self._queries = queries
        self._floors = min_scores.copy()
        self._barred = excluded_ids
        self._points = project_to_equator(queries)
        self._scales = np.linalg.norm(queries, axis=1) * max_norm
        self._rows = _node_slices(len(tree.ids), len(tree.vantages))
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0

    def run(self, relaxation: float) -> "Search":
        """Scan each query's own leaf first to seed its minimum score, then visit every node that cannot be pruned."""
        vantages = self._tree.vantages
        shells = self._tree.shells
        seed_leaves = np.zeros(len(self._queries), int)
        for _ in range(len(vantages).bit_length()):
            distances = distance((self._points * vantages[seed_leaves]).sum(axis=1))
            seed_leaves = (
                2 * seed_leaves + 1 + (distances > shells[2 * seed_leaves + 1, 1])
            )
        for leaf in np.unique(seed_leaves):
            self._scan(leaf, np.flatnonzero(seed_leaves == leaf))

        def visit(node: int, active: np.ndarray) -> None:
            if node >= len(vantages):
                self._scan(node, active[seed_leaves[active] != node])
                return
            distances = distance(self._points[active] @ vantages[node])
            for child in (2 * node + 1, 2 * node + 2):
                (min_dist, max_dist), radius = shells[child], distance(
                    self._floors[active] / self._scales[active]
                )
                beyond_shell = can_prune(distances, max_dist, radius, relaxation)
                if len(
                    remaining := active[
                        ~beyond_shell
                        & ~can_prune(min_dist, distances, radius, relaxation)
                    ]
                ):
                    visit(child, remaining)

        visit(0, np.arange(len(seed_leaves)))
        return self

    def _scan(self, leaf: int, active: np.ndarray) -> None:
        """Select candidates with a matrix product, then rescore them, as it may round identical vectors differently."""
        ids = self._tree.ids[self._rows[leaf]]
        vectors = self._tree.vectors[self._rows[leaf]]
        k = self.ids.shape[1]
        products = self._queries[active] @ vectors.T
        min_scores = self._floors[active]
        self.compared += products.size
        if len(ids) > k and (unset := np.isneginf(min_scores)).any():
            min_scores[unset] = np.partition(products[unset], -k - 1, axis=1)[:, -k - 1]
        query_idx, row_idx = np.nonzero(
            products
            >= (min_scores - _PRODUCT_TOLERANCE * self._scales[active])[:, None]
        )
        query_idx = active[query_idx]
        allowed = (
            slice(None)
            if self._barred is None
            else ids[row_idx] != self._barred[query_idx]
        )
        query_idx, row_idx, batch_size = (
            query_idx[allowed],
            row_idx[allowed],
            1 + _MAX_BATCH_VALUES // vectors.shape[1],
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            scores = np.cumsum(
                self._queries[query_idx[batch]] * vectors[row_idx[batch]], axis=1
            )[:, -1]
            self._admit(query_idx[batch], ids[row_idx[batch]], scores)

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        active = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(active, k), query_idx])
        ids = np.append(self.ids[active], ids)
        scores = np.append(self.scores[active], scores)
        order = np.lexsort([ids, -scores, query_idx])
        top_k = order[np.searchsorted(query_idx[order], active)[:, None] + np.arange(k)]
        self.ids[active], self.scores[active] = ids[top_k], scores[top_k]
        self._floors[active] = np.maximum(self._floors[active], self.scores[active, -1])


def _node_slices(count: int, num_internal: int) -> list[slice]:
    slices = [slice(0, count)]
    for node in range(num_internal):
        start = slices[node].start
        stop = slices[node].stop
        slices += [slice(start, (start + stop) // 2), slice((start + stop) // 2, stop)]
    return slices
