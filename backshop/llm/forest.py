"""A small random forest (Breiman, 2001) stored as NumPy arrays, so that tasks can run inference during a scan."""

import math

import numpy as np


class RandomForest:
    """Decision trees fitted on bootstrap samples, with each split chosen by Gini impurity from a random feature subset."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 12,
        seed: int = 0,
    ):
        rng, nodes = np.random.default_rng(seed), []
        max_features = math.ceil(math.sqrt(features.shape[1]))

        def build_tree(rows: np.ndarray, max_depth: int) -> int:
            """Append a subtree to `nodes` and return its root index. Both children of a leaf point to the leaf itself."""
            node = len(nodes)
            positive_rate = labels[rows].mean()
            nodes.append((0, 0.0, node, node, positive_rate))
            columns = rng.choice(features.shape[1], max_features, replace=False)
            if (
                max_depth
                and 0 < positive_rate < 1
                and (
                    split := _find_best_split(
                        features[rows[:, None], columns], labels[rows]
                    )
                )
            ):
                column, threshold = columns[split[0]], split[1]
                is_left = features[rows, column] <= threshold
                nodes[node] = (
                    column,
                    threshold,
                    build_tree(rows[is_left], max_depth - 1),
                    build_tree(rows[~is_left], max_depth - 1),
                    positive_rate,
                )
            return node

        self._depth = depth
        self._roots = np.array(
            [
                build_tree(rng.integers(len(labels), size=len(labels)), depth)
                for _ in range(num_trees)
            ]
        )
        self._columns, self._thresholds, self._low, self._high, self._shares = map(
            np.array, zip(*nodes)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability: the fraction of positives in its leaf, averaged over all trees."""
        nodes = np.tile(self._roots, (len(features), 1))
        rows = np.arange(len(features))[:, None]
        for _ in range(self._depth):
            is_left = features[rows, self._columns[nodes]] <= self._thresholds[nodes]
            nodes = np.where(is_left, self._low[nodes], self._high[nodes])
        return self._shares[nodes].mean(axis=1)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """Return the column and threshold that minimize Gini impurity, or None if every column is constant."""
    order = np.argsort(values, axis=0)
    values = np.take_along_axis(values, order, axis=0)
    positives = np.cumsum(labels[order], axis=0)
    left = positives[:-1]
    right = positives[-1] - positives[:-1]
    sizes = np.arange(1, len(labels))[:, None]
    impurity = np.where(
        values[1:] > values[:-1],
        left * (1 - left / sizes) + right * (1 - right / sizes[::-1]),
        np.inf,
    )
    row, column = np.unravel_index(impurity.argmin(), impurity.shape)
    return (
        (column, (values[row, column] + values[row + 1, column]) / 2)
        if impurity[row, column] < np.inf
        else None
    )
