"""A fitted ensemble of boosted trees that scores rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from dealscope.operators.arrays import to_matrix, to_vectors
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    Attributes:
        feature: For each split, the index of its feature.
        threshold: For each split, the largest value that goes left.
        nulls_right: For each split, whether nulls go right.
        value: For each leaf, the log-odds it adds.
        weight: For each leaf, the training weight that reached it.
    """

    feature: np.ndarray
    threshold: np.ndarray
    nulls_right: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.feature).bit_length()

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        return find_leaf_indices(self._turns(rows.T))

    def add_contributions(self, columns: np.ndarray, totals: np.ndarray) -> None:
        """Add the tree's exact Shapley values to ``totals`` in place; both arrays have shape (features, rows).

        A leaf's contribution to the features on its path depends only on a row's left/right decisions along that path.
        Contributions are therefore precomputed for every decision pattern, so each row needs only a few lookups.
        Sibling leaves have the same splits and share one lookup table.
        """
        patterns = self._turns(columns).astype(np.min_scalar_type(len(self.feature)))
        for node in range(1, len(patterns)):
            patterns[node] = patterns[(node - 1) // 2] + patterns[node] * 2 ** (
                (node + 1).bit_length() - 1
            )
        paths, leaf_tables = self._shapley_tables()
        for path, table in zip(paths[::2], leaf_tables[::2] + leaf_tables[1::2]):
            pattern = patterns[path[-1]].astype(np.intp)
            for level in np.flatnonzero(table.any(axis=0)):
                totals[self.feature[path[level]]] += table[:, level].take(pattern)

    def _turns(self, columns: np.ndarray) -> np.ndarray:
        """Return a mask per split of the rows that would go right. Comparisons with a null (NaN) are always false."""
        splits = zip(
            map(columns.__getitem__, self.feature), self.threshold, self.nulls_right
        )
        return np.array(
            [
                ~(x <= threshold) if nulls_right else x > threshold
                for x, threshold, nulls_right in splits
            ]
        )

    def _shapley_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the splits on each leaf's path, and the leaf's contributions by decision pattern and path level.

        A known feature scales the leaf value by 1 or 0, depending on whether the row follows the path; an absent
        feature scales it by the fraction of training weight that does. The Shapley value of a factor in such a
        product is an integral over [0, 1] (Owen, 1972). The integrand is a polynomial, so Gauss-Legendre quadrature
        is exact.
        """
        leaf = np.arange(len(self.value))[:, None]
        level = np.arange(self.depth + 1)
        nodes = (1 << level) - 1 + (leaf >> (self.depth - level))
        cover = np.bincount(nodes.ravel(), np.repeat(self.weight, len(level)))[nodes]
        paths = nodes[:, :-1]
        features = self.feature[nodes[:, :-1]]
        absent = np.divide(
            cover[:, 1:],
            cover[:, :-1],
            out=np.zeros(paths.shape),
            where=cover[:, :-1] > 0,
        )
        known = ((leaf >> level[:-1]) & 1)[None] == (nodes[:, None, 1:] % 2 == 0)

        # A feature repeated on a path counts once: merge its factors into its first level and set the others to 1.
        same_feature = features[:, :, None] == features[:, None, :]
        merge_mask = (
            same_feature & (same_feature.argmax(axis=2) == level[:-1])[:, :, None]
        )[:, None]
        absent = np.where(merge_mask, absent[:, None, None, :], 1).prod(axis=3)
        known = np.where(merge_mask, known[:, :, None, :], 1).prod(axis=3)

        integral = 0.0
        for point, weight in zip(*np.polynomial.legendre.leggauss(self.depth // 2 + 1)):
            factors = absent + (known - absent) * (point + 1) / 2
            integral += (
                weight
                / 2
                * np.where(
                    np.eye(self.depth, dtype=bool), 1, factors[:, :, None, :]
                ).prod(axis=3)
            )
        return paths, self.value[:, None, None] * (known - absent) * integral


def find_leaf_indices(goes_right: np.ndarray) -> np.ndarray:
    """Return each row's leaf index, given a mask per split (in heap order) of the rows that would go right."""
    goes_right = goes_right.astype(np.min_scalar_type(len(goes_right)))
    if not len(goes_right):
        return np.zeros(goes_right.shape[1], goes_right.dtype)
    indices = goes_right[len(goes_right) // 2 :]
    num_leaves = 2
    while num_splits := len(indices) // 2:
        left, right = indices[::2], indices[1::2]
        indices = left + goes_right[num_splits - 1 : 2 * num_splits - 1] * (
            right + num_leaves - left
        )
        num_leaves = 2 * num_leaves
    return indices[0]


@dataclass(frozen=True)
class Ensemble:
    """An ensemble of trees whose leaf values sum to the log-odds of a win."""

    inputs: tuple[str, ...]
    trees: tuple[Tree, ...]

    @property
    def base_value(self) -> float:
        """The expected log-odds when no feature is known."""
        return float(
            sum(np.average(tree.value, weights=tree.weight) for tree in self.trees)
        )

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        rows = np.asfortranarray(rows)
        return sum(
            (tree.value.take(tree.leaves(rows)) for tree in self.trees),
            np.zeros(len(rows)),
        )

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's per-feature Shapley values, which sum to its log-odds minus :attr:`base_value`."""
        columns = np.ascontiguousarray(rows.T)
        totals = np.zeros(columns.shape)
        for tree in self.trees:
            tree.add_contributions(columns, totals)
        return totals.T

    def probability_column(self) -> Column:
        """Return a column that computes the win probability from the feature columns."""
        return self._column(
            lambda rows: pa.array(1 / (1 + np.exp(-self.log_odds(rows)))), "double"
        )

    def contributions_column(self) -> Column:
        """Return an array column of contributions computed from the feature columns, in :attr:`inputs` order."""
        return self._column(
            lambda rows: to_vectors(self.contributions(rows)), "array<double>"
        )

    def to_json(self) -> dict:
        trees = [
            {field.name: getattr(tree, field.name).tolist() for field in fields(Tree)}
            for tree in self.trees
        ]
        return {"inputs": list(self.inputs), "trees": trees}

    @classmethod
    def from_json(cls, content: dict) -> Ensemble:
        trees = (
            Tree(**{name: np.array(values) for name, values in tree.items()})
            for tree in content["trees"]
        )
        return cls(tuple(content["inputs"]), tuple(trees))

    def _column(
        self, compute: Callable[[np.ndarray], pa.Array], return_type: str
    ) -> Column:
        num_features = len(self.inputs)

        @arrow_udf(return_type)
        def apply_trees(vectors: pa.Array) -> pa.Array:
            return compute(to_matrix(vectors, num_features))

        return apply_trees(
            expr(f"array({', '.join(f'double({name})' for name in self.inputs)})")
        )
