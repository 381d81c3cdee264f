"""Histogram-based tree growing for one boosting stage, using statistics aggregated over blocks of binned rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

from dealscope.learning.binning import Bins, Block
from dealscope.learning.ensemble import Tree, find_leaf_indices
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Derivatives are rounded to multiples of this, so their sums are exact and independent of row order.
RESOLUTION = 2.0**-20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# One tree's ``feature``, ``goes_right`` and ``fewer_right`` at one level.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Stage:
    """A group of trees grown together. Arrays have one row per tree, with nodes in heap order as in :class:`Tree`.

    Attributes:
        salts: Per-tree salt, hashed with a row's ``draw`` to decide whether the row is in the tree's sample.
        columns: Indices of the features that each tree may split on.
        feature: Feature index of each existing split.
        goes_right: For each existing split and each bin, whether the bin goes to the right child.
        fewer_right: For each existing split, whether the right child has fewer rows than the left.
    """

    row_share: float
    salts: np.ndarray
    columns: np.ndarray
    feature: np.ndarray
    goes_right: np.ndarray
    fewer_right: np.ndarray
    value: np.ndarray | None = None
    weight: np.ndarray | None = None

    @classmethod
    def drawn(
        cls,
        rng: np.random.Generator,
        num_trees: int,
        bins: Bins,
        subsample: float,
        colsample: float,
    ) -> Stage:
        """Create a stage of unsplit trees, each with its own random sample of rows and columns."""
        draws = rng.integers(
            2**64, size=(num_trees, 1 + len(bins.inputs)), dtype=np.uint64
        )
        columns = np.sort(
            np.argsort(draws[:, 1:])[:, : math.ceil(colsample * len(bins.inputs))]
        )
        no_splits = (
            np.zeros((num_trees, 0), int),
            np.zeros((num_trees, 0, bins.null_bin + 1), bool),
            np.zeros((num_trees, 0), bool),
        )
        return cls(subsample, draws[:, 0], columns, *no_splits)

    def __len__(self) -> int:
        return len(self.salts)

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row in each tree, given the existing splits."""
        # Bins that go right are contiguous. Lower bins wrap around to large uint8 values, so one comparison is enough.
        first_bin = self.goes_right.argmax(axis=2, keepdims=True).astype(np.uint8)
        num_bins = self.goes_right.sum(axis=2, keepdims=True, dtype=np.uint8)
        return np.array(
            [
                find_leaf_indices(bins[self.feature[i]] - first_bin[i] < num_bins[i])
                for i in range(len(self))
            ]
        )

    def steps(self, bins: np.ndarray) -> np.ndarray:
        """Return each tree's log-odds contribution for each row."""
        return np.array(list(map(np.take, self.value, self.reached(bins))))

    def histograms(self, block: Block) -> np.ndarray:
        """Sum row counts, negative gradients and Hessians by tree, node, column and bin.

        Covers the root at the first level, and only the smaller child of each split at later levels.
        """
        num_nodes = self.feature.shape[1] // 2 + 1
        num_bins = self.goes_right.shape[2]

        def build_histogram(
            row_mask: np.ndarray, node_ids: np.ndarray, columns: Sequence[int]
        ) -> np.ndarray:
            rows = np.flatnonzero(row_mask)
            sums = np.empty((3, num_nodes, len(columns), num_bins))
            node_offsets = node_ids[rows].astype(np.intp) // 2 * num_bins
            row_stats = None, block["pull"][rows], block["curvature"][rows]
            for i, column in enumerate(columns):
                flat_indices = node_offsets + block["bins"][column].take(rows)
                for stat_sums, stat in zip(sums, row_stats):
                    stat_sums[:, i] = np.bincount(
                        flat_indices, stat, num_nodes * num_bins
                    ).reshape(num_nodes, num_bins)
            return sums

        in_sample = self._sees(block)
        node_ids = self.reached(block["bins"])
        if not self.feature.size:
            # Each tree samples most rows, so it is cheaper to subtract the out-of-bag rows from the full histogram.
            full_hist = build_histogram(
                np.ones_like(in_sample[0]), node_ids[0], range(len(block["bins"]))
            )
            oob_hists = map(build_histogram, ~in_sample, node_ids, self.columns)
            return np.array(
                [
                    full_hist[:, :, columns] - oob_hist
                    for columns, oob_hist in zip(self.columns, oob_hists)
                ]
            )
        smaller_sides = (
            fewer_right[-num_nodes:].take(node >> 1)
            for fewer_right, node in zip(self.fewer_right, node_ids)
        )
        row_masks = (
            sampled & (node & 1 == side)
            for sampled, node, side in zip(in_sample, node_ids, smaller_sides)
        )
        return np.array(list(map(build_histogram, row_masks, node_ids, self.columns)))

    def best_splits(
        self,
        tree: int,
        level_hists: Mapping[int, np.ndarray],
        min_leaf_rows: int,
        penalty: float,
    ) -> Splits:
        """Find the best splits for a tree's next level from its aggregated :meth:`histograms` at every level so far.

        Histograms of the larger children are derived by subtraction. Nulls are tried on both sides of each split. If no
        split has a positive gain, all rows go left.
        """
        histograms = level_hists[0]
        for smaller_hist in map(level_hists.get, range(1, len(level_hists))):
            num_nodes = smaller_hist.shape[1]
            right_is_smaller = self.fewer_right[
                tree, num_nodes - 1 : 2 * num_nodes - 1, None, None
            ]
            left = np.where(right_is_smaller, histograms - smaller_hist, smaller_hist)
            histograms = np.stack([left, histograms - left], axis=2).reshape(
                3, -1, *left.shape[2:]
            )

        null_bin = histograms.shape[-1] - 1
        total = histograms.sum(axis=-1, keepdims=True)
        cumulative = np.cumsum(histograms[..., :null_bin], axis=-1)
        left = np.concatenate(
            [cumulative + histograms[..., null_bin:], cumulative], axis=-1
        )
        right = total - left

        def score(sums: np.ndarray) -> np.ndarray:
            return sums[1] ** 2 / (sums[2] + penalty + RESOLUTION)

        gains = (score(left) + score(right) - score(total)) * (
            np.minimum(left[0], right[0]) >= max(min_leaf_rows, 1)
        )
        gains = gains.reshape(len(gains), -1)
        best = np.arange(len(gains)), gains.argmax(axis=1)
        column, nulls_right, split_bin = np.unravel_index(
            best[1], (self.columns.shape[1], 2, null_bin)
        )
        goes_right = np.column_stack(
            [np.arange(null_bin) > split_bin[:, None], nulls_right == 1]
        )
        is_split = gains[best] > 0
        fewer_right = (right[0] < left[0]).reshape(gains.shape)[best]
        return (
            self.columns[tree, column],
            goes_right & is_split[:, None],
            fewer_right | ~is_split,
        )

    def deepened(self, splits: Sequence[Splits]) -> Stage:
        """Return a copy with one more level, built from each tree's :meth:`best_splits`."""
        new_level = zip(("feature", "goes_right", "fewer_right"), zip(*splits))
        return replace(
            self,
            **{
                name: np.hstack([getattr(self, name), np.array(values)])
                for name, values in new_level
            },
        )

    def leaf_sums(self, block: Block) -> np.ndarray:
        """Aggregate the statistics needed to fit each leaf of each tree.

        These are the weight of all rows, the negative gradient of the sampled rows, and the Hessian of the sampled rows
        broken down by the leaves of this tree and all earlier trees in the stage.
        """
        num_leaves, leaf_ids = self.feature.shape[1] + 1, self.reached(block["bins"])
        sums = np.zeros((len(self), num_leaves, 2 + len(self) * num_leaves))
        leaf_ids = leaf_ids.astype(np.intp)
        for i, (leaf, in_sample) in enumerate(zip(leaf_ids, self._sees(block))):
            leaf_offsets, hessian = leaf * num_leaves, block["curvature"] * in_sample
            cross_hessians = (
                np.bincount(leaf_offsets + other_leaf, hessian, num_leaves**2)
                for other_leaf in leaf_ids[: i + 1]
            )
            sums[i, :, 2 : 2 + (i + 1) * num_leaves] = np.hstack(
                [h.reshape(num_leaves, num_leaves) for h in cross_hessians]
            )
            sums[i, :, 0] = np.bincount(leaf, block["weight"], num_leaves)
            sums[i, :, 1] = np.bincount(leaf, block["pull"] * in_sample, num_leaves)
        return sums

    def with_leaves(
        self, sums: np.ndarray, learning_rate: float, penalty: float
    ) -> Stage:
        """Fit leaf values tree by tree, using a Newton step with shrinkage on the residual left by earlier trees."""
        leaf_values = np.zeros(sums.shape[:2])
        for i, tree_sums in enumerate(sums):
            neg_gradient = tree_sums[:, 1]
            cross_hessians = tree_sums[:, 2:].reshape(-1, *leaf_values.shape)
            residual = neg_gradient - (cross_hessians * leaf_values).sum(axis=(1, 2))
            leaf_values[i] = (
                learning_rate
                * residual
                / (cross_hessians[:, i].diagonal() + penalty + RESOLUTION)
            )
        return replace(self, value=leaf_values, weight=sums[:, :, 0].copy())

    def trees(self, bins: Bins) -> list[Tree]:
        """Return the fitted trees, with split bins converted to thresholds on the raw feature values."""
        thresholds = bins.edges[
            self.feature, (~self.goes_right[..., :-1]).sum(axis=2) - 1
        ]
        return list(
            map(
                Tree,
                self.feature,
                thresholds,
                self.goes_right[..., -1],
                self.value,
                self.weight,
            )
        )

    def _sees(self, block: Block) -> np.ndarray:
        shift = np.uint64(32)
        threshold = int(self.row_share * 2**32)
        hashes = ((block["draw"] ^ salt) * _ODD_MULTIPLIER for salt in self.salts)
        return np.array(
            [(h ^ h >> shift) * _ODD_MULTIPLIER >> shift < threshold for h in hashes]
        )


def advanced(stages: Sequence[Stage], block: Block) -> Block:
    """Return the block with the predictions of ``stages`` added to its ``log_odds``, which default to 0."""
    log_odds = block.get("log_odds", np.zeros(len(block["label"])))
    return block | {
        "log_odds": sum(
            (stage.steps(block["bins"]).sum(axis=0) for stage in stages), log_odds
        )
    }


def with_derivatives(positive_weight: float, block: Block) -> Block:
    """Add each row's ``weight`` and log loss derivatives: ``pull`` (negative gradient) and ``curvature`` (Hessian)."""
    probability = 1 / (1 + np.exp(-block["log_odds"]))
    weight = np.where(block["label"] == 1, positive_weight, 1.0)
    row_stats = {
        "weight": weight,
        "pull": weight * (block["label"] - probability),
        "curvature": weight * probability * (1 - probability),
    }
    return block | {
        name: np.rint(stat / RESOLUTION) * RESOLUTION
        for name, stat in row_stats.items()
    }


def with_losses(stages: Sequence[Stage], block: Block) -> Block:
    """Update ``log_odds`` as in :func:`advanced` and add the total log ``losses`` after each tree of the last stage."""
    log_odds = advanced(stages[:-1], block)["log_odds"] + stages[-1].steps(
        block["bins"]
    ).cumsum(axis=0)
    losses = np.logaddexp(0, (1 - 2 * block["label"]) * log_odds).sum(axis=1)
    return block | {"log_odds": log_odds[-1].copy(), "losses": losses}
