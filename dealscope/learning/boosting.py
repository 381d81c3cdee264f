"""Distributed training of a gradient-boosted tree classifier.

``GBTClassifier`` does not support nulls, stops at the first tree that fails to improve, and scans the data for every
level of every tree. This module instead implements Newton boosting (Friedman, Hastie and Tibshirani, 2000) in stages
of several trees:

1. One pass per level aggregates histograms for all the stage's trees, each over its own sample of rows and columns.
2. One pass computes the statistics to fit their leaves sequentially, each tree to the residuals of the earlier ones.
3. One pass over the held-out rows computes the loss after each tree.

Features are binned once into an immutable table with one byte per value. Each row's log-odds are cached between
stages. They depend only on that table and the trees built so far, so cached partitions can be recomputed if an
executor is lost. The passes use RDDs because their elements are whole NumPy blocks. Partial sums are reduced and
evaluated on the executors, so the driver collects only splits, leaf values and losses.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add, attrgetter, itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from dealscope.learning.binning import Bins, Block
from dealscope.learning.ensemble import Ensemble
from dealscope.learning.splitting import Stage, advanced, with_derivatives, with_losses
from dealscope.operators.frames import summarise
from dealscope.sources.scratch import working_space

# Use one task per core, unless the rows per task would fall outside these bounds.
MIN_ROWS_PER_TASK = 16_000
MAX_ROWS_PER_TASK = 2_000_000

# Approximate maximum number of partial sums merged by a single reduce task.
REDUCE_FAN_IN = 32

# Recompute the log-odds from the binned table after this many stages to limit the lineage shipped with every task.
LINEAGE_STAGES = 8


@dataclass(frozen=True)
class BoostingParameters:
    """Boosting hyperparameters. Training stops once ``patience`` consecutive trees fail to lower the held-out loss."""

    max_trees: int = 1000
    max_depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    patience: int = 30
    seed: int = 42
    trees_per_stage: int = 20
    max_bins: int = 32
    min_leaf_rows: int = 10
    leaf_penalty: float = 1.0


@dataclass(frozen=True)
class FitResult:
    """The ensemble truncated at the best held-out loss. ``best_log_loss`` is None if no rows were held out."""

    ensemble: Ensemble
    train_rows: int
    held_out_rows: int
    positive_weight: float
    best_log_loss: float | None


def fit(
    rows: DataFrame, inputs: Sequence[str], parameters: BoostingParameters
) -> FitResult | None:
    """Train on ``rows``, which must have a unique ``id``, the ``inputs``, a ``label`` of 0 or 1 and ``is_held_out``.

    Held-out rows are used only for early stopping. Won rows are weighted to balance the classes.
    The trees depend on the data and the seed, but not on row order or cluster size.
    Returns None unless the training set contains both classes. ``rows`` is scanned three times.
    """
    counts = summarise(
        rows,
        won="count_if(NOT is_held_out AND label = 1)",
        lost="count_if(NOT is_held_out AND label = 0)",
        held_out="count_if(is_held_out)",
    ).first()
    if not (counts.won and counts.lost):
        return None
    train_rows = counts.won + counts.lost
    positive_weight = counts.lost / counts.won
    num_cores = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        train_rows // MIN_ROWS_PER_TASK,
    )
    num_partitions = max(num_cores, math.ceil(train_rows / MAX_ROWS_PER_TASK))
    bins = Bins.fit(rows, inputs, parameters.max_bins)
    rng = np.random.default_rng(parameters.seed)

    stages: list[Stage] = []
    losses: list[float] = []
    with working_space(rows.sparkSession):
        train_state, held_out_state = map(
            _TrainingState, bins.blocks(rows, num_partitions), (advanced, with_losses)
        )
        with closing(train_state), closing(held_out_state):
            while (num_trees := sum(map(len, stages))) < parameters.max_trees:
                stage_size = min(
                    parameters.trees_per_stage, parameters.max_trees - num_trees
                )
                stage = Stage.drawn(
                    rng, stage_size, bins, parameters.row_share, parameters.column_share
                )
                residuals = train_state.after(stages).map(
                    partial(with_derivatives, positive_weight)
                )
                stages.append(_grow_stage(stage, residuals, parameters))
                if counts.held_out:
                    [loss_sums] = _sum_over_blocks(
                        held_out_state.after(stages), itemgetter("losses")
                    ).collect()
                    losses += (loss_sums / counts.held_out).tolist()
                if check_early_stopping(losses, parameters.patience)[1]:
                    break

    trees = [tree for stage in stages for tree in stage.trees(bins)]
    best_index = (
        check_early_stopping(losses, parameters.patience)[0]
        if losses
        else len(trees) - 1
    )
    ensemble = Ensemble(tuple(inputs), tuple(trees[: best_index + 1]))
    return FitResult(
        ensemble,
        train_rows,
        counts.held_out,
        positive_weight,
        losses[best_index] if losses else None,
    )


def check_early_stopping(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """Return the index of the lowest loss before early stopping triggers, and whether it has triggered."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return best_index, True
    return best_index, False


def _grow_stage(stage: Stage, residuals: RDD, parameters: BoostingParameters) -> Stage:
    """Find a stage's splits level by level, then fit its leaf values.

    Each tree's splits are chosen in the task that aggregates its histograms.
    """
    min_rows = parameters.min_leaf_rows
    penalty = parameters.leaf_penalty
    num_partitions = min(residuals.getNumPartitions(), len(stage))
    level_rdds = []

    def merge_histograms(acc: dict, other: dict) -> dict:
        return acc | {
            level: acc.get(level, 0) + histograms for level, histograms in other.items()
        }

    def find_splits(current_stage: Stage, tree_histograms: tuple[int, dict]) -> tuple:
        return tree_histograms[0], current_stage.best_splits(
            *tree_histograms, min_rows, penalty
        )

    for level in range(parameters.max_depth):
        # All levels are co-partitioned, so earlier levels are re-read from their shuffle files.
        level_rdds.append(
            _histograms_by_tree(stage, residuals, level).partitionBy(num_partitions)
        )
        splits = (
            reduce(RDD.union, level_rdds)
            .reduceByKey(merge_histograms, num_partitions)
            .map(partial(find_splits, stage))
            .collectAsMap()
        )
        stage = stage.deepened([splits[tree] for tree in range(len(stage))])
    leaf_sums = _sum_over_blocks(residuals, stage.leaf_sums)
    fitted_rdd = leaf_sums.map(
        partial(
            stage.with_leaves, learning_rate=parameters.learning_rate, penalty=penalty
        )
    )
    [(value, weight)] = fitted_rdd.map(attrgetter("value", "weight")).collect()
    for rdd in (*level_rdds, leaf_sums):
        rdd.cleanShuffleDependencies()
    return replace(stage, value=value, weight=weight)


def _histograms_by_tree(stage: Stage, blocks: RDD, level: int) -> RDD:
    """Return each partition's histogram sums as ``(tree index, {level: histograms})`` pairs."""

    def sum_partition(partition: Iterable[Block]) -> list[tuple[int, dict]]:
        sums = sum(map(stage.histograms, partition))
        return (
            [(tree, {level: histograms}) for tree, histograms in enumerate(sums)]
            if np.ndim(sums)
            else []
        )

    return blocks.mapPartitions(sum_partition)


def _sum_over_blocks(blocks: RDD, func: Callable[[Block], np.ndarray]) -> RDD:
    """Sum ``func`` over all blocks with a tree reduction and return a single-element RDD."""
    sums = blocks.mapPartitionsWithIndex(
        lambda index, partition: [(index, sum(map(func, partition)))]
    )
    while sums.getNumPartitions() > 1:
        num_partitions = math.ceil(sums.getNumPartitions() / REDUCE_FAN_IN)
        sums = sums.map(
            lambda pair, n=num_partitions: (pair[0] % n, pair[1])
        ).reduceByKey(add, num_partitions)
    return sums.values()


class _TrainingState:
    """Cached blocks whose log-odds are updated after each boosting stage."""

    def __init__(
        self, binned: RDD, apply_stages: Callable[[Sequence[Stage], Block], Block]
    ):
        self._binned, self._advance = binned, apply_stages
        self._cached: list[RDD] = []

    def after(self, stages: Sequence[Stage]) -> RDD:
        """Return the blocks with ``stages`` applied. Each call must pass one more stage than the previous call."""
        use_cache = self._cached and len(stages) % LINEAGE_STAGES
        source, pending_stages = (
            (self._cached[-1], stages[-1:]) if use_cache else (self._binned, stages)
        )
        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self._cached.append(
            source.map(partial(self._advance, tuple(pending_stages))).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        )
        return self._cached[-1]

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()
