"""Pearson correlation for all column pairs, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealscope.operators.arrays import to_matrix
from dealscope.operators.frames import create_literal_df, summarise
from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SUMS = ("n", "a", "b", "aa", "bb", "ab")
_EXTREMES = ("high_a", "high_b", "negated_low_a", "negated_low_b")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``pair_count`` and ``correlation`` (null if either column is constant).

    ``df`` is scanned twice: once for the column means, used to centre the values and keep the sums small, and once
    for the sums. Tasks aggregate with matrix products, which is much cheaper than one ``corr`` aggregate per pair.
    """
    columns = sorted(columns)
    vectors = df.selectExpr(
        f"array({', '.join(f'double({column})' for column in columns)}) AS vector"
    )
    means = np.array(
        df.selectExpr(*(f"coalesce(avg({column}), 0)" for column in columns)).first(),
        float,
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pair_moments(to_matrix(batch["vector"], len(means)), means)

    schema = ", ".join(["pair int", *(f"{name} double" for name in _SUMS + _EXTREMES)])
    totals = summarise(
        vectors.mapInArrow(compute_moments, schema),
        "pair",
        **{name: f"sum({name})" for name in _SUMS},
        **{name: f"max({name})" for name in _EXTREMES},
    )
    pairs = create_literal_df(
        df.sparkSession,
        ["pair", "feature_a", "feature_b"],
        ((pair_id, *names) for pair_id, names in enumerate(combinations(columns, 2))),
    )
    both_nonconstant = "high_a > -negated_low_a AND high_b > -negated_low_b"
    pearson = "try_divide(n * ab - a * b, sqrt(n * aa - a * a) * sqrt(n * bb - b * b))"
    return (
        pairs.join(totals, "pair", "left")
        .selectExpr("*", f"IF({both_nonconstant}, nanvl({pearson}, NULL), NULL) AS r")
        .selectExpr(
            "feature_a",
            "feature_b",
            "coalesce(bigint(n), 0) AS pair_count",
            "IF(abs(r) > 1, sign(r), r) AS correlation",
        )
    )


def _pair_moments(values: np.ndarray, means: np.ndarray) -> pa.RecordBatch:
    """Compute per-pair sums and extrema. Matrix entry ``[i, j]`` aggregates column ``i`` where ``j`` is non-null."""
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    centred = np.where(not_null, values - means, 0.0)
    sums = centred.T @ weights
    sq_sums = (centred**2).T @ weights
    maxima = _pairwise_max(values, not_null)
    negated_minima = _pairwise_max(-values, not_null)
    matrices = (
        *(weights.T @ weights, sums, sums.T, sq_sums, sq_sums.T, centred.T @ centred),
        *(maxima, maxima.T, negated_minima, negated_minima.T),
    )
    upper = np.triu_indices(len(means), 1)
    pair_ids = np.arange(len(upper[0]), dtype=np.int32)
    return pa.record_batch(
        [pair_ids, *(matrix[upper] for matrix in matrices)],
        names=["pair", *_SUMS, *_EXTREMES],
    )


def _pairwise_max(values: np.ndarray, not_null: np.ndarray) -> np.ndarray:
    filled = np.where(not_null, values, -np.inf)
    column_max = filled.max(axis=0, initial=-np.inf)
    return np.column_stack(
        [
            (
                column_max
                if row_mask.all()
                else filled[row_mask].max(axis=0, initial=-np.inf)
            )
            for row_mask in not_null.T
        ]
    )
