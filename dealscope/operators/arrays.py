"""Executor-side conversions between Arrow and NumPy for batches of fixed-length vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, n_cols: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector. Null elements become NaN."""
    return np.asarray(pc.list_flatten(vectors).cast(pa.float64())).reshape(
        len(vectors), n_cols
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def nonzero_entries(matrix: np.ndarray, field_names: tuple[str, str]) -> pa.ListArray:
    """Return each row's nonzero entries as a list of (column index, value) structs."""
    offsets = np.concatenate([[0], np.cumsum(np.count_nonzero(matrix, axis=1))])
    entries = pa.StructArray.from_arrays(
        [np.nonzero(matrix)[1], matrix[matrix != 0].astype(np.int64)], field_names
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
