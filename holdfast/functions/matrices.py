"""Apply NumPy functions to columns of equal-length double arrays, one Arrow batch at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """View an Arrow list array as a matrix with one row per list."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def map_to_scalars(arrays: Column, func: MatrixFunction) -> Column:
    """Apply a function that returns one scalar per matrix row."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(batch)))

    return F.arrow_udf(apply, "double")(arrays)


def _buffer_batches(
    batches: Iterator[pa.Array], min_rows: int
) -> Iterator[list[pa.Array]]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def map_to_arrays(arrays: Column, func: MatrixFunction, min_rows: int = 1) -> Column:
    """Apply a function that returns one array per matrix row, buffering batches until they reach ``min_rows``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in _buffer_batches(batches, min_rows):
            results = func(to_matrix(pa.concat_arrays(group)))
            yield from map(
                from_matrix, np.split(results, np.cumsum(list(map(len, group)))[:-1])
            )

    return F.arrow_udf(apply, "array<double>")(arrays)
