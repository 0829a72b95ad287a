"""Conversions between Arrow batches and NumPy arrays within a task."""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]


def with_keys(df: DataFrame, keys: Sequence[str], output_ddl: str) -> StructType:
    """Build a task's output schema: the `keys` of `df`, followed by the fields in `output_ddl`."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(output_ddl)]
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(len(lists), -1)


def to_vectors(lists: pa.Array, element_type: pa.DataType) -> np.ndarray:
    """Convert a list column to one vector of `element_type` per list."""
    return lists.cast(pa.list_(element_type)).to_numpy(zero_copy_only=False)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_key_groups(batches: Batches, keys: Sequence[str]) -> Iterator[Batches]:
    """Yield each group of consecutive rows with equal keys as an iterator of batch slices."""
    slices = (
        batch_slice
        for batch in batches
        if len(batch)
        for batch_slice in _split(batch, keys)
    )
    for _, group in groupby(
        slices, lambda batch_slice: [batch_slice[key][0].as_py() for key in keys]
    ):
        yield group


def _split(batch: pa.RecordBatch, keys: Sequence[str]) -> Batches:
    key_changed = np.zeros(len(batch) - 1, dtype=bool)
    for key in keys:
        key_changed |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
        yield batch.slice(start, end - start)
