"""Executor-side helpers for Arrow batches of points with `node`, `block` and `vector` columns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfcast.models.arrow import iter_key_groups, to_matrix


def to_unit_vectors(points: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return L2-normalized, double-precision vectors for points from a single block."""
    vectors = to_matrix(points["vector"])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize vectors to int8, approximately preserving their directions."""
    return np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(
        np.int8
    )


def max_quantization_angles(points: pa.RecordBatch) -> np.ndarray:
    """Return an upper bound on the angular error of each vector produced by `quantize_vectors`."""
    vectors = to_matrix(points["vector"])
    max_error_norm = np.sqrt(vectors.shape[1]) / 2
    return np.arcsin(np.minimum(max_error_norm / np.linalg.norm(vectors, axis=1), 1))


def iter_block_slices(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield single-block slices of at most `max_rows` rows. The input must be sorted by block."""
    for group in iter_key_groups(iter(batches), ["block"]):
        for batch in group:
            yield from (
                batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
            )


def paired_cosines(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute row-wise cosine similarity. The vector dimension may vary between rows."""
    a, b = (np.asarray(side.flatten(), np.float64) for side in (left, right))
    offsets = left.offsets.to_numpy()
    dot, aa, bb = (
        np.add.reduceat(x, offsets[:-1] - offsets[0]) for x in (a * b, a * a, b * b)
    )
    return dot / (np.sqrt(aa) * np.sqrt(bb))
