"""Double-precision cosine similarity within batches of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from biblake.llm.kernels.arrays import parent_indices, concat_ranges, find_runs


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the L2-normalized vectors as a matrix, zero-padded to the largest dimension."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    # Scale by the largest component first so the squares neither overflow nor underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def bounding_cone(vectors: pa.Array) -> tuple[np.ndarray, float]:
    """Return the axis and half-angle of a cone that contains all the vectors."""
    unit_vectors = normalize_vectors(vectors)
    mean = unit_vectors.mean(axis=0)
    mean_norm = np.linalg.norm(mean)
    cone_axis = mean / mean_norm if mean_norm > 1e-6 else unit_vectors[0]
    # The epsilon allows for floating-point error.
    return (
        cone_axis,
        float(np.arccos(np.clip((unit_vectors @ cone_axis).min(), -1, 1))) + 1e-6,
    )


def quantization_error_angles(vectors: pa.Array) -> np.ndarray:
    """Return the maximum angular quantization error of each int8 vector, or 0 for other types."""
    if vectors.type.value_type != pa.int8():
        return np.zeros(len(vectors))
    dims = vectors.value_lengths().to_numpy()
    squared_norms = np.bincount(
        parent_indices(dims), vectors.flatten().to_numpy().astype(float) ** 2
    )
    # Rounding changes each component by at most 0.5. The epsilon allows for floating-point error.
    return np.arcsin(np.minimum(0.5 * np.sqrt(dims / squared_norms), 1)) + 1e-6


def find_borderline_pairs(
    rows: np.ndarray,
    candidate_rows: np.ndarray,
    cosines: np.ndarray,
    error_angles: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Locate the ``cosine_blocks`` entries that ``error_angles`` could push across ``threshold``."""
    threshold_angle = np.arccos(threshold)
    row, column = np.nonzero(
        cosines >= np.cos(min(threshold_angle + 2 * error_angles.max(), np.pi))
    )
    margin = np.abs(np.arccos(np.clip(cosines[row, column], -1, 1)) - threshold_angle)
    is_borderline = (
        margin < error_angles[rows[row]] + error_angles[candidate_rows[row, column]]
    )
    return row[is_borderline], column[is_borderline]


def cosine_blocks(
    unit_vectors: np.ndarray, groups: np.ndarray, max_block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compute pairwise cosine similarities within blocks of at most ``max_block_size`` rows.

    Each run of equal ``groups`` values is split evenly into blocks. Yields one tuple per block
    size: the row indices, the indices of each row's block members, and its similarities to them.
    Self-similarity is masked with negative infinity.
    """
    starts, sizes = find_runs(groups)
    group_ids = parent_indices(sizes)
    block_ids = (
        concat_ranges(np.zeros_like(starts), sizes)
        * -(-sizes[group_ids] // max_block_size)
        // sizes[group_ids]
    )
    starts, sizes = find_runs(group_ids, block_ids)
    for size in np.unique(sizes[sizes > 1]):
        rows = starts[sizes == size, None] + np.arange(size)
        cosines = unit_vectors[rows] @ unit_vectors[rows].transpose(0, 2, 1)
        cosines[:, np.arange(size), np.arange(size)] = -np.inf
        yield rows.ravel(), np.repeat(rows, size, axis=0), cosines.reshape(-1, size)
