"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): select the minimum k-gram hash per window.

That hash, the window's *anchor* (or minimizer), depends only on the window's contents. Identical
windows therefore have the same anchor at any position, and adjacent windows usually share one. Both
``gram_size`` and ``window_size`` are measured in symbols, and windows never cross text boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from biblake.llm.kernels.arrays import (
    span_coverage_mask,
    parent_indices,
    concat_ranges,
    find_runs,
)

# The odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Number of symbols hashed per block; small enough to fit in the CPU cache.
_BLOCK_SIZE = 1 << 14


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix each 64-bit value so that every input bit affects the high bits."""
    return (values ^ (values >> np.uint64(32))) * np.uint64(HASH_MULTIPLIER)


def select_anchors(
    symbols: np.ndarray, offsets: np.ndarray, gram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every k-gram that is a window minimum, including ties."""
    grams_per_window = window_size - gram_size + 1
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start, hashes, minima in _blocks(symbols, offsets, gram_size, window_size):
        selected = np.flatnonzero(
            _sliding_extreme(
                np.pad(minima, grams_per_window - 1), grams_per_window, np.maximum
            )
            == hashes
        )
        positions.append(start + selected)
        anchors.append(hashes[selected])
    positions, unique_indices = np.unique(np.concatenate(positions), return_index=True)
    return positions, np.concatenate(anchors)[unique_indices].view(np.int64)


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, gram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each run of windows with the same anchor.

    Periodic text has a single anchor throughout, so its runs are split at the maximum length of
    an ordinary run.
    """
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for start, _, minima in _blocks(symbols, offsets, gram_size, window_size):
        run_starts, _ = find_runs(minima)
        starts.append(start + run_starts)
        anchors.append(minima[run_starts])
    run_starts, _ = find_runs(np.concatenate(anchors))
    starts = np.concatenate(starts)[run_starts]
    anchors = np.concatenate(anchors)[run_starts]
    ends = np.append(starts, len(symbols) - window_size + 1)[1:]

    grams_per_window = window_size - gram_size + 1
    chunk_counts = np.where(anchors == 0, 0, -((starts - ends) // grams_per_window))
    run_ids = parent_indices(chunk_counts)
    starts = starts[run_ids] + grams_per_window * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return (
        starts,
        np.minimum(ends[run_ids] - starts, grams_per_window),
        anchors[run_ids].view(np.int64),
    )


def _blocks(
    symbols: np.ndarray, offsets: np.ndarray, gram_size: int, window_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's start, k-gram hashes and window minima. Zero marks an invalid window."""
    is_valid_window = span_coverage_mask(
        len(symbols),
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - window_size + 1),
    )
    for start in range(0, len(symbols) - window_size + 1, _BLOCK_SIZE):
        hashes = _gram_hashes(
            symbols[start : start + _BLOCK_SIZE + window_size - 1], gram_size
        )
        minima = _sliding_extreme(hashes, window_size - gram_size + 1, np.minimum)
        yield start, hashes, minima * is_valid_window[start : start + len(minima)]


def _gram_hashes(symbols: np.ndarray, gram_size: int) -> np.ndarray:
    """Compute a nonzero polynomial hash of every k-gram by repeatedly doubling the gram length."""
    hashes = unigram_hashes = symbols.astype(np.uint64) + np.uint64(1)
    length = 1
    for bit in f"{gram_size:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(HASH_MULTIPLIER, length, 2**64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_MULTIPLIER) + unigram_hashes[length:]
            length += 1
    return mix_bits(hashes) | np.uint64(1)


def _sliding_extreme(values: np.ndarray, width: int, reducer: np.ufunc) -> np.ndarray:
    """Return the rolling minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
