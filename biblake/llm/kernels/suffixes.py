"""Enhanced suffix arrays (Abouelhoda, Kurtz and Ohlebusch, 2004) over many short strings.

The strings are concatenated into one array of positive symbols, each followed by a zero terminator
that ends its suffixes.
"""

from __future__ import annotations

import numpy as np

from biblake.llm.kernels.arrays import run_start_mask, concat_ranges, find_runs


def add_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment every symbol and zero-terminate each string, returning the text and new offsets."""
    text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
    return text, offsets + np.arange(len(offsets))


def build_suffix_array(
    text: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of the suffixes at ``starts``.

    Uses an MSD radix sort. Each pass sorts only the suffixes that are still tied, by as many
    further symbols as fit in a machine word alongside their bucket id.
    """
    symbol_bits = max(int(text.max(initial=0)).bit_length(), 1)
    step = min((63 - len(starts).bit_length()) // symbol_bits, 8)
    packed = text.astype(np.int64)
    for num_packed in range(1, step):
        packed = (
            (text.astype(np.int64) << num_packed * symbol_bits) | np.roll(packed, -1)
        ) * (text > 0)

    suffixes = starts.copy()
    lcp = np.zeros(len(starts), np.int64)
    tied_ranks = np.arange(len(starts))
    bucket_ids = np.zeros(len(starts), np.int64)
    depth = 0
    while len(tied_ranks):
        tied_suffixes = suffixes[tied_ranks]
        keys = (bucket_ids << step * symbol_bits) | packed[tied_suffixes + depth]
        order = np.argsort(keys, kind="stable" if depth > step else None)
        suffixes[tied_ranks], keys = tied_suffixes[order], keys[order]
        is_bucket_start = run_start_mask(keys)
        has_more_symbols = keys & ((1 << symbol_bits) - 1) > 0
        depth += step
        lcp[tied_ranks[has_more_symbols & ~is_bucket_start]] = depth
        still_tied = has_more_symbols & ~(
            is_bucket_start & np.roll(is_bucket_start, -1)
        )
        tied_ranks = tied_ranks[still_tied]
        bucket_ids = np.cumsum(is_bucket_start[still_tied])

    active = np.arange(1, len(starts))
    while len(active):
        next_symbols = text[suffixes[active] + lcp[active]]
        active = active[
            (next_symbols > 0)
            & (next_symbols == text[suffixes[active - 1] + lcp[active]])
        ]
        lcp[active] += 1
    return suffixes, lcp


def find_maximal_repeats(
    lcp: np.ndarray, left_symbols: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a row of (length, start rank, exclusive end rank) for each maximal repeat.

    ``lcp`` is the LCP array of a suffix array, and ``left_symbols`` holds the symbol preceding each
    suffix. Every node of the LCP interval tree is a right-maximal repeat. It is also left-maximal
    if its suffixes have different preceding symbols, or one of them has none. A single bottom-up
    traversal propagates the preceding symbol for as long as it is uniform; zero means left-diverse.
    """
    depths = np.where(lcp < min_length, 0, lcp)
    ranks = _find_left_diverse_subtrees(depths, left_symbols)
    next_depths = np.append(depths, 0)[ranks + 1]
    repeats = []
    stack = [(0, 0, 0)]
    for rank, left_symbol, depth in zip(
        ranks.tolist(), left_symbols[ranks].tolist(), next_depths.tolist()
    ):
        start_rank = rank
        while len(stack) > 1 and stack[-1][0] >= depth:
            length, start_rank, interval_symbol = stack.pop()
            left_symbol = left_symbol if left_symbol == interval_symbol else 0
            if length > depth and left_symbol == 0:
                repeats.append((length, start_rank, rank + 1))
        if depth:
            stack.append((depth, start_rank, left_symbol))
    return np.array(repeats, np.int64).reshape(-1, 3)


def _find_left_diverse_subtrees(
    depths: np.ndarray, left_symbols: np.ndarray
) -> np.ndarray:
    """Return the suffix ranks under left-diverse top-level nodes.

    Other top-level nodes can be skipped because they have no left-diverse descendants.
    """
    starts, sizes = find_runs(np.cumsum(depths == 0))
    min_symbols = np.minimum.reduceat(left_symbols, starts)
    max_symbols = np.maximum.reduceat(left_symbols, starts)
    is_left_diverse = (sizes > 1) & ((min_symbols == 0) | (min_symbols < max_symbols))
    return concat_ranges(starts[is_left_diverse], sizes[is_left_diverse])
