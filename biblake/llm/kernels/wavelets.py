"""A compressed wavelet tree (Grossi, Gupta and Vitter, 2003) with vectorized queries."""

from __future__ import annotations

import numpy as np

from biblake.llm.kernels.arrays import lengths_to_offsets, parent_indices

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A sequence of non-negative integers, compressed to roughly its entropy.

    Each node covers a range of symbols and stores one bit per occurrence, set if the symbol belongs
    to the right (upper) subrange. Ranges are split by frequency, so common symbols have short paths
    and the leaves stay sorted. A negative child index encodes the leaf for symbol ``~child``.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        num_nodes = 1
        while len(low):
            middle = np.searchsorted(
                self.smaller, (self.smaller[low] + self.smaller[high]) / 2
            )
            splits.append(middle.clip(low + 1, high - 1))
            sizes.append(self.smaller[high] - self.smaller[low])
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))
            symbols = np.concatenate(
                [symbols.compress(~bits[-1]), symbols.compress(bits[-1])]
            )
            low = np.append(low, splits[-1])
            high = np.append(splits[-1], high)
            is_internal = high - low > 1
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, ~low)
                .reshape(2, -1)
                .T
            )
            symbols = symbols[
                is_internal[parent_indices(self.smaller[high] - self.smaller[low])]
            ]
            low = low[is_internal]
            high = high[is_internal]
            num_nodes = num_nodes + is_internal.sum()

        bits = np.concatenate(bits)
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children).ravel()
        self._starts = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before_node = self._ones(self._starts)

    def rank(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in its column of ``bounds``."""
        counts = np.empty_like(bounds)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            go_right = symbols[query_ids] >= self._splits[nodes]
            ones = self._upper_before(nodes, bounds)
            bounds = np.where(go_right, ones, bounds - ones)
            nodes = self._children[2 * nodes + go_right]
            done = np.flatnonzero(nodes < 0)
            active = np.flatnonzero(nodes >= 0)
            counts[:, query_ids[done]] = bounds.take(done, axis=1)
            query_ids = query_ids[active]
            nodes = nodes[active]
            bounds = bounds.take(active, axis=1)
        return counts

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the smallest symbol in each non-empty range ``[bounds[0], bounds[1])``."""
        minima = np.empty(bounds.shape[1], np.int64)
        query_ids = np.arange(len(minima))
        nodes = np.zeros(len(minima), np.int64)
        while len(query_ids):
            ones = self._upper_before(nodes, bounds)
            zeros = bounds - ones
            go_right = zeros[0] == zeros[1]
            bounds = np.where(go_right, ones, zeros)
            nodes = self._children[2 * nodes + go_right]
            minima[query_ids] = ~nodes
            active = np.flatnonzero(nodes >= 0)
            query_ids = query_ids[active]
            nodes = nodes[active]
            bounds = bounds.take(active, axis=1)
        return minima

    def _upper_before(self, nodes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._ones(positions + self._starts[nodes]) - self._ones_before_node[nodes]
        )

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )
        return self._ones_before_word[word_indices] + ones_in_word
