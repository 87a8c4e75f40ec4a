"""A double-array trie (Aoe, 1989) with vectorized matching from every position of a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np


class DoubleArrayTrie:
    """A trie that maps byte strings to integers.

    Node n has a child for byte b if ``check[base[n] + b] == n``, and that slot is the child.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        children = defaultdict(set)
        for key in mapping:
            for depth, byte in enumerate(key):
                children[key[:depth]].add(byte)

        slots, bases, occupied_mask = {b"": 0}, {}, 1
        for prefix in sorted(children, key=len):
            collision_mask = 0
            for byte in children[prefix]:
                collision_mask |= occupied_mask >> byte
            bases[prefix] = first_fit = (
                collision_mask ^ (collision_mask + 1)
            ).bit_length() - 1
            for byte in children[prefix]:
                slots[prefix + bytes([byte])] = first_fit + byte
            occupied_mask |= sum(1 << byte for byte in children[prefix]) << first_fit

        size = occupied_mask.bit_length() + 256
        self.base = np.zeros(size, int)
        self.check, self.value = np.full((2, size), -1)
        for prefix, slot in slots.items():
            self.base[slot], self.value[slot] = bases.get(prefix, 0), mapping.get(
                prefix, -1
            )
            self.check[slot] = slots[prefix[:-1]] if prefix else -1

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and value of every key match within any string of ``data``."""
        is_end = np.zeros(len(data) + 1, bool)
        is_end[offsets] = True
        match_starts = [np.empty(0, int)]
        match_values = [np.empty(0, int)]
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), int)
        depth = 0
        while len(starts):
            slots = self.base[nodes] + data[starts + depth]
            has_child = self.check[slots] == nodes
            depth += 1
            matched = np.flatnonzero(has_child & (self.value[slots] >= 0))
            match_starts.append(starts[matched])
            match_values.append(self.value[slots[matched]])
            active = np.flatnonzero(has_child & ~is_end[starts + depth])
            starts, nodes = starts[active], slots[active]
        return np.concatenate(match_starts), np.concatenate(match_values)
