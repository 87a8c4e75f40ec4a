"""Segmentation lattices (Kudo, 2018): graphs of all segmentations, with one edge per piece match."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from biblake.llm.kernels.arrays import flatten_binary_column, concat_ranges, find_runs
from biblake.llm.kernels.batches import chunk_texts

if TYPE_CHECKING:
    from biblake.llm.vocabulary import Vocabulary

# Input bytes per lattice (a single string may exceed this) and per block of edges held in memory.
_LATTICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 15


def build_lattices(
    vocabulary: Vocabulary, texts: pa.Array, num_models: int = 1
) -> Iterator[tuple[slice, Lattice]]:
    """Yield a row slice and a lattice for each chunk of ``texts``, which must be non-empty strings.

    The chunk size is divided by ``num_models``, the number of models that will score each lattice.
    """
    for rows in chunk_texts(texts, _LATTICE_BYTES // num_models):
        yield rows, Lattice(vocabulary, *flatten_binary_column(texts[rows]))


class Lattice:
    """A segmentation lattice over a batch of strings.

    Node i is the position after the i-th byte, and node 0 is the start of every section. A section
    ends wherever all paths converge. Sections are independent and are processed in lockstep.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self._offsets = offsets
        self._edges = partial(_Edges, vocabulary, data, offsets)
        self._blocks = range(0, len(data), BLOCK_BYTES)

    def log_likelihoods(self, scores: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood of each string under each column of ``scores``."""
        forward, section_ends = self._summed(scores)
        return np.add.reduceat(
            forward[section_ends],
            np.searchsorted(section_ends, self._offsets[:-1], "right"),
        )

    def expected_counts(self, scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations of the weighted strings."""
        forward, section_ends = self._summed(scores)
        node_marginals = np.zeros(len(forward))
        counts = np.zeros(len(scores))
        node_marginals[section_ends] = weights[
            np.searchsorted(self._offsets, section_ends) - 1
        ]
        for edges in map(self._edges, reversed(self._blocks)):
            edge_marginals = np.exp(
                forward[edges.source] + scores[edges.piece] - forward[edges.target]
            )
            for level, _, _ in edges.levels(step=-1):
                edge_marginals[level] *= node_marginals[edges.target[level]]
                np.add.at(node_marginals, edges.source[level], edge_marginals[level])
            counts += np.bincount(edges.piece, edge_marginals, len(scores))
        return counts

    def best_segmentations(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on the Viterbi paths and the number of pieces per string.

        Ties at a node are broken in favour of the incoming piece with the smallest id.
        """
        num_nodes = self._offsets[-1] + 1
        best_scores = np.zeros(num_nodes)
        on_path = np.zeros(num_nodes, bool)
        last_piece = np.full(num_nodes, len(scores))
        backpointers = np.zeros(num_nodes, int)
        for edges in map(self._edges, self._blocks):
            edges.advance(best_scores, scores, np.maximum)
            best_edges = np.flatnonzero(
                best_scores[edges.source] + scores[edges.piece]
                == best_scores[edges.target]
            )
            np.minimum.at(last_piece, edges.target[best_edges], edges.piece[best_edges])
            selected_edges = best_edges[
                edges.piece[best_edges] == last_piece[edges.target[best_edges]]
            ]
            backpointers[edges.target[selected_edges]] = edges.source[selected_edges]
            on_path[edges.exits] = True

        nodes = backpointers[on_path]
        while len(nodes := nodes[nodes > 0]):
            on_path[nodes] = True
            nodes = backpointers[nodes]
        path = np.flatnonzero(on_path)
        return last_piece[path], np.diff(np.searchsorted(path, self._offsets, "right"))

    def _summed(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward algorithm, returning each node's score and each section's end node."""
        forward = np.zeros((self._offsets[-1] + 1, *scores.shape[1:]))
        section_ends = []
        for edges in map(self._edges, self._blocks):
            edges.advance(forward, scores, np.logaddexp)
            section_ends.append(edges.exits)
        return forward, np.concatenate(section_ends)


class _Edges:
    """The edges ending in the block at ``block_start``, sorted by target depth within a section."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        block_start: int,
    ):
        # The margin covers any piece spanning either end of an edge, plus a split UTF-8 character.
        margin = 2 * vocabulary.lengths.max() + 4
        window_start = max(block_start - margin, 0)
        data = data[window_start : block_start + BLOCK_BYTES + margin]
        starts, pieces = _match_pieces(
            vocabulary, data, (offsets - window_start).clip(0, len(data))
        )
        ends = starts + vocabulary.lengths[pieces]

        max_ends = np.zeros(len(data) + 1, int)
        np.maximum.at(max_ends, starts + 1, ends)
        boundaries = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        )
        depth = np.arange(len(data)) - np.repeat(boundaries[:-1], np.diff(boundaries))
        in_block = np.zeros(len(max_ends), bool)
        in_block[block_start - window_start + 1 :][:BLOCK_BYTES] = True

        order = np.argsort(depth[ends - 1] * len(data) + ends)
        order = order[in_block[ends[order]]]
        self.source = np.where(depth[starts] == 0, 0, starts + window_start)[order]
        self.target = ends[order] + window_start
        self.piece = pieces[order]
        self.exits = boundaries[in_block[boundaries]] + window_start
        first_edges, _ = find_runs(self.target)
        self._nodes = self.target[first_edges]
        self._first_edges = np.append(first_edges, len(order))
        self._levels = [
            *find_runs(depth[self._nodes - window_start - 1])[0].tolist(),
            len(self._nodes),
        ]

    def levels(self, step: int = 1) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each depth's edge slice, target nodes, and per-node offsets into the slice."""
        for start, end in list(pairwise(self._levels))[::step]:
            edge_offsets = self._first_edges[start : end + 1]
            yield slice(edge_offsets[0], edge_offsets[-1]), self._nodes[
                start:end
            ], edge_offsets[:-1] - edge_offsets[0]

    def advance(
        self, values: np.ndarray, scores: np.ndarray, reducer: np.ufunc
    ) -> None:
        """Update ``values`` in place, reducing source value plus edge score over incoming edges."""
        for level, nodes, edge_offsets in self.levels():
            path_scores = values.take(self.source[level], 0) + scores.take(
                self.piece[level], 0
            )
            values[nodes] = reducer.reduceat(path_scores, edge_offsets)


def _match_pieces(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and id of every matching piece, with byte fallback for unknown characters."""
    starts, pieces = vocabulary.trie.matches(data, offsets)
    char_matches = np.flatnonzero(vocabulary.is_character[pieces])
    needs_fallback = np.ones(len(data), bool)
    needs_fallback[
        concat_ranges(starts[char_matches], vocabulary.lengths[pieces[char_matches]])
    ] = False
    starts = np.append(starts, np.flatnonzero(needs_fallback))
    return starts, np.append(pieces, vocabulary.byte_ids[data[needs_fallback]])
