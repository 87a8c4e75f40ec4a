"""An FM-index (Ferragina and Manzini, 2000) over a collection of strings with sequential ids."""

from __future__ import annotations

import numpy as np

from biblake.llm.kernels.arrays import parent_indices
from biblake.llm.kernels.suffixes import build_suffix_array
from biblake.llm.kernels.wavelets import WaveletTree


class FmIndex:
    """Stores only two wavelet trees: the Burrows-Wheeler transform and each suffix's string id.

    ``text`` and ``offsets`` must be in the format returned by ``suffixes.add_terminators``.
    """

    def __init__(self, text: np.ndarray, offsets: np.ndarray):
        suffixes, _ = build_suffix_array(text, np.arange(len(text)))
        self._transform = WaveletTree(text[suffixes - 1])
        self._strings = WaveletTree(parent_indices(np.diff(offsets))[suffixes])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, id_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each ``query`` position in ``ends``.

        A position only matches strings whose id is below its entry in ``id_limits``. The query must
        use the same terminators and alphabet as the text. All backward searches run in lockstep.
        """
        symbol_offsets = self._transform.smaller
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        range_sizes = np.full(len(ends), -1)
        ranges = np.stack(
            [symbol_offsets[query[ends]], symbol_offsets[query[ends] + 1]]
        )
        while len(active):
            # A range whose size is unchanged covers the same strings, so it needs no recheck.
            is_narrowed = ranges[1] - ranges[0] != range_sizes
            range_sizes = ranges[1] - ranges[0]
            has_match = range_sizes > 0
            to_check = np.flatnonzero(has_match & is_narrowed)
            min_string_ids = self._strings.minimum(ranges.take(to_check, axis=1))
            has_match[to_check] = min_string_ids < id_limits[active[to_check]]
            lengths[active] += has_match

            symbols = query[ends[active] - lengths[active]]
            to_extend = np.flatnonzero(has_match & (symbols > 0))
            active = active[to_extend]
            range_sizes = range_sizes[to_extend]
            symbols = symbols[to_extend]
            ranges = symbol_offsets[symbols] + self._transform.rank(
                symbols, ranges.take(to_extend, axis=1)
            )
        return lengths
