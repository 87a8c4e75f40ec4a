"""Test the NumPy kernels against naive reference implementations."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from biblake.llm.kernels.arrays import component_roots, merge_spans, lengths_to_offsets
from biblake.llm.kernels.batches import rebatch_by_key
from biblake.llm.kernels.fm_index import FmIndex
from biblake.llm.kernels.suffixes import (
    find_maximal_repeats,
    build_suffix_array,
    add_terminators,
)
from biblake.llm.kernels.symbols import (
    ALPHANUMERIC_LOWERCASE_TABLE,
    WHITESPACE_TABLE,
    WordSequences,
)
from biblake.llm.kernels.wavelets import WaveletTree
from biblake.llm.kernels.winnowing import find_anchor_runs, select_anchors
from tests.llm.corpora import alphanumeric_words, spaced_words, positions_to_spans

quick_settings = settings(max_examples=100, deadline=None, database=None)
strings = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1, max_size=5
)


def flatten_with_offsets(sequences):
    return np.array(sum(sequences, [])), lengths_to_offsets(
        [len(seq) for seq in sequences]
    )


@quick_settings
@given(st.lists(st.none() | st.text("aZ9é \n\x0b\0-_ ", max_size=12), min_size=1))
def test_tokenization_matches_reference_regexes(texts):
    for translation_table, tokenize in (
        (WHITESPACE_TABLE, spaced_words),
        (ALPHANUMERIC_LOWERCASE_TABLE, alphanumeric_words),
    ):
        words = WordSequences(pa.array(texts, pa.string()), translation_table)
        joined = words.excerpts(words.offsets[:-1], np.diff(words.offsets)).to_pylist()
        assert joined == [" ".join(tokenize(text)).encode() for text in texts]
        expected_words = [word for text in texts for word in tokenize(text)]
        assert len(set(zip(expected_words, words.symbols().tolist()))) == len(
            set(expected_words)
        )


@quick_settings
@given(strings, st.integers(1, 4), st.integers(1, 5))
def test_each_window_belongs_to_one_run_with_content_defined_anchor(
    sequences, ngram_size, max_anchor_offset
):
    symbols, offsets = flatten_with_offsets(sequences)
    window = ngram_size + max_anchor_offset
    positions, hashes = select_anchors(symbols, offsets, ngram_size, window)
    window_starts, anchor_by_window = [], {}
    for start, count, anchor in zip(
        *find_anchor_runs(symbols, offsets, ngram_size, window)
    ):
        for pos in range(start, start + count):
            window_starts.append(pos)
            assert (
                anchor_by_window.setdefault(tuple(symbols[pos : pos + window]), anchor)
                == anchor
            )
            assert (
                anchor
                in hashes[(positions >= pos) & (positions <= pos + max_anchor_offset)]
            )
    assert window_starts == [
        pos
        for lo, hi in zip(offsets, offsets[1:])
        for pos in range(lo, hi - window + 1)
    ]


@quick_settings
@given(strings, st.integers(1, 4))
def test_suffix_array_yields_exactly_the_maximal_repeats(sequences, min_length):
    text, _ = add_terminators(*flatten_with_offsets(sequences))
    suffix_by_position = {
        pos: bytes(text[pos:].tolist()).partition(b"\0")[0]
        for pos in np.flatnonzero(text)
    }
    suffix_array, lcp = build_suffix_array(text, np.flatnonzero(text))
    ordered_suffixes = [suffix_by_position[pos] for pos in suffix_array]
    assert ordered_suffixes == sorted(suffix_by_position.values())
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip(ordered_suffixes, ordered_suffixes[1:])
    ]

    occurrences = defaultdict(list)
    for pos, suffix in suffix_by_position.items():
        for length in range(min_length, len(suffix) + 1):
            occurrences[suffix[:length]].append(pos)

    def is_diverse(adjacent_symbols):
        return 0 in adjacent_symbols or len(set(adjacent_symbols)) > 1

    expected = [
        (len(repeat), starts)
        for repeat, starts in occurrences.items()
        if len(starts) > 1
        and is_diverse(text[np.array(starts) - 1])
        and is_diverse(text[np.array(starts) + len(repeat)])
    ]
    actual = find_maximal_repeats(lcp, text[suffix_array - 1], min_length)
    assert sorted(
        (size, sorted(suffix_array[lo:hi])) for size, lo, hi in actual
    ) == sorted(expected)


@quick_settings
@given(st.lists(st.integers(0, 20), min_size=1, max_size=200), st.randoms())
def test_wavelet_tree_rank_and_range_minimum(values, rng):
    tree = WaveletTree(np.array(values))
    bounds = np.array(
        [sorted(rng.sample(range(len(values) + 1), 2)) for _ in range(10)]
    ).T
    query_symbols = np.array([rng.randint(0, max(values)) for _ in range(10)])
    expected_ranks = [
        [values[:end].count(symbol) for symbol, end in zip(query_symbols, ends)]
        for ends in bounds
    ]
    assert tree.rank(query_symbols, bounds).tolist() == expected_ranks
    assert tree.minimum(bounds).tolist() == [min(values[lo:hi]) for lo, hi in bounds.T]


@quick_settings
@given(strings, st.integers(0, 5))
def test_matching_statistics_count_only_earlier_strings(sequences, limit):
    text, offsets = add_terminators(*flatten_with_offsets(sequences))
    ends = np.flatnonzero(text)
    match_lengths = FmIndex(text, offsets).matching_statistics(
        text, ends, np.full(len(ends), limit)
    )
    earlier_strings = [bytes(seq) for seq in sequences[:limit]]
    assert match_lengths.tolist() == [
        sum(
            any(bytes(seq[start:end]) in earlier for earlier in earlier_strings)
            for start in range(end)
        )
        for seq in sequences
        for end in range(1, len(seq) + 1)
    ]


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), max_size=25))
def test_merged_spans_and_connected_components_match_brute_force(pairs):
    first, second = np.array(pairs, np.int64).reshape(-1, 2).T
    covered_positions = {
        pos for start, length in pairs for pos in range(start, start + length % 4 + 1)
    }
    assert list(zip(*merge_spans(first, first + second % 4 + 1))) == positions_to_spans(
        covered_positions
    )

    roots = list(range(31))
    for pair in pairs:
        low, high = sorted(roots[node] for node in pair)
        roots = [low if root == high else root for root in roots]
    assert component_roots(31, first, second).tolist() == roots


def test_rebatching_never_splits_a_key():
    keys = sorted([1] * 9 + list(range(2, 20)) * 2)
    batches = pa.table({"key": keys}).to_batches(max_chunksize=4)
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"], 5)]
    assert sum(groups, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in zip(groups, groups[1:])
    )
    assert max(map(len, groups)) == 9
