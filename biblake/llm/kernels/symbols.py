"""Byte-level and word-level sequence views over a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from biblake.llm.kernels.arrays import excerpts, flatten_binary_column
from biblake.llm.kernels.winnowing import HASH_MULTIPLIER, mix_bits

SPACE = ord(" ")

_WORDS_PER_BATCH = 1 << 13


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a translation table that maps each separator to a space and optionally lowercases."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Translation tables for word tokenization. Only ASCII characters are split on or lowercased.
WHITESPACE_TABLE = _build_translation_table(string.whitespace, lower_case=False)
WHITESPACE_LOWERCASE_TABLE = _build_translation_table(
    string.whitespace, lower_case=True
)
ALPHANUMERIC_LOWERCASE_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()),
    lower_case=True,
)


class ByteSequences:
    """The concatenated bytes of a batch; ``offsets`` holds each text's first byte index."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_binary_column(texts)

    def symbols(self) -> np.ndarray:
        """Return one integer symbol per byte."""
        return self.data

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given byte spans."""
        return excerpts(self.data, starts, lengths)


class WordSequences:
    """The concatenated words of a batch; ``offsets`` holds each text's first word index.

    ``spaced`` stores each word followed by one space, with word i starting at ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE):
        data, text_offsets = flatten_binary_column(texts)
        normalized = (
            np.insert(data, text_offsets[1:], SPACE)
            .tobytes()
            .translate(translation_table)
        )
        byte_values = np.frombuffer(normalized, np.uint8)
        in_word = byte_values != SPACE
        prev_in_word = np.roll(in_word, 1)
        self._starts = np.flatnonzero(in_word & ~prev_in_word)
        self.offsets = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )
        self.spaced = byte_values[in_word | prev_in_word]
        self.bounds = np.concatenate([[0], np.flatnonzero(self.spaced == SPACE) + 1])

    def symbols(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word's bytes, computed from prefix sums."""
        hashes = np.empty(len(self.bounds) - 1, np.uint64)
        for start in range(0, len(hashes), _WORDS_PER_BATCH):
            bounds = self.bounds[start : start + _WORDS_PER_BATCH + 1]
            byte_values, bounds = (
                self.spaced[bounds[0] : bounds[-1]],
                bounds - bounds[0],
            )
            powers, inverses = (
                np.cumprod(
                    np.full(
                        len(byte_values),
                        pow(HASH_MULTIPLIER, exponent, 2**64),
                        np.uint64,
                    )
                )
                for exponent in (1, -1)
            )
            prefix_sums = np.pad(np.cumsum(powers * byte_values), (1, 0))
            hashes[start : start + _WORDS_PER_BATCH] = (
                np.diff(prefix_sums[bounds]) * inverses[bounds[:-1]]
            )
        return mix_bits(hashes)

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given word spans, with words joined by single spaces."""
        byte_starts = self.bounds[starts]
        return excerpts(
            self.spaced,
            byte_starts,
            (self.bounds[starts + lengths] - byte_starts - 1).clip(0),
        )

    def byte_positions(self) -> np.ndarray:
        """Return the byte offset of each word in the concatenated original texts."""
        return self._starts - np.repeat(
            np.arange(len(self.offsets) - 1), np.diff(self.offsets)
        )
