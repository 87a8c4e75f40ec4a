"""Bloom-style bitmap filters that avoid shuffling rows whose join key cannot match.

The filters allow false positives, so candidate rows still go through the exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from biblake.sources.scratch import materialize

# At 16 bits per key, the false positive rate is at most 1 in 16.
KEYS_PER_BLOCK = 64

# Caps the broadcast bitmap at 16 MB. Above 8 million keys, the false positive rate increases.
MAX_BLOCKS = 2**17

_WORDS_PER_BLOCK = 16


class BitmapFilter:
    """A bitmap of key hashes. ``keys`` is read twice and should be materialized."""

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        num_blocks = min(2 ** (keys.count() // KEYS_PER_BLOCK).bit_length(), MAX_BLOCKS)
        key_hash = f"xxhash64({', '.join(on)})"
        word_index = f"int(shiftright({key_hash}, 6) & {_WORDS_PER_BLOCK - 1})"
        bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
        word_aggs = ", ".join(
            f"bit_or(IF(word = {i}, bit, 0L))" for i in range(_WORDS_PER_BLOCK)
        )
        self._block = expr(f"shiftright({key_hash}, 32) & {num_blocks - 1}")
        self._is_set = expr(
            f"(zeroifnull(get(_words, {word_index})) & {bit_mask}) <> 0"
        )
        self._bits = (
            keys.select(self._block, expr(word_index), expr(bit_mask))
            .toDF("_block", "word", "bit")
            .groupBy("_block")
            .agg(expr(f"array({word_aggs}) AS _words"))
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._with_bits(df).where(self._is_set).drop("_block", "_words")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``candidates``: rows that are guaranteed not to match."""
        return self._with_bits(df).where(~self._is_set).drop("_block", "_words")

    def _with_bits(self, df: DataFrame) -> DataFrame:
        with_block = df.withColumn("_block", self._block)
        return with_block.join(broadcast(self._bits), "_block", "left")


def filter_with_bitmap(
    df: DataFrame, on: Sequence[str], exact_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``exact_filter``, a semi or anti join that depends only on a low-cardinality key.

    The filter is first evaluated on the distinct keys. Rows then need the exact join only if their
    hash matches both an included and an excluded key.
    """
    keys = materialize(df.select(*on).distinct())
    included_keys = materialize(exact_filter(keys).select(*on))
    excluded_bitmap = BitmapFilter(materialize(keys.exceptAll(included_keys)), on)
    candidates = BitmapFilter(included_keys, on).candidates(df)
    return excluded_bitmap.others(candidates).unionByName(
        exact_filter(excluded_bitmap.candidates(candidates))
    )
