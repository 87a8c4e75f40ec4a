"""Find and remove repeated byte strings with enhanced suffix arrays.

The corpus is sharded by content (see ``stretches``). Each shard gets a suffix array, whose longest
common prefix (LCP) interval tree is scanned for maximal repeats and all their occurrences. See
``corpus`` for how edge-case rows are handled. A text shorter than ``min_length`` has no repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    count,
    decode,
    encode,
    expr,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from biblake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate_documents,
    document_id,
    freeing_shuffles,
)
from biblake.llm.kernels.arrays import (
    flatten_binary_column,
    locate_in_lists,
    merge_spans,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from biblake.llm.kernels.suffixes import (
    find_maximal_repeats,
    build_suffix_array,
    add_terminators,
)
from biblake.llm.kernels.symbols import ByteSequences
from biblake.llm.stretches import (
    REMOVAL_SPAN_SCHEMA,
    WindowConfig,
    collect_spans_per_document,
    search_shards,
)
from biblake.operators.joins import skew_join
from biblake.sources.scratch import materialize, materialize_step

_OCCURRENCES_PER_BATCH = 1 << 19


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Remove all but the earliest occurrence of every repeat of at least ``min_length`` bytes.

    Occurrences are ordered by document id, then start offset, and may overlap. Adds ``removed``,
    the sorted half-open byte spans (``start``, ``end``) that were removed, and ``kept``, the
    remaining bytes. ``kept`` is binary because a span boundary may fall inside a multi-byte
    character, and is empty for null text.
    """
    with freeing_shuffles(docs.sparkSession):
        spans = materialize_step(
            docs.sparkSession, _find_repeated_spans, docs, min_length
        )
    removed = coalesce("spans", array())
    text = coalesce(col("doc.text").cast("binary"), lit(b""))
    return annotate_documents(
        docs, spans, removed=removed, kept=_remove_byte_spans(text, removed)
    )


def find_repeat_groups(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Return one row per occurrence of each repeat of at least ``min_length`` bytes.

    Columns: ``group_id``, ``n_occurrences``, ``length``, ``doc_id`` and ``start``. Each shard finds
    the repeats that are maximal within its segments. Those that overlap at the same set of
    locations are then merged, with no length limit. Only a long repeat that contains a more
    frequent one, as in periodic text, may be returned as overlapping parts, each with all its
    occurrences.
    """
    result_schema = "length long, doc_key long, text_key long, start long"
    windows = _build_window_config(min_length)
    # A maximum-length segment may have been cut from periodic text. Occurrences that cross its
    # boundary would be missing from their group, unless the group is built from single windows.
    is_max_length = f"length(content) = {2 * windows.length - windows.gram}"
    with freeing_shuffles(docs.sparkSession):
        matches = search_shards(
            docs,
            windows,
            partial(_find_group_members, min_length),
            result_schema,
            is_max_length,
        )
        part = struct(*DOCUMENT_KEY_COLUMNS, "start", "length").alias("part")
        location = (
            col("place").withField("start", expr("place.start + offset")).alias("at")
        )
        members = materialize(matches.select(part, location).distinct())

    # Parts of the same repeat have identical occurrence offsets relative to their earliest one.
    relative_location_hash = xxhash64(
        "at.doc_key", "at.text_key", expr("at.start - part.start")
    )
    parts = members.groupBy("part").agg(
        bit_xor(relative_location_hash).alias("layout"),
        count("*").alias("n_occurrences"),
    )
    merge_window = Window.partitionBy(
        "layout", "part.doc_key", "part.text_key"
    ).orderBy("part")
    end = expr("part.start + part.length")
    prev_max_end = F.max(end).over(
        merge_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        coalesce(prev_max_end < col("part.start"), lit(True)), col("part")
    )
    groups = (
        parts.where("n_occurrences > 1")
        .withColumn("opening", group_start)
        .withColumn("opening", F.max("opening").over(merge_window))
        .groupBy(col("opening"), "n_occurrences")
        .agg((F.max(end) - F.min("part.start")).alias("length"))
        .withColumnRenamed("opening", "part")
    )
    return skew_join(members, groups, "part").select(
        xxhash64("part").alias("group_id"),
        "n_occurrences",
        "length",
        document_id("at.doc_key").alias("doc_id"),
        "at.start",
    )


class _Occurrences(NamedTuple):
    """Occurrences of maximal repeats, as positions in a shard's text including terminators."""

    position: np.ndarray
    length: np.ndarray
    earliest: np.ndarray
    in_later_copies: np.ndarray


def _build_window_config(min_length: int) -> WindowConfig:
    return WindowConfig(ByteSequences, min_length, gram=min(32, (min_length + 1) // 2))


def _find_repeated_spans(docs: DataFrame, min_length: int) -> DataFrame:
    removal_spans = search_shards(
        docs,
        _build_window_config(min_length),
        partial(_find_removal_spans, min_length),
        REMOVAL_SPAN_SCHEMA,
    )
    return collect_spans_per_document(
        removal_spans.where("NOT later_only OR place > first")
    )


def _find_occurrences(
    shard: pa.RecordBatch, text: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[_Occurrences]:
    """Yield all occurrences of the shard's maximal repeats, in batches of complete groups."""
    candidate_starts = concat_ranges(offsets[:-1], np.diff(offsets) - min_length)
    suffixes, lcp = build_suffix_array(text, candidate_starts)

    # Treat a segment's later copies as one extra string, whose suffixes sort next to the originals.
    location_fields = zip(shard["first"].flatten(), shard["last"].flatten())
    has_duplicates = np.any(
        [first.to_numpy() != last.to_numpy() for first, last in location_fields], axis=0
    )
    lengths = np.diff(offsets)
    duplicate_ranks = np.flatnonzero(np.repeat(has_duplicates, lengths)[suffixes])
    suffix_lengths = (
        np.repeat(offsets[1:] - 1, lengths)[suffixes[duplicate_ranks]]
        - suffixes[duplicate_ranks]
    )
    is_later_copy = np.insert(np.zeros(len(suffixes), bool), duplicate_ranks + 1, True)
    lcp = np.insert(lcp, duplicate_ranks + 1, suffix_lengths)
    suffixes = np.insert(suffixes, duplicate_ranks + 1, suffixes[duplicate_ranks])

    repeats = find_maximal_repeats(lcp, text[suffixes - 1], min_length)
    for chunk in chunk_by_size(repeats[:, 2] - repeats[:, 1], _OCCURRENCES_PER_BATCH):
        length, start_rank, end_rank = repeats[chunk].T
        sizes = end_rank - start_rank
        ranks = concat_ranges(start_rank, sizes)
        earliest = np.minimum.reduceat(suffixes[ranks], lengths_to_offsets(sizes)[:-1])
        yield _Occurrences(
            suffixes[ranks],
            np.repeat(length, sizes),
            np.repeat(earliest, sizes),
            is_later_copy[ranks],
        )


def _find_removal_spans(
    min_length: int, shard: pa.RecordBatch
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the spans covered by all but the earliest occurrence of each repeat."""
    text, offsets = add_terminators(*flatten_binary_column(shard["content"]))
    for occurrences in _find_occurrences(shard, text, offsets, min_length):
        in_first_copies = ~occurrences.in_later_copies & (
            occurrences.position > occurrences.earliest
        )
        for later_only, mask in (
            (False, in_first_copies),
            (True, occurrences.in_later_copies),
        ):
            position = occurrences.position[mask]
            starts, ends = merge_spans(position, position + occurrences.length[mask])
            row, offset = locate_in_lists(offsets, starts)
            flags = np.full(len(row), later_only)
            yield {
                "row": row,
                "offset": offset,
                "length": ends - starts,
                "later_only": flags,
            }


def _find_group_members(
    min_length: int, shard: pa.RecordBatch
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each occurrence with the location of its repeat's earliest occurrence."""
    text, offsets = add_terminators(*flatten_binary_column(shard["content"]))
    doc_key, text_key, start = (field.to_numpy() for field in shard["first"].flatten())
    for occurrences in _find_occurrences(shard, text, offsets, min_length):
        in_first_copies = ~occurrences.in_later_copies
        row, offset = locate_in_lists(offsets, occurrences.position[in_first_copies])
        earliest_row, earliest_offset = locate_in_lists(
            offsets, occurrences.earliest[in_first_copies]
        )
        yield {
            "row": row,
            "offset": offset,
            "length": occurrences.length[in_first_copies],
            "doc_key": doc_key[earliest_row],
            "text_key": text_key[earliest_row],
            "start": start[earliest_row] + earliest_offset,
        }


def _remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from binary ``text``, using Latin-1 so Spark can join the rest as strings."""

    def concat_remaining_bytes(data: Column) -> Column:
        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], F.length(data).cast("long"))
        parts = zip_with(
            starts, ends, lambda start, end: substring(data, start + 1, end - start)
        )
        decoded_parts = transform(parts, lambda part: decode(part, "ISO-8859-1"))
        return encode(array_join(decoded_parts, ""), "ISO-8859-1")

    # Wrap the text in a single-element array so it is copied once instead of once per span.
    return when(size(spans) == 0, text).otherwise(
        transform(array(text), concat_remaining_bytes)[0]
    )
