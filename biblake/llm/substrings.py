"""Deduplicate passages across documents using FM-indexes, keeping the earliest occurrence.

The corpus is sharded by content (see ``stretches``). Each shard gets a compressed word-level
FM-index. Document segments are queried against it by backward search, which gives for each word the
longest passage that ends there and occurs in a document with a smaller id. Words are delimited by
ASCII whitespace and compared without normalization. See ``corpus`` for how edge-case rows are
handled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, when

from biblake.llm.corpus import annotate_documents, freeing_shuffles
from biblake.llm.kernels.arrays import (
    build_binary_column,
    span_coverage_mask,
    flatten_binary_column,
    locate_in_lists,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from biblake.llm.kernels.batches import chunk_texts
from biblake.llm.kernels.fm_index import FmIndex
from biblake.llm.kernels.suffixes import add_terminators
from biblake.llm.kernels.symbols import WordSequences
from biblake.llm.stretches import (
    REMOVAL_SPAN_SCHEMA,
    WindowConfig,
    collect_spans_per_document,
    search_shards,
)
from biblake.sources.scratch import materialize_step


def remove_duplicate_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Updates ``text`` and adds ``removed``, the sorted half-open word spans (``start``, ``end``) that
    were removed. Each word is removed with its trailing whitespace; everything else is preserved,
    including null texts. Duplicates within a text, or between rows with the same id, are kept.
    """
    with freeing_shuffles(docs.sparkSession):
        spans = materialize_step(
            docs.sparkSession, _find_duplicate_spans, docs, min_words
        )
    # Only texts with spans to remove are sent to Python. Marking the UDF nondeterministic prevents
    # Spark from evaluating it a second time for a filter on its result.
    affected_text = when(col("spans").isNotNull(), col("doc.text").cast("binary"))
    remove_spans_udf = arrow_udf(_remove_word_spans, "binary").asNondeterministic()
    deduped_text = remove_spans_udf(affected_text, "spans").cast("string")
    text = when(col("spans").isNull(), col("doc.text")).otherwise(deduped_text)
    return annotate_documents(
        docs, spans, text=text, removed=coalesce("spans", array())
    )


def _find_duplicate_spans(docs: DataFrame, min_words: int) -> DataFrame:
    config = WindowConfig(WordSequences, min_words, gram=min_words // 2)
    spans = search_shards(
        docs, config, partial(_find_duplicate_intervals, min_words), REMOVAL_SPAN_SCHEMA
    )
    return collect_spans_per_document(
        spans.where("NOT later_only OR place.doc_key > first.doc_key")
    )


def _find_duplicate_intervals(
    min_words: int, shard: pa.RecordBatch
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the intervals of each segment whose matching statistics reach ``min_words``."""
    words = WordSequences(shard["content"])
    symbols = (
        build_binary_column(words.spaced, words.bounds)
        .dictionary_encode()
        .indices.to_numpy()
    )
    text, offsets = add_terminators(symbols, words.offsets)
    index = FmIndex(text, offsets)

    # Query each segment once for its first document, and once more for all later ones together.
    first, last = (
        shard[column].field("doc_key").to_numpy() for column in ("first", "last")
    )
    for later_only, doc_keys in ((False, first), (True, last)):
        rows = np.flatnonzero(last > first) if later_only else np.arange(len(shard))
        row_limits = np.searchsorted(first, doc_keys[rows])
        ends = offsets[rows + 1] - 2
        sizes = np.diff(words.offsets)[rows]
        lengths = index.matching_statistics(text, ends, row_limits)

        # If the entire segment matches, its remaining windows are redundant and can be skipped.
        remaining = np.where(lengths == sizes, 0, sizes - min_words)
        inner_ends = concat_ranges(ends - remaining, remaining)
        inner_lengths = index.matching_statistics(
            text, inner_ends, np.repeat(row_limits, remaining)
        )
        ends = np.append(ends, inner_ends) + 1
        lengths = np.append(lengths, inner_lengths)

        is_duplicate = lengths >= min_words
        starts, ends = merge_spans(
            ends[is_duplicate] - lengths[is_duplicate], ends[is_duplicate]
        )
        row, offset = locate_in_lists(offsets, starts)
        flags = np.full(len(row), later_only)
        yield {
            "row": row,
            "offset": offset,
            "length": ends - starts,
            "later_only": flags,
        }


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = []
    for rows in chunk_texts(texts):
        data, offsets = flatten_binary_column(texts[rows])
        words = WordSequences(texts[rows])
        row = parent_indices(spans[rows].value_lengths().fill_null(0).to_numpy())
        positions = np.append(words.byte_positions(), len(data))
        starts, ends = (
            np.minimum(
                positions[words.offsets[row] + bound.to_numpy()], offsets[row + 1]
            )
            for bound in spans[rows].flatten().flatten()
        )
        removed_lengths = np.bincount(row, ends - starts, len(offsets) - 1).astype(
            np.int64
        )
        retained_bytes = data[~span_coverage_mask(len(data), starts, ends)]
        chunks.append(
            build_binary_column(
                retained_bytes, offsets - lengths_to_offsets(removed_lengths)
            )
        )
    return pa.concat_arrays(chunks)
