"""Detect benchmark contamination in training documents using winnowing.

Both sides keep the minimum k-gram hash of each sliding window, along with its context words. Spark
joins on these fingerprints and extends each match word by word in both directions. A shared window
has the same minimum hash on both sides, so there are no false negatives. The extension compares
the actual words, so there are no false positives.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    expr,
    reverse,
    sort_array,
    split,
    struct,
    zip_with,
)

from biblake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate_documents,
    document_key,
    freeing_shuffles,
    merge_overlapping_spans,
    text_bytes,
    unpack_document,
)
from biblake.llm.kernels.arrays import locate_in_lists
from biblake.llm.kernels.batches import chunk_texts
from biblake.llm.kernels.symbols import ALPHANUMERIC_LOWERCASE_TABLE, WordSequences
from biblake.llm.kernels.winnowing import select_anchors, mix_bits
from biblake.operators.joins import skew_join
from biblake.sources.scratch import materialize

# Tasks prefilter document fingerprints with a bitmap of benchmark fingerprints, fixed at 2^27 bits
# (16 MB). A denser bitmap passes more false positives to the join but never drops a true match.
SIEVE_BITS = 27

_FINGERPRINT_SCHEMA = (
    "window long, fingerprint long, start long, before binary, after binary"
)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate documents with spans sharing ``window`` consecutive words with a benchmark item.

    Adds ``hits``, the sorted half-open word spans (``start``, ``end``), and ``item_ids``, the
    sorted IDs of the matching items. Both are empty for a clean document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items shorter than ``window`` must match in
    full, items with no words never match, and items with a null ID produce hits but are omitted
    from ``item_ids``. See ``corpus`` for how document edge cases are handled.
    """
    contamination = _find_contamination(docs, benchmark, window)
    return annotate_documents(
        docs,
        contamination,
        **{name: coalesce(name, array()) for name in ("hits", "item_ids")},
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that ``mark_contamination`` would flag."""
    keyed_docs = docs.select(*document_key(), struct("*").alias("doc"))
    return unpack_document(
        keyed_docs.join(
            _find_contamination(docs, benchmark, window),
            list(DOCUMENT_KEY_COLUMNS),
            "anti",
        )
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    with freeing_shuffles(docs.sparkSession):
        items = benchmark.select("item_id", text_bytes().alias("text"))
        id_type = items.schema["item_id"].dataType.simpleString()
        item_fingerprints = items.mapInArrow(
            partial(_item_fingerprints, window),
            f"item_id {id_type}, {_FINGERPRINT_SCHEMA}, bit long",
        )
        item_fingerprints = materialize(item_fingerprints.drop("start").distinct())
        lengths = [
            row.window
            for row in item_fingerprints.select("window").distinct().collect()
        ]
        doc_fingerprints = docs.select(
            *document_key(), text_bytes().alias("text")
        ).mapInArrow(
            partial(
                _document_fingerprints, lengths, _build_sparse_bitmap(item_fingerprints)
            ),
            f"doc_key long, text_key long, {_FINGERPRINT_SCHEMA}",
        )

        item_side = item_fingerprints.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        )
        left_length = _common_prefix_length(
            *(reverse(_words(side)) for side in ("before", "item_before"))
        )
        right_length = _common_prefix_length(_words("after"), _words("item_after"))
        span = struct(
            (col("start") - left_length).alias("start"),
            (col("start") + right_length).alias("end"),
        )
        matches = (
            skew_join(doc_fingerprints, item_side, ["window", "fingerprint"])
            .withColumn("span", span)
            .where("span.end - span.start >= window")
        )
        return materialize(
            matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                merge_overlapping_spans(collect_set("span")).alias("hits"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )


def _build_sparse_bitmap(item_fingerprints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the bitmap's nonzero 64-bit words."""
    bits = expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    nonzero_words = (
        item_fingerprints.groupBy(expr("bit DIV 64 AS word")).agg(bits).toArrow()
    )
    return nonzero_words["word"].to_numpy(), nonzero_words["bits"].to_numpy()


def _words(context: str) -> Column:
    return array_remove(split(col(context).cast("string"), " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False) - 1


def _item_fingerprints(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items, words, word_hashes in _tokenize_batches(batches):
        lengths = np.minimum(np.diff(words.offsets), window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            positions, hashes = select_anchors(
                word_hashes, words.offsets, _choose_gram_size(length), length
            )
            length_mask = (
                lengths[locate_in_lists(words.offsets, positions)[0]] == length
            )
            fingerprints = _with_context(
                items, words, length, positions[length_mask], hashes[length_mask]
            )
            yield fingerprints.append_column(
                "bit", pa.array(_bitmap_index(hashes[length_mask]))
            )


def _document_fingerprints(
    lengths: Sequence[int],
    filled: tuple[np.ndarray, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bitmap = np.zeros(2**SIEVE_BITS // 64, np.int64)
    bitmap.put(*filled)
    for docs, words, word_hashes in _tokenize_batches(batches):
        for length in lengths:
            positions, hashes = select_anchors(
                word_hashes, words.offsets, _choose_gram_size(length), length
            )
            bit_indices = _bitmap_index(hashes)
            candidate_mask = bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            yield _with_context(
                docs, words, length, positions[candidate_mask], hashes[candidate_mask]
            )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, WordSequences, np.ndarray]]:
    """Yield the non-text columns, tokenized words and word hashes for each chunk of rows."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = WordSequences(batch["text"][chunk], ALPHANUMERIC_LOWERCASE_TABLE)
            yield batch[chunk].drop_columns("text"), words, words.symbols()


def _with_context(
    keys: pa.RecordBatch,
    words: WordSequences,
    window: int,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build fingerprint rows with enough context to cover every window containing the anchor.

    ``before`` holds the words preceding the anchor, and ``after`` starts at the anchor itself.
    """
    row_indices, starts = locate_in_lists(words.offsets, positions)
    left_lengths = np.minimum(starts, window - _choose_gram_size(window))
    right_lengths = np.minimum(words.offsets[row_indices + 1] - positions, window)
    return pa.record_batch(
        {
            **{name: keys[name].take(row_indices) for name in keys.schema.names},
            "window": np.full(len(row_indices), window),
            "fingerprint": hashes,
            "start": starts,
            "before": words.excerpts(positions - left_lengths, left_lengths),
            "after": words.excerpts(positions, right_lengths),
        }
    )


def _choose_gram_size(window: int) -> int:
    """Choose k large enough to limit join matches on common phrases, yet still drop most hashes."""
    return window - window // 3


def _bitmap_index(hashes: np.ndarray) -> np.ndarray:
    return (mix_bits(hashes.view(np.uint64)) >> np.uint64(64 - SIEVE_BITS)).view(
        np.int64
    )
