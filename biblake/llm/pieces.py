"""Encode texts as SentencePiece token ids and decode them back.

Encoding selects the segmentation with the highest total log score, using Viterbi over the matches
of a double-array trie. Out-of-vocabulary characters and literal whitespace markers fall back to
their UTF-8 bytes, so the round trip is always lossless. Strings such as ``<s>`` are treated as plain
text. Rows are processed independently with no shuffle, other columns pass through, and empty input
gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8, struct

from biblake.llm.corpus import unpack_document
from biblake.llm.kernels.arrays import (
    build_binary_column,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from biblake.llm.kernels.batches import TEXT_CHUNK_BYTES, chunk_texts
from biblake.llm.kernels.lattice import build_lattices
from biblake.llm.vocabulary import UNIT_DEDUP_CHUNK_BYTES, Vocabulary


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` and ``round_trips`` (whether the ids decode back to ``text``).

    Empty text yields no ids, null text yields null ids, and long text is never truncated.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        results = []
        for rows in chunk_texts(texts, UNIT_DEDUP_CHUNK_BYTES):
            ids = encode_texts(vocabulary, texts[rows])
            round_trips = pc.equal(
                decode_ids(vocabulary, ids), texts[rows].cast(pa.binary())
            )
            results.append(
                pc.make_struct(
                    ids, round_trips.fill_null(True), field_names=["ids", "same"]
                )
            )
        return pa.concat_arrays(results)

    encode_udf = arrow_udf(encode_and_verify, "ids array<int>, same boolean")
    encoded_df = docs_df.select(
        struct("*").alias("doc"), encode_udf(expr("binary(text)")).alias("code")
    )
    return unpack_document(
        encoded_df, token_ids=col("code.ids"), round_trips=col("code.same")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``text`` by decoding ``token_ids``; a null list decodes to null.

    Control pieces produce no output, null or out-of-range ids map to the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode_ids(vocabulary, ids)

    text = arrow_udf(decode_batch, "binary")("token_ids").cast("string")
    return df.withColumn("text", make_valid_utf8(text))


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of texts as token ids, segmenting each distinct unit only once."""
    units, unit_offsets = vocabulary.units(texts)
    segmentations = [(np.empty(0, int), np.empty(0, int))] + [
        lattice.best_segmentations(vocabulary.scores)
        for _, lattice in build_lattices(vocabulary, units.dictionary)
    ]
    pieces, counts = map(np.concatenate, zip(*segmentations))
    unit_ids = units.indices.to_numpy()
    ids = pieces.astype(np.int32)[
        concat_ranges(lengths_to_offsets(counts)[unit_ids], counts[unit_ids])
    ]
    offsets = lengths_to_offsets(counts[unit_ids])[unit_offsets].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode a batch of id lists to bytes, stripping each text's leading whitespace marker."""
    token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for rows in chunk_by_size(token_counts, TEXT_CHUNK_BYTES // 4):
        ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.scores)), ids, vocabulary.unknown_id
        )
        starts = vocabulary.offsets[ids]
        lengths = vocabulary.lengths[ids]
        token_offsets = lengths_to_offsets(token_counts[rows])
        nonempty_indices = np.append(np.flatnonzero(lengths), len(ids))
        leading_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, token_offsets[:-1])
        ]
        leading_indices = leading_indices[leading_indices < token_offsets[1:]]
        starts[leading_indices] += vocabulary.is_marked[ids[leading_indices]]
        lengths[leading_indices] -= vocabulary.is_marked[ids[leading_indices]]
        decoded_bytes = vocabulary.spelled[concat_ranges(starts, lengths)]
        texts.append(
            build_binary_column(
                decoded_bytes, lengths_to_offsets(lengths)[token_offsets]
            )
        )
    return pc.if_else(id_lists.is_valid(), pa.concat_arrays(texts), None)
