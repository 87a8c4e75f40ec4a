"""Group near-duplicate documents by SimHash (Charikar, 2002).

Distinct fingerprints are packed into tiles of equal popcount. Two tiles are compared exhaustively
by Hamming distance, unless their popcounts differ by more than the radius. That alone would still
be quadratic, so tiles are built within buckets keyed on a subset of bits, chosen so that every pair
within the radius shares a bucket. No link is missed, and the pairs are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, lit, struct

from biblake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    annotate_documents,
    document_id,
    document_key,
    freeing_shuffles,
    text_bytes,
    unpack_document,
)
from biblake.llm.kernels.arrays import parent_indices, concat_ranges, spanning_edges
from biblake.llm.kernels.batches import chunk_texts
from biblake.llm.kernels.symbols import WHITESPACE_LOWERCASE_TABLE, WordSequences
from biblake.llm.tiles import pack_tiles, join_tiles
from biblake.operators.graphs import connected_components
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import repartition_for_compute
from biblake.operators.windows import top_n_per_group
from biblake.sources.scratch import materialize, materialize_with_metric

HASH_SEED = 42

# Number of fingerprints in an average bucket and in a full tile.
BUCKET_SIZE = 8192
TILE_SIZE = 2048

_CELLS_PER_BATCH = 1 << 16
_SHINGLES_PER_BATCH = 1 << 18


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Add each text's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are the connected components of fingerprints linked within Hamming distance ``radius``.
    A text with fewer than ``shingle_words`` words is a single shingle. A text that is null or has
    no words gets fingerprint zero and is linked as usual. See ``corpus`` for other edge cases.
    """
    members = _assign_groups(docs, shingle_words, radius)
    component_id = document_id("leader.doc_key")
    return annotate_documents(
        docs, members, fingerprint=col("fingerprint"), component_id=component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row with the smallest id from each group found by ``group_near_duplicates``."""
    representatives = _assign_groups(docs, shingle_words, radius).where(
        struct(*DOCUMENT_KEY_COLUMNS) == col("leader")
    )
    keyed_docs = docs.select(*document_key(), struct("*").alias("doc"))
    deduplicated = top_n_per_group(
        keyed_docs, DOCUMENT_KEY_COLUMNS, DOCUMENT_KEY_COLUMNS, 1, "copy"
    )
    return unpack_document(
        deduplicated.join(representatives, list(DOCUMENT_KEY_COLUMNS), "semi")
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the word shingles of binary ``text``, lowercasing ASCII letters."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprint_chunks = [
            _compute_fingerprints(texts[rows], shingle_words)
            for rows in chunk_texts(texts)
        ]
        return pa.array(np.concatenate(fingerprint_chunks))

    return arrow_udf(hash_texts, "long")(text)


def build_bucket_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` match under at least one.

    Among ``radius + k`` blocks of bits, at least k are identical (Manku, Jain and Das Sarma, 2007).
    Each mask uses just enough bits from a set of k blocks to give buckets of ``BUCKET_SIZE``.
    """
    required_bits = max(math.ceil(math.log2(max(n_fingerprints, 1) / BUCKET_SIZE)), 1)
    blocks_per_mask = next(
        (k for k in range(1, 4) if 64 // (radius + k) * k >= required_bits), 4
    )
    block_width = min(
        math.ceil(required_bits / blocks_per_mask), 64 // (radius + blocks_per_mask)
    )
    block_masks = [
        (2**block_width - 1) << (block_width * block)
        for block in range(radius + blocks_per_mask)
    ]
    unsigned_masks = {
        sum(subset) for subset in combinations(block_masks, blocks_per_mask)
    }
    return sorted(mask - 2**64 * (mask >> 63) for mask in unsigned_masks)


def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each document's key, ``fingerprint`` and ``leader``, the smallest key in its group."""
    with freeing_shuffles(docs.sparkSession):
        fingerprint_col = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
        members = materialize(docs.select(*document_key(), fingerprint_col).distinct())
        distinct_fingerprints = members.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
        )
        distinct_fingerprints, count = materialize_with_metric(
            distinct_fingerprints, F.count("*")
        )
        links = materialize(
            _find_near_duplicate_links(
                distinct_fingerprints, build_bucket_masks(count, radius), radius
            )
        )
        labels = connected_components(links).withColumnRenamed("node", "fingerprint")
        labelled = distinct_fingerprints.join(labels, "fingerprint", "left")
        labelled = materialize(
            labelled.withColumn("component", coalesce("component", "fingerprint"))
        )
    with_representative = with_group_aggregates(
        labelled, ["component"], F.min("first").alias("leader")
    )
    return skew_join(
        members, with_representative.select("fingerprint", "leader"), "fingerprint"
    )


def _find_near_duplicate_links(
    distinct_fingerprints: DataFrame, masks: list[int], radius: int
) -> DataFrame:
    """Return edges that give the same connected components as all links within ``radius``."""
    bucket_columns = ["mask", "bucket", "ones"]
    bucketed = distinct_fingerprints.select(
        "fingerprint", explode(lit(masks).cast("array<long>")).alias("mask")
    ).selectExpr("*", "fingerprint & mask AS bucket", "bit_count(fingerprint) AS ones")
    tiles = pack_tiles(bucketed, bucket_columns, col("fingerprint"), TILE_SIZE)
    candidate_popcounts = explode(
        expr(f"sequence(name.ones, name.ones + {radius})")
    ).alias("ones")
    tile_pairs = (
        tiles.select(
            "name.mask", "name.bucket", candidate_popcounts, col("name").alias("left")
        )
        .join(tiles.select("name.*", col("name").alias("right")), bucket_columns)
        .where(col("left") <= col("right"))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_spanning_links(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in zip(batch["left_tile"], batch["right_tile"])
            ]
            source, target = spanning_edges(*np.concatenate(edges, axis=1))
            yield pa.record_batch({"source": source, "target": target})

    partitioned_pairs = repartition_for_compute(
        join_tiles(tile_pairs, tiles),
        "left.mask",
        "left.bucket",
        "left.stripe",
        "right.stripe",
    )
    return partitioned_pairs.mapInArrow(compare_tiles, "source long, target long")


def _find_spanning_links(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Compare two tiles exhaustively, returning no more spanning edges than fingerprints."""
    edges = np.empty((2, 0), np.int64)
    chunk_size = max(_CELLS_PER_BATCH // len(right), 1)
    for start in range(0, len(left), chunk_size):
        left_chunk = left[start : start + chunk_size]
        within_radius = (
            np.bitwise_count((left_chunk[:, None] ^ right).view(np.uint64)) <= radius
        )
        row, column = np.divmod(np.flatnonzero(within_radius), len(right))
        links = np.stack([left_chunk[row], right[column]])
        if (links[0] != links[1]).any():
            edges = spanning_edges(*np.append(edges, links, axis=1))
    return edges


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordSequences(texts, WHITESPACE_LOWERCASE_TABLE)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    row = parent_indices(shingle_counts)
    starts = words.bounds[first_word]
    ends = (
        words.bounds[np.minimum(first_word + shingle_words, words.offsets[row + 1])] - 1
    )

    normalized_text = words.spaced.tobytes()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for chunk_start in range(0, len(row), _SHINGLES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_BATCH)
        shingles = [
            normalized_text[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        chunk_rows, row_starts = np.unique(row[chunk], return_index=True)
        for bit in range(64):
            bit_counts[chunk_rows, bit] += np.add.reduceat(
                hashes.view(np.int64) >> bit & 1, row_starts
            )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
