"""Shard a corpus by content, so that identical text windows are co-located in one small shard.

Sharding by document would force a search for repeats to compare every pair of shards. Instead,
texts are split into *segments* (also called stretches): runs of windows with the same anchor (see
``kernels.winnowing``), together with all the text those windows cover. Every window belongs to
exactly one segment, and identical windows have the same anchor. An index over the segments of a
subset of anchors therefore finds every occurrence of its windows in the whole corpus. Anchors are
used only for partitioning.

Three optimizations keep the shards small. Segments whose anchor occurs once are never shuffled.
Duplicate segments are indexed once. If an anchor still has too many segments, they are split into
single windows, which are partitioned by their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from biblake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    merge_overlapping_spans,
    text_bytes,
)
from biblake.llm.kernels.arrays import (
    run_start_mask,
    locate_in_lists,
    parent_indices,
    chunk_by_size,
    concat_ranges,
)
from biblake.llm.kernels.batches import (
    TEXT_CHUNK_BYTES,
    column_to_numpy,
    chunk_texts,
    rebatch_by_key,
)
from biblake.llm.kernels.symbols import ByteSequences, WordSequences
from biblake.llm.kernels.winnowing import find_anchor_runs, select_anchors
from biblake.operators.joins import skew_join
from biblake.operators.pairs import repartition_for_compute
from biblake.sources.scratch import materialize

# Distinct segments per shard, and the maximum per anchor before it is split into single windows.
SHARD_STRETCHES = 4_000
CROWDED_STRETCHES = 25_000

# Result schema for spans to remove. ``later_only`` spans do not apply to a segment's first copy.
REMOVAL_SPAN_SCHEMA = "length long, later_only boolean"

_SEGMENT_KEY_COLUMNS = ["anchor", "digest"]

ShardSearch = Callable[[pa.RecordBatch], Iterable[dict[str, np.ndarray]]]


@dataclass(frozen=True)
class WindowConfig:
    """Tokenizer (``read``), window size (``length``) and anchor size (``gram``), in symbols."""

    read: type[ByteSequences | WordSequences]
    length: int
    gram: int

    def __post_init__(self):
        if self.length < 2:
            raise ValueError("a repeat must be at least two symbols long")


def search_shards(
    docs: DataFrame,
    windows: WindowConfig,
    search: ShardSearch,
    result_schema: str,
    split_if: str = "false",
) -> DataFrame:
    """Apply ``search`` to every shard and join the matches back to each copy of their segment.

    A *location* is a struct of a document key and a ``start``. A shard has one row per distinct
    segment, with its ``content`` and the ``first`` and ``last`` location of its copies, sorted by
    ``first``. ``search`` yields arrays: the ``row`` of a segment, an ``offset`` within it, and the
    columns in ``result_schema``. The output has ``offset``, those columns, the location of each
    copy (``place``), and ``first``.

    An anchor's segments are also split into single windows if any of them satisfies ``split_if``.
    """
    segments = materialize(_find_candidate_segments(docs, windows))
    location = col("place")
    distinct_segments = materialize(_deduplicate_segments(segments, location, location))
    needs_split = expr(f"count(*) > {CROWDED_STRETCHES} OR any({split_if}) AS crowded")
    anchors_to_split = materialize(
        distinct_segments.groupBy("anchor").agg(needs_split).where("crowded")
    )
    matches = _search_segments(
        distinct_segments.join(anchors_to_split, "anchor", "anti"),
        search,
        result_schema,
    )
    if not anchors_to_split.isEmpty():
        window_segments = materialize(
            _split_into_windows(
                distinct_segments.join(anchors_to_split, "anchor", "semi"), windows
            )
        )
        matches = matches.unionByName(
            _search_windows(window_segments, search, result_schema)
        )
    return skew_join(
        segments.select(*_SEGMENT_KEY_COLUMNS, "place"), matches, _SEGMENT_KEY_COLUMNS
    ).drop(*_SEGMENT_KEY_COLUMNS)


def collect_spans_per_document(matches: DataFrame) -> DataFrame:
    """Aggregate matches with a ``length`` into sorted, disjoint ``spans`` per document."""
    start = col("place.start") + col("offset")
    span = struct(start.alias("start"), (start + col("length")).alias("end"))
    doc_spans = matches.select("place.*", span.alias("span"))
    return doc_spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        merge_overlapping_spans(collect_set("span")).alias("spans")
    )


def _find_candidate_segments(docs: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return every segment whose anchor occurs more than once in the corpus."""
    texts = docs.select(*document_key(), text_bytes().alias("text"))
    anchors = texts.drop("doc_key").mapInArrow(
        partial(_extract_anchors, windows), "anchor long, text_key long, proven boolean"
    )
    # Each batch emits at most two occurrences of an anchor for counting. The rest are known repeats
    # (``proven``); they are emitted once per text and salted with the text key to avoid hot keys.
    count_key_sql = "IF(proven, xxhash64(anchor, text_key), anchor) AS counter"
    repeated_anchors = (
        anchors.selectExpr(
            count_key_sql, "text_key", "IF(proven, anchor, NULL) AS proof"
        )
        .withColumn("count", count("*").over(Window.partitionBy("counter")))
        .where("count > 1 OR proof IS NOT NULL")
        .groupBy("text_key")
        .agg(collect_set(coalesce("proof", "counter")).alias("anchors"))
    )
    # The join also co-locates identical texts, so their segments merge before the next shuffle.
    segments = skew_join(texts, materialize(repeated_anchors), "text_key").mapInArrow(
        partial(_extract_segments, windows),
        "doc_key long, text_key long, start long, anchor long, content binary",
    )
    location = struct(*DOCUMENT_KEY_COLUMNS, "start").alias("place")
    return segments.select(
        "anchor", xxhash64("content").alias("digest"), "content", location
    )


def _deduplicate_segments(
    segments: DataFrame, first: Column, last: Column
) -> DataFrame:
    location_aggs = F.min(first).alias("first"), F.max(last).alias("last")
    return segments.groupBy(*_SEGMENT_KEY_COLUMNS, "content").agg(*location_aggs)


def _shift_location(place: str, shift: Column) -> Column:
    return col(place).withField("start", col(place)["start"] + shift)


def _split_into_windows(segments: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return one segment per window, with its parent's key (``whole``) and offset (``shift``)."""
    parent_segments = segments.select(
        struct(*_SEGMENT_KEY_COLUMNS).alias("whole"), "first", "last", "content"
    )
    schema = parent_segments.withColumn("shift", lit(0).cast("long")).schema
    window_segments = parent_segments.hint("rebalance").mapInArrow(
        partial(_extract_windows, windows), schema
    )
    hash_columns = {
        "anchor": xxhash64(lit("window"), "content"),
        "digest": xxhash64("content"),
    }
    return window_segments.withColumns(hash_columns)


def _search_segments(
    distinct_segments: DataFrame, search: ShardSearch, result_schema: str
) -> DataFrame:
    sorted_segments = repartition_for_compute(
        distinct_segments, "anchor"
    ).sortWithinPartitions("anchor")
    location_type = distinct_segments.schema["first"].dataType.simpleString()
    schema = (
        f"anchor long, digest long, first {location_type}, offset long, {result_schema}"
    )
    return materialize(
        sorted_segments.mapInArrow(
            partial(_search_partition, search, SHARD_STRETCHES), schema
        )
    )


def _search_windows(
    window_segments: DataFrame, search: ShardSearch, result_schema: str
) -> DataFrame:
    """Search the output of ``_split_into_windows`` and map matches back to the parent segments."""
    shift = col("shift")
    matches = _search_segments(
        _deduplicate_segments(
            window_segments,
            _shift_location("first", shift),
            _shift_location("last", shift),
        ),
        search,
        result_schema,
    )
    parent_columns = {name: col("whole")[name] for name in _SEGMENT_KEY_COLUMNS}
    parent_columns |= {
        "offset": col("offset") + shift,
        "first": _shift_location("first", -shift),
    }
    parent_lookup = window_segments.select(*_SEGMENT_KEY_COLUMNS, "whole", "shift")
    return (
        skew_join(parent_lookup, matches, _SEGMENT_KEY_COLUMNS)
        .withColumns(parent_columns)
        .drop("whole", "shift")
    )


def _search_partition(
    search: ShardSearch, shard_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in rebatch_by_key(batches, ["anchor"], shard_rows):
        shard = segments.sort_by("first")
        for matches in search(shard):
            matched_segments = shard.select([*_SEGMENT_KEY_COLUMNS, "first"]).take(
                matches.pop("row")
            )
            yield pa.record_batch(
                dict(zip(matched_segments.schema.names, matched_segments.columns))
                | matches
            )


def _extract_anchors(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors, text_keys = [], []
        for rows in chunk_texts(batch["text"]):
            texts = windows.read(batch["text"][rows])
            starts, hashes = select_anchors(
                texts.symbols(), texts.offsets, windows.gram, windows.length
            )
            anchors.append(hashes)
            text_keys.append(
                column_to_numpy(batch, "text_key")[rows][
                    locate_in_lists(texts.offsets, starts)[0]
                ]
            )
        anchors = np.concatenate(anchors)
        text_keys = np.concatenate(text_keys)
        order = np.argsort(anchors)
        is_known_repeat = np.zeros(len(anchors), bool)
        is_known_repeat[order[2:]] = anchors[order[2:]] == anchors[order[:-2]]
        repeat_indices = np.flatnonzero(is_known_repeat)[
            np.lexsort((anchors[is_known_repeat], text_keys[is_known_repeat]))
        ]
        emit_mask = ~is_known_repeat
        emit_mask[repeat_indices] = run_start_mask(
            anchors[repeat_indices], text_keys[repeat_indices]
        )
        anchor_batch = pa.record_batch(
            {"anchor": anchors, "text_key": text_keys, "proven": is_known_repeat}
        )
        yield anchor_batch.filter(emit_mask)


def _extract_segments(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows] for batch in batches for rows in chunk_texts(batch["text"])
    ):
        texts = windows.read(docs["text"])
        anchor_runs = find_anchor_runs(
            texts.symbols(), texts.offsets, windows.gram, windows.length
        )
        is_repeated = np.isin(anchor_runs[-1], docs["anchors"].flatten().to_numpy())
        starts, window_counts, anchors = (column[is_repeated] for column in anchor_runs)
        lengths = window_counts + windows.length - 1
        for chunk in chunk_by_size(lengths, TEXT_CHUNK_BYTES):
            row, start = locate_in_lists(texts.offsets, starts[chunk])
            keys = {name: docs[name].take(row) for name in DOCUMENT_KEY_COLUMNS}
            content = texts.excerpts(starts[chunk], lengths[chunk])
            yield pa.record_batch(
                {**keys, "start": start, "anchor": anchors[chunk], "content": content}
            )


def _extract_windows(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_texts(
            batch["content"], max(TEXT_CHUNK_BYTES // windows.length, 1)
        ):
            texts = windows.read(batch["content"][rows])
            window_counts = np.diff(texts.offsets) - windows.length + 1
            starts = concat_ranges(texts.offsets[:-1], window_counts)
            row = parent_indices(window_counts)
            content = texts.excerpts(starts, np.full(len(starts), windows.length))
            window_batch = (
                batch[rows]
                .drop_columns("content")
                .take(row)
                .append_column("content", content)
            )
            yield window_batch.append_column(
                "shift", pa.array(starts - texts.offsets[row])
            )
