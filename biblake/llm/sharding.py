"""Partition an ordered corpus into contiguous shards, minimizing the largest shard size.

Groups are never split. The smallest feasible capacity is found by binary search, checking each
candidate by filling shards greedily. That check needs only the groups near the shard boundaries, so
the running totals stay in Spark: the search treats ranges it has not fetched as divisible, which
can only lower the capacity, and then fetches the groups around the resulting boundaries. Once all
boundaries fall between groups, that lower bound has been attained.

A group larger than the capacity gets its own shard. No boundary could make that shard smaller, and
this keeps one oversized group from raising the capacity of all shards and leaving the last empty.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    explode,
    expr,
    greatest,
    ifnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    zeroifnull,
)

from biblake.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    text_bytes,
    unpack_document,
)
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.windows import top_n_per_group, with_preceding_aggregate
from biblake.sources.scratch import materialize, materialize_with_metric

# Number of groups collected to the driver on each side of a candidate boundary.
GROUPS_PER_LOOK = 64


def shard_rows(
    df: DataFrame, shards: int, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (position in the shard), both 0-based without gaps.

    Rows with the same ``group`` stay together, positioned by their smallest ``order``. Null is a
    valid group, ties are broken by group, and a size that is null or below one counts as one.
    If there are only a few groups per shard, the last shards may be empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_rows = df.select(
        struct("*").alias("doc"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        struct(group).alias("group"),
        struct(order).alias("order"),
        monotonically_increasing_id().alias("serial"),
    )
    keyed_rows, total_size = materialize_with_metric(
        keyed_rows, zeroifnull(F.sum("size"))
    )

    sort_columns = ["lead", "group", "order", "serial"]
    with_group_order = with_group_aggregates(
        keyed_rows, ["group"], F.min("order").alias("lead")
    )
    range_partitioned = materialize(
        with_group_order.repartitionByRange(*sort_columns).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_id = col("range")
    with_offsets = materialize(
        with_preceding_aggregate(
            range_partitioned,
            [],
            sort_columns,
            partition_id,
            "sum",
            col("size"),
            "offset",
        )
    )

    extent_aggs = F.min("offset").alias("start"), F.max(expr("offset + size")).alias(
        "end"
    )
    extents = materialize(with_offsets.groupBy("group").agg(*extent_aggs).drop("group"))
    with_shards = with_offsets.withColumn(
        "shard",
        _shard_for_offset(
            "offset", _find_optimal_boundaries(extents, total_size, shards)
        ),
    )
    with_slots = with_preceding_aggregate(
        with_shards, ["shard"], ["offset"], partition_id, "sum", lit(1), "slot"
    )
    return unpack_document(with_slots, shard=col("shard"), slot=col("slot"))


def build_shard_manifest(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents are ordered by id, except that duplicate texts follow their first occurrence. The size
    is the text's UTF-8 byte length plus one for a separator. Null text is treated as empty, null
    ids sort first, each duplicate row gets its own slot, extra columns are ignored, and an empty
    input produces an empty result. No text is shuffled.
    """
    entries = docs.select(
        "doc_id",
        *document_key(),
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    manifest = shard_rows(entries, shards, col("size"), col("digest"), col("doc_key"))
    return manifest.drop("digest")


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` to the new directory ``path``, partitioned by shard.

    Reading a shard's files in filename order returns its documents in slot order.
    """
    texts = docs.groupBy(*document_key()).agg(F.max("text").alias("text"))
    sharded_docs = skew_join(
        build_shard_manifest(docs, shards), texts, DOCUMENT_KEY_COLUMNS
    )
    sharded_docs = sharded_docs.select(
        "shard", "slot", "doc_id", ifnull("text", lit("")).alias("text")
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _find_optimal_boundaries(
    extents: DataFrame, total_size: int, shards: int
) -> list[int]:
    """Return the start offset of each shard after the first, at the smallest feasible capacity."""
    known_extents = {(0, 0)}
    while True:
        groups = sorted(known_extents)
        capacity = bisect_left(
            range(total_size),
            total_size,
            key=lambda c: _fill_shards_greedily(groups, c, shards)[-1],
        )
        boundaries = [
            end
            for end in _fill_shards_greedily(groups, capacity, shards)
            if end < total_size
        ]
        if {bound for extent in known_extents for bound in extent}.issuperset(
            boundaries
        ):
            return boundaries
        assignments = extents.withColumn(
            "shard", _shard_for_offset("start", boundaries)
        )
        with_sort_direction = assignments.withColumn("sign", explode(lit([1, -1])))
        boundary_groups = top_n_per_group(
            with_sort_direction,
            ["shard", "sign"],
            [expr("sign * start")],
            GROUPS_PER_LOOK,
            "rank",
        )
        known_extents |= {(row.start, row.end) for row in boundary_groups.collect()}


def _fill_shards_greedily(
    groups: Sequence[tuple[int, int]], capacity: int, shards: int
) -> list[int]:
    """Return shard end offsets from a greedy fill that splits none of the sorted ``groups``."""
    shard_ends = [0]
    for _ in range(shards):
        boundary = shard_ends[-1] + capacity
        start, end = groups[bisect_right(groups, (boundary, math.inf)) - 1]
        if boundary < end:
            boundary = start if start > shard_ends[-1] else end
        shard_ends.append(boundary)
    return shard_ends[1:]


def _shard_for_offset(offset: str, boundaries: Sequence[int]) -> Column:
    def assign_shards(offsets: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(np.array(boundaries, np.int64), offsets, "right"),
            pa.int32(),
        )

    return arrow_udf(assign_shards, "int")(offset)
