"""High-fan-out operators, mainly for reports that generate pairs.

Callers first deduplicate and prune rows that cannot reach their threshold. The remaining work is
split into square tiles of bounded size and distributed across the cluster, so that no single task
explodes an entire long array or large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_SIDE = 256


def explode_product(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Explode two arrays into their Cartesian product, as ``first`` and ``second``."""
    return _explode_tiles(_tile_lists(df, left_col, right_col))


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode a sorted array into all pairs of elements with ``first`` < ``second``."""
    tiles = _tile_lists(df, array_col, array_col).where(
        "first[0] < element_at(second, -1)"
    )
    return _explode_tiles(tiles).where("first < second")


def group_pairs(
    df: DataFrame, by: Sequence[str], member: Column, size: str
) -> DataFrame:
    """Return all pairs of members within each group, with ``first`` < ``second``.

    The ``size`` column must hold the group's row count, or an upper bound on it, on every row.
    """
    num_buckets = ceil(col(size) / TILE_SIDE)
    bucket = pmod(xxhash64(member), num_buckets)
    all_buckets = explode(sequence(lit(0), num_buckets - 1))
    tile_key = [*by, "_across", "_down"]
    left = df.select(
        *by, member.alias("first"), bucket.alias("_across"), all_buckets.alias("_down")
    )
    right = df.select(
        *by, member.alias("second"), all_buckets.alias("_across"), bucket.alias("_down")
    )
    pairs = repartition_for_compute(left, *tile_key).join(
        repartition_for_compute(right, *tile_key).hint("merge"), tile_key
    )
    return pairs.where("first < second").select(*by, "first", "second")


def explode_sequence(df: DataFrame, stop: Column, name: str) -> DataFrame:
    """Repeat each row with ``name`` running from 1 through ``stop``, which must be at least 1."""
    chunk_size = TILE_SIDE * TILE_SIDE
    chunks = df.withColumn(name, explode(sequence(lit(1), stop, lit(chunk_size))))
    numbers = sequence(name, least(col(name) + chunk_size - 1, stop))
    return repartition_for_compute(chunks, *chunks.columns).withColumn(
        name, explode(numbers)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data with an explicit count so AQE does not coalesce it."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def _tile_lists(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    tiles = df.where(f"size({left_col}) > 0 AND size({right_col}) > 0")
    for output_col, array_col in (("first", left_col), ("second", right_col)):
        starts = explode(expr(f"sequence(1, size({array_col}), {TILE_SIDE})"))
        chunk = F.slice(array_col, output_col, TILE_SIDE)
        tiles = tiles.withColumn(output_col, starts).withColumn(output_col, chunk)
    return tiles.drop(left_col, right_col)


def _explode_tiles(tiles: DataFrame) -> DataFrame:
    repartitioned = repartition_for_compute(tiles, *tiles.columns)
    return repartitioned.withColumn("first", explode("first")).withColumn(
        "second", explode("second")
    )
