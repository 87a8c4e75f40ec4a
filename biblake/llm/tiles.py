"""Distribute pairwise comparisons within large groups across tasks using bounded-size tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, collect_list, count, pmod, struct, xxhash64

from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.sources.scratch import materialize


def pack_tiles(
    df: DataFrame, keys: Sequence[str], member: Column, tile_size: int
) -> DataFrame:
    """Hash-partition each group into buckets of about ``tile_size`` members, one row per bucket.

    ``name`` is a struct of the group keys and the bucket number, ``stripe``. ``tile`` is the array
    of the bucket's members.
    """
    counted = with_group_aggregates(
        df, keys, ceil(count("*") / tile_size).alias("stripes")
    )
    tile_key = struct(*keys, pmod(xxhash64(member), "stripes").alias("stripe")).alias(
        "name"
    )
    return materialize(
        counted.groupBy(tile_key).agg(collect_list(member).alias("tile"))
    )


def join_tiles(pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Join on the tile keys ``left`` and ``right`` to add ``left_tile`` and ``right_tile``."""
    pairs = pairs.select("left", "right")
    for side in ("left", "right"):
        pairs = skew_join(pairs, tiles.toDF(side, f"{side}_tile"), side)
    return pairs
