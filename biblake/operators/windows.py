"""Ranks and running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from biblake.sources.scratch import materialize

# Spark pushes a rank limit below the shuffle only up to this threshold.
_MAP_SIDE_RANK_LIMIT = 1000

# Maps each kind of running aggregate to (aggregate function, merge function for partial results).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)),
    "max": (F.max, greatest),
    "min": (F.min, least),
}


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    The limit is applied map-side where possible, so a skewed group shuffles few rows.
    """
    if n < _MAP_SIDE_RANK_LIMIT:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = number_rows(df, by, order, rank_col)
    return ranked.where(f"{rank_col} <= {n}")


def number_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows of each group from 1, range-partitioning large groups by ``order``."""
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    numbered = with_preceding_aggregate(
        materialize(partitioned), by, order, col("_range"), "sum", lit(1), name
    )
    return numbered.withColumn(name, col(name) + 1).drop("_range")


def version_block(version: Column | str) -> Column:
    """Bucket an int into one of at most 65,536 blocks of 65,536 values, preserving order."""
    return shiftright(version, 16)


def with_preceding_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    kind: str,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``: the sum, max or min (``kind``) of ``value`` over a group's earlier rows.

    ``block`` splits a group into task-sized blocks and must be non-decreasing in ``order``. Each
    block is windowed independently, then combined with the aggregate of all preceding blocks.
    """
    aggregate, combine = _RUNNING_AGGREGATES[kind]
    block_key = [*by, "_block"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    with_block = df.withColumn("_block", block)
    prefix_agg = aggregate("_total").over(preceding.partitionBy(*by).orderBy("_block"))
    block_prefixes = (
        with_block.groupBy(*block_key)
        .agg(aggregate(value).alias("_total"))
        .select(*block_key, prefix_agg.alias("_carry"))
        .where("_carry IS NOT NULL")
    )
    within_block_agg = aggregate(value).over(
        preceding.partitionBy(*block_key).orderBy(*order)
    )
    return (
        with_block.withColumn("_within", within_block_agg)
        .join(block_prefixes, block_key, "left")
        .select(*df.columns, combine("_within", "_carry").alias(name))
    )
