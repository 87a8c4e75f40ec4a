"""Skew-tolerant joins. None forces a broadcast; Spark decides from runtime size statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a skewed key of ``df``.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on its partitioning. That fails when ``lookup`` was just aggregated by the join key, or
    when the result is, and one such join disables skew handling for the whole plan. Adding the
    key's hash to the join keys forces dedicated shuffles for this join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group into one task, as a window would."""
    return skew_join(df, df.groupBy(*by).agg(*aggregates), by)


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in another table without a cross join."""
    return df.groupBy().count().scalar()


def membership_join(
    df: DataFrame, row_key: str, array_col: str, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Left-join each row to the ``lookup`` rows whose key is in its ``array_col``.

    Unmatched and duplicate elements are ignored, and a row with no matches appears once. Only keys
    are exploded, so this takes two equi-joins and only one of them involves the wide rows.
    """
    exploded_keys = df.select(
        row_key, explode(array_distinct(array_col)).alias(lookup_key)
    )
    return df.join(skew_join(exploded_keys, lookup, lookup_key), row_key, "left")
