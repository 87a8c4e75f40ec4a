"""Apply and compare changes to keyed tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, struct

from biblake.operators.joins import skew_join
from biblake.operators.windows import top_n_per_group


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_rows(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` values."""
    return top_n_per_group(df, by, [desc(column) for column in order], 1, "_rank").drop(
        "_rank"
    )


def keep_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``keys`` (semi join)."""
    return skew_join(table, keys.select(*on), on, "left_semi").select(*table.columns)


def delete_keys(table: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is not in ``keys`` (anti join)."""
    return skew_join(table, keys.select(*on), on, "left_anti").select(*table.columns)


def replace_keys(
    table: DataFrame, keys: DataFrame, new_rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Delete rows matching ``keys`` and append ``new_rows``: an upsert or partition overwrite."""
    return union_all([delete_keys(table, keys, on), new_rows])


def diff_by_key(old: DataFrame, new: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with ``old`` and ``new`` structs (null if absent)."""
    values = struct(*(column for column in new.columns if column not in on))
    before = old.select(*on, values.alias("old"))
    after = new.select(*on, values.alias("new"))
    return before.join(after, list(on), "full").where("NOT old <=> new")
