"""Detect new and updated rows by comparing a batch with a job's state tables.

Every join here puts the batch on a side that Spark can broadcast when it is small. The table,
which is the large side, is then scanned only for the compared columns and is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from biblake.operators.changes import keep_keys
from biblake.sources.scratch import materialize
from biblake.sources.store import Draft


def filter_to_batch_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return the table rows whose ``column`` is between the batch's minimum and maximum.

    For a number or date that increases with arrival time, Parquet statistics let Spark skip most
    of a large table. This pushdown requires literal bounds and does not work for ``timestamp_ntz``.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return table.where(col(column).between(min_value, max_value))


def find_new_rows(draft: Draft, name: str, batch: DataFrame, column: str) -> DataFrame:
    """Return the distinct batch rows that are not yet in the table.

    Only table rows whose ``column`` is null or within the batch's range are compared.
    """
    if draft.is_unwritten(name):
        return batch.distinct()
    batch = materialize(batch)
    table = draft.read_near(name, batch).select(*batch.columns)
    candidates = filter_to_batch_range(table, batch, column).union(
        table.where(isnull(column))
    )
    return batch.subtract(candidates.intersect(batch))


def superseding(
    batch: DataFrame, table: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the batch rows that have a new key or are newer by ``order`` than the stored row.

    The batch must have one row per key.
    """
    sort_key = struct(*order)
    existing_df = table.select(*key, sort_key.alias("known"))
    stale_keys = (
        batch.join(existing_df, list(key)).where(sort_key <= col("known")).select(*key)
    )
    return batch.join(materialize(stale_keys), list(key), "left_anti").select(
        *batch.columns
    )


def append_and_get_changed_groups(
    draft: Draft, name: str, batch: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Append the batch's new rows to a table and return all rows of the affected groups.

    The last of ``group_cols`` should increase with arrival time.
    """
    was_written = not draft.is_unwritten(name)
    new_rows = draft.append(name, find_new_rows(draft, name, batch, group_cols[-1]))
    if not was_written:
        return new_rows
    candidates = filter_to_batch_range(draft.read(name), new_rows, group_cols[-1])
    return keep_keys(candidates, new_rows.select(*group_cols).distinct(), group_cols)
