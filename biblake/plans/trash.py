"""Cascade soft deletes to descendants, since the API flags only the trashed item itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, isnotnull, lit

from biblake.operators.sieves import BitmapFilter
from biblake.operators.trees import propagate_flag

# A work can have attachments, and an attachment can have notes.
MAX_CASCADE_DEPTH = 2

_TRASH_CAUSE_EXPR = """
    CASE WHEN deleted THEN 'own'
         WHEN distance = 1 THEN 'parent'
         WHEN distance = 2 THEN 'grandparent' END
"""


def find_cascaded_deletes(
    items: DataFrame, edits: DataFrame | None = None
) -> DataFrame:
    """Return newly flagged children and grandchildren of deleted rows, with their distance.

    If deletes were cascaded previously, only the ``edits`` since then (including the flags set by
    that cascade) and their parents need to be checked for further propagation.
    """
    source_keys = (
        None
        if edits is None
        else edits.select(explode(array("item_key", "parent_item")))
    )
    descendants = propagate_flag(
        items, "item_key", "parent_item", "deleted", MAX_CASCADE_DEPTH, source_keys
    )
    return descendants.withColumn("deleted", lit(True))


def with_trash_cause(items: DataFrame, cascaded_deletes: DataFrame) -> DataFrame:
    """Apply ``find_cascaded_deletes`` output to the pre-cascade items and add a deletion cause."""
    distances = cascaded_deletes.select("item_key", "distance")
    with_cause = items.join(distances, "item_key", "left").withColumn(
        "cause", expr(_TRASH_CAUSE_EXPR)
    )
    return with_cause.withColumn("deleted", isnotnull("cause")).drop("distance")


def build_soft_deleted_rows(items: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Return the full item rows for ``deleted_keys``, with ``deleted`` set to true."""
    candidates = BitmapFilter(deleted_keys, ["item_key"]).candidates(items)
    return candidates.join(deleted_keys, "item_key", "left_semi").withColumn(
        "deleted", lit(True)
    )
