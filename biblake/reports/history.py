"""Sync history reports: activity, item lifecycles, library growth and consistency checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, unix_date

from biblake.operators.changes import union_all
from biblake.operators.windows import version_block, with_preceding_aggregate
from biblake.plans.views import explode_key_events
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

TRAILING_DAYS = 28

_ITEM = [LIBRARY, "item_key"]

_STORE_PROBLEM_EXPR = """
    CASE WHEN last_modified >= coalesce(last_deleted, last_modified)
             THEN IF(stored, NULL, 'not_stored')
         WHEN stored THEN IF(last_deleted IS NULL, 'not_logged', 'not_removed') END
"""


def compute_daily_activity(history: DataFrame) -> DataFrame:
    """Count syncs and distinct changed keys per library and day, with a rolling sum of changes."""
    dated_history = history.where("synced IS NOT NULL")
    # Union syncs and key events so both can be deduplicated and counted without a join.
    group_exprs = [LIBRARY, "to_date(synced) AS sync_day"]
    syncs = dated_history.selectExpr(
        *group_exprs, "synced", "version_from", "version_to"
    )
    key_events = explode_key_events(dated_history).selectExpr(
        *group_exprs, "action", "item_key"
    )
    trailing_window = (
        Window.partitionBy(LIBRARY)
        .orderBy(unix_date("sync_day"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return (
        union_all([syncs, key_events])
        .distinct()
        .groupBy(LIBRARY, "sync_day")
        .agg(
            count("synced").alias("syncs"),
            expr("count_if(action = 'modified') AS modified_keys"),
            expr("count_if(action = 'deleted') AS deleted_keys"),
        )
        .withColumn(
            "changes_28_days",
            expr("sum(modified_keys + deleted_keys)").over(trailing_window),
        )
    )


def summarize_item_lifecycles(history: DataFrame) -> DataFrame:
    """Return each item's first and last sync times and modification, delete and restore counts."""
    return (
        _build_item_transitions(history)
        .groupBy(*_ITEM)
        .agg(
            F.min("first_synced").alias("first_synced"),
            F.max("last_synced").alias("last_synced"),
            count_if("present").alias("modifications"),
            count_if("was_deleted").alias("deletions"),
            expr(
                "count_if(present AND (was_deleted OR NOT present_before)) AS revivals"
            ),
            expr(
                "IF(max_by(present, version_to), 'modified', 'deleted') AS last_action"
            ),
        )
    )


def compute_library_growth(history: DataFrame) -> DataFrame:
    """Count the keys added and removed per library and sync, with a running item total."""
    transitions = _build_item_transitions(history).select(
        LIBRARY, "version_to", "present", "present_before"
    )
    syncs = (
        union_all([transitions, history.select(LIBRARY, "version_to", "synced")])
        .groupBy(LIBRARY, "version_to")
        .agg(
            F.max("synced").alias("synced"),
            expr("count_if(present AND present_before IS NOT true) AS added"),
            expr("count_if(NOT present AND present_before) AS removed"),
        )
    )
    net_change = expr("added - removed")
    running_totals = _with_preceding_by_version(
        materialize(syncs), [LIBRARY], "sum", net_change
    )
    return running_totals.withColumn("items_after", col("before") + net_change).drop(
        "before"
    )


def find_version_chain_breaks(history: DataFrame, libraries: DataFrame) -> DataFrame:
    """Find gaps and overlaps in version ranges, and cursors not at the highest synced version."""
    order_by = ["version_from", "version_to"]
    ranges = with_preceding_aggregate(
        history.select(LIBRARY, *order_by).distinct(),
        by=[LIBRARY],
        order=order_by,
        block=version_block("version_from"),
        kind="max",
        value=col("version_to"),
        name="reached",
    )
    range_checks = ranges.selectExpr(
        LIBRARY,
        "IF(version_from > coalesce(reached, 0), 'gap', 'overlap') AS problem",
        "coalesce(reached, 0) AS expected_version",
        "version_from AS found_version",
        "version_to",
    )
    max_versions = history.groupBy(LIBRARY).agg(F.max("version_to").alias("reached"))
    cursor_checks = max_versions.join(libraries, LIBRARY, "full").selectExpr(
        LIBRARY,
        "'cursor' AS problem",
        "coalesce(reached, 0) AS expected_version",
        "coalesce(cursor_version, 0) AS found_version",
    )
    return union_all([range_checks, cursor_checks]).where(
        "expected_version <> found_version"
    )


def find_store_mismatches(history: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile the store against the history, returning missing and unexpected items."""
    return (
        union_all([explode_key_events(history), items.select(*_ITEM)])
        .groupBy(*_ITEM)
        .agg(
            expr("max(version_to) FILTER (WHERE action = 'modified') AS last_modified"),
            expr("max(version_to) FILTER (WHERE action = 'deleted') AS last_deleted"),
            expr("any(action IS NULL) AS stored"),
        )
        .selectExpr(
            *_ITEM, f"{_STORE_PROBLEM_EXPR} AS problem", "last_modified", "last_deleted"
        )
        .where("problem IS NOT NULL")
    )


def _build_item_transitions(history: DataFrame) -> DataFrame:
    """Return one row per item and sync that lists it, with its presence before and after.

    A sync applies deletes before modifications. ``present_before`` is null on an item's first row.
    """
    item_syncs = (
        explode_key_events(history)
        .groupBy(*_ITEM, "version_to")
        .agg(
            expr("any(action = 'modified') AS present"),
            expr("any(action = 'deleted') AS was_deleted"),
            F.min("synced").alias("first_synced"),
            F.max("synced").alias("last_synced"),
        )
    )
    with_previous = _with_preceding_by_version(
        item_syncs, _ITEM, "max", struct("version_to", "present")
    )
    return with_previous.withColumn("present_before", col("before.present"))


def _with_preceding_by_version(
    df: DataFrame, partition_by: list[str], agg_name: str, value: Column
) -> DataFrame:
    block = version_block("version_to")
    return with_preceding_aggregate(
        df, partition_by, ["version_to"], block, agg_name, value, "before"
    )
