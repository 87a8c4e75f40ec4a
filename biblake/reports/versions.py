"""Item version history (SCD Type 2), with validity intervals expressed in library versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, every, isnull, lit, struct

from biblake.functions.payloads import parse_valid_records
from biblake.functions.text import version_number
from biblake.operators.changes import get_latest_rows
from biblake.operators.windows import version_block, with_preceding_aggregate
from biblake.plans.listings import get_deleted_items
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

_ITEM = [LIBRARY, "item_key"]


def build_version_intervals(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each item version and payload, valid from that version to the next update or delete."""
    parsed = parse_valid_records(records, "struct<itemType: string>").selectExpr(
        *_ITEM,
        "item_version AS version",
        "record_id",
        "nullif(body.itemType, '') AS item_type",
        "payload",
    )
    versions = materialize(get_latest_rows(parsed, [*_ITEM, "version"], ["record_id"]))
    deletions = get_deleted_items(listings).select(
        *_ITEM, version_number("last_modified_version").alias("version"), lit(True)
    )
    events = versions.selectExpr(*_ITEM, "version", "false AS is_deletion").union(
        deletions
    )
    is_deletion_only = every("is_deletion").alias("is_deletion")
    deduplicated_events = (
        events.dropna().groupBy(*_ITEM, "version").agg(is_deletion_only)
    )
    events_with_next = with_preceding_aggregate(
        deduplicated_events,
        by=_ITEM,
        order=[desc("version")],
        block=-version_block("version"),
        kind="min",
        value=struct("version", "is_deletion"),
        name="next",
    )
    return versions.join(events_with_next, [*_ITEM, "version"]).selectExpr(
        *_ITEM,
        "version AS valid_from",
        "next.version AS valid_to",
        "CASE next.is_deletion WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by",
        "record_id",
        "item_type",
        "payload",
    )


def as_of(intervals: DataFrame, library: str, version: int) -> DataFrame:
    """Return a library's item versions as of the given library version."""
    has_started = col("valid_from") <= version
    has_not_ended = isnull("valid_to") | (col("valid_to") > version)
    return intervals.where((col(LIBRARY) == library) & has_started & has_not_ended)
