"""Entry points that run each streaming job over all available files in a data directory.

Each job stores its tables and checkpoint at ``output``, which defaults to a new directory under
the shared checkpoint directory. Rerunning with the same ``output`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblake.streaming.activity import ActivityLog, EditSessions
from biblake.streaming.monitors import FetchLag, HourlyFetches, VersionGuard
from biblake.streaming.state import CollectionReplace, ItemMerge, TagCounts


def stream_item_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge item upserts and deletions into the item table."""
    return ItemMerge(spark, data_dir, output).catch_up()


def stream_collection_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace a library's rows in the collection table when a newer pull arrives."""
    return CollectionReplace(spark, data_dir, output).catch_up()


def stream_tag_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each library's manual tag counts as items are retagged, trashed or restored."""
    return TagCounts(spark, data_dir, output).catch_up()


def stream_version_guard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect inconsistent pulls and track each library's latest consistently fetched version."""
    return VersionGuard(spark, data_dir, output).catch_up()


def stream_hourly_fetches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor item feed volume and malformed payloads per library and hour."""
    return HourlyFetches(spark, data_dir, output).catch_up()


def stream_fetch_lag(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report how many items in each pull were fetched within ten minutes of being listed."""
    return FetchLag(spark, data_dir, output).catch_up()


def stream_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append to the activity log as history rows arrive, instead of rebuilding it."""
    return ActivityLog(spark, data_dir, output).catch_up().drop("sync_day")


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each library's edits as the edited items arrive."""
    return EditSessions(spark, data_dir, output).catch_up()
