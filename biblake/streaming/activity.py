"""Streaming jobs that track library activity: the activity log and edit sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    sequence,
    to_date,
    when,
)

from biblake.functions.payloads import parse_valid_records
from biblake.functions.times import MICROS_PER_SECOND, api_time, epoch_micros
from biblake.operators.changes import keep_keys, union_all
from biblake.operators.joins import skew_join
from biblake.plans.views import explode_key_events
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize
from biblake.sources.store import Draft
from biblake.sources.tables import read_state
from biblake.streaming.job import StreamJob
from biblake.sources.memory import filter_to_batch_range, find_new_rows

SESSION_GAP_SECONDS = 30 * 60


class ActivityLog(StreamJob):
    """Append one row per key modified or deleted by a sync, as history rows arrive."""

    table = "activity"

    def prepare(self, draft: Draft) -> None:
        draft.declare(
            self.table,
            f"{LIBRARY} string, synced timestamp_ntz, version_from int, version_to int, "
            "action string, item_key string, library_name string, sync_day date",
        )

    def events(self) -> DataFrame:
        return explode_key_events(self.source("stored_history")).withColumn(
            "sync_day", to_date("synced")
        )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        library_names = read_state(self.spark, self.data_dir).libraries.drop(
            "cursor_version"
        )
        new_events = find_new_rows(draft, self.table, batch, "sync_day")
        draft.append(self.table, skew_join(new_events, library_names, LIBRARY, "left"))


class EditSessions(StreamJob):
    """Sessionize each library's edits; a gap of more than 30 minutes ends a session.

    Time is divided into slots the length of the session gap, so all edits in a slot share a
    session. Sessions are built from slots rather than individual edits, as the number of slots per
    library is bounded by elapsed time. A batch rewrites only the sessions it extends or merges.
    """

    table = "edit_sessions"

    def prepare(self, draft: Draft) -> None:
        draft.declare(
            self.table,
            f"{LIBRARY} string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "edits bigint, distinct_items bigint",
            bucket_by=LIBRARY,
        )
        edits_schema = (
            f"{LIBRARY} string, item_key string, edited_at timestamp_ntz, slot bigint"
        )
        draft.declare("edits", edits_schema, bucket_by=LIBRARY)

    def events(self) -> DataFrame:
        records = parse_valid_records(
            self.source("api_items"), "struct<dateModified: string>"
        )
        edited_at = api_time("body.dateModified").alias("edited_at")
        edits = records.select(LIBRARY, "item_key", edited_at)
        return edits.where("edited_at IS NOT NULL").withColumn(
            "slot", _time_slot("edited_at")
        )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        new_edits = draft.append("edits", find_new_rows(draft, "edits", batch, "slot"))
        new_intervals = new_edits.groupBy(LIBRARY, "slot").agg(
            F.min("edited_at").alias("start"), F.max("edited_at").alias("end")
        )
        existing_sessions = keep_keys(
            draft.read_near(self.table, new_edits),
            new_edits.select(LIBRARY).distinct(),
            [LIBRARY],
        ).selectExpr(LIBRARY, "session_start AS start", "session_end AS end")
        intervals = materialize(
            _find_changed_sessions(union_all([new_intervals, existing_sessions]))
        )

        session_cols = [LIBRARY, "session_start", "session_end"]
        slot_col = explode(sequence(_time_slot("start"), _time_slot("end"))).alias(
            "slot"
        )
        slots = intervals.select(*session_cols, slot_col)
        edits = filter_to_batch_range(
            draft.read_near("edits", new_edits), slots, "slot"
        )
        sessions = (
            skew_join(edits, slots.distinct(), [LIBRARY, "slot"])
            .groupBy(*session_cols)
            .agg(
                count("*").alias("edits"),
                count_distinct("item_key").alias("distinct_items"),
            )
        )
        delete_keys = intervals.where("slot IS NULL").selectExpr(
            LIBRARY, "start AS session_start"
        )
        draft.patch(self.table, sessions, delete_keys)


def _time_slot(timestamp_col: str) -> Column:
    return floor(
        epoch_micros(col(timestamp_col)) / (SESSION_GAP_SECONDS * MICROS_PER_SECOND)
    )


def _find_changed_sessions(intervals: DataFrame) -> DataFrame:
    """Assign intervals to sessions and keep sessions with a new interval (non-null ``slot``)."""
    library_window = Window.partitionBy(LIBRARY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        library_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = expr(
        f"start > reached + INTERVAL {SESSION_GAP_SECONDS} SECONDS OR reached IS NULL"
    )
    session_window = Window.partitionBy(LIBRARY, "session_start")
    return (
        intervals.withColumn("reached", prev_max_end)
        .withColumn(
            "session_start",
            F.max(when(is_session_start, col("start"))).over(library_window),
        )
        .withColumn("session_end", F.max("end").over(session_window))
        .withColumn("fresh_spans", count("slot").over(session_window))
        .where("fresh_spans > 0")
    )
