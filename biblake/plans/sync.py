"""Sync all libraries in one run, committing or rolling back each library atomically.

Libraries are processed by key rather than in a loop, so the number of Spark jobs does not depend
on the number of libraries. Wide rows are processed only to parse and write the changed ones: as a
patch for small changes, or as part of a full table rewrite otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from biblake.concurrency import run_concurrently
from biblake.functions.items import get_field_columns
from biblake.functions.text import version_number
from biblake.operators.changes import get_latest_rows, union_all
from biblake.operators.joins import skew_join
from biblake.operators.sieves import BitmapFilter
from biblake.plans import changeset
from biblake.plans.changeset import ITEM_ORDER_COLUMNS, PULLED_ITEM_KEY_COLUMNS
from biblake.plans.edits import PullEvaluation, evaluate_pulls, build_pull_steps
from biblake.plans.listings import select_items_to_sync
from biblake.plans.pulls import (
    with_consistency_check,
    get_known_libraries,
    get_latest_pulls,
    assign_next_actions,
    plan_sync,
    materialize_and_filter_records,
)
from biblake.plans.settings import Settings
from biblake.plans.trash import build_soft_deleted_rows
from biblake.schemas import LIBRARY
from biblake.sources.fields import Field, resolve_fields, read_fields
from biblake.sources.scratch import ZSTD_OPTIONS, materialize
from biblake.sources.store import Draft
from biblake.sources.tables import LandedTables, State, clear_state

OUTCOMES_TABLE = "sync_outcomes"

# Rewrite the table when a run edits more than this fraction of the items. A patch that large
# would force every reader to shuffle the whole table.
MAX_PATCH_SHARE = 0.05


@dataclass(frozen=True)
class SyncRun:
    """The result of evaluating a sync. State is unchanged until it is staged and committed.

    Attributes:
        landed: The landed API responses read by the sync.
        before: The state before the sync.
        listed: The keys listed by the candidate pulls.
        taken: The listed item keys eligible for upsert; includes ``turn`` when a limit is set.
        fetched: One item row per parseable record in the candidate pulls.
        decision: The committed pulls and the resulting item edits.
    """

    landed: LandedTables
    before: State
    listed: DataFrame
    taken: DataFrame
    fetched: DataFrame
    decision: PullEvaluation

    def replaced_items(self) -> DataFrame:
        """Return the stored rows that the run deletes or replaces."""
        candidates = BitmapFilter(self.decision.edits, ["item_key"]).candidates(
            self.before.items
        )
        return candidates.join(self.decision.edits, "item_key", "left_semi")

    def changed_items(self) -> DataFrame:
        """Return the rows that the run upserts or soft-deletes, with their new values."""
        soft_deletes = self.decision.edits.where("NOT removed AND pull_id IS NULL")
        upserted = self._upserted_items()
        trashed = build_soft_deleted_rows(self.before.items, soft_deletes)
        return union_all([upserted, trashed]).select(*upserted.columns)

    def all_items(self) -> DataFrame:
        """Return the full item table with the run's edits applied."""
        items = self.before.items
        edits = self.decision.edits
        edit_filter = BitmapFilter(edits, ["item_key"])
        upserted = self._upserted_items()
        trash_flags = edits.selectExpr(
            "item_key", "NOT removed AND pull_id IS NULL AS _trashed"
        )
        retained = (
            edit_filter.candidates(items)
            .join(trash_flags, "item_key", "left")
            .where("_trashed IS NOT false")
            .withColumn("deleted", coalesce("_trashed", "deleted"))
        )
        return union_all([edit_filter.others(items), retained, upserted]).select(
            *upserted.columns
        )

    def lost(self, table: DataFrame) -> DataFrame:
        """Return the libraries in ``table`` that are no longer accessible to any account."""
        accessible = self.decision.outcomes.where("outcome <> 'purge'")
        return table.select(LIBRARY).distinct().join(accessible, LIBRARY, "left_anti")

    def stage(self, draft: Draft) -> None:
        """Write the sync outcomes and the changes to the four state tables into ``draft``."""
        outcomes, committed, edits = self.decision

        def stage_items() -> None:
            if edits.count() > MAX_PATCH_SHARE * self.before.items.count():
                options = draft.tables["stored_items"].options
                draft.overwrite("stored_items", self.all_items(), **options)
            else:
                draft.patch(
                    "stored_items", self.changed_items(), edits.select("item_key")
                )

        def stage_collections() -> None:
            latest_pulls = get_latest_rows(committed, [LIBRARY], ["commits"])
            rows = changeset.get_pulled_collections(
                self.landed.collections, latest_pulls, self.listed
            )
            replaced_libraries = self.lost(self.before.collections).union(
                committed.select(LIBRARY)
            )
            draft.patch("stored_collections", rows, replaced_libraries)

        def stage_history() -> None:
            rows = changeset.build_history_rows(committed, self.listed)
            draft.patch("stored_history", rows, self.lost(self.before.history))

        def stage_libraries() -> None:
            cursors = outcomes.where(
                "outcome <> 'purge' AND cursor_version IS NOT NULL"
            )
            draft.overwrite(
                "stored_libraries", cursors.select(*self.before.libraries.columns)
            )
            outcome_columns = (
                LIBRARY,
                "outcome",
                "commits",
                "cursor_version",
                "pull_id",
                "failures",
            )
            draft.overwrite(OUTCOMES_TABLE, outcomes.select(*outcome_columns))

        run_concurrently(
            draft.spark, stage_items, stage_collections, stage_history, stage_libraries
        )

    def _upserted_items(self) -> DataFrame:
        """Return the fetched rows to upsert. Only duplicates and changed flags require a join."""
        columns = [*PULLED_ITEM_KEY_COLUMNS, LIBRARY, "deleted"]
        upserts = self.decision.edits.where(
            "NOT removed AND pull_id IS NOT NULL"
        ).select(*columns)
        rows = BitmapFilter(upserts, PULLED_ITEM_KEY_COLUMNS).candidates(self.fetched)
        conflict_filter = BitmapFilter(
            materialize(rows.select(*columns).exceptAll(upserts)),
            PULLED_ITEM_KEY_COLUMNS,
        )
        resolved = changeset.get_latest_items(
            conflict_filter.candidates(rows), conflict_filter.candidates(upserts)
        )
        return (
            conflict_filter.others(rows)
            .unionByName(resolved)
            .drop("pull_id", *ITEM_ORDER_COLUMNS)
        )


def stage_sync(
    draft: Draft, landed: LandedTables, settings: Settings = Settings()
) -> SyncRun:
    """Stage a sync in ``draft``. Committing the draft updates all four state tables atomically."""
    if settings.reset:
        clear_state(draft)
    run = evaluate_sync(landed, State(draft), settings)
    run.stage(draft)
    return run


def evaluate_sync(
    landed: LandedTables, state: State, settings: Settings = Settings()
) -> SyncRun:
    """Compute the changes a sync would make to ``state`` without applying them."""
    if settings.catch_up:
        libraries = materialize(get_known_libraries(landed, state.libraries))
        backlog, landed = materialize_and_filter_records(
            landed, _get_pending_pulls(get_latest_pulls(landed), libraries)
        )
        pending_pulls = materialize(with_consistency_check(backlog, landed))
        actions = materialize(assign_next_actions(libraries, pending_pulls))
        candidate_pulls = pending_pulls.where("consistent AND head <> since_version")
    else:
        apply_condition = "action = 'apply'"
        actions, landed = materialize_and_filter_records(
            landed, plan_sync(landed, state.libraries), apply_condition
        )
        pending_pulls, candidate_pulls = None, actions.where(apply_condition)

    def resolve_target_fields() -> list[Field]:
        # An initial sync, like a reset, derives its schema from the API's field list.
        widen = settings.widen or state.libraries.isEmpty()
        return resolve_fields(
            get_field_columns(state.items), read_fields(landed.fields), widen
        )

    def fetch_items() -> DataFrame:
        rows = changeset.parse_pulled_items(
            landed.items, candidate_pulls, resolve_target_fields()
        )
        return materialize(rows, **ZSTD_OPTIONS)

    fetched_items, listed_keys = run_concurrently(
        actions.sparkSession,
        fetch_items,
        lambda: materialize(
            changeset.get_pulled_keys(
                landed.listings, candidate_pulls, settings.limit > 0
            )
        ),
    )
    selected_keys = select_items_to_sync(listed_keys, settings.limit)
    steps = build_pull_steps(
        changeset.get_latest_items(
            fetched_items, selected_keys.select(*PULLED_ITEM_KEY_COLUMNS, LIBRARY)
        ),
        listed_keys,
    )
    evaluation = evaluate_pulls(
        state.items, actions, materialize(steps, **ZSTD_OPTIONS), pending_pulls
    )
    return SyncRun(landed, state, listed_keys, selected_keys, fetched_items, evaluation)


def _get_pending_pulls(pulls: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return pulls reachable from an accessible library's cursor or from a lower, rewound head."""
    cursors = libraries.where("current_name IS NOT NULL").select(
        LIBRARY, "cursor_version"
    )
    head = version_number("head_version")
    rewinding_pulls = pulls.where(head < col("since_version"))
    min_heads = rewinding_pulls.groupBy(LIBRARY).agg(F.min(head).alias("lowest"))
    start_versions = cursors.join(min_heads, LIBRARY, "left")
    is_reachable = "since_version >= least(zeroifnull(cursor_version), lowest)"
    return (
        skew_join(pulls, start_versions, LIBRARY)
        .where(is_reachable)
        .select(*pulls.columns)
    )
