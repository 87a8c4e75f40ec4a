"""Determine which libraries commit and resolve the change for each item key, on narrow rows only.

An item *summary* holds the five columns needed for constraint checks and cascading soft deletes.
A *step* is a pull's proposed change to a key: a new summary or a ``removed`` tombstone. An *edit*
is a committed step that has not been superseded; an edit without a ``pull_id`` is a stored row
that was purged or soft-deleted.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from biblake.operators.changes import (
    delete_keys,
    keep_keys,
    get_latest_rows,
    replace_keys,
    union_all,
)
from biblake.operators.sieves import BitmapFilter
from biblake.plans.constraints import find_rollback_reasons
from biblake.plans.listings import filter_keys_by_kind
from biblake.plans.pulls import assign_next_actions
from biblake.plans.trash import find_cascaded_deletes
from biblake.schemas import LIBRARY
from biblake.sources.scratch import ZSTD_OPTIONS, materialize, materialize_with_metric

log = logging.getLogger(__name__)

_SUMMARY_COLUMNS = ("item_key", LIBRARY, "parent_item", "item_type", "deleted")

# A library that has applied its entire backlog is reported as committed rather than as a no-op.
_OUTCOME_EXPR = """
    CASE WHEN failures IS NOT NULL THEN 'rolled_back'
         WHEN commits > 0 AND action <> 'retry_later' THEN 'committed'
         ELSE action END
"""


class PullEvaluation(NamedTuple):
    """The result of evaluating pulls.

    Attributes:
        outcomes: Each library's ``outcome``, ``commits``, ``failures``, new name and new cursor.
        committed: The pulls that were committed.
        edits: One edit per affected item key.
    """

    outcomes: DataFrame
    committed: DataFrame
    edits: DataFrame


def build_pull_steps(fetched_items: DataFrame, listed_keys: DataFrame) -> DataFrame:
    """Build upsert steps from fetched items and tombstone steps from listed deletions."""
    deleted_keys = filter_keys_by_kind(listed_keys, "deleted_item", "item_key")
    tombstones = deleted_keys.selectExpr(
        "item_key", LIBRARY, "pull_id", "true AS removed"
    )
    return union_all(
        [
            fetched_items.selectExpr(*_SUMMARY_COLUMNS, "pull_id", "false AS removed"),
            tombstones,
        ]
    )


def evaluate_pulls(
    items: DataFrame,
    actions: DataFrame,
    steps: DataFrame,
    later_pulls: DataFrame | None = None,
) -> PullEvaluation:
    """Evaluate the pulls in ``actions``, then iterate over any ``later_pulls`` that continue them.

    Each pull is committed at most once, so the loop terminates even if a pull chain has a cycle.
    Later passes shuffle only the rows for the libraries they evaluate and the keys they change.
    """
    summaries = items.selectExpr(
        *_SUMMARY_COLUMNS, "bigint(NULL) AS pull_id", "false AS removed"
    )
    purged = delete_keys(summaries, actions.where("action <> 'purge'"), [LIBRARY])
    pending_edits = purged.withColumn("removed", lit(True))
    committed, generations = [], []
    while True:
        batch_summaries, batch_steps = summaries, steps
        if committed:
            pulls_to_apply = actions.where("action = 'apply'")
            batch_summaries = BitmapFilter(pulls_to_apply, [LIBRARY]).candidates(
                summaries
            )
            batch_steps = BitmapFilter(pulls_to_apply, ["pull_id"]).candidates(steps)
        outcomes, advanced_count = _evaluate_pull_batch(
            actions, batch_summaries, batch_steps
        )
        committed.append(outcomes.where("advances"))
        log.info("pass %d: %d libraries advance", len(committed), advanced_count)
        if not advanced_count:
            break
        edits = _resolve_latest_edits(
            pending_edits, keep_keys(batch_steps, committed[-1], ["pull_id"])
        )
        generations.append(edits)
        key_filter = BitmapFilter(edits, ["item_key"])
        summaries = key_filter.others(summaries).unionByName(
            _apply_edits(key_filter.candidates(summaries), edits)
        )
        summaries = materialize(summaries, **ZSTD_OPTIONS)
        pending_edits = find_cascaded_deletes(
            summaries, edits if len(committed) > 1 else None
        ).drop("distance")
        if later_pulls is None:
            break
        remaining_pulls = later_pulls.join(
            union_all(committed).select("pull_id"), "pull_id", "left_anti"
        )
        actions = materialize(assign_next_actions(outcomes, remaining_pulls))
    return PullEvaluation(
        outcomes,
        union_all(committed),
        _resolve_latest_edits(*generations, pending_edits),
    )


def _apply_edits(
    summaries: DataFrame, edits: DataFrame, *scope_columns: str
) -> DataFrame:
    return replace_keys(
        summaries, edits, edits.where("NOT removed"), [*scope_columns, "item_key"]
    )


def _evaluate_pull_batch(
    actions: DataFrame, summaries: DataFrame, steps: DataFrame
) -> tuple[DataFrame, int]:
    """Validate each pull against its library's rows; return the outcomes and how many advance."""
    pulls_to_apply = actions.where("action = 'apply'")
    library_rows = keep_keys(summaries, pulls_to_apply, [LIBRARY])
    proposed_rows = _apply_edits(
        library_rows, keep_keys(steps, pulls_to_apply, ["pull_id"]), LIBRARY
    )
    progress_columns = {
        "library_name": expr("IF(advances, current_name, library_name)"),
        "cursor_version": expr("IF(advances, head, cursor_version)"),
        "commits": expr("commits + int(advances)"),
    }
    outcomes = (
        actions.join(find_rollback_reasons(proposed_rows), LIBRARY, "left")
        .withColumn("advances", expr("action = 'apply' AND failures IS NULL"))
        .withColumns(progress_columns)
        .withColumn("outcome", expr(_OUTCOME_EXPR))
    )
    return materialize_with_metric(outcomes, count_if("advances"))


def _resolve_latest_edits(*generations: DataFrame) -> DataFrame:
    """Deduplicate edits by item key, keeping the one from the latest generation.

    Item keys are unique across libraries: within a generation, deletions are applied before
    upserts, and the latest pull takes precedence.
    """
    candidates = union_all(
        edits.withColumn("generation", lit(index))
        for index, edits in enumerate(generations)
    )
    order_by = ["generation", ~col("removed"), "pull_id", "deleted"]
    return materialize(
        get_latest_rows(candidates, ["item_key"], order_by).drop("generation")
    )
