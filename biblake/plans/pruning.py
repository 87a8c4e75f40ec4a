"""Prune the landing tables, retaining only the pulls that a sync or reset may still need."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from biblake.concurrency import run_concurrently
from biblake.operators.changes import delete_keys, keep_keys, union_all
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.schemas import LIBRARY, RECORD_SCHEMAS
from biblake.sources.store import Draft, Snapshot

ARCHIVE_PREFIX = "archived_"

_RETENTION_STATUS_EXPR = """
    CASE WHEN outcome IS NULL OR outcome = 'purge' THEN 'purged'
         WHEN pull_id < newest THEN 'superseded'
         WHEN since_version <> 0 AND since_version < zeroifnull(cursor_version) THEN 'passed'
         ELSE 'kept' END
"""


def classify_pull_retention(pulls: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Assign each pull a retention status (``fate``) based on the sync outcomes.

    A pull is ``purged`` with its library, ``superseded`` by a later attempt from the same version,
    or ``passed`` if it is behind the cursor. All others are ``kept``, including the pull that a
    reset would load.
    """
    attempts = with_group_aggregates(
        pulls, [LIBRARY, "since_version"], F.max("pull_id").alias("newest")
    )
    libraries = outcomes.select(LIBRARY, "outcome", "cursor_version")
    pulls_with_outcomes = skew_join(attempts, libraries, LIBRARY, "left")
    return pulls_with_outcomes.selectExpr(
        "pull_id", LIBRARY, f"{_RETENTION_STATUS_EXPR} AS fate"
    )


def stage_pruned_tables(draft: Draft, landed: Snapshot, retention: DataFrame) -> None:
    """Stage the retained pulls and records, and archive the ``superseded`` and ``passed`` ones.

    Purged pulls are dropped without archiving. Records with no matching pull are retained because
    the pull may arrive late.
    """
    pulls_to_remove = retention.where("fate <> 'kept'").select("pull_id", "fate")
    pulls_to_archive = pulls_to_remove.where("fate <> 'purged'")

    def stage_table(name: str) -> None:
        rows = landed.read(name)
        draft.overwrite(name, delete_keys(rows, pulls_to_remove, ["pull_id"]))
        draft.declare(ARCHIVE_PREFIX + name, landed.tables[name].schema)
        draft.patch(
            ARCHIVE_PREFIX + name,
            keep_keys(rows, pulls_to_archive, ["pull_id"]),
            retention[["pull_id"]],
        )

    run_concurrently(
        draft.spark,
        *(partial(stage_table, name) for name in ("api_pulls", *RECORD_SCHEMAS)),
    )


def with_record_counts(retention: DataFrame, pruned: Snapshot) -> DataFrame:
    """Add each pull's distinct record counts in the pruned tables and in the archive."""
    records = union_all(
        pruned.read(prefix + name)
        .select("pull_id", "record_id")
        .withColumns({"source": lit(name), "archived": lit(bool(prefix))})
        for prefix in ("", ARCHIVE_PREFIX)
        for name in RECORD_SCHEMAS
    )
    counts = (
        records.distinct()
        .groupBy("pull_id")
        .agg(
            expr("count_if(NOT archived) AS kept_records"),
            expr("count_if(archived) AS archived_records"),
        )
    )
    return retention.join(counts, "pull_id", "left").fillna(0, counts.columns[1:])
