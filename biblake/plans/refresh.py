"""Build a sync's change feed and refresh the views for the affected libraries."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from biblake.concurrency import run_concurrently
from biblake.functions.items import is_active_child, is_work
from biblake.operators.changes import diff_by_key, keep_keys, union_all
from biblake.operators.sieves import BitmapFilter
from biblake.plans import views
from biblake.plans.settings import Settings
from biblake.plans.sync import SyncRun
from biblake.schemas import LIBRARY
from biblake.sources.scratch import cached, materialize
from biblake.sources.store import Draft, Snapshot
from biblake.sources.tables import State

# The collection names and paths that the item views were last built from.
PLACEMENTS_TABLE = "published_placements"

_ITEM_VIEW_BUILDERS = {
    views.ITEM_VIEW: views.item_rows,
    views.BUNDLED_VIEW: views.bundled_rows,
}

_CHANGE_KIND_EXPR = """
    CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END
"""


def build_change_feed(run: SyncRun) -> DataFrame:
    """Return each changed item with its changed columns and ``new_row``, excluding no-op updates."""
    new_items = run.changed_items()
    # Union with an empty DataFrame so the old rows get any columns added by the run.
    old_items = union_all([new_items.limit(0), run.replaced_items()])
    diff_exprs = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in sorted(new_items.drop("item_key").columns)
    )
    changed_columns_expr = (
        f"IF(change_kind = 'update', array_compact(array({diff_exprs})), array())"
    )
    return diff_by_key(old_items, new_items, ["item_key"]).selectExpr(
        "item_key",
        f"coalesce(new.{LIBRARY}, old.{LIBRARY}) AS {LIBRARY}",
        f"{_CHANGE_KIND_EXPR} AS change_kind",
        f"{changed_columns_expr} AS changed_columns",
        "new AS new_row",
    )


def ensure_views(
    snapshot: Snapshot, settings: Settings, view_names: Collection[str] = views.VIEWS
) -> Snapshot:
    """Fully rebuild the given views unless this snapshot's commit recorded them as up to date."""
    if snapshot.notes.get("views") == _build_view_signature(
        snapshot, settings, view_names
    ):
        return snapshot
    return commit_with_views(snapshot.next_draft(), None, settings, view_names)


def commit_with_views(
    draft: Draft,
    run: SyncRun | None,
    settings: Settings,
    view_names: Collection[str] = views.VIEWS,
) -> Snapshot:
    """Commit the state that ``run`` staged in ``draft``, together with the views derived from it.

    If the previous commit has the same view signature, only the affected libraries are rebuilt.
    Otherwise, such as after a schema or settings change, or on a reset, all libraries are rebuilt.
    """
    signature = _build_view_signature(draft, settings, view_names)
    state = State(draft)
    signature_matches = (
        draft.store.snapshot(draft.number - 1).notes.get("views") == signature
    )
    is_incremental = run is not None and signature_matches and not settings.reset

    def stage_view(name: str, rows: DataFrame, affected: DataFrame | None) -> None:
        if affected is not None:
            draft.patch(name, rows, affected)
        elif name in _ITEM_VIEW_BUILDERS:
            draft.overwrite(
                name, rows, **views.bloom_filter_options(rows, settings.lookup_columns)
            )
        else:
            draft.overwrite(name, rows)

    def stage_item_views() -> None:
        old_placements = draft.read(PLACEMENTS_TABLE) if is_incremental else None
        placements = draft.overwrite(
            PLACEMENTS_TABLE, views.build_placements(state.collections)
        )
        affected = None
        if is_incremental:
            affected = materialize(
                find_affected_libraries(run, state, old_placements, placements)
            )
        placed_works = views.build_placed_works(
            state, placements, settings.delimiter, affected
        )
        # The bundled view on its own reads these rows only once, so it needs no cache.
        with cached(placed_works) if views.ITEM_VIEW in view_names else nullcontext():
            item_views = {
                name: build(placed_works)
                for name, build in _ITEM_VIEW_BUILDERS.items()
                if name in view_names
            }
            run_concurrently(
                draft.spark,
                *(partial(stage_view, *view, affected) for view in item_views.items()),
            )

    def stage_activity() -> None:
        history, affected = state.history, None
        if is_incremental:
            # A library's name changes only on commit, so the committed set also covers renames.
            committed = run.decision.committed.select(LIBRARY)
            affected = materialize(
                run.lost(run.before.history).union(committed).distinct()
            )
            history = keep_keys(history, affected, [LIBRARY])
        stage_view(
            views.ACTIVITY_VIEW,
            views.build_activity_view(history, state.libraries),
            affected,
        )

    tasks = [
        stage_item_views,
        *([stage_activity] if views.ACTIVITY_VIEW in view_names else []),
    ]
    run_concurrently(draft.spark, *tasks)
    return draft.commit(views=signature)


def find_affected_libraries(
    run: SyncRun, after: State, old_placements: DataFrame, new_placements: DataFrame
) -> DataFrame:
    """Return the libraries whose view rows may have changed in the run.

    Notes and collections are joined by key alone, so a library can be affected without having a
    pull. Works that the run did not modify are identical in both states and are read from the
    previous one.
    """
    renamed_libraries = diff_by_key(
        run.before.libraries, after.libraries.select(LIBRARY, "library_name"), [LIBRARY]
    )
    item_changes = materialize(
        union_all([run.replaced_items(), run.decision.edits.where("NOT removed")])
        .select(
            when(is_work(), col(LIBRARY)).alias(LIBRARY),
            when(is_active_child("note"), col("parent_item")).alias("item_key"),
            is_work().alias("is_work"),
        )
        .distinct()
    )
    directly_affected = materialize(
        renamed_libraries.select(LIBRARY).union(
            item_changes.where("is_work").select(LIBRARY)
        )
    )
    changed_placements = (
        old_placements.withColumn("change", lit(-1))
        .unionByName(new_placements.withColumn("change", lit(1)))
        .groupBy(*new_placements.columns)
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )
    works = run.before.items.where(is_work())
    remaining_libraries = materialize(
        works.select(LIBRARY).distinct().subtract(directly_affected)
    )
    works = BitmapFilter(remaining_libraries, [LIBRARY]).candidates(works)
    memberships = works.select(LIBRARY, explode("collections").alias("collection_key"))
    affected_dfs = [
        directly_affected,
        works.join(item_changes, "item_key", "left_semi"),
        keep_keys(memberships, changed_placements, ["collection_key"]),
    ]
    return union_all(df.select(LIBRARY) for df in affected_dfs).distinct()


def _build_view_signature(
    snapshot: Snapshot, settings: Settings, view_names: Collection[str]
) -> str:
    """Serialize every input that determines the views' contents, other than the state's rows."""
    item_schema = snapshot.tables["stored_items"].schema.replace("`", "")
    return repr(
        (
            sorted(view_names),
            settings.delimiter,
            sorted(settings.lookup_columns),
            item_schema,
        )
    )
