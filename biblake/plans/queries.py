"""Job entry points for running the sync and its individual steps on a data directory.

Each job takes a Spark session and a read-only ``data_dir``. Jobs that write use the store at
``output``, which defaults to a new store in the shared checkpoint directory. A new store is
initialized from the ``stored_*`` tables in ``data_dir``; an existing one resumes from its last
commit.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from biblake.concurrency import run_concurrently
from biblake.operators.changes import union_all
from biblake.operators.joins import skew_join
from biblake.plans import (
    access,
    changeset,
    constraints,
    listings,
    normalize,
    pruning,
    pulls,
    refresh,
    trash,
    views,
    widen,
)
from biblake.plans.settings import Settings
from biblake.plans.summary import (
    count_snapshot_rows,
    count_rows_by_library,
    with_row_counts,
)
from biblake.plans.sync import SyncRun, evaluate_sync, stage_sync
from biblake.schemas import (
    DELETION_LISTS,
    FIELD_COLUMNS,
    ITEM_STRUCTURE,
    LANDED_SCHEMAS,
    LIBRARY,
)
from biblake.sources.fields import resolve_fields, read_fields
from biblake.sources.scratch import materialize
from biblake.sources.store import Snapshot, Store
from biblake.sources.tables import (
    LandedTables,
    State,
    register_external_tables,
    open_state,
    read_landed,
    read_state,
)


def sync_and_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Sync, refresh all three views in the same commit, and return the final row counts."""
    return count_snapshot_rows(_sync_with_views(spark, data_dir, output, settings))


def incremental_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each library's next pull and return the updated item table."""
    _, state = _run_sync(spark, data_dir, output, Settings())
    return state.items.select(*ITEM_STRUCTURE, *FIELD_COLUMNS)


def sync_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync and return each library's outcome, new cursor and row counts.

    Rollback reasons are recorded in the ``failures`` column of the store's outcome table.
    """
    run, state = _run_sync(spark, data_dir, output, Settings())
    return with_row_counts(
        run.decision.outcomes.select(LIBRARY, "outcome").join(
            state.libraries, LIBRARY, "left"
        ),
        item_rows=state.items,
        collection_rows=state.collections,
        history_rows=state.history,
    )


def sync_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next sync and report which libraries would be rolled back and why."""
    run = evaluate_sync(read_landed(spark, data_dir), read_state(spark, data_dir))
    return run.decision.outcomes.select(LIBRARY, "pull_id", inline("failures"))


def full_reset_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Discard state and views, reload every library from version 0, and return the new items."""
    snapshot = _sync_with_views(spark, data_dir, output, Settings(reset=True))
    return snapshot.read("stored_items").select(*ITEM_STRUCTURE, *FIELD_COLUMNS)


def first_sync_all_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full load with a column per API field, and profile those columns in items and views."""
    snapshot = _sync_with_views(spark, data_dir, output, Settings(reset=True))
    table_names = {
        "items": "stored_items",
        "item_rows": views.ITEM_VIEW,
        "bundled_rows": views.BUNDLED_VIEW,
    }
    tables = {label: snapshot.read(name) for label, name in table_names.items()}
    return widen.profile_fields(tables, read_fields(snapshot.read("api_fields")))


def sync_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate crash recovery: stage a sync without committing, rerun it, and return the history."""
    before = open_state(spark, data_dir, output)
    store = before.store
    stage_sync(before.next_draft(), read_landed(spark, data_dir))
    if store.snapshot().number != before.number:
        raise RuntimeError(
            f"{store.root} changed although the stopped sync never committed"
        )

    _, state = _run_sync(spark, data_dir, store.root, Settings())
    libraries = state.libraries.join(
        count_rows_by_library(item_rows=state.items), LIBRARY, "full"
    )
    return skew_join(state.history, libraries, LIBRARY, "left").selectExpr(
        LIBRARY,
        "synced",
        "version_from",
        "version_to",
        "coalesce(array_size(modified), 0L) AS modified_keys",
        "coalesce(array_size(deleted.items), 0L) AS deleted_keys",
        "cursor_version",
        "coalesce(item_rows, 0) AS item_rows",
    )


def sync_catch_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each library's full pull backlog; return the items with their library's progress."""
    run, state = _run_sync(spark, data_dir, output, Settings(catch_up=True))
    return skew_join(state.items, run.decision.outcomes, LIBRARY).select(
        "item_key",
        LIBRARY,
        "parent_item",
        "item_type",
        "deleted",
        "title",
        "tags",
        "collections",
        "cursor_version",
        "commits",
    )


def limited_sync(
    spark: SparkSession, data_dir: str, output: str | None = None, limit: int = 10
) -> DataFrame:
    """Sync at most ``limit`` changed items per library; report selected keys and skipped counts."""
    if limit < 1:
        raise ValueError("a limited sync needs a limit of at least 1")
    run, state = _run_sync(spark, data_dir, output, Settings(limit=limit))
    applied = with_row_counts(
        run.decision.outcomes.where("action = 'apply'"),
        listed_keys=listings.filter_keys_by_kind(run.listed, "item", "item_key"),
        item_rows=state.items,
    )
    ordered_keys = expr(
        "sort_array(collect_list(struct(turn, item_key))).item_key AS taken_keys"
    )
    return applied.join(
        run.taken.groupBy("pull_id").agg(ordered_keys), "pull_id", "left"
    ).selectExpr(
        LIBRARY,
        "outcome",
        "listed_keys",
        "coalesce(taken_keys, array()) AS taken_keys",
        f"greatest(listed_keys - {limit}, 0) AS skipped_keys",
        "cursor_version",
        "item_rows",
    )


def sync_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the next sync's inserts, updates and deletes without modifying the state."""
    before = open_state(spark, data_dir, output)
    run = evaluate_sync(read_landed(spark, data_dir), State(before))
    return before.store.publish("item_changes", refresh.build_change_feed(run)).drop(
        "new_row"
    )


def refresh_bundled_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delimiter: str = "crlf",
) -> DataFrame:
    """Sync and rebuild the bundled view for the affected libraries only."""
    before = open_state(spark, data_dir, output)
    view_names = {views.BUNDLED_VIEW, *(name for name in views.VIEWS if name in before)}
    after = _publish_and_sync(
        before, read_landed(spark, data_dir), Settings(delimiter=delimiter), view_names
    )
    return after.read(views.BUNDLED_VIEW, sifted=True)


def refresh_published_views(
    spark: SparkSession, data_dir: str, output: str | None = None, syncs: int = 2
) -> DataFrame:
    """Refresh all three views across consecutive syncs and return their main columns."""
    store = open_state(spark, data_dir, output).store
    for _ in range(syncs):
        before = open_state(spark, data_dir, store.root)
        _publish_and_sync(before, read_landed(spark, data_dir), Settings(), views.VIEWS)
    published = store.snapshot()
    labels = ("item_rows", "bundled_rows", "activity")
    rows = union_all(
        published.read(name, sifted=True).withColumn("view_name", lit(label))
        for name, label in zip(views.VIEWS, labels)
    )
    return rows.selectExpr(
        "view_name",
        f"IF(view_name = 'activity', NULL, {LIBRARY}) AS {LIBRARY}",
        *(
            "name",
            "creators",
            "collection",
            "parent_collections",
            "tag",
            "automatic_tag",
            "notes",
        ),
        *("title", "synced", "library", "action", "key", "version_from", "version_to"),
    )


def prune_landed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync, prune the landing tables, and return each pull's retention status.

    Obsolete pulls are archived, and pulls for inaccessible libraries are deleted.
    """
    landed = read_landed(spark, data_dir)
    draft = open_state(spark, data_dir, output).next_draft()
    run = stage_sync(draft, landed)
    retention = materialize(
        pruning.classify_pull_retention(landed.pulls, run.decision.outcomes)
    )
    register_external_tables(draft, data_dir, *LANDED_SCHEMAS)
    pruning.stage_pruned_tables(draft, landed.snapshot, retention)
    return pruning.with_record_counts(retention, draft.commit())


def publish_item_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delimiter: str = "comma",
) -> DataFrame:
    """Publish one row per work, collection, tag and automatic tag, with breadcrumbs and notes."""
    view = views.item_rows(materialize(_load_placed_works(spark, data_dir, delimiter)))
    return Store(spark, output).publish(
        views.ITEM_VIEW, view, **views.bloom_filter_options(view)
    )


def publish_bundled_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delimiter: str = "comma",
) -> DataFrame:
    """Publish one row per work, collection and tag, with automatic tags joined by ``delimiter``."""
    view = views.bundled_rows(_load_placed_works(spark, data_dir, delimiter))
    return Store(spark, output).publish(
        views.BUNDLED_VIEW, view, **views.bloom_filter_options(view)
    )


def publish_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one row per item key that a past sync modified or deleted."""
    state = read_state(spark, data_dir)
    view = views.build_activity_view(state.history, state.libraries)
    return Store(spark, output).publish(views.ACTIVITY_VIEW, view).drop(LIBRARY)


def accessible_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal and group libraries that the connected accounts can read."""
    landed = read_landed(spark, data_dir)
    return access.get_accessible_libraries(landed.accounts, landed.groups)


def pull_version_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the library version was valid and unchanged throughout each pull."""
    landed = read_landed(spark, data_dir)
    return pulls.validate_pull_versions(landed.pulls, landed.records)


def sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next sync action for each library: apply a pull, retry later, skip or purge."""
    cursors = read_state(spark, data_dir).libraries
    actions = pulls.plan_sync(read_landed(spark, data_dir), cursors)
    return actions.select(LIBRARY, "since_version", "pull_id", "head", "action")


def listed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed and deleted keys from each pull's listings."""
    return listings.get_listed_changes(read_landed(spark, data_dir).listings)


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each parseable item record into a wide, typed row."""
    landed = read_landed(spark, data_dir)
    fields = resolve_fields(FIELD_COLUMNS, read_fields(landed.fields))
    records = normalize.deduplicate_records(landed.items)
    return normalize.normalize_items(records, fields, keep=["record_id"])


def backfill_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item record's URL, deriving it from the PMCID, DOI or PMID if missing."""
    return normalize.extract_item_links(read_landed(spark, data_dir).items)


def widen_item_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge fetched items into the item table with schema evolution, and report column usage."""
    landed = read_landed(spark, data_dir)
    api_fields = read_fields(landed.fields)
    draft = open_state(spark, data_dir, output).next_draft()
    old_columns = draft.read("stored_items").columns
    widen.stage_widened_items(draft, landed.items, api_fields)
    return widen.compute_column_usage(
        draft.commit().read("stored_items"), api_fields, old_columns
    )


def replace_collections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the step that replaces the collections of changed libraries; return the table."""
    landed = read_landed(spark, data_dir)
    draft = open_state(spark, data_dir, output).next_draft()
    pulls_to_apply, landed = pulls.get_pulls_to_apply(
        landed, draft.read("stored_libraries")
    )
    fetched_collections = changeset.load_pulled_collections(landed, pulls_to_apply)
    draft.patch(
        "stored_collections", fetched_collections, pulls_to_apply.select(LIBRARY)
    )
    collections = draft.commit().read("stored_collections")
    return collections.select(
        LIBRARY, "collection_key", "parent_collection", "collection_name"
    )


def append_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run only the step that appends a history row per changed library; return the table."""
    landed = read_landed(spark, data_dir)
    draft = open_state(spark, data_dir, output).next_draft()
    pulls_to_apply, landed = pulls.get_pulls_to_apply(
        landed, draft.read("stored_libraries")
    )
    item_listings = landed.listings.where("listing_kind <> 'collections'")
    listed_keys = changeset.get_pulled_keys(item_listings, pulls_to_apply)
    draft.append(
        "stored_history", changeset.build_history_rows(pulls_to_apply, listed_keys)
    )
    deletion_columns = {
        f"deleted_{name}": col(f"deleted.{name}") for name in DELETION_LISTS
    }
    return (
        draft.commit()
        .read("stored_history")
        .withColumns(deletion_columns)
        .drop("deleted")
    )


def purge_lost_libraries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge inaccessible libraries from the state and return the row counts before and after."""
    draft = open_state(spark, data_dir, output).next_draft()
    before = State(draft)
    retained_tables = access.purge_inaccessible_libraries(
        before, materialize(accessible_libraries(spark, data_dir).select(LIBRARY))
    )
    run_concurrently(
        spark, *(partial(draft.overwrite, *table) for table in retained_tables.items())
    )
    after = draft.commit()
    return union_all(
        count_rows_by_library(rows_before=table, rows_after=after.read(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, table in before.by_name().items()
    )


def propagate_trash(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cascade soft deletes to children and grandchildren, and report each item's deletion cause."""
    draft = open_state(spark, data_dir, output).next_draft()
    items = draft.read("stored_items")
    summaries = items.select("item_key", LIBRARY, "parent_item", "deleted")
    cascaded_deletes = materialize(trash.find_cascaded_deletes(summaries))
    draft.upsert(
        "stored_items",
        trash.build_soft_deleted_rows(items, cascaded_deletes),
        ["item_key"],
    )
    draft.commit()
    return trash.with_trash_cause(summaries, cascaded_deletes)


def collection_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breadcrumb path of every collection reachable from a root, at any depth."""
    return views.collection_paths(read_state(spark, data_dir).collections)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state's dangling references and length violations; fail on null or duplicate keys."""
    state = read_state(spark, data_dir)
    constraints.validate_integrity(state)
    return constraints.find_violations(state)


def _run_sync(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> tuple[SyncRun, State]:
    landed = read_landed(spark, data_dir)
    draft = open_state(spark, data_dir, output).next_draft()
    run = stage_sync(draft, landed, settings)
    return run, State(draft.commit())


def _sync_with_views(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> Snapshot:
    landed = read_landed(spark, data_dir)
    draft = open_state(spark, data_dir, output).next_draft()
    run = stage_sync(draft, landed, settings)
    # Register the landed tables so the store can serve as the data directory for any report.
    register_external_tables(draft, data_dir, *LANDED_SCHEMAS)
    return refresh.commit_with_views(draft, run, settings)


def _publish_and_sync(
    before: Snapshot,
    landed: LandedTables,
    settings: Settings,
    view_names: Collection[str],
) -> Snapshot:
    """Publish the given views if they are missing or stale, then sync and refresh them."""
    published, run = run_concurrently(
        before.spark,
        lambda: refresh.ensure_views(before, settings, view_names),
        lambda: evaluate_sync(landed, State(before), settings),
    )
    draft = published.next_draft()
    run.stage(draft)
    return refresh.commit_with_views(draft, run, settings, view_names)


def _load_placed_works(spark: SparkSession, data_dir: str, delimiter: str) -> DataFrame:
    state = read_state(spark, data_dir, all_fields=True)
    return views.build_placed_works(
        state, views.build_placements(state.collections), delimiter
    )
