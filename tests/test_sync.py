"""Tests for the store state after single, repeated and interrupted syncs."""

from __future__ import annotations

from collections import Counter

import pytest

from biblake.plans import changeset, queries
from biblake.plans.constraints import CorruptStateError
from biblake.plans.pulls import plan_sync, get_pulls_to_apply
from biblake.plans.refresh import ensure_views
from biblake.plans.settings import Settings
from biblake.plans.sync import OUTCOMES_TABLE, evaluate_sync
from biblake.plans.views import ACTIVITY_VIEW, BUNDLED_VIEW, ITEM_VIEW, VIEWS
from biblake.schemas import LIBRARY, STATE_SCHEMAS
from biblake.sources.store import Draft, Store
from biblake.sources.tables import State, open_state, read_landed, read_state
from biblake.statements import expand_sql, statement
from tests.comparison import assert_same_rows, connect, physical_plan, to_sorted_tuples
from tests.scenario import Scenario, book, note, prefix


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def run_sql_sync(db) -> list[str]:
    """Apply one sync to the DuckDB state tables and return the committed libraries."""
    ctes = expand_sql("WITH taken AS ({{listed_items}}), {{sync_steps}}")
    committed = db.execute(f"{ctes} SELECT {LIBRARY} FROM committed").fetchall()
    tables = {
        name: db.sql(f"{ctes} FROM {name.replace('stored', 'new')}").to_arrow_table()
        for name in STATE_SCHEMAS
    }
    for name, table in tables.items():
        db.register(name, table)
    return [library for (library,) in committed]


def assert_same_state(store, db):
    for name, df in State(store.snapshot()).by_name().items():
        assert_same_rows(df, db.sql(f"FROM {name}").to_arrow_table())


def assert_same_views(store, db):
    for name, view in zip(VIEWS, ("item_rows", "bundled_rows", "activity")):
        expected = db.sql(statement(f"publish_{view}")).to_arrow_table()
        assert_same_rows(
            store.snapshot().read(name).select(expected.column_names), expected
        )


def test_sync_is_atomic_per_library(spark, tmp_path, store):
    scenario = Scenario()
    for group in range(1, 7):
        scenario.library(group, cursor=5, accessible=group != 6)
        scenario.item(group, f"OLD{group}", title="old", volume="1")
        scenario.add("stored_collections", prefix(group), collection_key=f"C{group}")
    scenario.item(1, "GONE")
    scenario.pull(
        1, 5, 7, {"OLD1": book("new", deleted=1), "N": note("OLD1")}, deleted=["GONE"]
    )
    scenario.pull(2, 5, 7, {"OLD2": book("new"), "STRAY": note("NOWHERE")})
    scenario.pull(3, 5, 6, {"OLD3": book("an older attempt")})
    scenario.pull(3, 5, 7, {"OLD3": book("new")}, torn=True)
    scenario.pull(4, 5, 5)

    items_df = queries.incremental_sync(
        spark, scenario.write(tmp_path / "data"), store.root
    )

    unchanged = [(f"OLD{group}", "old", "1", False) for group in range(2, 6)]
    changed = [("N", None, None, True), ("OLD1", "new", None, True)]
    assert (
        to_sorted_tuples(items_df, "item_key", "title", "volume", "deleted")
        == changed + unchanged
    )
    state = State(store.snapshot())
    outcomes_df = store.snapshot().read(OUTCOMES_TABLE)
    assert to_sorted_tuples(state.collections, "collection_key") == [
        (f"C{group}",) for group in range(2, 6)
    ]
    assert to_sorted_tuples(state.history, LIBRARY, "modified") == [
        (prefix(1), ["N", "OLD1"])
    ]
    assert to_sorted_tuples(state.libraries)[:2] == [
        (prefix(1), "New 1", 7),
        (prefix(2), "Old 2", 5),
    ]
    assert [
        row[1:] for row in to_sorted_tuples(outcomes_df, LIBRARY, "outcome", "failures")
    ] == [
        ("committed", None),
        ("rolled_back", [("missing_parent", 1, "NOWHERE")]),
        ("retry_later", None),
        ("up_to_date", None),
        ("no_pull", None),
        ("purge", None),
    ]


def test_catch_up_matches_sequential_syncs(spark, messy_dir, store):
    items_df = queries.sync_catch_up(spark, messy_dir, store.root)

    db, commit_counts = connect(messy_dir), Counter()
    while committed := run_sql_sync(db):
        commit_counts.update(committed)
    assert max(commit_counts.values()) > 1
    assert_same_state(store, db)
    cursors = dict(
        db.execute(f"SELECT {LIBRARY}, cursor_version FROM stored_libraries").fetchall()
    )
    for library, cursor, count in to_sorted_tuples(
        items_df, LIBRARY, "cursor_version", "commits"
    ):
        assert (cursor, count) == (cursors.get(library), commit_counts[library])

    assert (
        queries.sync_catch_up(spark, messy_dir, store.root)
        .where("commits > 0")
        .isEmpty()
    )
    assert_same_state(store, db)


def test_catch_up_preserves_deleted_flags_and_applies_cyclic_pulls_once(
    spark, tmp_path, store
):
    scenario = Scenario()
    scenario.library(1, cursor=1)
    scenario.item(1, "WORK")
    scenario.item(1, "NOTE", "note", parent_item="WORK", title="kept")
    scenario.pull(1, 1, 2, {"WORK": book(deleted=True), "AGAIN": note("WORK")})
    scenario.pull(1, 2, 3, {"WORK": book("restored"), "AGAIN": note("WORK")})
    scenario.pull(1, 3, 1, {"WORK": book("from the past")}, {"LAST": {"name": "last"}})

    items_df = queries.sync_catch_up(
        spark, scenario.write(tmp_path / "data"), store.root
    )

    assert to_sorted_tuples(
        store.snapshot().read(OUTCOMES_TABLE), "outcome", "commits"
    ) == [("committed", 3)]
    assert to_sorted_tuples(
        store.snapshot().read("stored_collections"), "collection_key"
    ) == [("LAST",)]
    assert to_sorted_tuples(
        items_df, "item_key", "title", "deleted", "cursor_version", "commits"
    ) == [
        ("AGAIN", None, False, 1, 3),
        ("NOTE", "kept", True, 1, 3),
        ("WORK", "from the past", False, 1, 3),
    ]


def test_crash_between_writes_leaves_state_unchanged(
    spark, messy_dir, store, monkeypatch
):
    original_patch = Draft.patch

    def fail_on_history_write(draft, name, *args):
        if name == "stored_history":
            raise OSError("disk full")
        original_patch(draft, name, *args)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="disk full"):
        patcher.setattr(Draft, "patch", fail_on_history_write)
        queries.incremental_sync(spark, messy_dir, store.root)
    db = connect(messy_dir)
    orphaned_folders = set(store.unused_folders())
    assert orphaned_folders
    assert_same_state(store, db)

    queries.incremental_sync(spark, messy_dir, store.root)
    run_sql_sync(db)
    assert_same_state(store, db)
    assert orphaned_folders <= set(store.unused_folders())


def test_limit_applies_to_items_but_not_history_or_cursor(spark, tmp_path, store):
    scenario = Scenario()
    scenario.library(1)
    scenario.library(2)
    scenario.pull(1, 0, 9, {"Z": book(), "10": book(), "A": book()})
    scenario.pull(2, 0, 9, {"N1": note("LATE"), "N2": note("LATE"), "LATE": book()})

    report_df = queries.limited_sync(
        spark, scenario.write(tmp_path / "data"), store.root, limit=2
    )

    assert to_sorted_tuples(report_df) == [
        (prefix(1), "committed", 3, ["Z", "10"], 1, 9, 2),
        (prefix(2), "rolled_back", 3, ["N1", "N2"], 1, None, 0),
    ]
    assert to_sorted_tuples(store.snapshot().read("stored_history"), "modified") == [
        (["10", "A", "Z"],)
    ]


def test_schema_widening_and_full_reset_rebuild_views(spark, tmp_path, store):
    scenario = Scenario()
    scenario.library(1, cursor=1)
    scenario.item(1, "OLD", title="old", automatic_tags=["x", "y"])
    scenario.pull(1, 1, 2, {"NEW": book("new", shortTitle="short")})
    scenario.pull(1, 0, 3, {"ALL": book("everything")})
    data_dir = scenario.write(tmp_path / "data")

    settings = Settings(
        widen=True, delimiter="lf", lookup_columns=("title", "unheard_of")
    )
    queries.sync_and_publish(spark, data_dir, store.root, settings)
    bundled_rows = to_sorted_tuples(
        store.snapshot().read(BUNDLED_VIEW), "title", "short_title", "automatic_tag"
    )
    assert bundled_rows == [("new", "short", ""), ("old", None, "x\ny")]

    queries.full_reset_sync(spark, data_dir, store.root)
    snapshot = store.snapshot()
    assert to_sorted_tuples(snapshot.read(ITEM_VIEW), "title") == [("everything",)]
    assert to_sorted_tuples(
        snapshot.read(ACTIVITY_VIEW), "key", "version_from", "version_to"
    ) == [("ALL", 0, 3)]


@pytest.mark.parametrize(
    "job", [queries.sync_and_publish, queries.refresh_bundled_rows]
)
def test_refresh_rewrites_only_affected_libraries(spark, tmp_path, store, job):
    scenario = Scenario()
    for group in range(1, 5):
        scenario.library(group, cursor=1)
    scenario.add(
        "stored_collections",
        prefix(1),
        collection_key="SHARED",
        collection_name="before",
    )
    scenario.item(2, "FILED", collections=["SHARED"])
    scenario.item(3, "NOTED")
    scenario.item(1, "NOTE", "note", parent_item="NOTED", abstract_note="text")
    scenario.item(4, "CALM")
    scenario.pull(1, 1, 2, collections={"SHARED": {"name": "after"}}, deleted=["NOTE"])
    scenario.pull(1, 2, 3, {"MORE": book()})
    data_dir = scenario.write(tmp_path / "data")

    db = connect(data_dir)
    ensure_views(open_state(spark, data_dir, store.root), Settings())
    for _ in range(2):
        job(
            spark,
            data_dir,
            store.root,
            Settings() if job is queries.sync_and_publish else "comma",
        )
        run_sql_sync(db)
        assert_same_views(store, db)

    def get_libraries_per_patch(view: str) -> list[set[str]]:
        patch_dfs = map(spark.read.parquet, store.snapshot().tables[view].patches)
        return [{row[LIBRARY] for row in patch_df.collect()} for patch_df in patch_dfs]

    affected = [{prefix(1), prefix(2), prefix(3)}, {prefix(1), prefix(2)}]
    assert (
        get_libraries_per_patch(ITEM_VIEW)
        == get_libraries_per_patch(BUNDLED_VIEW)
        == affected
    )
    assert get_libraries_per_patch(ACTIVITY_VIEW) == [{prefix(1)}] * 2


def test_views_refreshed_twice_match_full_rebuild(spark, messy_dir, store):
    actual_df = queries.refresh_published_views(spark, messy_dir, store.root)

    db = connect(messy_dir)
    assert run_sql_sync(db) and run_sql_sync(db)
    assert_same_state(store, db)
    assert_same_views(store, db)
    view_queries = (
        f"SELECT '{view}' AS view_name, * FROM ({statement(f'publish_{view}')})"
        for view in ("item_rows", "bundled_rows", "activity")
    )
    expected = db.sql(" UNION ALL BY NAME ".join(view_queries)).to_arrow_table()
    assert_same_rows(actual_df, expected.select(actual_df.columns))


def test_new_store_and_plain_parquet_include_all_fields(spark, tmp_path, store):
    scenario = Scenario()
    scenario.add(
        "api_fields",
        field_name="newField",
        base_field="newField",
        list_order=99,
        alias_rank=0,
    )
    scenario.library(1)
    scenario.pull(1, 0, 1, {"WORK": book(shortTitle="short", newField="new")})
    queries.sync_and_publish(spark, scenario.write(tmp_path / "data"), store.root)
    for name, df in State(store.snapshot()).by_name().items():
        df.write.parquet(str(tmp_path / "plain" / f"{name}.parquet"))

    stored_dfs = [
        store.snapshot().read(name)
        for name in ("stored_items", ITEM_VIEW, BUNDLED_VIEW)
    ]
    for actual_df in [
        *stored_dfs,
        queries.publish_item_rows(spark, str(tmp_path / "plain")),
    ]:
        assert to_sorted_tuples(actual_df, "short_title", "new_field") == [
            ("short", "new")
        ]


def test_pruning_preserves_sync_plan_and_archived_records(spark, messy_dir, store):
    report_df = queries.prune_landed_records(spark, messy_dir, store.root)

    before = read_landed(spark, messy_dir)
    after = read_landed(spark, store.root)
    libraries_df = State(store.snapshot()).libraries
    for cursors_df in (libraries_df, libraries_df.limit(0)):
        plans = (plan_sync(landed, cursors_df) for landed in (before, after))
        old_plan, new_plan = (
            to_sorted_tuples(plan, LIBRARY, "pull_id", "head", "action")
            for plan in plans
        )
        assert old_plan == new_plan
    retained_df = before.items.join(
        report_df.where("fate = 'purged'"), "pull_id", "left_anti"
    )
    archive_df = store.snapshot().read("archived_api_items")
    assert not archive_df.isEmpty()
    assert to_sorted_tuples(after.items.union(archive_df)) == to_sorted_tuples(
        retained_df, *archive_df.columns
    )


def test_pull_id_filter_is_pushed_down_to_scan(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    scenario = Scenario()
    scenario.library(1)
    scenario.library(2, cursor=20)
    scenario.pull(1, 0, 1, {"FIRST": book()})
    for version in range(21):
        scenario.pull(2, version, version + 1, {f"K{version}": book()})
    data_dir = scenario.write(tmp_path)

    payloads_df = evaluate_sync(
        read_landed(spark, data_dir), read_state(spark, data_dir)
    ).landed.items

    assert to_sorted_tuples(payloads_df, "item_key") == [("FIRST",), ("K20",)]
    assert "Exchange" not in physical_plan(payloads_df)
    assert "GreaterThanOrEqual(pull_id" in physical_plan(payloads_df)


@pytest.mark.parametrize(
    "step", [queries.replace_collections, queries.purge_lost_libraries]
)
def test_steps_are_idempotent(spark, messy_dir, store, step):
    states = []
    for _ in range(2):
        step(spark, messy_dir, store.root)
        states.append(
            [to_sorted_tuples(df) for df in State(store.snapshot()).by_name().values()]
        )
    assert states[0] == states[1]


def test_propagate_trash_persists_deleted_flags(spark, messy_dir, store):
    report_df = queries.propagate_trash(spark, messy_dir, store.root)
    written_df = store.snapshot().read("stored_items")
    original_df = read_state(spark, messy_dir).items
    assert to_sorted_tuples(written_df, "item_key", "deleted") == to_sorted_tuples(
        report_df, "item_key", "deleted"
    )
    assert to_sorted_tuples(written_df.drop("deleted")) == to_sorted_tuples(
        original_df.drop("deleted")
    )


def test_large_pull_produces_one_history_row_with_sorted_keys(spark, messy_dir):
    pulls_df, _ = get_pulls_to_apply(
        read_landed(spark, messy_dir), read_state(spark, messy_dir).libraries
    )
    pull_id = pulls_df.first().pull_id
    changes_df = spark.range(2_100_000).selectExpr(
        f"{pull_id} AS pull_id", "'item' AS change_kind", "hex(id) AS object_key"
    )
    history_df = changeset.build_history_rows(
        pulls_df.where(f"pull_id = {pull_id}"), changes_df
    )
    summary_df = history_df.selectExpr(
        "size(modified)", "modified = sort_array(modified)"
    )
    assert to_sorted_tuples(summary_df) == [(2_100_000, True)]


def test_corrupt_state_fails_constraint_check(spark, tmp_path):
    scenario = Scenario()
    scenario.library(1, cursor=1)
    scenario.library(1, cursor=2)
    scenario.item(1, "TWICE")
    scenario.item(1, "TWICE", deleted=None)
    with pytest.raises(CorruptStateError) as exc_info:
        queries.constraint_violations(spark, scenario.write(tmp_path))
    assert str(exc_info.value).split("; ") == [
        "null in stored_items.deleted",
        "repeated stored_items.item_key",
        f"repeated stored_libraries.{LIBRARY}",
    ]
