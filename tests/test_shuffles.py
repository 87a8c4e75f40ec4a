"""Test that unchanged rows are not shuffled, even when broadcast joins are disabled."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from biblake.models.queries import creator_identities, imported_creator_identities
from biblake.operators import sieves
from biblake.plans import queries
from biblake.plans.settings import Settings
from biblake.plans.sync import evaluate_sync
from biblake.plans.trash import build_soft_deleted_rows
from biblake.schemas import LIBRARY
from biblake.sources.store import Store
from biblake.sources.tables import read_landed, read_state
from tests.comparison import sum_shuffle_metric, to_sorted_tuples
from tests.scenario import Scenario, book, note, prefix


@pytest.fixture
def watch_writes(shuffling_joins, monkeypatch):
    """Return a function that starts recording a shuffle metric in a list, once per Parquet write."""

    def start_recording(*metric: str) -> list[int]:
        metric_totals = []
        original_write = DataFrameWriter.parquet

        def spy_write(writer, path):
            metric_totals.append(sum_shuffle_metric(writer._df, *metric))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
        return metric_totals

    return start_recording


def test_bitmap_filter_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sieves, "MAX_BLOCKS", 1)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    excluded_keys_df = spark.range(0, 2000, 3).toDF("key")

    def exclude_keys(input_df):
        return input_df.join(excluded_keys_df, "key", "left_anti")

    assert to_sorted_tuples(
        sieves.filter_with_bitmap(df, ["key"], exclude_keys)
    ) == to_sorted_tuples(exclude_keys(df))


def test_bitmap_filtered_read_avoids_shuffling_live_and_deleted_rows(
    spark, tmp_path, shuffling_joins
):
    df = spark.range(5000).selectExpr("nullif(id % 10, 9) AS key", "id")
    draft = Store(spark, str(tmp_path)).begin()
    draft.overwrite("view", df)
    draft.patch("view", df.where("key < 3 AND id < 2000"), spark.range(5).toDF("key"))
    draft.patch("view", df.where("key = 0 AND id < 1000"), spark.range(2).toDF("key"))

    view_df = draft.read("view", sifted=True)

    assert sum_shuffle_metric(view_df) < 50
    assert to_sorted_tuples(view_df) == to_sorted_tuples(draft.read("view"))


def test_reading_refreshed_view_shuffles_few_rows(spark, tmp_path, shuffling_joins):
    scenario = Scenario()
    for group in (1, 2):
        scenario.library(group, cursor=1)
        scenario.item(
            group, f"WORK{group}", title="old", tags=[str(n) for n in range(500)]
        )
    scenario.pull(1, 1, 2, {"WORK1": book("new")})

    view_df = queries.refresh_bundled_rows(spark, scenario.write(tmp_path))

    assert sum_shuffle_metric(view_df) < 50
    assert to_sorted_tuples(view_df, "title") == [("new",)] + [("old",)] * 500


def test_later_sync_passes_skip_unchanged_libraries(spark, tmp_path, watch_writes):
    scenario = Scenario()
    scenario.library(1, cursor=1)
    scenario.library(2, cursor=1)
    for n in range(1000):
        scenario.item(2, f"W{n}")
        scenario.item(2, f"N{n}", "note", parent_item=f"W{n}")
    scenario.pull(1, 1, 2, {"WORK": book(), "NOTE": note("WORK")})
    scenario.pull(1, 2, 3, {"WORK": book(deleted=True)})
    data_dir = scenario.write(tmp_path)
    shuffle_counts = watch_writes()
    landed = read_landed(spark, data_dir)
    state = read_state(spark, data_dir)

    edits_df = evaluate_sync(landed, state, Settings(catch_up=True)).decision.edits

    assert to_sorted_tuples(edits_df, "item_key", "deleted") == [
        ("NOTE", True),
        ("WORK", True),
    ]
    assert sum(shuffle_counts) < 3 * 2000


@pytest.mark.parametrize(("untouched", "patches"), [(5, 0), (500, 1)])
def test_only_small_changes_are_stored_as_patches(spark, tmp_path, untouched, patches):
    scenario = Scenario()
    store = Store(spark, str(tmp_path / "store"))
    scenario.library(1, cursor=1)
    unchanged_keys = sorted(f"K{n}" for n in range(untouched))
    for key in [*unchanged_keys, "GONE", "WORK"]:
        scenario.item(1, key, title="old")
    scenario.item(1, "NOTE", "note", parent_item="WORK", title="old")
    scenario.pull(1, 1, 2, {"WORK": book("new", deleted=True)}, deleted=["GONE"])

    items_df = queries.incremental_sync(
        spark, scenario.write(tmp_path / "data"), store.root
    )

    changed_rows = [("NOTE", "old", True), ("WORK", "new", True)]
    expected = [(key, "old", False) for key in unchanged_keys] + changed_rows
    assert to_sorted_tuples(items_df, "item_key", "title", "deleted") == expected
    assert len(store.snapshot().tables["stored_items"].patches) == patches


def test_sync_avoids_shuffling_fetched_payloads(spark, tmp_path, watch_writes):
    scenario, abstract = Scenario(), "x" * 20_000
    scenario.library(1, cursor=1)
    scenario.pull(
        1, 1, 2, {f"K{n}": book("first", abstractNote=abstract) for n in range(100)}
    )
    duplicate, superseded, mislabelled = scenario["api_items"][:3]
    updated_fields = {
        "record_id": 1000,
        "payload": '{"itemType": "book", "title": "second"}',
    }
    scenario["api_items"] += [duplicate, superseded | updated_fields]
    mislabelled[LIBRARY] = prefix(2)
    shuffle_bytes = watch_writes("dataSize")

    items_df = queries.incremental_sync(spark, scenario.write(tmp_path))

    expected = [
        (f"K{n}", prefix(1), "second" if n == 1 else "first") for n in range(100)
    ]
    assert to_sorted_tuples(items_df, "item_key", LIBRARY, "title") == sorted(expected)
    assert sum(shuffle_bytes) < 25 * len(abstract)


def test_match_features_are_not_compared_for_names_without_abbreviation(
    spark, tmp_path, watch_writes
):
    scenario = Scenario()
    creators = [f"Last{n}, First{n}" for n in range(200)]
    scenario.item(1, "TEAM", creators=creators)
    scenario.item(1, "SHORT", creators=["Last0, F."])
    shuffle_counts = watch_writes()

    identities_df = creator_identities(spark, scenario.write(tmp_path))

    assert to_sorted_tuples(identities_df, "person_name") == sorted(
        (name,) for name in [*creators, creators[0]]
    )
    assert sum(shuffle_counts) < 1.5 * len(creators) ** 2


def test_match_features_unique_within_name_group_are_not_joined_back(
    spark, tmp_path, watch_writes
):
    scenario = Scenario()
    creators = [f"Last{n}, F." for n in range(200)]
    scenario.add("imported_works", entry_id=1, creators=creators)
    scenario.add("imported_works", entry_id=2, creators=creators[:2])
    shuffle_counts = watch_writes()

    identities_df = imported_creator_identities(spark, scenario.write(tmp_path))

    assert to_sorted_tuples(identities_df.where("entry_id = 2"), "person_id") == [
        ("1#1",),
        ("1#2",),
    ]
    assert sum(shuffle_counts) < 2.5 * len(creators) ** 2


def test_small_soft_delete_shuffles_few_rows(spark, shuffling_joins):
    items_df = spark.range(5000).selectExpr(
        "string(id) AS item_key", "false AS deleted"
    )
    deleted_df = build_soft_deleted_rows(
        items_df, spark.range(2).selectExpr("string(id) AS item_key")
    )
    assert sum_shuffle_metric(deleted_df) < 100
    assert to_sorted_tuples(deleted_df) == [("0", True), ("1", True)]
