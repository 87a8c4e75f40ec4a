"""Tests comparing normalized items and published views with hand-computed expected values."""

from __future__ import annotations

import re

from biblake.plans import queries, views
from biblake.schemas import LIBRARY
from biblake.sources.tables import read_state
from tests.comparison import physical_plan, to_sorted_tuples
from tests.scenario import NOON, Scenario, book, prefix


def test_aliases_apply_to_works_and_reused_columns_to_children(spark, tmp_path):
    common_fields = {
        "caseName": "c",
        "place": "p",
        "parentItem": "P",
        "creators": [{"name": "N"}],
    }
    payloads = {
        "A": book("", **common_fields),
        "B": book("t", caseName="c", nameOfAct="n", subject=""),
        "C": {"itemType": "note", **common_fields},
        "D": {
            "itemType": "attachment",
            "title": 7,
            "filename": "f",
            "parentItem": False,
        },
    }
    scenario = Scenario()
    scenario.pull(1, 0, 1, payloads)

    normalized_df = queries.normalize_items(spark, scenario.write(tmp_path))

    assert to_sorted_tuples(
        normalized_df, "item_key", "title", "place", "parent_item", "creators"
    ) == [
        ("A", "c", "p", None, ["N"]),
        ("B", "n", None, None, []),
        ("C", None, None, "P", None),
        ("D", "7", "f", None, None),
    ]


def test_item_views(spark, tmp_path):
    scenario = Scenario()
    scenario.library(1, cursor=1)
    for key, parent in (("TOP", None), ("SUB", "TOP"), ("LOST", "MISSING")):
        columns = {
            "collection_key": key,
            "parent_collection": parent,
            "collection_name": key,
        }
        scenario.add("stored_collections", prefix(1), **columns)
    array_fields = {
        "tags": ["t", "t"],
        "automatic_tags": ["x", None, ""],
        "creators": ["A", None, "B"],
    }
    scenario.item(
        1,
        "FULL",
        collections=["SUB", "SUB", "LOST", "UNKNOWN"],
        extra="a: b",
        **array_fields,
    )
    scenario.item(1, "BARE", collections=["UNKNOWN"], extra="ab", automatic_tags=[])
    scenario.item(1, "TRASHED", deleted=True)
    scenario.item(1, "UNTYPED", None)
    scenario.item(2, "FOREIGN")
    notes = [
        ("N2", "2", False),
        ("N1", "1", False),
        ("N3", None, False),
        ("N4", "4", True),
    ]
    for key, text, deleted in notes:
        scenario.item(
            1, key, "note", parent_item="FULL", abstract_note=text, deleted=deleted
        )
    data_dir = scenario.write(tmp_path)

    bundled_df = queries.publish_bundled_rows(spark, data_dir)
    selected_columns = (
        "parent_collections collection tag automatic_tag creators notes extra".split()
    )
    assert to_sorted_tuples(bundled_df, *selected_columns) == [
        *[("Old 1", "LOST", "t", "x, ", "A, B", "1\n2", "")] * 2,
        ("Old 1", None, None, "", None, None, "ab"),
        *[("Old 1, TOP, SUB", "SUB", "t", "x, ", "A, B", "1\n2", "")] * 2,
    ]
    tag_counts_df = (
        queries.publish_item_rows(spark, data_dir).groupBy("automatic_tag").count()
    )
    assert dict(tag_counts_df.collect()) == {"x": 4, "": 4, None: 5}


def test_skew_join_applies_to_library_collection_and_parent_keys(
    spark, tmp_path, tiny_skew_limits
):
    for batch in range(4):
        scenario = Scenario()
        scenario.library(batch, cursor=1)
        scenario.add("stored_collections", prefix(batch), collection_key=f"C{batch}")
        for key in range(batch * 1000, (batch + 1) * 1000):
            scenario.item(0, f"W{key}", collections=["C0"])
            scenario.item(0, f"N{key}", "note", parent_item="W0", abstract_note="text")
        data_dir = scenario.write(tmp_path)
    state = read_state(spark, data_dir)

    works_df = views.build_placed_works(
        state, views.build_placements(state.collections)
    )

    assert len(works_df.collect()) == 4000
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)#", physical_plan(works_df))
    assert {LIBRARY, "collection_key", "item_key"} <= set(skew_join_keys)


def test_tag_explosion_for_large_work_is_distributed_across_tasks(spark, tmp_path):
    scenario = Scenario()
    tags = [str(i) for i in range(100)]
    scenario.library(1, cursor=1)
    scenario.item(1, "LARGE", tags=tags, automatic_tags=tags)
    view_df = queries.publish_item_rows(spark, scenario.write(tmp_path))
    rows_per_file = [
        row["count"] for row in view_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 10_000 and max(rows_per_file) < 3000


def test_activity_is_deduplicated_by_library_key_not_name(spark, tmp_path):
    scenario = Scenario()
    history_fields = {
        "synced": NOON,
        "version_from": 0,
        "version_to": 1,
        "modified": ["K", "K", None],
    }
    for group in (1, 2):
        scenario.add(
            "stored_libraries", prefix(group), library_name="Same", cursor_version=1
        )
    for group in (1, 1, 2):
        scenario.add(
            "stored_history", prefix(group), **history_fields, deleted={"tags": ["T"]}
        )
    scenario.add(
        "stored_history", prefix(3), **history_fields, deleted={"items": ["K"]}
    )

    activity_df = queries.publish_activity(spark, scenario.write(tmp_path))

    assert to_sorted_tuples(activity_df, "library", "action", "key") == [
        *[("Same", "modified", "K")] * 2,
        (None, "deleted", "K"),
        (None, "modified", "K"),
    ]
