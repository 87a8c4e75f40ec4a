"""Test what the SQL comparisons miss: written outputs, scan pruning and bounded pair generation."""

from __future__ import annotations

import json
import re
from math import log
from pathlib import Path

import pytest

from biblake.operators import pairs
from biblake.plans.queries import publish_item_rows, sync_plan
from biblake.reports import publications, queries, search
from biblake.reports.versions import as_of
from biblake.schemas import LIBRARY
from biblake.sources.store import Store
from tests.comparison import physical_plan, to_sorted_tuples
from tests.scenario import Scenario, book, prefix


def test_as_of_returns_payload_valid_at_version(spark, tmp_path):
    scenario = Scenario()
    scenario.pull(1, 0, 2, {"K": book("draft")})
    scenario.pull(1, 2, 70_000, {"K": book("final")})
    scenario.pull(1, 70_000, 200_000, deleted=["K"])
    store = Store(spark, str(tmp_path / "store"))
    queries.item_version_intervals(spark, scenario.write(tmp_path / "data"), store.root)

    def get_titles(version: int) -> list[str]:
        as_of_df = as_of(store.snapshot().read("item_versions"), prefix(1), version)
        return [json.loads(row.payload)["title"] for row in as_of_df.collect()]

    assert [get_titles(v) for v in (1, 69_999, 70_000, 200_000)] == [
        [],
        ["draft"],
        ["final"],
        [],
    ]


def test_tag_rules_deduplicate_identical_baskets(spark, tmp_path):
    scenario = Scenario()
    for index, basket in enumerate(
        ["abc", "cba", "abcd", "abce", "ab", "abf", "abg", "abh", "c", ""]
    ):
        scenario.item(1, f"K{index}", automatic_tags=[*basket, "", None])
    scenario.item(1, "TRASHED", automatic_tags=list("abcx"), deleted=True)
    # Of the 8 distinct non-empty baskets, 7 contain {a, b}, 3 contain {a, b, c} and 4 contain c.
    assert to_sorted_tuples(queries.tag_rules(spark, scenario.write(tmp_path))) == [
        ("a", "c", "b", 3, 3, 1.0, pytest.approx(8 / 7)),
        ("b", "c", "a", 3, 3, 1.0, pytest.approx(8 / 7)),
    ]


def test_search_includes_notes_and_ignores_markup_and_deleted_items(spark, tmp_path):
    scenario = Scenario()
    scenario.item(1, "BOTH", title="Red fox", tags=["red FOX red"])
    scenario.item(1, "NOTED", title="Other")
    scenario.item(1, "MARKUP", title="<red>foxes</red>")
    scenario.item(1, "N1", "note", parent_item="NOTED", abstract_note="fox<br>fox")
    scenario.item(
        1, "N2", "note", parent_item="MARKUP", abstract_note="fox", deleted=True
    )
    assert to_sorted_tuples(queries.search_works(spark, scenario.write(tmp_path))) == [
        (
            "red FOX red",
            1,
            "BOTH",
            "Red fox",
            pytest.approx(log(1 + 3) + log(1 + 3 / 2)),
        ),
        (
            "red FOX red",
            2,
            "NOTED",
            "Other",
            pytest.approx((1 + log(2)) * log(1 + 3 / 2)),
        ),
    ]


def test_coauthor_pairs_are_weighted_by_author_count(spark, tmp_path):
    scenario = Scenario()
    scenario.item(1, "TRIO", creators=["c", "a", "b", "a", "", None])
    scenario.item(1, "PAIR", creators=["b", "a"])
    scenario.item(2, "COPY", creators=["b", "a"])
    scenario.item(2, "SOLO", creators=["d"])
    assert to_sorted_tuples(
        queries.coauthor_pairs(spark, scenario.write(tmp_path))
    ) == [
        ("a", "b", 3, 2, 2.5),
        ("a", "c", 1, 1, 0.5),
        ("b", "c", 1, 1, 0.5),
    ]


@pytest.fixture
def history_dir(tmp_path):
    """Write one library's sync history: a sync spanning two rows, a version gap and an overlap."""
    scenario = Scenario()
    scenario.library(1, cursor=10)
    syncs = [
        (0, 2, "A", ""),
        (0, 2, "AB", ""),
        (2, 4, "B", "ABX"),
        (6, 8, "A", ""),
        (7, 9, "", "B"),
    ]
    for start, end, modified, deleted in syncs:
        changes = {"modified": [*modified, None], "deleted": {"items": list(deleted)}}
        scenario.add(
            "stored_history", prefix(1), version_from=start, version_to=end, **changes
        )
    return scenario.write(tmp_path)


def test_library_growth_applies_deletes_before_inserts(spark, history_dir):
    growth_df = queries.library_growth(spark, history_dir).drop(LIBRARY, "synced")
    assert to_sorted_tuples(growth_df) == [
        (2, 2, 0, 2),
        (4, 0, 1, 1),
        (8, 1, 0, 2),
        (9, 0, 1, 1),
    ]


def test_key_deleted_and_modified_in_same_sync_is_restored(spark, history_dir):
    lifecycles_df = queries.item_lifecycles(spark, history_dir).drop(
        LIBRARY, "first_synced", "last_synced"
    )
    assert to_sorted_tuples(lifecycles_df) == [
        ("A", 2, 1, 1, "modified"),
        ("B", 2, 2, 1, "deleted"),
        ("X", 0, 1, 0, "deleted"),
    ]


def test_chain_breaks_report_cursor_mismatch_gap_and_overlap(spark, history_dir):
    breaks_df = queries.history_chain_breaks(spark, history_dir).drop(LIBRARY)
    assert to_sorted_tuples(breaks_df) == [
        ("cursor", 9, 10, None),
        ("gap", 4, 6, 8),
        ("overlap", 8, 7, 9),
    ]


def test_reading_lists_are_written_as_json_lines(spark, messy_dir, tmp_path):
    entries_df = queries.collection_reading_lists(
        spark, messy_dir, str(tmp_path / "lists")
    )
    files = Path(tmp_path, "lists").glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    written = sorted((record["item_key"], record["entry_number"]) for record in records)
    assert (
        written
        == sorted(to_sorted_tuples(entries_df, "item_key", "entry_number"))
        != []
    )


def test_doi_shared_by_all_libraries_generates_no_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    scenario, candidate_dfs = Scenario(), []
    for group in range(500):
        scenario.item(group, f"A{group}", doi="10.1/everybody")
        scenario.item(group, f"B{group}", doi=f"10.1/{max(group, 1)}")

    def spy_group_pairs(*args):
        candidate_dfs.append(pairs.group_pairs(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(publications, "group_pairs", spy_group_pairs)
    overlap_df = queries.library_overlap(spark, scenario.write(tmp_path))
    assert to_sorted_tuples(overlap_df) == [(prefix(0), prefix(1), 2, 2, 2, 1.0)]
    assert candidate_dfs[0].count() == 1


def test_tag_filter_is_pushed_down_to_published_files(spark, messy_dir):
    facet_counts_df = search.compute_facet_counts(
        publish_item_rows(spark, messy_dir), "to read"
    )
    assert "EqualTo(tag,to read)" in physical_plan(facet_counts_df)


def test_sync_plan_prunes_payload_columns(spark, messy_dir):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", physical_plan(sync_plan(spark, messy_dir))
    )
    assert (
        read_schemas.count("struct<pull_id:bigint,last_modified_version:string>") == 3
    )
