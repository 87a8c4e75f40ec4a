"""Reports on collection membership, collection hierarchies and changes to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
)

from biblake.functions.items import is_work
from biblake.functions.text import (
    COMMA_SEPARATOR,
    distinct_non_empty_values,
    distinct_values,
)
from biblake.operators import trees
from biblake.operators.changes import diff_by_key, union_all
from biblake.operators.joins import skew_join
from biblake.operators.windows import number_rows
from biblake.plans.views import aggregate_notes
from biblake.schemas import LIBRARY

_COLLECTION_KEY_COLUMNS = [LIBRARY, "collection_key"]

_CHANGE_KIND_EXPR = """
    CASE WHEN old IS NULL THEN 'added'
         WHEN new IS NULL THEN 'removed'
         WHEN old.parent_collection <=> new.parent_collection THEN 'renamed'
         WHEN old.collection_name <=> new.collection_name THEN 'moved'
         ELSE 'renamed_and_moved' END
"""

_FILING_PROBLEM_EXPR = """
    CASE WHEN size(unknown_keys) = 0 THEN 'unfiled'
         WHEN size(unknown_keys) = listed_keys THEN 'all_unknown'
         ELSE 'some_unknown' END
"""


def explode_collection_keys(items: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per work and distinct ``collection_key``, with the given columns."""
    key = explode(distinct_values("collections")).alias("collection_key")
    return items.where(is_work()).select(LIBRARY, key, *columns)


def diff_collections(old: DataFrame, new: DataFrame, items: DataFrame) -> DataFrame:
    """Return the collections that differ between two tables, with their work counts."""
    work_counts = (
        explode_collection_keys(items).groupBy(*_COLLECTION_KEY_COLUMNS).count()
    )
    return (
        diff_by_key(old, new, _COLLECTION_KEY_COLUMNS)
        .join(work_counts, _COLLECTION_KEY_COLUMNS, "left")
        .selectExpr(
            *_COLLECTION_KEY_COLUMNS,
            f"{_CHANGE_KIND_EXPR} AS change_kind",
            "old.collection_name AS old_name",
            "new.collection_name AS new_name",
            "old.parent_collection AS old_parent",
            "new.parent_collection AS new_parent",
            "coalesce(count, 0) AS works",
        )
    )


def compute_subtree_counts(collections: DataFrame, items: DataFrame) -> DataFrame:
    """Count each collection's subcollections, direct works and works in its entire subtree.

    Works are pre-aggregated by their set of collection keys, so ancestors are joined once per set.
    """
    ancestors = trees.collect_ancestors(_nodes(collections), [LIBRARY])
    key_set_counts = (
        items.where(is_work() & (size("collections") > 0))
        .groupBy(LIBRARY, sort_array(distinct_values("collections")).alias("keys"))
        .agg(count("*").alias("works"))
        .withColumn("node", explode("keys"))
    )
    subtree_works = (
        skew_join(key_set_counts, ancestors, [LIBRARY, "node"])
        .selectExpr(LIBRARY, "keys", "works", "explode(lineage) AS collection_key")
        .distinct()
    )
    subtree_nodes = ancestors.selectExpr(LIBRARY, "explode(lineage) AS collection_key")
    return (
        union_all([subtree_nodes, subtree_works])
        .groupBy(*_COLLECTION_KEY_COLUMNS)
        .agg(
            expr("count_if(works IS NULL) - 1 AS subcollections"),
            expr(
                "sum(IF(array_contains(keys, collection_key), works, 0)) AS direct_works"
            ),
            expr("sum(coalesce(works, 0)) AS subtree_works"),
        )
    )


def find_unreachable_collections(collections: DataFrame) -> DataFrame:
    """Find collections unreachable from any root in their library, with the key that causes it."""
    nodes = _nodes(collections)
    unrooted = trees.find_unrooted_nodes(nodes, [LIBRARY])
    orphans = unrooted.where("missing IS NOT NULL").selectExpr(
        LIBRARY,
        "node AS collection_key",
        "'missing_parent' AS problem",
        "missing AS cause_key",
    )
    cycle_candidates = unrooted.where("missing IS NULL").select(*nodes.columns)
    cycle_problems = trees.find_cycles(cycle_candidates, [LIBRARY]).selectExpr(
        LIBRARY, "node", "IF(in_cycle, 'in_cycle', 'below_cycle')", "cycle"
    )
    return collections.drop("parent_collection").join(
        orphans.union(cycle_problems), _COLLECTION_KEY_COLUMNS
    )


def unfiled_works(collections: DataFrame, items: DataFrame) -> DataFrame:
    """Find works that have no collection or reference one missing from their library."""
    work_columns = ["item_key", LIBRARY, "title"]
    works = items.where(is_work()).select(
        *work_columns, distinct_values("collections").alias("keys")
    )
    # A work without collections gets one null key, which never matches and so passes the anti join.
    memberships = works.selectExpr(
        *work_columns,
        "size(keys) AS listed_keys",
        "explode_outer(keys) AS collection_key",
    )
    return (
        skew_join(memberships, collections, _COLLECTION_KEY_COLUMNS, "left_anti")
        .groupBy(*work_columns, "listed_keys")
        .agg(sort_array(collect_list("collection_key")).alias("unknown_keys"))
        .selectExpr(
            *work_columns,
            f"{_FILING_PROBLEM_EXPR} AS problem",
            "listed_keys - size(unknown_keys) AS known_keys",
            "unknown_keys",
        )
    )


def tag_counts(collections: DataFrame, items: DataFrame) -> DataFrame:
    """Count works per collection and manual tag, with their share of the collection."""
    tag_counts = (
        explode_collection_keys(items, "tags")
        .withColumn("tag", explode(distinct_non_empty_values("tags")))
        .groupBy(*_COLLECTION_KEY_COLUMNS, "tag")
        .agg(count("*").alias("works"))
    )
    work_counts = (
        explode_collection_keys(items)
        .groupBy(*_COLLECTION_KEY_COLUMNS)
        .agg(count("*").alias("collection_works"))
    )
    return skew_join(
        tag_counts,
        work_counts.join(collections, _COLLECTION_KEY_COLUMNS),
        _COLLECTION_KEY_COLUMNS,
    ).selectExpr(
        *_COLLECTION_KEY_COLUMNS,
        "tag",
        "collection_name",
        "works",
        "collection_works",
        "works / collection_works AS work_share",
    )


def build_reading_lists(collections: DataFrame, items: DataFrame) -> DataFrame:
    """List each collection's works with their notes, numbered in order of creators and title."""
    creators = array_join("creators", COMMA_SEPARATOR).alias("creators")
    memberships = explode_collection_keys(items, "item_key", creators, "title", "date")
    entries = skew_join(
        memberships, collections.drop("parent_collection"), _COLLECTION_KEY_COLUMNS
    )
    order_by = [asc_nulls_last(column) for column in ("creators", "title", "item_key")]
    numbered = number_rows(entries, _COLLECTION_KEY_COLUMNS, order_by, "entry_number")
    output_columns = [
        "entry_number",
        "collection_name",
        "item_key",
        "creators",
        "title",
        "date",
        "notes",
    ]
    notes = aggregate_notes(items, items.where(is_work()))
    return numbered.join(notes, "item_key", "left").select(
        *_COLLECTION_KEY_COLUMNS, *output_columns
    )


def _nodes(collections: DataFrame) -> DataFrame:
    return collections.selectExpr(
        LIBRARY, "collection_key AS node", "parent_collection AS parent"
    )
