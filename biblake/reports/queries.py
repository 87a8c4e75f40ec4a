"""Job entry points that run the exact reports on a data directory or a store.

Jobs that write results use ``output``, which defaults to a new directory under the shared
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblake.operators.changes import keep_keys
from biblake.plans import changeset
from biblake.plans.pulls import get_pulls_to_apply
from biblake.plans.queries import publish_item_rows
from biblake.reports import (
    creators,
    filing,
    history,
    items,
    landing,
    publications,
    search,
    tags,
)
from biblake.reports.versions import build_version_intervals
from biblake.schemas import LIBRARY
from biblake.sources.json_files import write_json
from biblake.sources.scratch import resolve_output_folder
from biblake.sources.store import Store
from biblake.sources.tables import read_items, read_landed, read_state


def fetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pull fetched exactly what it listed, at the listed versions."""
    return landing.find_fetch_mismatches(read_landed(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload members by item type to show which ones the sync ignores."""
    landed = read_landed(spark, data_dir)
    return landing.profile_payload_members(landed.items, landed.fields)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared across libraries, where matching by key overwrites or duplicates rows."""
    return landing.find_key_collisions(
        read_landed(spark, data_dir), read_state(spark, data_dir)
    )


def library_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how far each library's state lags behind its landed pulls."""
    return landing.compute_freshness(
        read_landed(spark, data_dir), read_state(spark, data_dir)
    )


def item_version_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each fetched item version with its payload and validity interval, for as-of queries."""
    landed = read_landed(spark, data_dir)
    intervals = build_version_intervals(landed.items, landed.listings)
    return Store(spark, output).publish("item_versions", intervals).drop("payload")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count syncs and changed items per library and day, with a trailing 28-day total."""
    return history.compute_daily_activity(read_state(spark, data_dir).history)


def item_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each item's changes, deletions and restorations in the sync history."""
    return history.summarize_item_lifecycles(read_state(spark, data_dir).history)


def library_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each library's item count after every sync from the history."""
    return history.compute_library_growth(read_state(spark, data_dir).history)


def history_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in version ranges, and cursors that do not match the history."""
    state = read_state(spark, data_dir)
    return history.find_version_chain_breaks(state.history, state.libraries)


def history_store_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that differ between the replayed history and the item table."""
    state = read_state(spark, data_dir)
    return history.find_store_mismatches(state.history, state.items)


def collection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the collections that the next sync adds, removes, renames or moves."""
    landed = read_landed(spark, data_dir)
    state = read_state(spark, data_dir)
    pulls, landed = get_pulls_to_apply(landed, state.libraries)
    stored_collections = keep_keys(state.collections, pulls, [LIBRARY])
    return filing.diff_collections(
        stored_collections,
        changeset.load_pulled_collections(landed, pulls),
        state.items,
    )


def collection_subtree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the works in each collection, both directly and including its subcollections."""
    return filing.compute_subtree_counts(*_read_collections_and_items(spark, data_dir))


def unreachable_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collections unreachable from a root, with the cause: a missing ancestor or a cycle."""
    return filing.find_unreachable_collections(read_state(spark, data_dir).collections)


def unfiled_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the works that are in no collection, or in one that no longer exists."""
    return filing.unfiled_works(*_read_collections_and_items(spark, data_dir))


def collection_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works (not view rows) per collection and manual tag."""
    return filing.tag_counts(*_read_collections_and_items(spark, data_dir))


def collection_reading_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each collection as a numbered reading list to a new directory of JSON files."""
    entries = filing.build_reading_lists(*_read_collections_and_items(spark, data_dir))
    return write_json(entries, resolve_output_folder(spark, output))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's ten most used manual tags and ten most used automatic tags."""
    return tags.get_top_tags(read_items(spark, data_dir))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that differ only in case, spacing or hyphens, and suggest a canonical spelling."""
    return tags.find_spelling_variants(read_items(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-occurrence between manual and automatic tags."""
    return tags.compute_cooccurrence(read_items(spark, data_dir))


def tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules in which two automatic tags predict a third."""
    return tags.mine_association_rules(read_items(spark, data_dir))


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored items that gain or lose each tag in their latest fetched version."""
    return tags.count_tag_changes(
        read_items(spark, data_dir), read_landed(spark, data_dir).items
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's completeness and cardinality by item type."""
    return items.compute_field_completeness(read_items(spark, data_dir))


def publication_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works by item type, decade and year of publication, with subtotals."""
    return items.build_year_rollup(read_items(spark, data_dir))


def attachment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works with attachments, a stored PDF or notes, per library and item type."""
    return items.compute_attachment_coverage(read_items(spark, data_dir))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items whose parent is missing, along with their descendants."""
    return items.find_orphans(read_items(spark, data_dir))


def view_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each library's view row count and highest fan-out item before publishing."""
    return items.forecast_view_sizes(read_state(spark, data_dir))


def duplicate_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works with duplicate DOIs within a library and build a merge plan."""
    return publications.build_merge_plan(
        publications.find_duplicate_copies(read_items(spark, data_dir))
    )


def duplicate_work_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge plan with one row per copy, which scales to any number of duplicates."""
    return publications.find_duplicate_copies(read_items(spark, data_dir)).drop(
        "tags", "collections"
    )


def union_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group works from all libraries into publications by any shared identifier."""
    return publications.build_union_catalog(read_items(spark, data_dir))


def library_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find library pairs with publications in common and measure their overlap."""
    return publications.compute_library_overlap(read_items(spark, data_dir))


def creator_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every creator: works, first authorships, active years and main venue."""
    return creators.profile_creators(read_items(spark, data_dir))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-author graph, weighting each shared work according to its author count."""
    return creators.build_coauthor_pairs(read_items(spark, data_dir))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group creators into connected components of the co-author graph."""
    return creators.find_coauthor_groups(read_items(spark, data_dir))


def creator_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank creators by PageRank centrality in the co-author graph."""
    return creators.compute_pagerank(read_items(spark, data_dir))


def faceted_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None, tag: str = "to read"
) -> DataFrame:
    """Publish the item view, filter it by tag, and count the matches by facet."""
    return search.compute_facet_counts(publish_item_rows(spark, data_dir, output), tag)


def search_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten full-text search results for each of the twenty most used manual tags."""
    stored_items = read_items(spark, data_dir)
    return search.rank_works_by_tfidf(
        stored_items, search.get_popular_searches(stored_items)
    )


def _read_collections_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    state = read_state(spark, data_dir)
    return state.collections, state.items
