"""The three published views: item rows, item rows with bundled tags, and the activity log."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, explode_outer, expr

from biblake.functions.items import get_field_columns, is_active_child, is_work
from biblake.functions.text import COMMA_SEPARATOR, delimiter_text
from biblake.operators.changes import keep_keys
from biblake.operators.joins import membership_join, skew_join
from biblake.operators.pairs import repartition_for_compute
from biblake.operators.sieves import BitmapFilter
from biblake.operators.trees import build_root_paths
from biblake.schemas import LIBRARY
from biblake.sources.store import MissingTableError, Snapshot
from biblake.sources.tables import State

log = logging.getLogger(__name__)

ITEM_VIEW = "items"
BUNDLED_VIEW = "items_bundled_autotags"
ACTIVITY_VIEW = "history"
VIEWS = (ITEM_VIEW, BUNDLED_VIEW, ACTIVITY_VIEW)

# A work whose tags explode to more rows than this is split across tasks to avoid skew.
ROWS_PER_WORK = 4096

# Item view columns that always have Bloom filters enabled for lookups by value.
LOOKUP_COLUMNS = ("tag", "automatic_tag", "collection")

_SYNC_COLUMNS = (LIBRARY, "synced", "version_from", "version_to")


def collection_paths(collections: DataFrame) -> DataFrame:
    """Build a breadcrumb (``, Root, Child``) for each path from a root to a collection."""
    nodes = collections.selectExpr(
        "collection_key AS node",
        "parent_collection AS parent",
        "collection_name",
        LIBRARY,
    )
    return build_root_paths(nodes, "collection_name", COMMA_SEPARATOR).selectExpr(
        "node AS collection_key", LIBRARY, "root AS root_key", "depth", "path"
    )


def build_placements(collections: DataFrame) -> DataFrame:
    """Build a lookup table on ``collection_key`` with one row per collection and path."""
    paths = collection_paths(collections).select("collection_key", "path")
    collection_names = collections.selectExpr(
        "collection_key", "collection_name AS collection"
    )
    return collection_names.join(paths, "collection_key", "left")


def aggregate_notes(items: DataFrame, works: DataFrame) -> DataFrame:
    """Concatenate the notes for each ``item_key`` in ``works``, one per line, in note key order."""
    notes = items.where(is_active_child("note")).selectExpr(
        "parent_item AS item_key", "item_key AS note_key", "abstract_note"
    )
    # Drop notes whose parent is not a work first, since a missing parent can be a hot key.
    return (
        keep_keys(notes, works, ["item_key"])
        .groupBy("item_key")
        .agg(
            expr(
                r"listagg(abstract_note, '\n') WITHIN GROUP (ORDER BY note_key) AS notes"
            )
        )
    )


def build_placed_works(
    state: State,
    placements: DataFrame,
    delimiter: str = "comma",
    library_subset: DataFrame | None = None,
) -> DataFrame:
    """Build the shared input of both item views: one row per work and placement.

    ``library_subset`` optionally restricts the libraries. All joins happen here, before the tags
    are exploded, to avoid shuffling exploded rows. Library names and placements are looked up
    using only the keys, so the wide rows are shuffled just once, by ``item_key``.
    """
    works = state.items.where(is_work())
    libraries = state.libraries
    if library_subset is not None:
        works = BitmapFilter(library_subset, [LIBRARY]).candidates(works)
        libraries = keep_keys(libraries, library_subset, [LIBRARY])
    library_names = skew_join(works, libraries, LIBRARY).select(
        "item_key", "library_name"
    )
    placed = (
        membership_join(works, "item_key", "collections", placements, "collection_key")
        .join(library_names, "item_key")
        .join(aggregate_notes(state.items, works), "item_key", "left")
    )
    return placed.select(
        LIBRARY,
        col("library_name").alias("name"),
        array_join("creators", COMMA_SEPARATOR).alias("creators"),
        "collection",
        expr("concat(name, coalesce(path, '')) AS parent_collections"),
        "tags",
        "automatic_tags",
        array_join("automatic_tags", delimiter_text(delimiter)).alias(
            "all_automatic_tags"
        ),
        "notes",
        expr("IF(contains(extra, ':'), '', extra) AS extra"),
        *(column for column in get_field_columns(state.items) if column != "extra"),
    )


def item_rows(placed: DataFrame) -> DataFrame:
    """Return one row per work, collection, tag and automatic tag.

    ``placed`` is the materialized output of ``build_placed_works``.
    """
    is_large = expr(
        f"(bigint(array_size(tags)) * array_size(automatic_tags) > {ROWS_PER_WORK}) IS true"
    )
    small, large = (
        _explode_outer(placed.where(condition), "tags", "tag")
        for condition in (~is_large, is_large)
    )
    tag_rows = small.union(
        repartition_for_compute(large, LIBRARY, "collection", "title", "tag")
    )
    return _explode_outer(tag_rows, "automatic_tags", "automatic_tag")


def bundled_rows(placed: DataFrame) -> DataFrame:
    """Return one row per work, collection and tag, with automatic tags concatenated.

    ``placed`` is the output of ``build_placed_works``.
    """
    bundled = placed.drop("automatic_tags").withColumnRenamed(
        "all_automatic_tags", "automatic_tag"
    )
    return _explode_outer(bundled, "tags", "tag")


def explode_key_events(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the history into a ``modified`` or ``deleted`` event per ``item_key`` occurrence."""
    sync_columns = [*_SYNC_COLUMNS, *extra_columns]
    stack_expr = (
        "stack(2, 'modified', modified, 'deleted', deleted.items) AS (action, keys)"
    )
    return (
        history.selectExpr(*sync_columns, stack_expr)
        .selectExpr(*sync_columns, "action", "explode(keys) AS item_key")
        .where("item_key IS NOT NULL")
    )


def build_activity_view(history: DataFrame, libraries: DataFrame) -> DataFrame:
    """Build the activity log, with one row per key that a sync modified or deleted.

    The library prefix is included as the last column because library names are not unique.
    Deduplication and the name join both happen before the key arrays are exploded.
    """
    library_names = libraries.select(LIBRARY, "library_name")
    merge_arrays = "array_distinct(flatten(collect_set({})))".format
    syncs = history.groupBy(*_SYNC_COLUMNS).agg(
        expr(f"{merge_arrays('modified')} AS modified"),
        expr(f"struct({merge_arrays('deleted.items')} AS items) AS deleted"),
    )
    return explode_key_events(
        skew_join(syncs, library_names, LIBRARY, "left"), "library_name"
    ).selectExpr(
        "synced",
        "library_name AS library",
        "action",
        "item_key AS key",
        "version_from",
        "version_to",
        LIBRARY,
    )


def bloom_filter_options(
    view: DataFrame, extra_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Return Parquet options that enable Bloom filters, so lookups by value skip most row groups.

    Parquet omits the filter when the column's dictionary already serves the same purpose.
    """
    requested = {*LOOKUP_COLUMNS, *extra_columns}
    if unknown := requested - set(view.columns):
        log.warning(
            "ignoring unknown lookup columns %s; the view has %s", unknown, view.columns
        )
    return {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in requested - unknown
    }


def register_views(snapshot: Snapshot) -> None:
    """Register every snapshot table, including the published views, as a Spark SQL temp view."""
    if not snapshot.tables:
        raise MissingTableError(f"{snapshot.store.root} has no tables")
    for name in snapshot.tables:
        table = snapshot.read(name)
        (
            table.drop(LIBRARY) if name == ACTIVITY_VIEW else table
        ).createOrReplaceTempView(name)


def _explode_outer(df: DataFrame, array_column: str, alias: str) -> DataFrame:
    """Explode an array column in place and rename it; an empty or null array yields one null."""
    return df.withColumn(array_column, explode_outer(array_column)).withColumnRenamed(
        array_column, alias
    )
