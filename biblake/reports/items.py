"""Item table reports: field completeness, years, attachments, orphans and view sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    when,
    zeroifnull,
)

from biblake.functions.aggregates import argmax
from biblake.functions.items import get_field_columns, is_active_child, is_work
from biblake.functions.text import publication_year
from biblake.operators.changes import union_all
from biblake.operators.joins import skew_join
from biblake.operators.trees import find_unrooted_nodes
from biblake.plans.views import build_placements
from biblake.reports.filing import explode_collection_keys
from biblake.schemas import LIBRARY
from biblake.sources.tables import State

# Attachments store their content type and link mode in these columns.
_IS_STORED_PDF = "type = 'application/pdf' AND startswith(archive_location, 'imported')"

_ROLLUP_LEVEL_EXPR = """
    CASE grouping_id() WHEN 0 THEN 'year' WHEN 1 THEN 'decade' WHEN 3 THEN 'type' ELSE 'all' END
"""


def compute_field_completeness(items: DataFrame) -> DataFrame:
    """Compute the fill rate, distinct count and maximum length per item type and field column."""
    works = items.where(is_work())
    columns = get_field_columns(items)
    group_columns = ["item_type", "column_name"]
    field_stats = (
        works.unpivot("item_type", columns, "column_name", "value")
        .where("value <> ''")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("filled"),
            count_distinct("value").alias("distinct_values"),
            F.max(length("value")).alias("longest"),
        )
    )
    return (
        works.groupBy("item_type")
        .agg(count("*").alias("works"))
        .withColumn("column_name", explode(lit(columns)))
        .join(field_stats, group_columns, "left")
        .fillna(0, ["filled", "distinct_values"])
        .withColumn("filled_share", col("filled") / col("works"))
        .select(
            *group_columns,
            "works",
            "filled",
            "filled_share",
            "distinct_values",
            "longest",
        )
    )


def build_year_rollup(items: DataFrame) -> DataFrame:
    """Roll up work, library and venue counts by type, decade and year. Year 0 means unknown."""
    rollup_columns = ["item_type", "pub_decade", "pub_year"]
    return (
        items.where(is_work())
        .withColumn("pub_year", zeroifnull(publication_year("date")))
        .withColumn("pub_decade", F.expr("pub_year - pub_year % 10"))
        .rollup(*rollup_columns)
        .agg(
            F.expr(_ROLLUP_LEVEL_EXPR).alias("rollup_level"),
            count("*").alias("works"),
            count_distinct(LIBRARY).alias("libraries"),
            count_distinct("publication_title").alias("venues"),
        )
        .select("rollup_level", *rollup_columns, "works", "libraries", "venues")
    )


def compute_attachment_coverage(items: DataFrame) -> DataFrame:
    """Count the works with attachments, a stored PDF or notes, per library and item type."""
    note_counts = (
        items.where(is_active_child("note"))
        .groupBy("parent_item")
        .agg(count("*").alias("notes"))
    )
    attachments = (
        items.where(is_active_child("attachment"))
        .join(
            note_counts.withColumnRenamed("parent_item", "item_key"), "item_key", "left"
        )
        .selectExpr("parent_item", "notes", f"({_IS_STORED_PDF}) IS true AS is_pdf")
    )
    descendant_stats = (
        union_all([attachments, note_counts])
        .groupBy(col("parent_item").alias("item_key"))
        .agg(
            count("is_pdf").alias("attachments"),
            F.max("is_pdf").alias("has_pdf"),
            F.sum("notes").alias("notes"),
        )
    )
    return (
        items.where(is_work())
        .join(descendant_stats, "item_key", "left")
        .groupBy(LIBRARY, "item_type")
        .agg(
            count("*").alias("works"),
            F.expr("count_if(attachments > 0) AS with_attachment"),
            count_if("has_pdf").alias("with_stored_pdf"),
            count("notes").alias("with_note"),
            zeroifnull(F.sum("attachments")).alias("attachments"),
            zeroifnull(F.sum("notes")).alias("notes"),
        )
    )


def find_orphans(items: DataFrame) -> DataFrame:
    """Return items whose parent is missing and all their descendants, with the missing key."""
    unrooted = find_unrooted_nodes(
        items.selectExpr("item_key AS node", "parent_item AS parent")
    )
    orphans = unrooted.where("missing IS NOT NULL").selectExpr(
        "node AS item_key", "missing AS missing_key", "depth"
    )
    item_details = items.select(
        "item_key", LIBRARY, "item_type", "title", "deleted", "parent_item"
    )
    return item_details.join(orphans, "item_key")


def forecast_view_sizes(state: State) -> DataFrame:
    """Compute the item views' row counts per library without building the views."""
    collection_placement_counts = (
        build_placements(state.collections).groupBy("collection_key").count()
    )
    item_placement_counts = (
        skew_join(
            explode_collection_keys(state.items, "item_key"),
            collection_placement_counts,
            "collection_key",
        )
        .groupBy("item_key")
        .agg(F.sum("count").alias("places"))
    )
    bundled_row_count = when(
        is_work(), F.expr("greatest(places, 1) * greatest(size(tags), 1)")
    )
    item_sizes = (
        state.items.join(item_placement_counts, "item_key", "left")
        .withColumn("bundled_rows", bundled_row_count)
        .withColumn(
            "item_rows", F.expr("bundled_rows * greatest(size(automatic_tags), 1)")
        )
    )
    agg_exprs = {
        "total_items": "count(*)",
        "non_deleted_items": "count_if(NOT deleted)",
        "works": "count(item_rows)",
        "item_view_rows": "sum(item_rows)",
        "bundled_view_rows": "sum(bundled_rows)",
    }
    library_sizes = item_sizes.groupBy(LIBRARY).agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items()),
        argmax("item_key", by="item_rows").alias("largest_item"),
        F.max("item_rows").alias("largest_item_rows"),
    )
    return (
        state.libraries.select(LIBRARY)
        .join(library_sizes, LIBRARY, "left")
        .fillna(0, list(agg_exprs))
    )
