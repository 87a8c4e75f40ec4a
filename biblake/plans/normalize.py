"""Normalize semi-structured item and collection payloads into typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when, zip_with

from biblake.functions.identifiers import resolve_url, identifiers, url_source
from biblake.functions.items import extract_creator_names, extract_tag_texts, parse_tags
from biblake.functions.payloads import (
    variant_to_array,
    filled_member,
    truthy_text_or_null,
    payload_if_ambiguous,
    parse_valid_records,
)
from biblake.schemas import CHILD_TYPES, LIBRARY
from biblake.sources.fields import Field
from biblake.sources.scratch import materialize

# Fields whose columns are reused by attachments and notes, mapped to the source payload member.
CHILD_MEMBERS = {
    "place": "filename",
    "archiveLocation": "linkMode",
    "abstractNote": "note",
    "type": "contentType",
}

_TEXT_MEMBERS = ("itemType", "parentItem", *CHILD_MEMBERS.values())
_TYPED_MEMBERS = ("deleted", "creators", "collections", "tags")

# Payload members that the sync recognizes but that are not bibliographic fields.
STRUCTURE_MEMBERS = ("key", *_TEXT_MEMBERS, *_TYPED_MEMBERS)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``. Rows with the same id are identical, so any one can be kept.

    Duplicate ids are rare and are found from that column alone, so only their payloads are sorted.
    """
    duplicate_ids = materialize(
        records.groupBy("record_id").count().where("count > 1").drop("count")
    )
    duplicate_records = records.join(duplicate_ids, "record_id", "left_semi")
    unique_records = records.join(duplicate_ids, "record_id", "left_anti")
    # Without repartitioning, a table with a few small files leaves most cores idle during parsing.
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() * 2 < parallelism:
        unique_records = unique_records.repartition(parallelism, "record_id")
    return unique_records.union(duplicate_records.dropDuplicates(["record_id"]))


def normalize_items(
    records: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each parseable record to an item table row, with the ``keep`` columns first."""
    return build_item_rows(parse_items(records, fields), fields, keep)


def parse_items(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse valid records into a ``body`` struct with only the members needed for ``fields``.

    This is the cheaper step of ``normalize_items``. Dropping superseded records before
    ``build_item_rows`` avoids processing them further. Neither step shuffles, so both also
    support streaming DataFrames.
    """
    string_fields = (f"`{name}`: string" for name in _get_text_members(fields))
    variant_fields = (f"{name}: variant" for name in _TYPED_MEMBERS)
    parsed = parse_valid_records(
        records, f"struct<{', '.join([*string_fields, *variant_fields])}>"
    )
    return parsed.withColumn("payload", payload_if_ambiguous())


def build_item_rows(
    parsed: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Build item table rows from the output of ``parse_items``.

    Coalesces field aliases, splits tags by type, extracts creator names and backfills URLs.
    """
    names = _get_text_members(fields)
    name_array = expr(f"array({', '.join(map(repr, names))})")
    value_array = expr(f"array({', '.join(f'body.`{name}`' for name in names)})")
    text_exprs = {name: f"texts[{index}]" for index, name in enumerate(names)}
    is_child = col("is_child")
    prepared = parsed.withColumns(
        {
            "texts": zip_with(name_array, value_array, filled_member),
            "is_child": expr(f"(body.itemType IN {CHILD_TYPES}) IS true"),
            "typed_tags": parse_tags(col("body.tags")),
        }
    )
    rows = prepared.select(
        *keep,
        "item_key",
        when(is_child, expr(text_exprs["parentItem"])).alias("parent_item"),
        LIBRARY,
        truthy_text_or_null(col("body.deleted")).isNotNull().alias("deleted"),
        expr(text_exprs["itemType"]).alias("item_type"),
        when(~is_child, extract_creator_names(col("body.creators"))).alias("creators"),
        variant_to_array(col("body.collections"), "string").alias("collections"),
        extract_tag_texts("typed_tags", automatic=False).alias("tags"),
        extract_tag_texts("typed_tags", automatic=True).alias("automatic_tags"),
        *(_resolve_field_value(field, text_exprs) for field in fields),
    )
    return rows.withColumn(
        "url", resolve_url(col("url"), identifiers(col("doi"), "extra"))
    )


def normalize_collections(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each parseable record to a collection table row, with the ``keep`` columns first."""
    return parse_valid_records(
        records, "struct<name: string, parentCollection: variant>"
    ).select(
        *keep,
        "collection_key",
        LIBRARY,
        truthy_text_or_null(col("body.parentCollection")).alias("parent_collection"),
        col("body.name").alias("collection_name"),
    )


def extract_item_links(records: DataFrame) -> DataFrame:
    """Return the identifiers, resolved URL and URL source for each parseable item record."""
    members = parse_valid_records(
        records, "struct<url: variant, DOI: variant, extra: variant>"
    ).select(
        "record_id",
        "item_key",
        *(
            truthy_text_or_null(col("body")[name]).alias(name.lower())
            for name in ("url", "DOI", "extra")
        ),
    )
    identifier_exprs = identifiers(col("doi"), "extra")
    identifier_columns = {kind: col(kind) for kind in identifier_exprs}
    links = members.withColumns(identifier_exprs).select(
        "record_id",
        "item_key",
        *identifier_columns,
        url_source(col("url"), identifier_columns).alias("url_source"),
        resolve_url(col("url"), identifier_columns).alias("url"),
    )
    return links.distinct()


def _get_text_members(fields: Sequence[Field]) -> list[str]:
    field_names = (name for field in fields for name in (field.name, *field.aliases))
    return list(dict.fromkeys([*_TEXT_MEMBERS, *field_names]))


def _resolve_field_value(field: Field, text_exprs: Mapping[str, str]) -> Column:
    """Resolve a field from its highest-priority populated alias; child items ignore aliases."""
    work_exprs = ", ".join(text_exprs[name] for name in (*field.aliases, field.name))
    child_expr = text_exprs[CHILD_MEMBERS.get(field.name, field.name)]
    return expr(f"IF(is_child, {child_expr}, coalesce({work_exprs}))").alias(
        field.column
    )
