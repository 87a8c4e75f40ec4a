"""Extract changed and deleted keys from a pull's listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from biblake.functions.payloads import (
    VARIANT_MAP_SCHEMA,
    variant_to_array,
    parse_valid_records,
    variant_to_long,
)
from biblake.operators.windows import top_n_per_group
from biblake.schemas import DELETION_LISTS

# Map each version listing, and each list within a deletion listing, to its change kind.
VERSION_KINDS = {"items": "item", "collections": "collection"}
DELETION_KINDS = dict(
    zip(
        DELETION_LISTS,
        ("deleted_item", "deleted_collection", "deleted_search", "deleted_tag"),
    )
)


def listed_keys(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per ``object_key`` occurrence.

    Each row includes its source record's metadata, ``change_kind`` and ``listed_version``.
    Version listings store keys as JSON member names; deletion listings store them in arrays.
    """
    members = parse_valid_records(listings, VARIANT_MAP_SCHEMA).select(
        *listings.drop("payload").columns,
        posexplode("body").alias("position", "member", "value"),
    )
    is_deletion = col("listing_kind") == "deleted"
    value = col("value")
    version_kinds, deletion_kinds = (
        map_from_arrays(lit(list(kinds)), lit(list(kinds.values())))
        for kinds in (VERSION_KINDS, DELETION_KINDS)
    )
    change_kind = when(is_deletion, deletion_kinds[col("member")]).otherwise(
        version_kinds[col("listing_kind")]
    )
    keys = when(is_deletion, variant_to_array(value, "string")).otherwise(
        array("member")
    )
    listed_keys = members.select(
        "*",
        change_kind.alias("change_kind"),
        when(~is_deletion, variant_to_long(value)).alias("listed_version"),
    ).withColumn("object_key", explode(keys))
    return listed_keys.dropna(subset=["change_kind", "object_key"]).drop(
        "member", "value"
    )


def get_listed_changes(listings: DataFrame) -> DataFrame:
    """Return the distinct changed items, listed collections and deleted items for each pull."""
    return (
        listed_keys(listings)
        .where("change_kind IN ('item', 'collection', 'deleted_item')")
        .groupBy("pull_id", "change_kind", "object_key")
        .agg(F.max("listed_version").alias("listed_version"))
    )


def filter_keys_by_kind(
    listed_keys: DataFrame, change_kind: str, key_column: str
) -> DataFrame:
    """Filter listed keys by ``change_kind`` and rename ``object_key`` to ``key_column``."""
    matching_keys = listed_keys.where(col("change_kind") == change_kind)
    return matching_keys.drop("change_kind").withColumnRenamed("object_key", key_column)


def get_deleted_items(listings: DataFrame) -> DataFrame:
    """Return each ``item_key`` occurrence in the deletion listings, with its record's metadata."""
    deleted_keys = listed_keys(listings.where("listing_kind = 'deleted'"))
    return filter_keys_by_kind(deleted_keys, "deleted_item", "item_key")


def select_items_to_sync(listed_keys: DataFrame, limit: int = 0) -> DataFrame:
    """Return the changed item keys for each pull.

    If ``limit`` is set, keep that many per pull, ordered by ``place``, with their rank in ``turn``.
    """
    changed_keys = filter_keys_by_kind(listed_keys, "item", "item_key")
    return (
        top_n_per_group(changed_keys, ["pull_id"], ["place"], limit, "turn")
        if limit
        else changed_keys
    )
