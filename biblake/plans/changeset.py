"""What a set of pulls brings: deletions, items, collections and history rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, struct

from biblake.functions.aggregates import collect_sorted_list
from biblake.operators.changes import keep_keys, get_latest_rows
from biblake.operators.joins import skew_join
from biblake.operators.sieves import filter_with_bitmap
from biblake.plans.listings import DELETION_KINDS, filter_keys_by_kind, listed_keys
from biblake.plans.normalize import normalize_collections, normalize_items
from biblake.schemas import LIBRARY
from biblake.sources.fields import Field
from biblake.sources.tables import LandedTables

# What names an item within a pull, and what makes one of its records newer than another.
PULLED_ITEM_KEY_COLUMNS = ["pull_id", "item_key"]
ITEM_ORDER_COLUMNS = ["item_version", "record_id"]


def get_pulled_records(records: DataFrame, pulls: DataFrame) -> DataFrame:
    """The records of the given pulls, each under its pull's library."""
    return skew_join(records.drop(LIBRARY), pulls.select("pull_id", LIBRARY), "pull_id")


def get_pulled_keys(
    listings: DataFrame, pulls: DataFrame, placed: bool = False
) -> DataFrame:
    """The distinct keys that the given pulls list, by ``change_kind``.

    If ``placed``, each has the ``place`` of its first mention: its page, and where on that page.
    """
    mentions = listed_keys(get_pulled_records(listings, pulls))
    key = ["pull_id", LIBRARY, "change_kind", "object_key"]
    if placed:
        return mentions.groupBy(*key).agg(
            F.min(struct("record_id", "position")).alias("place")
        )
    return mentions.select(*key).distinct()


def parse_pulled_items(
    records: DataFrame, pulls: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """The row of each readable record of the pulls, shaped where the record is read."""
    wanted = filter_with_bitmap(
        records, ["pull_id"], lambda rows: keep_keys(rows, pulls, ["pull_id"])
    )
    return normalize_items(wanted, fields, keep=["pull_id", *ITEM_ORDER_COLUMNS])


def get_latest_items(fetched: DataFrame, keys: DataFrame) -> DataFrame:
    """The newest of the ``pulled_items`` for each of ``keys``, whose columns override its own."""
    overridden = keys.drop(*PULLED_ITEM_KEY_COLUMNS).columns
    return get_latest_rows(
        fetched.drop(*overridden), PULLED_ITEM_KEY_COLUMNS, ITEM_ORDER_COLUMNS
    ).join(keys, PULLED_ITEM_KEY_COLUMNS)


def get_pulled_collections(
    records: DataFrame, pulls: DataFrame, listed: DataFrame
) -> DataFrame:
    """For each collection that the pulls list, the row of its newest readable record, if any."""
    key = ["pull_id", "collection_key"]
    order = ["collection_version", "record_id"]
    rows = normalize_collections(
        get_pulled_records(records, pulls), keep=["pull_id", *order]
    )
    wanted = filter_keys_by_kind(listed, "collection", "collection_key").select(*key)
    return get_latest_rows(rows, key, order).join(wanted, key).drop("pull_id", *order)


def load_pulled_collections(landed: LandedTables, pulls: DataFrame) -> DataFrame:
    """``pulled_collections`` for callers that have no other use for the pulls' listings."""
    listed = get_pulled_keys(
        landed.listings.where("listing_kind = 'collections'"), pulls
    )
    return get_pulled_collections(landed.collections, pulls, listed)


def build_history_rows(pulls: DataFrame, listed: DataFrame) -> DataFrame:
    """One history row for each pull, with every key that it lists as changed or deleted.

    Spark refuses a row of over 2 GB, which is about 130 million keys; the sync then fails.
    """
    kinds = ["item", *DELETION_KINDS.values()]
    lists = (
        listed.where("change_kind <> 'collection'")
        .groupBy("pull_id")
        .agg(
            *(
                collect_sorted_list("object_key", f"change_kind = '{kind}'").alias(kind)
                for kind in kinds
            )
        )
    )

    def keys(kind: str) -> Column:
        return coalesce(kind, array())

    deleted = struct(*(keys(kind).alias(name) for name, kind in DELETION_KINDS.items()))
    return pulls.join(lists, "pull_id", "left").select(
        LIBRARY,
        col("started_at").alias("synced"),
        col("since_version").alias("version_from"),
        col("head").alias("version_to"),
        keys("item").alias("modified"),
        deleted.alias("deleted"),
    )
