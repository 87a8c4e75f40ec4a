"""Streaming jobs that incrementally update the item, collection and tag count tables."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from biblake.concurrency import run_concurrently
from biblake.functions.items import (
    get_field_columns,
    is_work,
    extract_tag_texts,
    parse_tags,
)
from biblake.functions.payloads import (
    truthy_text_or_null,
    is_readable,
    parse_valid_records,
)
from biblake.functions.text import distinct_non_empty_values
from biblake.operators.changes import keep_keys, get_latest_rows, union_all
from biblake.plans.listings import get_deleted_items
from biblake.plans.normalize import normalize_collections, parse_items, build_item_rows
from biblake.schemas import LIBRARY
from biblake.sources.fields import Field, resolve_fields, read_fields
from biblake.sources.scratch import materialize
from biblake.sources.store import Draft
from biblake.sources.tables import open_tables, read_items, read_landed
from biblake.streaming.job import StreamJob
from biblake.sources.memory import superseding


class ItemMerge(StreamJob):
    """Apply the latest upsert or deletion for each key to the stored items.

    The ordering columns of the latest event are retained even for deleted keys (as tombstones),
    so a late-arriving older record can neither overwrite a newer one nor restore a deleted key.
    """

    table = "current_items"
    _ORDER = ("pull_id", "is_upsert", "item_version", "record_id")

    def prepare(self, draft: Draft) -> None:
        stored_table = open_tables(self.spark, self.data_dir).tables["stored_items"]
        draft.tables[self.table] = replace(
            stored_table, schema=f"{stored_table.schema}, record_id bigint"
        )
        draft.declare(
            "applied_events",
            "item_key string, pull_id bigint, is_upsert boolean, item_version int, "
            "record_id bigint",
        )

    @cached_property
    def fields(self) -> list[Field]:
        """The fields of the stored item table, with their current aliases."""
        api_fields = read_fields(read_landed(self.spark, self.data_dir).fields)
        return resolve_fields(
            get_field_columns(read_items(self.spark, self.data_dir)), api_fields
        )

    def events(self) -> DataFrame:
        records = parse_items(self.source("api_items"), self.fields)
        deletions = get_deleted_items(self.source("api_listings")).select(
            "item_key", "pull_id"
        )
        return union_all([records, deletions]).withColumn(
            "is_upsert", isnotnull("record_id")
        )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        key_columns = ["item_key"]
        latest_events = build_item_rows(
            get_latest_rows(batch, key_columns, self._ORDER),
            self.fields,
            keep=self._ORDER,
        )
        events_to_apply = latest_events = materialize(latest_events)
        if not draft.is_unwritten("applied_events"):
            # Only events applied from the batch's earliest pull onward can supersede its events.
            (min_pull_id,) = latest_events.agg(F.min("pull_id")).first()
            applied_events = draft.read("applied_events").where(
                col("pull_id") >= min_pull_id
            )
            events_to_apply = superseding(
                latest_events, applied_events, key_columns, self._ORDER
            )
        upserts = events_to_apply.where("is_upsert").select(
            *draft.read(self.table).columns
        )
        run_concurrently(
            self.spark,
            lambda: draft.patch(
                self.table, upserts, events_to_apply.select(*key_columns)
            ),
            lambda: draft.append(
                "applied_events", events_to_apply.select(*key_columns, *self._ORDER)
            ),
        )


class CollectionReplace(StreamJob):
    """Replace each library's stored collections with those from its latest pull."""

    table = "current_collections"
    _COLUMNS = (
        f"{LIBRARY} string, collection_key string, parent_collection string, "
        "collection_name string, pull_id bigint"
    )
    _ORDER = ("collection_version", "record_id")

    def prepare(self, draft: Draft) -> None:
        stored_table = open_tables(self.spark, self.data_dir).tables[
            "stored_collections"
        ]
        draft.tables[self.table] = replace(stored_table, schema=self._COLUMNS)
        record_schema = f"{self._COLUMNS}, collection_version int, record_id bigint"
        draft.declare("newest_records", record_schema, bucket_by=LIBRARY)

    def events(self) -> DataFrame:
        records = normalize_collections(
            self.source("api_collections"), ["pull_id", *self._ORDER]
        )
        # Emit listings as null-key events so that pulls with no collections are still detected.
        listings = self.source("api_listings").where("listing_kind = 'collections'")
        return union_all(
            [records, listings.where(is_readable("payload"))[LIBRARY, "pull_id"]]
        )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        batch = materialize(batch)
        affected_libraries = batch.select(LIBRARY).distinct()
        existing_records = keep_keys(
            draft.read_near("newest_records", batch), affected_libraries, [LIBRARY]
        )
        all_records = union_all([existing_records, batch])
        latest_pulls = all_records.groupBy(LIBRARY).agg(
            F.max("pull_id").alias("pull_id")
        )
        latest_pull_records = keep_keys(all_records, latest_pulls, [LIBRARY, "pull_id"])
        upserted_records = draft.upsert(
            "newest_records",
            get_latest_rows(
                latest_pull_records, [LIBRARY, "collection_key"], self._ORDER
            ),
            [LIBRARY],
        )
        collections = upserted_records.where("collection_key IS NOT NULL").drop(
            *self._ORDER
        )
        draft.patch(self.table, collections, affected_libraries)


class TagCounts(StreamJob):
    """Maintain work counts per library and manual tag by applying each batch's deltas."""

    table = "tag_counts"
    _ITEM = (LIBRARY, "item_key")
    _ORDER = ("item_version", "record_id")

    def prepare(self, draft: Draft) -> None:
        draft.declare(
            self.table, f"{LIBRARY} string, tag string, works bigint", bucket_by=LIBRARY
        )
        draft.declare(
            "item_tags",
            f"{LIBRARY} string, item_key string, item_version int, record_id bigint, "
            "tags array<string>",
            bucket_by=LIBRARY,
        )
        # A stored row has no version, so any fetched record for the same item supersedes it.
        stored_tags = draft.append(
            "item_tags", self._counted_tags(read_items(self.spark, self.data_dir))
        )
        draft.append(self.table, self._tally(stored_tags.withColumn("works", lit(1))))

    def events(self) -> DataFrame:
        body_schema = "struct<itemType: string, deleted: variant, tags: variant>"
        items = parse_valid_records(self.source("api_items"), body_schema).withColumns(
            {
                "item_type": col("body.itemType"),
                "deleted": truthy_text_or_null(col("body.deleted")).isNotNull(),
                "tags": extract_tag_texts(
                    parse_tags(col("body.tags")), automatic=False
                ),
            }
        )
        return self._counted_tags(items, *self._ORDER)

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        item_key_columns = list(self._ITEM)
        latest_items = materialize(
            get_latest_rows(batch, item_key_columns, self._ORDER)
        )
        existing_items = draft.read_near("item_tags", latest_items)
        new_versions = superseding(
            latest_items, existing_items, item_key_columns, self._ORDER
        )
        old_versions = existing_items.join(new_versions, item_key_columns, "left_semi")
        item_deltas = union_all(
            [
                new_versions.withColumn("works", lit(1)),
                old_versions.withColumn("works", lit(-1)),
            ]
        )
        tag_deltas = materialize(self._tally(item_deltas).where("works <> 0"))
        tag_key_columns = [LIBRARY, "tag"]
        previous_counts = draft.read_near(self.table, tag_deltas).join(
            tag_deltas, tag_key_columns, "left_semi"
        )
        counts = (
            previous_counts.unionByName(tag_deltas)
            .groupBy(*tag_key_columns)
            .agg(F.sum("works").alias("works"))
        )
        run_concurrently(
            self.spark,
            lambda: draft.upsert("item_tags", new_versions, item_key_columns),
            lambda: draft.patch(
                self.table,
                counts.where("works > 0"),
                tag_deltas.select(*tag_key_columns),
            ),
        )

    def _counted_tags(self, items: DataFrame, *columns: str) -> DataFrame:
        tags = when(is_work(), distinct_non_empty_values("tags")).alias("tags")
        return items.select(*self._ITEM, *columns, tags)

    @staticmethod
    def _tally(items: DataFrame) -> DataFrame:
        exploded_tags = items.select(LIBRARY, explode("tags").alias("tag"), "works")
        return exploded_tags.groupBy(LIBRARY, "tag").agg(F.sum("works").alias("works"))
