"""Monitor the landing feed: inconsistent pulls, hourly volume, and fetch lag of listed items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    octet_length,
    to_date,
    zeroifnull,
)

from biblake.functions.payloads import is_readable
from biblake.functions.text import version_number
from biblake.functions.times import MICROS_PER_SECOND, epoch_micros, hour_start
from biblake.operators.changes import keep_keys, union_all
from biblake.operators.joins import skew_join
from biblake.plans.listings import listed_keys
from biblake.plans.pulls import compute_header_ranges, is_consistent
from biblake.schemas import LIBRARY, RECORD_SCHEMAS
from biblake.sources.scratch import materialize
from biblake.sources.store import Draft
from biblake.sources.tables import read_landed
from biblake.streaming.job import StreamJob
from biblake.sources.memory import append_and_get_changed_groups, filter_to_batch_range

ON_TIME_SECONDS = 600


class VersionGuard(StreamJob):
    """Track each library's seen and failed pull counts and latest consistently fetched version.

    A pull must be in ``api_pulls`` by the time its records land; otherwise they are ignored.
    """

    table = "safe_versions"

    def prepare(self, draft: Draft) -> None:
        draft.declare(
            self.table,
            f"{LIBRARY} string, seen_pulls bigint, failed_pulls bigint, safe_version int, "
            "last_fetched timestamp_ntz",
        )
        draft.declare(
            "seen_pulls",
            f"{LIBRARY} string, pull_id bigint, head int, failed boolean, "
            "last_fetched timestamp_ntz",
            bucket_by=LIBRARY,
        )

    def events(self) -> DataFrame:
        columns = ("pull_id", "last_modified_version", "fetched_at")
        return union_all(self.source(name).select(*columns) for name in RECORD_SCHEMAS)

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        headers = materialize(
            compute_header_ranges(batch, F.max("fetched_at").alias("last_fetched"))
        )
        landed_pulls = filter_to_batch_range(
            read_landed(self.spark, self.data_dir).pulls, headers, "pull_id"
        )
        batch_pulls = materialize(
            headers.join(landed_pulls, "pull_id").select(
                LIBRARY,
                "pull_id",
                version_number("head_version").alias("head"),
                (~is_consistent()).alias("failed"),
                "last_fetched",
            )
        )
        existing_pulls = keep_keys(
            draft.read_near("seen_pulls", batch_pulls), batch_pulls, ["pull_id"]
        )
        merged_pulls = (
            union_all([batch_pulls, existing_pulls])
            .groupBy(LIBRARY, "pull_id", "head")
            .agg(
                F.max("failed").alias("failed"),
                F.max("last_fetched").alias("last_fetched"),
            )
        )
        draft.upsert("seen_pulls", merged_pulls, [LIBRARY, "pull_id"])
        affected_libraries = batch_pulls.select(LIBRARY).distinct()
        library_stats = (
            keep_keys(
                draft.read_near("seen_pulls", batch_pulls),
                affected_libraries,
                [LIBRARY],
            )
            .groupBy(LIBRARY)
            .agg(
                count("*").alias("seen_pulls"),
                count_if("failed").alias("failed_pulls"),
                expr("max(head) FILTER (WHERE NOT failed) AS safe_version"),
                F.max("last_fetched").alias("last_fetched"),
            )
        )
        draft.upsert(self.table, library_stats, [LIBRARY])


class HourlyFetches(StreamJob):
    """Count item records, distinct items, payload bytes and corrupt payloads per library and hour."""

    table = "hourly_fetches"

    def prepare(self, draft: Draft) -> None:
        key_schema = f"{LIBRARY} string, hour_start timestamp_ntz"
        draft.declare(
            self.table,
            f"{key_schema}, records bigint, distinct_items bigint, payload_bytes bigint, "
            "unreadable bigint",
        )
        draft.declare(
            "fetches",
            f"{key_schema}, day date, record_id bigint, item_key string, bytes int, readable boolean",
        )

    def events(self) -> DataFrame:
        return self.source("api_items").select(
            LIBRARY,
            hour_start("fetched_at").alias("hour_start"),
            to_date("fetched_at").alias("day"),
            "record_id",
            "item_key",
            zeroifnull(octet_length("payload")).alias("bytes"),
            is_readable("payload").alias("readable"),
        )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        key_cols = [LIBRARY, "hour_start"]
        hourly_stats = (
            append_and_get_changed_groups(draft, "fetches", batch, [*key_cols, "day"])
            .groupBy(*key_cols)
            .agg(
                count("*").alias("records"),
                count_distinct("item_key").alias("distinct_items"),
                F.sum("bytes").alias("payload_bytes"),
                expr("count_if(NOT readable) AS unreadable"),
            )
        )
        draft.upsert(self.table, hourly_stats, key_cols)


class FetchLag(StreamJob):
    """Count each pull's listed items that were fetched on time, late, or not at all."""

    table = "fetch_lags"

    def prepare(self, draft: Draft) -> None:
        draft.declare(
            self.table,
            "pull_id bigint, listed_keys bigint, on_time bigint, delayed bigint, unfetched bigint, "
            "longest_lag bigint",
        )
        draft.declare(
            "sightings",
            "pull_id bigint, item_key string, listed boolean, micros bigint",
        )

    def events(self) -> DataFrame:
        micros = epoch_micros(col("fetched_at")).alias("micros")
        records = self.source("api_items").where(is_readable("payload"))
        listed_items = listed_keys(
            self.source("api_listings").where("listing_kind = 'items'")
        )
        fetch_events = records.select(
            "pull_id", "item_key", lit(False).alias("listed"), micros
        )
        return fetch_events.union(
            listed_items.select("pull_id", "object_key", lit(True), micros)
        )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        item_events = append_and_get_changed_groups(
            draft, "sightings", batch, ["pull_id"]
        )
        draft.upsert(self.table, self._lags(item_events), ["pull_id"])

    @staticmethod
    def _lags(item_events: DataFrame) -> DataFrame:
        key_cols = ["pull_id", "item_key"]
        listed_items = (
            item_events.where("listed")
            .groupBy(*key_cols)
            .agg(F.min("micros").alias("listed_at"))
        )
        fetch_lags = (
            skew_join(item_events.where("NOT listed"), listed_items, key_cols)
            .where("micros >= listed_at")
            .selectExpr(*key_cols, "micros - listed_at AS lag")
        )
        threshold_micros = ON_TIME_SECONDS * MICROS_PER_SECOND
        return (
            union_all([listed_items, fetch_lags])
            .groupBy(*key_cols)
            .agg(F.min("lag").alias("lag"))
            .groupBy("pull_id")
            .agg(
                count("*").alias("listed_keys"),
                expr(f"count_if(lag <= {threshold_micros}) AS on_time"),
                expr(f"count_if(lag > {threshold_micros}) AS delayed"),
                expr("count_if(lag IS NULL) AS unfetched"),
                F.max("lag").alias("longest_lag"),
            )
        )
