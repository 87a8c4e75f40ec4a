"""Data quality audits of the landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, expr

from biblake.functions.payloads import filled_member, is_readable, parse_valid_records
from biblake.functions.text import version_number
from biblake.operators.changes import union_all
from biblake.operators.joins import skew_join
from biblake.plans.listings import listed_keys
from biblake.plans.normalize import STRUCTURE_MEMBERS, deduplicate_records
from biblake.schemas import LIBRARY
from biblake.sources.tables import LandedTables, State

_FETCH_PROBLEM_EXPR = """
    CASE WHEN fetched_version IS NULL THEN 'not_fetched'
         WHEN listed IS NULL THEN 'not_listed'
         WHEN NOT listed_version <=> fetched_version THEN 'version_differs' END
"""

_MEMBER_CLASS_EXPR = f"""
    CASE WHEN is_base THEN 'field'
         WHEN NOT is_base THEN 'alias'
         WHEN member_name IN {STRUCTURE_MEMBERS} THEN 'structure'
         ELSE 'ignored' END
"""


def find_fetch_mismatches(landed: LandedTables) -> DataFrame:
    """Find keys that a pull only listed, only fetched, or fetched at a different version."""
    key_columns = ["pull_id", "object_kind", "object_key"]
    listed = listed_keys(landed.listings.where("listing_kind <> 'deleted'")).selectExpr(
        "pull_id",
        "change_kind AS object_kind",
        "object_key",
        "listed_version",
        "true AS listed",
    )
    fetched = [
        records.where(is_readable("payload")).selectExpr(
            "pull_id",
            f"'{kind}' AS object_kind",
            f"{kind}_key AS object_key",
            f"{kind}_version AS fetched_version",
        )
        for kind, records in (
            ("item", landed.items),
            ("collection", landed.collections),
        )
    ]
    version_columns = ["listed_version", "fetched_version"]
    return (
        union_all([listed, *fetched])
        .groupBy(*key_columns)
        .agg(*(F.max(column).alias(column) for column in ("listed", *version_columns)))
        .selectExpr(*key_columns, f"{_FETCH_PROBLEM_EXPR} AS problem", *version_columns)
        .where("problem IS NOT NULL")
    )


def profile_payload_members(records: DataFrame, field_list: DataFrame) -> DataFrame:
    """Classify each payload member and count how often it is present and populated by item type."""
    populated_value = filled_member(col("member_name"), col("text"))
    member_counts = (
        parse_valid_records(deduplicate_records(records), "map<string, string>")
        .selectExpr("payload", "body", "coalesce(body['itemType'], '') AS item_type")
        .selectExpr("payload", "item_type", "explode(body) AS (member_name, text)")
        .groupBy("item_type", "member_name")
        .agg(count("*").alias("records"), count(populated_value).alias("filled"))
    )
    known_fields = (
        field_list.withColumn("member_name", explode(array("base_field", "field_name")))
        .groupBy("member_name")
        .agg(expr("any(member_name = base_field) AS is_base"))
    )
    return member_counts.join(known_fields, "member_name", "left").selectExpr(
        "item_type",
        "member_name",
        f"{_MEMBER_CLASS_EXPR} AS member_class",
        "records",
        "filled",
    )


def find_key_collisions(landed: LandedTables, state: State) -> DataFrame:
    """Find item and collection keys used by multiple libraries, with one row per library."""
    key_columns = ["object_kind", "object_key"]
    tables_by_kind = {
        "item": (state.items, landed.items),
        "collection": (state.collections, landed.collections),
    }
    all_keys = union_all(
        table.selectExpr(
            f"'{kind}' AS object_kind",
            f"{kind}_key AS object_key",
            LIBRARY,
            f"{stored} AS stored",
        )
        for kind, tables in tables_by_kind.items()
        for stored, table in zip((True, False), tables)
    )
    library_keys = all_keys.groupBy(*key_columns, LIBRARY).agg(
        expr("any(stored) AS is_stored"), expr("any(NOT stored) AS is_fetched")
    )
    collisions = (
        library_keys.groupBy(*key_columns)
        .agg(count("*").alias("libraries"))
        .where("libraries > 1")
    )
    return skew_join(library_keys, collisions, key_columns).select(
        *key_columns, LIBRARY, "libraries", "is_stored", "is_fetched"
    )


def compute_freshness(landed: LandedTables, state: State) -> DataFrame:
    """Compute how far each library's state lags behind its pulls, in versions, items and days."""
    cursors = state.libraries.select(LIBRARY, "cursor_version")
    latest_pulls = landed.pulls.groupBy(LIBRARY).agg(
        F.max(version_number("head_version")).alias("newest_head"),
        F.max("started_at").alias("last_pulled"),
    )
    pending_counts = (
        skew_join(landed.items, cursors, LIBRARY, "left")
        .where("item_version > coalesce(cursor_version, 0)")
        .groupBy(LIBRARY)
        .agg(count_distinct("item_key").alias("pending_items"))
    )
    latest_syncs = state.history.groupBy(LIBRARY).agg(
        F.max("synced").alias("last_synced")
    )
    metrics = union_all([cursors, latest_pulls, pending_counts, latest_syncs])
    return (
        metrics.groupBy(LIBRARY)
        .agg(*(F.max(column).alias(column) for column in metrics.columns[1:]))
        .where("cursor_version IS NOT NULL OR last_pulled IS NOT NULL")
        .fillna(0, ["cursor_version", "pending_items"])
        .selectExpr(
            LIBRARY,
            "cursor_version",
            "newest_head",
            "CAST(newest_head AS bigint) - least(cursor_version, newest_head) AS versions_behind",
            "pending_items",
            "last_synced",
            "last_pulled",
            "datediff(to_date(last_pulled), to_date(last_synced)) AS days_behind",
        )
    )
