"""Determine which libraries the connected accounts can read, and purge the inaccessible ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
)

from biblake.functions.payloads import parse_valid_records, variant_to_long
from biblake.functions.times import epoch_micros
from biblake.operators.changes import keep_keys
from biblake.schemas import LIBRARY
from biblake.sources.tables import State

PERSONAL_LIBRARY_NAME = "My Library"


def get_accessible_libraries(accounts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each readable library with its latest name and the number of accounts with access."""
    personal_libraries = (
        parse_valid_records(accounts, "struct<userID: variant, access: variant>")
        .where("to_json(variant_get(body.access, '$.user.library')) = 'true'")
        .select(
            "account_id",
            "fetched_at",
            concat(lit("/users/"), variant_to_long(col("body.userID"))).alias(LIBRARY),
            lit(PERSONAL_LIBRARY_NAME).alias("library_name"),
        )
    )
    group_libraries = parse_valid_records(
        groups, "struct<id: variant, data: variant>"
    ).select(
        "account_id",
        "fetched_at",
        concat(lit("/groups/"), variant_to_long(col("body.id"))).alias(LIBRARY),
        expr(
            "coalesce(variant_get(body.data, '$.name', 'string'), '') AS library_name"
        ),
    )
    newest_first = struct(
        (-epoch_micros(col("fetched_at"))).alias("age"), "library_name"
    )
    return (
        personal_libraries.unionByName(group_libraries)
        .where(isnotnull(LIBRARY))
        .groupBy(LIBRARY)
        .agg(
            F.min(newest_first)["library_name"].alias("library_name"),
            count_distinct("account_id").alias("accounts"),
        )
    )


def purge_inaccessible_libraries(
    state: State, accessible: DataFrame
) -> dict[str, DataFrame]:
    """Return the state tables, keyed by name, filtered to the accessible libraries."""
    return {
        name: keep_keys(df, accessible, [LIBRARY])
        for name, df in state.by_name().items()
    }
