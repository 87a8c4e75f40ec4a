"""Validate landed pulls and determine the sync action for each library.

Every response in a pull includes the library version in a header. If the version changes between
responses, the library was modified concurrently and the pull mixes two states (a torn read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    substring,
    when,
    zeroifnull,
)

from biblake.functions.text import version_number
from biblake.operators.changes import get_latest_rows, union_all
from biblake.plans.access import get_accessible_libraries
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize_with_metric
from biblake.sources.tables import LandedTables

_INVALID_HEADER_CODE = -1

# Pull ids are bucketed modulo this value to bound the size of the filter on landed records.
_PULL_ID_BUCKETS = 8192

_VERDICT_EXPR = """
    CASE WHEN head IS NULL THEN 'bad_version'
         WHEN mismatches > 0 THEN 'torn'
         ELSE 'consistent' END
"""

_ACTION_EXPR = """
    CASE WHEN current_name IS NULL THEN 'purge'
         WHEN pull_id IS NULL THEN 'no_pull'
         WHEN NOT consistent THEN 'retry_later'
         WHEN head = since_version THEN 'up_to_date'
         ELSE 'apply' END
"""


def validate_pull_versions(
    pulls: DataFrame, record_tables: Sequence[DataFrame]
) -> DataFrame:
    """Return each pull's record count, head version mismatch count and consistency verdict."""
    distinct_records = union_all(
        table.select(
            "pull_id", "last_modified_version", "record_id", lit(source).alias("source")
        )
        for source, table in enumerate(record_tables)
    ).distinct()
    header_counts = distinct_records.groupBy("pull_id", "last_modified_version").count()
    mismatch_count = expr("IF(last_modified_version = head_version, 0, count)")
    return (
        pulls.join(header_counts, "pull_id", "left")
        .groupBy("pull_id", LIBRARY, version_number("head_version").alias("head"))
        .agg(
            zeroifnull(F.sum("count")).alias("records"),
            zeroifnull(F.sum(mismatch_count)).alias("mismatches"),
        )
        .withColumn("verdict", expr(_VERDICT_EXPR))
    )


def compute_header_ranges(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the min and max encoded version header per pull, as needed by ``is_consistent``."""
    return (
        records.withColumn("header", _encode_header("last_modified_version"))
        .groupBy("pull_id")
        .agg(
            F.min("header").alias("lowest"),
            F.max("header").alias("highest"),
            *aggregates,
        )
    )


def is_consistent() -> Column:
    """Return whether a pull's head version is valid and matches all of its record headers.

    Expects pulls joined to the output of ``compute_header_ranges``.
    """
    head = _encode_header("head_version")
    headers_match = isnull("lowest") | (
        (col("lowest") == head) & (col("highest") == head)
    )
    return (head != _INVALID_HEADER_CODE) & headers_match


def get_latest_pulls(landed: LandedTables) -> DataFrame:
    """Return the latest pull per library and ``since_version``, with no fallback to older ones."""
    return get_latest_rows(landed.pulls, [LIBRARY, "since_version"], ["pull_id"])


def materialize_and_filter_records(
    landed: LandedTables, pulls: DataFrame, predicate: str = "true"
) -> tuple[DataFrame, LandedTables]:
    """Materialize ``pulls`` and prefilter the landed records to the pulls matching ``predicate``.

    The ``pull_id`` range lets scans skip older files, and a bucket filter drops other pulls in
    that range before any shuffle, though false positives are possible. The range and buckets are
    both collected while ``pulls`` is written.
    """
    selected_id = when(expr(predicate), col("pull_id"))
    buckets_expr = array_join(collect_set(pmod(selected_id, _PULL_ID_BUCKETS)), " ")
    id_stats = struct(F.min(selected_id), F.max(selected_id), buckets_expr)
    pulls, (min_id, max_id, buckets) = materialize_with_metric(pulls, id_stats)
    bucket_flags = bytearray(_PULL_ID_BUCKETS)
    for bucket in buckets.split():
        bucket_flags[int(bucket)] = 1
    flag = substring(lit(bucket_flags), pmod("pull_id", _PULL_ID_BUCKETS) + 1, 1)
    return pulls, landed.where(
        col("pull_id").between(min_id, max_id) & (flag == lit(b"\1"))
    )


def with_consistency_check(pulls: DataFrame, landed: LandedTables) -> DataFrame:
    """Add each pull's parsed ``head`` version and a ``consistent`` flag based on its records."""
    headers = union_all(
        rows.select("pull_id", "last_modified_version") for rows in landed.records
    )
    return pulls.join(compute_header_ranges(headers), "pull_id", "left").select(
        *pulls.drop("head_version").columns,
        version_number("head_version").alias("head"),
        is_consistent().alias("consistent"),
    )


def get_known_libraries(landed: LandedTables, cursors: DataFrame) -> DataFrame:
    """Return libraries that have a cursor or are accessible.

    ``current_name`` is null for inaccessible libraries.
    """
    accessible = get_accessible_libraries(landed.accounts, landed.groups)
    current_names = accessible.selectExpr(LIBRARY, "library_name AS current_name")
    return cursors.join(current_names, LIBRARY, "full").withColumn("commits", lit(0))


def assign_next_actions(libraries: DataFrame, pulls: DataFrame) -> DataFrame:
    """Join each library to the pull that starts at its cursor and assign an ``action``.

    Expects the columns from ``get_known_libraries`` and ``with_consistency_check``, respectively.
    """
    return _with_action(_join_pulls_on_cursor(libraries, pulls))


def plan_sync(landed: LandedTables, cursors: DataFrame) -> DataFrame:
    """Return each library's next action, validating only the pulls that start at a cursor."""
    candidates = _join_pulls_on_cursor(
        get_known_libraries(landed, cursors), get_latest_pulls(landed)
    )
    return _with_action(
        with_consistency_check(*materialize_and_filter_records(landed, candidates))
    )


def get_pulls_to_apply(
    landed: LandedTables, cursors: DataFrame
) -> tuple[DataFrame, LandedTables]:
    """Return the pulls that the next sync will try to commit and the prefiltered landed tables."""
    return materialize_and_filter_records(
        landed, plan_sync(landed, cursors).where("action = 'apply'")
    )


def _join_pulls_on_cursor(libraries: DataFrame, pulls: DataFrame) -> DataFrame:
    cursors = libraries.selectExpr(
        LIBRARY,
        "current_name",
        "library_name",
        "cursor_version",
        "commits",
        "coalesce(cursor_version, 0) AS since_version",
    )
    return cursors.join(pulls, [LIBRARY, "since_version"], "left")


def _with_action(libraries: DataFrame) -> DataFrame:
    null_if_purged = {
        column: expr(f"IF(action = 'purge', NULL, {column})")
        for column in ("pull_id", "head")
    }
    return libraries.withColumn("action", expr(_ACTION_EXPR)).withColumns(
        null_if_purged
    )


def _encode_header(header_column: str) -> Column:
    """Encode a version header as a bigint, prefixing a 1 so that ``07`` and ``7`` stay distinct."""
    encoded = concat(lit("1"), header_column).cast("bigint")
    return when(version_number(header_column).isNotNull(), encoded).otherwise(
        _INVALID_HEADER_CODE
    )
