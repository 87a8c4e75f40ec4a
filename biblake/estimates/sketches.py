"""Approximate distinct counts, quantiles and frequent values with documented error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from biblake.functions.items import is_work
from biblake.functions.payloads import parse_valid_records
from biblake.functions.times import api_time, epoch_seconds
from biblake.operators.changes import union_all
from biblake.plans.summary import ALL_LIBRARIES
from biblake.plans.views import explode_key_events
from biblake.reports.history import TRAILING_DAYS
from biblake.reports.tags import all_tags
from biblake.schemas import LIBRARY

# HyperLogLog with 2^14 registers: a standard error of 0.8%, in at most 16 kB.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, the error in a tag's count is below 0.03% of total uses.
TAG_COUNTERS = 10_000

# Number of intermediate groups in the two-stage merge of table-wide sketches.
_MERGE_GROUPS = 256

_DISTINCT_COUNT_COLUMNS = {
    "distinct_creators": "creators",
    "distinct_tags": "tags",
    "distinct_automatic_tags": "automatic_tags",
    "distinct_venues": "array(publication_title)",
}


def estimate_library_cardinalities(items: DataFrame) -> DataFrame:
    """Count works and estimate distinct creators, tags and venues, per library and for ``all``."""
    array_exprs = (
        f"coalesce({source}, array()) AS {name}"
        for name, source in _DISTINCT_COUNT_COLUMNS.items()
    )
    # Zipping yields one row per element of a work's longest array, and always at least one row.
    exploded = (
        items.where(is_work())
        .selectExpr(LIBRARY, *array_exprs)
        .select(
            LIBRARY,
            posexplode(arrays_zip(*_DISTINCT_COUNT_COLUMNS)).alias("place", "value"),
        )
    )
    per_library = exploded.groupBy(LIBRARY).agg(
        expr("count_if(place = 0) AS works"),
        *(
            _build_hll_sketch(col(f"value.{name}")).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    overall = per_library.agg(
        lit(ALL_LIBRARIES).alias(LIBRARY),
        zeroifnull(F.sum("works")).alias("works"),
        *(hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
    )
    estimates = {name: _estimate_cardinality(name) for name in _DISTINCT_COUNT_COLUMNS}
    return union_all([per_library, overall]).withColumns(estimates)


def estimate_active_items(history: DataFrame) -> DataFrame:
    """Estimate distinct changed items per day, and items and libraries per trailing window.

    Sketches are built once for each day of history, then unioned for each window.
    """
    synced_history = history.where("synced IS NOT NULL")
    daily_sketches = (
        explode_key_events(synced_history)
        .groupBy(to_date("synced").alias("day"))
        .agg(
            _build_hll_sketch(struct(LIBRARY, "item_key")).alias("items"),
            _build_hll_sketch(col(LIBRARY)).alias("libraries"),
        )
    )
    window_counts = (
        daily_sketches.withColumn(
            "sync_day", explode(expr(f"sequence(day, day + {TRAILING_DAYS - 1})"))
        )
        .groupBy("sync_day")
        .agg(
            F.max(when(expr("day = sync_day"), _estimate_cardinality("items"))).alias(
                "day_items"
            ),
            _estimate_cardinality(hll_union_agg("items")).alias("window_items"),
            _estimate_cardinality(hll_union_agg("libraries")).alias("window_libraries"),
        )
    )
    date_range = synced_history.selectExpr(
        "sequence(to_date(min(synced)), to_date(max(synced))) AS days"
    )
    calendar = date_range.selectExpr("explode(days) AS sync_day")
    return calendar.join(window_counts, "sync_day", "left").fillna(0)


def estimate_sync_lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 edit-to-fetch lag in seconds for each fetch date."""
    modified_at = api_time("body.dateModified")
    lag = floor(epoch_seconds(col("fetched_at")) - epoch_seconds(modified_at)).cast(
        "bigint"
    )
    lags = parse_valid_records(records, "struct<dateModified: string>").select(
        "record_id", to_date("fetched_at").alias("fetch_day"), lag.alias("lag")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[i].alias(f"lag_p{p}") for i, p in enumerate(percentiles)
    )
    return (
        lags.where("lag IS NOT NULL")
        .distinct()
        .groupBy("fetch_day")
        .agg(count("*").alias("records"), *quantile_columns)
    )


def find_frequent_tags(items: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find tags whose estimated share of total uses is at least ``min_share``, in one pass."""
    tag_uses = items.where(is_work()).select(
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        explode(all_tags()).alias("tag"),
    )
    merged_sketch = (
        tag_uses.groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(tag, {TAG_COUNTERS}) AS sketch"),
            count("*").alias("uses"),
        )
        # Spark cannot combine zero sketches. Grouping by a constant avoids that on empty input.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {TAG_COUNTERS}) AS sketch"),
            F.sum("uses").alias("total_uses"),
        )
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {TAG_COUNTERS}))", "total_uses"
        )
        .toDF("tag", "estimated_uses", "total_uses")
        .where(col("estimated_uses") >= min_share * col("total_uses"))
    )


def _build_hll_sketch(value: Column) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_BITS)


def _estimate_cardinality(sketch: Column | str) -> Column:
    return zeroifnull(hll_sketch_estimate(sketch))
