"""Batch jobs that run approximate queries on a data directory or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblake.estimates import sketches
from biblake.estimates.similarity import find_similar_libraries
from biblake.sources.tables import read_items, read_landed, read_state


def approx_library_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct creator, tag and venue counts per library and overall."""
    return sketches.estimate_library_cardinalities(read_items(spark, data_dir))


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, how many items and libraries changed in the trailing 28 days."""
    return sketches.estimate_active_items(read_state(spark, data_dir).history)


def approx_sync_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency between editing and fetching an item."""
    return sketches.estimate_sync_lag_quantiles(read_landed(spark, data_dir).items)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent tags across libraries: all with at least 0.2% of uses, none below 0.1%."""
    return sketches.find_frequent_tags(read_items(spark, data_dir))


def approx_similar_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find libraries that cover nearly the same subjects, such as copies of one another."""
    return find_similar_libraries(read_items(spark, data_dir))
