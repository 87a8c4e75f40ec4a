"""Job entry points that run the models on a data directory or a store.

Supervised models are trained on three quarters of the works and applied to the rest for evaluation.
For other uses, call the model's module with a custom split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblake.models import identities, suggestions, topics
from biblake.models.features import split_works
from biblake.models.forecast import forecast_syncs
from biblake.models.item_types import predict_item_types
from biblake.models.linkage import link_unidentified
from biblake.models.recommendations import recommend
from biblake.sources.tables import read_imported_works, read_items, read_state


def predict_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each work's item type from its fields, to flag misclassified records."""
    return predict_item_types(split_works(read_items(spark, data_dir)))


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three manual tags for each held-out work."""
    return suggestions.suggest_tags(split_works(read_items(spark, data_dir)))


def suggest_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a collection from the same library for each held-out work."""
    state = read_state(spark, data_dir)
    return suggestions.suggest_collections(split_works(state.items), state.collections)


def topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the works of all libraries into twenty topics."""
    return topics.topic_groups(read_items(spark, data_dir))


def recommend_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new publications to each library, excluding held-out works from the input."""
    return recommend(split_works(read_items(spark, data_dir)).where("NOT held_out"))


def forecast_sync_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the sync forecast on the last four weeks, returning forecast and actual counts."""
    return forecast_syncs(read_state(spark, data_dir).history, backtest=True)


def creator_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each creator of each work to a person."""
    return identities.resolve_creator_identities(read_items(spark, data_dir))


def link_unidentified_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each work without a DOI, PMID or PMCID to its publication's canonical record."""
    return link_unidentified(read_items(spark, data_dir))


def imported_creator_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each creator of each reference list entry to a person."""
    people = identities.resolve_creator_identities(read_imported_works(spark, data_dir))
    return people.selectExpr("bigint(item_key) AS entry_id", "* EXCEPT (item_key)")


def link_imported_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each unidentified reference list entry to its publication's canonical entry."""
    return link_unidentified(read_imported_works(spark, data_dir)).selectExpr(
        "bigint(item_key) AS entry_id",
        "bigint(publication_key) AS publication_entry",
        "identifiers",
        "bigint(matched_key) AS matched_entry",
        "evidence",
        "matched_on",
    )
