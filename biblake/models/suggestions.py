"""Suggest tags and collections using association rules from work features to labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from biblake.functions.names import normalize_text
from biblake.functions.text import distinct_non_empty_values, distinct_values
from biblake.models.features import text_words, hash_features
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.windows import top_n_per_group
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

# Pseudo-counts added to each rule's support to shrink the confidence of rare features. Collection
# rules are trained on a single library's works and have less data, so they use less shrinkage.
TAG_SHRINKAGE = 30
COLLECTION_SHRINKAGE = 1

# Minimum confidence for a rule to be used in scoring. Each feature's top rules are always used.
MIN_CONFIDENCE = 0.02

# Order of the p-norm that combines rule confidences. A work's features are highly correlated,
# so the strongest rules should dominate the score while the others add only a little.
_NORM_ORDER = 4

# Feature added to every work, so that works with no matching rule get the most frequent labels.
_BIAS_FEATURE = 0


def suggest_tags(works: DataFrame, top_n: int = 3) -> DataFrame:
    """Predict the ``top_n`` manual tags for each ``held_out`` work, training on the other works."""
    labelled = works.withColumn(
        "labels", when(~col("held_out"), distinct_non_empty_values("tags"))
    )
    context = array(LIBRARY, "publication_title")
    features = hash_features(
        text_words(), "automatic_tags", "creators", "collections", context
    )
    examples = labelled.select(
        "item_key", "held_out", features.alias("traits"), "labels"
    )
    examples = examples.join(
        _count_duplicates(labelled.where("NOT held_out")), "item_key", "left"
    )
    predictions = _predict_top_labels(examples, [], top_n, TAG_SHRINKAGE)
    return predictions.selectExpr(
        "item_key", "rank AS suggestion_rank", "label AS tag", "score"
    )


def suggest_collections(works: DataFrame, collections: DataFrame) -> DataFrame:
    """Predict a collection for each ``held_out`` work from similar works in the same library."""
    collection_labels = (
        works.where("NOT held_out")
        .withColumn("collection_key", explode(distinct_values("collections")))
        .join(collections, [LIBRARY, "collection_key"], "left_semi")
        .groupBy("item_key")
        .agg(collect_list("collection_key").alias("labels"))
    )
    feature_cols = (
        text_words(),
        "tags",
        "automatic_tags",
        "creators",
        array("publication_title"),
    )
    examples = (
        works.join(collection_labels, "item_key", "left")
        .where("held_out OR labels IS NOT NULL")
        .select(
            "item_key",
            LIBRARY,
            "held_out",
            hash_features(*feature_cols).alias("traits"),
            "labels",
        )
        .withColumn("copies", lit(1))
    )
    predictions = _predict_top_labels(examples, [LIBRARY], 1, COLLECTION_SHRINKAGE)
    return predictions.selectExpr(
        "item_key", LIBRARY, "label AS suggested_key", "score"
    )


def _count_duplicates(works: DataFrame) -> DataFrame:
    """Count each work's ``copies``: the largest group sharing its labels and one fingerprint.

    A duplicate or near-duplicate with the same tags is not independent evidence for those tags.
    """
    citation = to_json(struct("creators", "date", "publication_title"))
    identity_cols = (normalize_text("title"), normalize_text("abstract_note"), citation)
    fingerprint = explode(hash_features(*map(array, identity_cols))).alias("sign")
    fingerprints = works.select(
        "item_key", xxhash64("labels").alias("labels"), fingerprint
    )
    counts = with_group_aggregates(
        fingerprints, ["labels", "sign"], count("*").alias("copies")
    )
    return counts.groupBy("item_key").agg(F.max("copies").alias("copies"))


def _predict_top_labels(
    works: DataFrame, scope: Sequence[str], top_n: int, shrinkage: int
) -> DataFrame:
    """Return the ``top_n`` labels for each held-out work, scored by the rules for its features.

    Training works are weighted by ``1 / copies``. Sums use decimals so they are deterministic.
    """
    feature_key = [*scope, "trait"]
    features = materialize(works).withColumn(
        "trait", explode(array_append("traits", _BIAS_FEATURE))
    )
    training = features.where("NOT held_out")
    weighted_count = expr("double(sum(CAST(1 / copies AS decimal(18, 12))))")
    label_groups = training.withColumn("label", explode("labels")).groupBy(
        *feature_key, "label"
    )
    support = training.groupBy(*feature_key).agg(weighted_count.alias("support"))
    rules = materialize(
        skew_join(
            label_groups.agg(weighted_count.alias("hits")), support, feature_key
        ).selectExpr(
            *feature_key, "label", f"hits / (support + {shrinkage}) AS confidence"
        )
    )
    is_confident = col("confidence") >= MIN_CONFIDENCE
    top_rules = top_n_per_group(
        rules, feature_key, [desc("confidence"), "label"], top_n, "rank"
    ).drop("rank")
    power_sum = f"sum(CAST(pow(confidence, {_NORM_ORDER}) AS decimal(38, 28)))"
    scores = (
        skew_join(
            features.where("held_out"),
            rules.where(is_confident).union(top_rules.where(~is_confident)),
            feature_key,
        )
        .groupBy("item_key", *scope, "label")
        .agg(expr(f"pow({power_sum}, 1 / {_NORM_ORDER}) AS score"))
    )
    return top_n_per_group(
        scores, ["item_key"], [desc("score"), "label"], top_n, "rank"
    )
