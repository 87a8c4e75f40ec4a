"""Cluster works into topics using spherical k-means on TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, concat_ws, count, expr, lit

from biblake.functions.items import is_work
from biblake.functions.text import tokenize_words
from biblake.models.features import text_words
from biblake.sources.scratch import materialize_with_metric

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 1 << 15

SEED = 7

# Constant feature added to every document, since cosine distance is undefined for a zero vector.
_BASE_WEIGHT = 1e-3


def topic_groups(
    items: DataFrame, num_topics: int = 20, max_iterations: int = 8
) -> DataFrame:
    """Assign a ``topic`` to each work with a title or abstract, using its text and automatic tags.

    The model is trained without sampling, for at most ``max_iterations`` iterations.
    """
    terms = array_union(text_words(), tokenize_words(concat_ws(" ", "automatic_tags")))
    works = items.where(is_work() & expr("title <> '' OR abstract_note <> ''")).select(
        "item_key",
        "publication_title",
        terms.alias("terms"),
        lit(_BASE_WEIGHT).alias("base"),
    )
    # Deduplicate before training, or a popular publication would become a topic of its own.
    corpus, num_docs = materialize_with_metric(
        works.select("terms", "base").distinct(), count("*")
    )
    if not num_docs:
        return works.selectExpr("item_key", "publication_title", "0 AS topic")

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    idf = IDF(inputCol="counts", outputCol="weights", minDocFreq=2)
    idf_model = idf.fit(hashing_tf.transform(corpus))
    assembler = VectorAssembler(inputCols=["weights", "base"], outputCol="features")

    def vectorize(df: DataFrame) -> DataFrame:
        return assembler.transform(idf_model.transform(hashing_tf.transform(df)))

    # Short documents are nearly equidistant, so the default k-means|| initialization puts most
    # of them in one cluster. Using random documents as initial centroids avoids that imbalance.
    kmeans = KMeans(
        k=num_topics,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=max_iterations,
        seed=SEED,
    )
    model = kmeans.fit(vectorize(corpus)).setPredictionCol("topic")
    return model.transform(vectorize(works)).select(
        "item_key", "publication_title", "topic"
    )
