"""Predict a work's item type from which of its fields are populated."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr, get, lit

from biblake.schemas import FIELD_COLUMNS

# Additive smoothing of per-type field counts, so an unseen field never gives zero probability.
SMOOTHING = 0.5


def predict_item_types(works: DataFrame) -> DataFrame:
    """Predict each work's item type with a model trained on the works that are not ``held_out``.

    Every item type has its own set of fields, and users populate these nearly independently of one
    another, which is the assumption of Bernoulli naive Bayes. Training takes a single pass.
    """
    conditions = [
        *(f"{column} <> ''" for column in FIELD_COLUMNS),
        "size(creators) > 0",
    ]
    indicators = expr(
        f"array({', '.join(f'IF({cond}, 1D, 0D)' for cond in conditions)})"
    )
    base_cols = ["item_key", "held_out", "item_type"]
    features = works.select(*base_cols, array_to_vector(indicators).alias("features"))
    training = features.where("NOT held_out")

    indexer = StringIndexer(inputCol="item_type", outputCol="label").fit(training)
    if not indexer.labels:
        return works.selectExpr(
            *base_cols, "string(NULL) predicted_type", "double(NULL) confidence"
        )
    model = NaiveBayes(modelType="bernoulli", smoothing=SMOOTHING).fit(
        indexer.transform(training)
    )
    return model.transform(features).select(
        *base_cols,
        get(lit(indexer.labels), col("prediction").cast("int")).alias("predicted_type"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
