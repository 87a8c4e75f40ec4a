"""Feature extraction and the train/test split for works."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, transform, xxhash64

from biblake.functions.items import is_work
from biblake.functions.text import (
    distinct_non_empty_values,
    strip_markup,
    tokenize_words,
)


def split_works(items: DataFrame) -> DataFrame:
    """Return the works, with about a quarter flagged as ``held_out`` for model evaluation.

    Item keys are random, so their last character gives a split that is stable as the data grows.
    """
    return items.where(is_work()).withColumn("held_out", col("item_key").rlike(r"\d\z"))


def text_words() -> Column:
    """Tokenize a work's title and abstract into words, keeping duplicates."""
    return tokenize_words(
        concat_ws(" ", strip_markup("title"), strip_markup("abstract_note"))
    )


def hash_features(*columns: Column | str) -> Column:
    """Hash the distinct non-empty values of each array column into one array of 64-bit features.

    Each hash includes the column's position, so equal values in different columns stay distinct.
    """

    def hash_values(position: int, column: Column | str) -> Column:
        return transform(
            distinct_non_empty_values(column),
            lambda text: xxhash64(lit(position), text),
        )

    return concat(
        *(hash_values(position, column) for position, column in enumerate(columns))
    )
