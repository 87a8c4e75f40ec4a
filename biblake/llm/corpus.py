"""Shared helpers for document operators.

All operators take a table with an integer ``doc_id`` and a ``text``, and handle edge cases alike:

- Null text is treated as empty, and an empty table produces an empty result.
- Text is always read in full. A task needs tens of bytes of memory per byte of text.
- A document is keyed by its ID and text. Rows with the same key count as one document and all get
  its result. Different texts with the same ID are separate documents, ordered by text hash.
- A null ID is valid and sorts first.
- Extra columns pass through regardless of name, except that a result column overwrites an input
  column of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from biblake.operators.joins import skew_join

# The columns that identify a document in intermediate tables; neither is ever null.
DOCUMENT_KEY_COLUMNS = ("doc_key", "text_key")

_NULL_ID_SENTINEL = -(2**63)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc_key.alias("doc_key"), xxhash64(text_bytes()).alias("text_key")]


def document_id(doc_key: str = "doc_key") -> Column:
    """Convert a ``doc_key`` back to its nullable document ID."""
    return nullif(col(doc_key), lit(_NULL_ID_SENTINEL))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def annotate_documents(
    docs: DataFrame, annotations_df: DataFrame, **results: Column
) -> DataFrame:
    """Left join ``annotations_df`` to ``docs`` and add the ``results`` columns.

    ``annotations_df`` must be unique on ``DOCUMENT_KEY_COLUMNS``. The expressions can reference its
    columns directly. Document columns are nested under ``doc`` to avoid name collisions.
    """
    keyed_docs = docs.select(*document_key(), struct("*").alias("doc"))
    return unpack_document(
        skew_join(keyed_docs, annotations_df, DOCUMENT_KEY_COLUMNS, "left"), **results
    )


def unpack_document(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``results``, overwriting columns of the same name."""
    with_results = df.select(
        "doc", *(result.alias(name) for name, result in results.items())
    )
    field_names = df.schema["doc"].dataType.names
    columns = {
        name.lower(): with_results["doc"][name].alias(name) for name in field_names
    }
    return with_results.select(
        *(columns | {name: with_results[name] for name in results}).values()
    )


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort half-open spans (``start``, ``end``) and merge overlapping or adjacent ones."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    # Transform a single-element array so the bounds are sorted once rather than once per span.
    return transform(array(bounds), merge_sorted_bounds)[0]


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans. Return 0 for null."""
    total = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return zeroifnull(total)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
