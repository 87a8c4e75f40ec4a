"""Turn a table of raw documents into token ids for training.

Each stage consumes the previous stage's output. All but the last preserve their input columns.
See ``biblake.llm.corpus`` for how nulls, duplicate rows and other edge cases are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from biblake.llm import language, pieces
from biblake.llm.corpus import freeing_shuffles, read_table, unpack_document
from biblake.llm.decontamination import drop_contaminated
from biblake.llm.simhash import drop_near_duplicates
from biblake.llm.substrings import remove_duplicate_passages
from biblake.llm.vocabulary import load_vocabulary
from biblake.session import get_session
from biblake.sources.scratch import materialize_step

# A language is accepted if it is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and drop texts with no letters or no confident prediction.

    If no document has a label, there is no training data and all documents are kept.
    """
    model = language.train_language_model(docs, load_vocabulary())
    if not model.languages:
        return docs
    predictions = language.identify_language(
        _select_with_doc_struct(docs, "text"), model
    )
    return unpack_document(predictions.where(col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_seen_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and update ``n_chars``.

    Documents with all their words removed are dropped; those with none removed are unchanged.
    """
    deduplicated = remove_duplicate_passages(
        _select_with_doc_struct(docs, "doc_id", "text"), min_words=13
    )
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(length("text"))
    remaining = deduplicated.where(is_unchanged | col("text").rlike(r"\S"))
    return unpack_document(remaining, text=col("text"), n_chars=n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and a ``round_trips`` flag for whether they decode to the original text."""
    return pieces.encode(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_seen_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize_step(spark, stage, spark, docs, sf_dir)
    return docs


def _select_with_doc_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full row in ``doc`` so operator output can't overwrite it."""
    return docs.select(*columns, struct("*").alias("doc"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="a folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new Parquet folder")
    options = parser.parse_args()
    run(get_session(), options.input).write.parquet(options.output)
