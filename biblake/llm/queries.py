"""Queries that run each operator on a full table in a data directory and return a summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    expr,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from biblake.llm import language, licenses, pieces
from biblake.llm.corpus import read_table, total_span_length
from biblake.llm.decontamination import mark_contamination
from biblake.llm.descent import NNDescentSettings
from biblake.llm.embeddings import group_near_duplicate_vectors
from biblake.llm.license_texts import BASE_PHRASES
from biblake.llm.repeats import remove_repeats
from biblake.llm.sharding import build_shard_manifest
from biblake.llm.simhash import group_near_duplicates
from biblake.llm.substrings import remove_duplicate_passages
from biblake.llm.vocabulary import load_vocabulary


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating substrings of at least 100 bytes."""
    return remove_repeats(_read_texts(spark, sf_dir), min_length=100).select(
        "doc_id",
        (length("kept") + total_span_length(col("removed"))).alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash and its component's smallest id, at Hamming radius 4."""
    groups = group_near_duplicates(
        _read_texts(spark, sf_dir), shingle_words=4, radius=4
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def seen_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words removed per document as part of a 13-gram found in an earlier document."""
    deduplicated = remove_duplicate_passages(_read_texts(spark, sf_dir), min_words=13)
    normalized_text = trim(
        regexp_replace(ifnull("text", lit("")), r"\s\s+|[\t-\r]", " ")
    )
    n_kept = expr(
        "octet_length(spaced) - octet_length(replace(spaced, ' ')) + int(spaced <> '')"
    )
    n_removed = total_span_length(col("removed"))
    return deduplicated.withColumn("spaced", normalized_text).select(
        "doc_id",
        (n_kept + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2("spaced", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document fall in a 10-gram shared with a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return mark_contamination(
        _read_texts_with_word_counts(spark, sf_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        total_span_length(col("hits")).alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base phrase positions and all licenses it names or quotes."""
    scanned = licenses.scan_licenses(_read_texts_with_word_counts(spark, sf_dir))
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_col)["label"])), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        zeroifnull(array_max("licenses.score")).alias("score"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    model = language.train_language_model(docs.where("NOT held_out"), load_vocabulary())
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keeping identical texts together."""
    manifest = build_shard_manifest(_read_texts(spark, sf_dir), shards=8).withColumn(
        "law", lit("bytes")
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each vector's neighbor count and group at a cosine similarity of at least 0.95."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return group_near_duplicate_vectors(
        vectors, NNDescentSettings(threshold=0.95)
    ).drop("embedding")


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids and whether they decode to the original text."""
    encoded = pieces.encode(_read_texts(spark, sf_dir), load_vocabulary())
    n_tokens = zeroifnull(array_size("token_ids")).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trips")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _read_texts_with_word_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read texts and add ``n_words``, counting runs of ASCII alphanumerics and non-ASCII text."""
    n_words = regexp_count("text", lit(r"[0-9A-Za-z\P{ASCII}]+"))
    return _read_texts(spark, sf_dir).withColumn(
        "n_words", zeroifnull(n_words).cast("long")
    )


def _array_size(column: str) -> Column:
    return size(column).cast("long")
