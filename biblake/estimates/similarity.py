"""Find libraries with similar subjects using MinHash LSH, avoiding an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from biblake.functions.items import is_work
from biblake.functions.text import distinct_non_empty_values
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import group_pairs
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

# Two libraries form a candidate pair if all hashes match in at least one band. The probability
# is 99.2% at a Jaccard similarity of 0.6, 85% at 0.5, and 0.06% at 0.1.
BANDS = 60
HASHES_PER_BAND = 5

_SUBJECTS_PER_SLICE = 10_000


def find_similar_libraries(
    items: DataFrame, min_subjects: int = 10, threshold: float = 0.5
) -> DataFrame:
    """Return library pairs whose automatic tags have an exact Jaccard similarity >= ``threshold``.

    Libraries with identical subject sets are always found. They are deduplicated to a single
    representative before the search, so copies of a library add no search cost.
    """
    subjects = materialize(
        items.where(is_work())
        .select(
            LIBRARY,
            explode(distinct_non_empty_values("automatic_tags")).alias("subject"),
        )
        .distinct()
    )
    libraries = materialize(_group_identical_libraries(subjects, min_subjects))
    representatives = libraries.where(f"{LIBRARY} = original").select(
        LIBRARY, "subjects"
    )
    candidates = _find_candidate_pairs(
        skew_join(subjects, representatives, LIBRARY), threshold
    )
    similar_pairs = _with_jaccard_similarity(candidates, subjects).where(
        col("similarity") >= threshold
    )
    for side in ("first", "second"):
        copies = libraries.selectExpr(
            f"original AS {side}", f"{LIBRARY} AS {side}_copy"
        )
        similar_pairs = skew_join(similar_pairs, copies, side)
    identical_pairs = group_pairs(
        libraries.where("copies > 1"), ["original"], col(LIBRARY), "copies"
    )
    return similar_pairs.selectExpr(
        "least(first_copy, second_copy) AS first_library",
        "greatest(first_copy, second_copy) AS second_library",
        "similarity",
    ).union(identical_pairs.selectExpr("first", "second", "1D"))


def _group_identical_libraries(subjects: DataFrame, min_subjects: int) -> DataFrame:
    """Map each library to the smallest ID (``original``) with the same subject set fingerprint."""
    set_hashes = (bit_xor(xxhash64(lit(seed), "subject")) for seed in range(2))
    libraries = (
        subjects.groupBy(LIBRARY)
        .agg(count("*").alias("subjects"), array(*set_hashes).alias("fingerprint"))
        .where(col("subjects") >= min_subjects)
    )
    aggregates = (F.min(LIBRARY).alias("original"), count("*").alias("copies"))
    return with_group_aggregates(libraries, ["fingerprint"], *aggregates)


def _find_candidate_pairs(subjects: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share an LSH bucket and whose set size ratio is at least ``threshold``."""
    min_hashes = (
        F.min(xxhash64("band", lit(seed), "subject")) for seed in range(HASHES_PER_BAND)
    )
    buckets = (
        subjects.withColumn("subject", xxhash64("subject"))
        # Co-locate each library's subjects so MinHashes are aggregated before they are shuffled.
        .repartition(
            LIBRARY, expr(f"pmod(subject, ceil(subjects / {_SUBJECTS_PER_SLICE}))")
        )
        .withColumn("band", explode(expr(f"sequence(1, {BANDS})")))
        .groupBy(LIBRARY, "subjects", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
    )
    # Near-duplicates match in most bands, so deduplicate buckets by membership before pairing.
    distinct_buckets = (
        buckets.groupBy("bucket")
        .agg(count("*").alias("count"), bit_xor(xxhash64(LIBRARY)).alias("members"))
        .where("count > 1")
        .groupBy("count", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    bucket_members = skew_join(buckets, distinct_buckets, "bucket")
    pairs = group_pairs(
        bucket_members, ["bucket"], struct("subjects", LIBRARY), "count"
    )
    candidates = pairs.where(
        col("first.subjects") >= threshold * col("second.subjects")
    )
    return candidates.selectExpr(
        f"first.{LIBRARY} AS first",
        f"second.{LIBRARY} AS second",
        "first.subjects + second.subjects AS sizes",
    ).distinct()


def _with_jaccard_similarity(candidates: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute Jaccard similarity by joining the smaller library's subjects to the larger one's."""
    probe_subjects = skew_join(
        candidates, subjects.withColumnRenamed(LIBRARY, "first"), "first"
    )
    return (
        skew_join(
            probe_subjects,
            subjects.withColumnRenamed(LIBRARY, "second"),
            ["second", "subject"],
        )
        .groupBy("first", "second", "sizes")
        .agg(expr("count(*) / (sizes - count(*)) AS similarity"))
    )
