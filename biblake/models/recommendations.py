"""Recommend publications to libraries using content-based and collaborative filtering.

Each holding links a library to publication rankings, keyed by ``chart``: one for each title word,
creator, automatic tag and venue, and one for each other library that holds the publication. Using
rankings avoids pairing publications, and pairs libraries only when they share a holding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    desc,
    explode,
    expr,
    struct,
    xxhash64,
)

from biblake.functions.text import tokenize_words
from biblake.models.features import hash_features
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import explode_sequence, group_pairs
from biblake.operators.windows import number_rows, top_n_per_group
from biblake.reports.publications import filter_works_with_doi
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

# Pseudocount added to the size of every ranking and library, so tiny ones do not inflate scores.
SHRINKAGE = 10

# Feature shared by all works, which gives every publication a score for every library.
_BIAS_FEATURE = 0


def recommend(works: DataFrame, top_n: int = 5) -> DataFrame:
    """Return, for each library with DOIs, the ``top_n`` highest-scoring DOIs it does not hold.

    A DOI's score is the maximum, over all rankings, of its ``share`` of the ranking times the
    library's ``weight`` for that ranking.
    """
    doi_works = filter_works_with_doi(works)
    holdings = doi_works.select(LIBRARY, "clean_doi").distinct()
    for key, name in ((LIBRARY, "held"), ("clean_doi", "holders")):
        holdings = materialize(
            with_group_aggregates(holdings, [key], count("*").alias(name))
        )
    affinities, entries = (
        content.unionByName(collaborative)
        for content, collaborative in zip(
            _build_content_rankings(doi_works), _build_collaborative_rankings(holdings)
        )
    )
    rankings = number_rows(entries, ["chart"], [desc("share"), "clean_doi"], "place")

    # A library holds at most ``known`` entries of a ranking, so the best ones it does not hold are
    # guaranteed to be among the first ``known + top_n``.
    scores = (
        skew_join(
            explode_sequence(affinities, col("known") + top_n, "place"),
            rankings,
            ["chart", "place"],
        )
        .groupBy(LIBRARY, "clean_doi")
        .agg(expr("max(weight * share) AS score"))
        .join(holdings, [LIBRARY, "clean_doi"], "left_anti")
    )
    best = top_n_per_group(
        scores, [LIBRARY], [desc("score"), "clean_doi"], top_n, "recommendation_rank"
    )
    return best.select(LIBRARY, "recommendation_rank", "clean_doi", "score")


def _build_content_rankings(works: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return library-feature affinities and each feature's publications scored by popularity."""
    features = hash_features(
        tokenize_words("title"),
        "creators",
        "automatic_tags",
        array("publication_title"),
    )
    ranking_key = explode(array_append(features, _BIAS_FEATURE)).alias("chart")
    occurrences = materialize(
        works.select(LIBRARY, "clean_doi", ranking_key).distinct()
    )
    library_counts = with_group_aggregates(
        occurrences.groupBy(LIBRARY, "chart").count(),
        [LIBRARY],
        F.max("count").alias("held"),
    )
    doi_counts = occurrences.groupBy("chart", "clean_doi").count()
    doi_counts = with_group_aggregates(
        doi_counts, ["chart"], F.sum("count").alias("total")
    )
    return (
        library_counts.selectExpr(
            LIBRARY, "chart", "count / (held + 2) AS weight", "count AS known"
        ),
        doi_counts.selectExpr(
            "chart", "clean_doi", f"count / (total + {SHRINKAGE}) AS share"
        ),
    )


def _build_collaborative_rankings(holdings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return library-library affinities and each library's holdings scored by popularity.

    Each holding's weight is split evenly among the publication's other holders, so a rare
    publication contributes far more to two libraries' similarity than a widely held one.
    """
    shared = holdings.where("holders > 1")
    similarities = (
        group_pairs(
            shared, ["clean_doi", "holders"], struct(LIBRARY, "held"), "holders"
        )
        .groupBy("first", "second")
        .agg(
            # Decimal sums are order-independent, so score ties are broken deterministically.
            expr("double(sum(CAST(1 / (holders - 1) AS decimal(19, 18)))) AS steps"),
            count("*").alias("known"),
        )
    )
    symmetric_pairs = "stack(2, first, second, second, first) AS (own, other)"
    affinities = similarities.selectExpr(symmetric_pairs, "steps", "known").selectExpr(
        f"own.{LIBRARY}",
        f"xxhash64(other.{LIBRARY}) AS chart",
        f"steps / (greatest(own.held, other.held) + {SHRINKAGE}) AS weight",
        "known",
    )
    share = expr("holders / (holders + 1) AS share")
    return affinities, holdings.select(
        xxhash64(LIBRARY).alias("chart"), "clean_doi", share
    )
