"""Faceted tag lookup on the published view and full-text search over works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    log1p,
)

from biblake.functions.items import is_active_child, is_work
from biblake.functions.text import distinct_values, strip_markup, tokenize_words
from biblake.operators.joins import row_count, skew_join
from biblake.operators.windows import top_n_per_group
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

FACETS = ("automatic_tag", "collection", "publication_title")


def compute_facet_counts(item_view: DataFrame, tag: str) -> DataFrame:
    """Filter the view by ``tag`` and count rows, titles and libraries per value of ``FACETS``."""
    return (
        item_view.where(col("tag") == tag)
        .unpivot([LIBRARY, "title"], list(FACETS), "facet", "facet_value")
        .where("facet_value IS NOT NULL")
        .groupBy("facet", "facet_value")
        .agg(
            count("*").alias("view_rows"),
            count_distinct("title").alias("titles"),
            count_distinct(LIBRARY).alias("libraries"),
        )
    )


def get_popular_searches(items: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` manual tags by work count, as ``search_text`` values."""
    tags = items.where(is_work()).select(
        explode(distinct_values("tags")).alias("search_text")
    )
    ranked = tags.groupBy("search_text").count().orderBy(desc("count"), "search_text")
    return ranked.limit(top_n).select("search_text")


def rank_works_by_tfidf(
    items: DataFrame, searches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top works per ``search_text``, ranked by TF-IDF over title, abstract and notes."""
    works = items.where(is_work())
    search_terms = materialize(
        searches.withColumn(
            "term", explode(array_distinct(tokenize_words("search_text")))
        )
    )
    texts = works.selectExpr(
        "item_key", "explode(array(title, abstract_note)) AS text"
    ).union(items.where(is_active_child("note")).select("parent_item", "abstract_note"))
    postings = materialize(
        texts.select(
            "item_key", explode(tokenize_words(strip_markup("text"))).alias("term")
        )
        .join(search_terms, "term", "left_semi")
        .groupBy("item_key", "term")
        .agg(count("*").alias("occurrences"))
        .join(works, "item_key", "left_semi")
    )
    idf = log1p(row_count(works) / col("count"))
    weighted_terms = postings.groupBy("term").count().withColumn("rarity", idf)
    scores = (
        skew_join(postings, weighted_terms.join(search_terms, "term"), "term")
        .groupBy("search_text", "item_key")
        .agg(expr("sum((1 + ln(occurrences)) * rarity) AS score"))
    )
    # Round to six decimals so that floating-point summation order does not affect tie-breaking.
    order_by = [F.round("score", 6).desc(), "item_key"]
    hits = top_n_per_group(scores, ["search_text"], order_by, top_n, "hit_rank").join(
        works, "item_key"
    )
    return hits.select("search_text", "hit_rank", "item_key", "title", "score")
