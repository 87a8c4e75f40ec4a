"""Reports on tag usage, spelling variants, co-occurrence and changes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    stack,
    struct,
)

from biblake.functions.aggregates import argmax, collect_sorted_list
from biblake.functions.items import is_work, extract_tag_texts, parse_tags
from biblake.functions.payloads import parse_valid_records
from biblake.functions.text import (
    distinct_non_empty_values,
    distinct_values,
    normalize_tag,
)
from biblake.operators.changes import get_latest_rows
from biblake.operators.joins import row_count, skew_join
from biblake.operators.pairs import explode_pairs, explode_product
from biblake.operators.windows import top_n_per_group
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize, materialize_with_metric

# Maps each tag kind to its column in the item table.
TAG_COLUMNS = {"manual": "tags", "automatic": "automatic_tags"}


def all_tags() -> Column:
    """Return the distinct union of a work's non-empty manual and automatic tags."""
    return array_union(
        *(distinct_non_empty_values(column) for column in TAG_COLUMNS.values())
    )


def explode_tags(works: DataFrame, *columns: str) -> DataFrame:
    """Return one row per work, ``tag_kind`` and distinct non-empty ``tag``, keeping ``columns``."""
    stack_args = ", ".join(
        f"'{kind}', {column}" for kind, column in TAG_COLUMNS.items()
    )
    by_kind = works.selectExpr(*columns, f"stack(2, {stack_args}) AS (tag_kind, texts)")
    return by_kind.select(
        *columns, "tag_kind", explode(distinct_non_empty_values("texts")).alias("tag")
    )


def get_top_tags(items: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each library's most used tags of each kind, with the share of its works tagged."""
    works = items.where(is_work())
    group_keys = [LIBRARY, "tag_kind"]
    counts = (
        explode_tags(works, LIBRARY)
        .groupBy(*group_keys, "tag")
        .agg(count("*").alias("works"))
    )
    ranked = top_n_per_group(
        counts, group_keys, [desc("works"), "tag"], top_n, "tag_rank"
    )
    return ranked.join(works.groupBy(LIBRARY).count(), LIBRARY).selectExpr(
        *group_keys, "tag_rank", "tag", "works", "works / count AS work_share"
    )


def find_spelling_variants(items: DataFrame) -> DataFrame:
    """Find tags in a library that normalise to the same text, with their most used spelling."""
    group_keys = [LIBRARY, "folded"]
    spellings = (
        items.where(is_work())
        .select(LIBRARY, explode(all_tags()).alias("tag"))
        .groupBy(LIBRARY, "tag")
        .agg(count("*").alias("works"))
        .withColumn("folded", normalize_tag("tag"))
    )
    most_used = argmax("tag", by="works")
    variant_groups = (
        spellings.groupBy(*group_keys)
        .agg(count("*").alias("spellings"), most_used.alias("preferred_tag"))
        .where("IF(folded = '', 0, spellings) > 1")
    )
    return skew_join(spellings, variant_groups, group_keys).select(
        LIBRARY, "tag", "folded", "works", "preferred_tag"
    )


def compute_cooccurrence(items: DataFrame, min_works: int = 2) -> DataFrame:
    """Compute lift for manual and automatic tags that co-occur on at least ``min_works`` works.

    Tags below the threshold are pruned before pairing, and works with identical tag sets are
    grouped so that their pairs are generated only once.
    """
    works = items.where(is_work())
    tag_keys = ["tag_kind", "tag"]
    tag_counts = (
        explode_tags(works).groupBy(*tag_keys).count().where(col("count") >= min_works)
    )
    works_with_both_kinds = works.where("size(tags) > 0 AND size(automatic_tags) > 0")
    tag_struct = struct("tag", "count")
    tag_set_counts = (
        skew_join(explode_tags(works_with_both_kinds, "item_key"), tag_counts, tag_keys)
        .groupBy("item_key")
        .agg(
            *(
                collect_sorted_list(tag_struct, f"tag_kind = '{kind}'").alias(kind)
                for kind in TAG_COLUMNS
            )
        )
        .groupBy(*TAG_COLUMNS)
        .agg(count("*").alias("works"))
    )
    return (
        explode_product(tag_set_counts, *TAG_COLUMNS)
        .groupBy(
            col("first.tag").alias("tag"),
            col("second.tag").alias("automatic_tag"),
            col("first.count").alias("tag_works"),
            col("second.count").alias("automatic_works"),
        )
        .agg(F.sum("works").alias("works"))
        .where(col("works") >= min_works)
        .select("tag", "automatic_tag", "works", "tag_works", "automatic_works")
        .withColumn(
            "lift", expr("works / tag_works / automatic_works") * row_count(works)
        )
    )


def mine_association_rules(
    items: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 5000,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules in which two automatic tags predict a third.

    A basket is a distinct set of automatic tags. A rule's three tags must co-occur in at least
    ``min_baskets`` baskets and have a relative support of at least ``1 / support_divisor``.
    """
    tag_sets = items.where(is_work()).select(
        sort_array(distinct_non_empty_values("automatic_tags"))
    )
    distinct_sets = tag_sets.toDF("tags").distinct().where("size(tags) > 0")
    baskets, basket_count = materialize_with_metric(
        distinct_sets.withColumn("basket", monotonically_increasing_id()), count("*")
    )
    singles, pairs, triples = _find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(basket_count / support_divisor))
    )

    def normalize_pair_order(df: DataFrame, *columns: str) -> DataFrame:
        pair_exprs = (
            "least(first, second) AS first_tag",
            "greatest(first, second) AS second_tag",
        )
        return df.selectExpr(*pair_exprs, *columns)

    candidate_rules = triples.selectExpr(
        "stack(3, first, second, third, first, third, second, second, third, first)"
        " AS (first, second, implied_tag)",
        "count",
    )
    return (
        normalize_pair_order(candidate_rules, "implied_tag", "count AS baskets")
        .join(
            normalize_pair_order(pairs, "count AS premise_baskets"),
            ["first_tag", "second_tag"],
        )
        .join(singles.withColumnRenamed("tag", "implied_tag"), "implied_tag")
        .selectExpr(
            "first_tag",
            "second_tag",
            "implied_tag",
            "baskets",
            "premise_baskets",
            "baskets / premise_baskets AS confidence",
            f"confidence / (count / {basket_count}) AS lift",
        )
        .where(col("confidence") >= min_confidence)
    )


def count_tag_changes(items: DataFrame, records: DataFrame) -> DataFrame:
    """Count, per library, the stored items that gained or lost each tag in their latest record."""
    key_columns = [LIBRARY, "item_key"]
    order_by = ["item_version", "record_id"]
    fetched = parse_valid_records(records, "struct<tags: variant>").select(
        *key_columns, *order_by, parse_tags(col("body.tags")).alias("fetched_tags")
    )
    stack_args = []
    for kind, column in TAG_COLUMNS.items():
        old = distinct_values(column)
        new = distinct_values(
            extract_tag_texts("fetched_tags", automatic=kind == "automatic")
        )
        for is_gain, diff in (
            (True, array_except(new, old)),
            (False, array_except(old, new)),
        ):
            stack_args += [lit(kind), lit(is_gain), diff]
    return (
        items.join(get_latest_rows(fetched, key_columns, order_by), key_columns)
        .select(
            LIBRARY, stack(lit(4), *stack_args).alias("tag_kind", "is_gain", "texts")
        )
        .withColumn("tag", explode("texts"))
        .groupBy(LIBRARY, "tag_kind", "tag")
        .agg(expr("count_if(is_gain) AS gained"), expr("count_if(NOT is_gain) AS lost"))
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the tags, pairs and triples in at least ``min_support`` baskets, with their ``count``.

    As in Apriori, each level extends only the frequent itemsets of the previous level. Triples are
    generated from their rarest tag, which is in the fewest frequent pairs, so the number of
    candidates stays well below cubic in the basket size.
    """

    def count_frequent(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy(*columns).count().where(col("count") >= min_support)

    basket_tags = baskets.selectExpr("basket", "explode(tags) AS tag")
    singles = count_frequent(basket_tags, "tag")
    sorted_baskets = (
        skew_join(basket_tags, singles, "tag")
        .groupBy("basket")
        .agg(collect_sorted_list(struct("count", "tag")).alias("tags"))
    )
    basket_pairs = explode_pairs(materialize(sorted_baskets), "tags").selectExpr(
        "basket", "first.tag AS first", "second.tag AS second"
    )
    pairs = materialize(count_frequent(basket_pairs, "first", "second"))
    extensions = (
        skew_join(basket_pairs, pairs, ["first", "second"], "left_semi")
        .groupBy("basket", col("first").alias("third"))
        .agg(collect_sorted_list("second").alias("partners"))
    )
    return (
        singles,
        pairs,
        count_frequent(
            explode_pairs(extensions, "partners"), "first", "second", "third"
        ),
    )
