"""Match works that refer to the same publication, within and across libraries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_distinct,
    lit,
    size,
    struct,
)

from biblake.functions.aggregates import argmax, collect_sorted_list
from biblake.functions.identifiers import clean_doi, identifiers
from biblake.functions.items import get_field_columns, is_work
from biblake.operators.changes import union_all
from biblake.operators.graphs import build_star_edges, with_component
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import group_pairs
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

_LIBRARY_DOI_COLUMNS = [LIBRARY, "clean_doi"]


def filter_works_with_doi(items: DataFrame) -> DataFrame:
    """Return the works that have a DOI, adding the normalised DOI as ``clean_doi``."""
    works_with_doi = items.where(is_work() & col("doi").contains("10."))
    return works_with_doi.withColumn("clean_doi", clean_doi("doi"))


def identifier_list() -> Column:
    """Return a work's identifiers as a ``kind:value`` array, avoiding collisions between kinds."""
    id_columns = identifiers(clean_doi("doi"), "extra").items()
    return array_compact(
        array(*(concat(lit(f"{kind}:"), value) for kind, value in id_columns))
    )


def find_duplicate_copies(items: DataFrame) -> DataFrame:
    """Return each work whose DOI is duplicated in its library, with the key of the copy to keep."""
    populated_count = size(array_compact(array(*get_field_columns(items))))
    works = filter_works_with_doi(items)
    duplicate_groups = (
        works.withColumn("filled", populated_count)
        .groupBy(*_LIBRARY_DOI_COLUMNS)
        .agg(
            count("*").alias("copies"),
            argmax("item_key", by="filled").alias("keep_key"),
        )
        .where("copies > 1")
    )
    merge_candidates = works.select(
        *_LIBRARY_DOI_COLUMNS, "item_key", "tags", "collections"
    )
    return skew_join(merge_candidates, duplicate_groups, _LIBRARY_DOI_COLUMNS)


def build_merge_plan(duplicates: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_duplicate_copies`` into one row per library and DOI.

    Each row lists the keys to drop and the tags and collections to keep. Values are deduplicated
    across tasks first, so a task collects only the values that end up in the output row.
    """
    group_keys = [*_LIBRARY_DOI_COLUMNS, "copies", "keep_key"]
    array_exprs = {
        "drop_keys": "array(nullif(item_key, keep_key))",
        "merged_tags": "tags",
        "merged_collections": "collections",
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in array_exprs.items())
    return (
        duplicates.selectExpr(
            *group_keys, f"stack({len(array_exprs)}, {stack_args}) AS (list, members)"
        )
        .selectExpr(*group_keys, "list", "explode(members) AS value")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            *(
                collect_sorted_list("value", f"list = '{name}'").alias(name)
                for name in array_exprs
            )
        )
    )


def build_union_catalog(items: DataFrame) -> DataFrame:
    """Assign each work to a publication, using connected components over shared identifiers.

    The graph's nodes are identifiers rather than works, so duplicate copies add no extra edges.
    """
    works = materialize(
        items.where(is_work()).select(
            "item_key", LIBRARY, identifier_list().alias("identifiers")
        )
    )
    works_with_ids = works.where("size(identifiers) > 0")
    work_nodes = works_with_ids.selectExpr(
        "item_key", LIBRARY, "identifiers[0] AS anchor"
    )
    publications = with_group_aggregates(
        with_component(
            work_nodes, "anchor", build_star_edges(works_with_ids, "identifiers")
        ),
        ["component"],
        F.min("item_key").alias("publication_key"),
        count("*").alias("copies"),
        count_distinct(LIBRARY).alias("libraries"),
    )
    works_without_ids = works.where("size(identifiers) = 0").selectExpr(
        "item_key",
        LIBRARY,
        "item_key AS publication_key",
        "1L AS copies",
        "1L AS libraries",
    )
    return union_all(
        [works_without_ids, publications.select(*works_without_ids.columns)]
    )


def compute_library_overlap(items: DataFrame) -> DataFrame:
    """Return library pairs that share at least two DOIs, with their Jaccard similarity.

    Uses prefix filtering: each library's most frequent DOI is excluded from candidate generation.
    No pair is missed, because neither library excludes the rarer of two shared DOIs, while a DOI
    present in every library generates no candidates. At most one shared DOI goes uncounted, the
    rarer of the two excluded DOIs, and a final lookup join checks for it.
    """
    library_dois = filter_works_with_doi(items).select(*_LIBRARY_DOI_COLUMNS).distinct()
    holdings = materialize(
        with_group_aggregates(library_dois, ["clean_doi"], count("*").alias("holders"))
    )
    library_stats = holdings.groupBy(LIBRARY).agg(
        count("*").alias("dois"), F.max(struct("holders", "clean_doi")).alias("aside")
    )
    prefix_dois = skew_join(
        holdings.where("holders > 1"), library_stats, LIBRARY
    ).where("clean_doi <> aside.clean_doi")
    library_struct = struct(col(LIBRARY).alias("library"), "dois", "aside")
    candidates = group_pairs(
        prefix_dois, ["clean_doi"], library_struct, "holders"
    ).groupBy("first", "second")
    pair_counts = candidates.count().selectExpr(
        "*",
        f"IF(first.aside < second.aside, second.library, first.library) AS {LIBRARY}",
        "least(first.aside, second.aside).clean_doi AS clean_doi",
    )
    return (
        pair_counts.join(holdings, _LIBRARY_DOI_COLUMNS, "left")
        .selectExpr(
            "first.library AS first_library",
            "second.library AS second_library",
            "count + IF(holders IS NULL, 0, 1) AS shared_dois",
            "first.dois AS first_dois",
            "second.dois AS second_dois",
            "shared_dois / (first_dois + second_dois - shared_dois) AS jaccard",
        )
        .where("shared_dois >= 2")
    )
