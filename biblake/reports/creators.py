"""Creator statistics and co-authorship graph analysis across all libraries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, get, sort_array

from biblake.functions.aggregates import argmax
from biblake.functions.items import is_work
from biblake.functions.text import distinct_non_empty_values, publication_year
from biblake.operators.changes import keep_keys
from biblake.operators.graphs import page_rank, build_star_edges, with_component
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import explode_pairs
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize


def profile_creators(items: DataFrame) -> DataFrame:
    """Summarize each creator's works, libraries, first authorships, active years and top venue."""
    authorships = items.where(is_work()).select(
        LIBRARY,
        "publication_title",
        publication_year("date").alias("year"),
        get("creators", 0).alias("lead"),
        explode(distinct_non_empty_values("creators")).alias("creator"),
    )
    main_venues = (
        authorships.where("publication_title IS NOT NULL")
        .groupBy("creator", "publication_title")
        .count()
        .groupBy("creator")
        .agg(argmax("publication_title", by="count").alias("main_venue"))
    )
    totals = authorships.groupBy("creator").agg(
        count("*").alias("works"),
        count_distinct(LIBRARY).alias("libraries"),
        expr("count_if(creator = lead) AS first_named"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return totals.join(main_venues, "creator", "left")


def build_coauthor_pairs(items: DataFrame) -> DataFrame:
    """Return every pair of co-authors, giving less weight to works with larger teams.

    Each team is exploded once, regardless of how many libraries contain its works. Distinct
    libraries are recounted only for pairs in multiple teams, whose libraries may overlap.
    """
    library_teams = _get_distinct_teams(items, LIBRARY).where("size(team) > 1")
    teams = materialize(
        library_teams.groupBy("team")
        .agg(F.sum("works").alias("works"), count("*").alias("libraries"))
        .selectExpr(
            "*",
            "size(team) - 1 AS partners",
            "monotonically_increasing_id() AS team_id",
        )
    )
    pair_columns = ["first", "second"]
    team_pairs = explode_pairs(teams, "team")
    totals = materialize(
        team_pairs.groupBy(*pair_columns).agg(
            F.sum("works").alias("works"),
            expr("IF(count(*) = 1, max(libraries), NULL) AS libraries"),
            expr("sum(works / partners) AS strength"),
        )
    )
    # Including the member in the join key spreads a large team in many libraries across tasks. The
    # merge hint prevents broadcasting the pairs, whose size Spark would estimate from the teams.
    member_libraries = skew_join(
        library_teams, teams.select("team", "team_id"), "team"
    ).selectExpr("team_id", "explode(team) AS first", LIBRARY)
    library_counts = (
        keep_keys(team_pairs, totals.where("libraries IS NULL"), pair_columns)
        .join(member_libraries.hint("merge"), ["team_id", "first"])
        .groupBy(*pair_columns)
        .agg(count_distinct(LIBRARY).alias("recounted"))
    )
    return totals.join(library_counts, pair_columns, "left").selectExpr(
        "first AS first_creator",
        "second AS second_creator",
        "works",
        "coalesce(libraries, recounted) AS libraries",
        "strength",
    )


def find_coauthor_groups(items: DataFrame) -> DataFrame:
    """Assign each creator to a connected component of the co-authorship graph."""
    teams = materialize(_get_distinct_teams(items))
    # A team belongs to one component, so attribute its works to its first member to count them once.
    creators = (
        teams.selectExpr("works", "posexplode(team) AS (place, creator)")
        .groupBy("creator")
        .agg(expr("sum(IF(place = 0, works, 0)) AS works"))
    )
    groups = with_group_aggregates(
        with_component(creators, "creator", build_star_edges(teams, "team")),
        ["component"],
        F.min("creator").alias("group_name"),
        count("*").alias("group_creators"),
        F.sum("works").alias("group_works"),
    )
    return groups.drop("component", "works")


def compute_pagerank(
    items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the unweighted co-authorship graph for creators with a co-author."""
    pairs = explode_pairs(_get_distinct_teams(items).select("team"), "team").distinct()
    ranks = page_rank(pairs.toDF("source", "target"), iterations, damping)
    return ranks.selectExpr("node AS creator", "degree AS neighbours", "score")


def _get_distinct_teams(items: DataFrame, *group_columns: str) -> DataFrame:
    """Count works per sorted set of creators, so duplicates of a work are exploded only once."""
    team = sort_array(distinct_non_empty_values("creators")).alias("team")
    return (
        items.where(is_work())
        .groupBy(team, *group_columns)
        .agg(count("*").alias("works"))
    )
