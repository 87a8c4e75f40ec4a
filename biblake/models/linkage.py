"""Link works without a DOI, PMID or PMCID to other records of the same publication.

Works with identical match attributes are deduplicated into one record, so cost scales with a
publication's variants rather than its copies. Records are blocked on combinations of title words,
creators, date and venue, and all pairs within a block are compared, tile by tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    md5,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from biblake.functions.items import is_work
from biblake.functions.names import normalize_text, surname
from biblake.functions.text import (
    distinct_non_empty_values,
    first_match,
    publication_year,
)
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import group_pairs
from biblake.operators.trees import find_top_ancestors
from biblake.operators.windows import top_n_per_group
from biblake.reports.publications import identifier_list
from biblake.schemas import LIBRARY
from biblake.sources.scratch import materialize

BLOCKING_KEYS = (
    ("long_title",),
    ("title", "year", "venue"),
    ("title", "year", "page"),
    ("title", "team"),
    ("team", "year"),
    ("team", "venue", "page"),
    ("venue", "year", "page"),
)

# Each two-word title shingle is combined with each of these to form additional blocking keys.
SHINGLE_BLOCKING_KEYS = (("lead",), ("year", "venue"), ("long_date",))

# The first and last title words are each combined with this key, as one typo can alter all shingles
# of a short title. Without creators or pages, such a title scores high enough only if these agree.
END_WORD_BLOCKING_KEY = ("long_date", "venue")

# Minimum total score for two records to be considered the same publication.
MIN_MATCH_SCORE = 6

# Each attribute's contribution to the match score. An attribute missing from either record scores
# zero, and a conflict in title, creators or year outweighs everything else. A title match alone is
# sufficient only with at least eight words.
_MATCH_SCORE_EXPRESSIONS = {
    "title": """
        CASE WHEN title = best.title THEN least(3 + title_words DIV 4 * 2, 6)
             WHEN {title_alike} OR (title = main OR best.title = best.main) AND {main_alike}
                  THEN IF(least(title_words, best.title_words) >= 4, 4, 3)
             WHEN title <> best.title THEN -20 END
    """,
    "creators": """
        CASE WHEN team = best.team THEN IF(size(team) > 1, 3, 2)
             WHEN arrays_overlap(team, best.team)
                  THEN least(size(array_intersect(team, best.team)), 2)
             WHEN levenshtein(lead, best.lead, 1) < 0 THEN -20 END
    """,
    "date": """
        CASE WHEN year = best.year THEN IF(date = best.date AND length(date) > 5, 2, 1)
             WHEN year <> best.year THEN IF(abs(year - best.year) = 1, -2, -20) END
    """,
    "venue": "CASE WHEN venue = best.venue THEN 1 WHEN venue <> best.venue THEN -1 END",
    "page": "CASE WHEN page = best.page THEN 2 WHEN page <> best.page THEN -4 END",
}

# Fuzzy match that tolerates typos. Numbers, Roman numerals and single letters distinguish the parts
# of a series, so they must match exactly.
_FUZZY_MATCH_TEMPLATE = r"""(
    levenshtein({0}, best.{0}, int(least(length({0}) / 12, 4))) >= 0
    AND regexp_extract_all({0}, r'{1}', 0) = regexp_extract_all(best.{0}, r'{1}', 0)
)"""
_NUMBERING_PATTERN = r"\d+|(?<!\S)(?:[ivx]+|[a-z])(?!\S)"


def link_unidentified(items: DataFrame) -> DataFrame:
    """Return one row per work without an identifier, with its publication's canonical record.

    ``publication_key`` and ``identifiers`` come from the canonical record, which is the work itself
    if it matches no better one. ``matched_key`` is the directly matched record, ``evidence`` the
    match score, and ``matched_on`` the supporting attributes. A work whose best matches are tied
    and have conflicting identifiers is linked to none of them.
    """
    works = materialize(_extract_match_attributes(items))
    records = materialize(_build_distinct_records(works))
    matches = materialize(_find_matches(records))
    links = materialize(
        _select_best_matches(matches.where("record_key <> matched_key"))
    )
    roots = find_top_ancestors(
        links.selectExpr("record_key AS node", "matched_key AS parent")
    )

    # Duplicates of an unlinked record still link to it if its self-match meets the score threshold.
    self_matches = matches.where("record_key = matched_key").join(
        links, "record_key", "left_anti"
    )
    resolved = (
        links.unionByName(self_matches.select(*links.columns))
        .join(roots.toDF("record_key", "head"), "record_key", "left")
        .withColumn("head", coalesce("head", "record_key"))
        .join(records.select("record_key", "digest"), "record_key")
    )
    resolved = skew_join(
        resolved, records.selectExpr("record_key AS head", "identifiers"), "head"
    )
    unidentified = works.where("size(identifiers) = 0").select(
        "item_key", LIBRARY, "digest"
    )
    return skew_join(unidentified, resolved, "digest", "left").selectExpr(
        "item_key",
        LIBRARY,
        "coalesce(head, item_key) AS publication_key",
        "coalesce(identifiers, array()) AS identifiers",
        *(
            f"IF(matched_key <> item_key, {name}, NULL) AS {name}"
            for name in links.columns[1:]
        ),
    )


def _extract_match_attributes(items: DataFrame) -> DataFrame:
    """Return each work's normalized match attributes and their MD5 ``digest``."""
    attributes = {
        "identifiers": identifier_list(),
        "title": normalize_text("title"),
        "main": normalize_text(substring_index("title", ":", 1)),
        "surnames": array_compact(
            transform(distinct_non_empty_values("creators"), surname)
        ),
        "date": normalize_text("date"),
        "year": publication_year("date"),
        "venue": normalize_text("publication_title"),
        "page": first_match("pages", r"\d+"),
    }
    works = items.where(is_work()).withColumns(attributes)
    digest = unhex(md5(to_json(struct(*attributes)))).alias("digest")
    return works.select("item_key", LIBRARY, *attributes, digest)


def _build_distinct_records(works: DataFrame) -> DataFrame:
    """Deduplicate works into records keyed by their smallest item key, and add blocking keys.

    ``standing`` ranks records, preferring those with an identifier, then a title, then more
    complete attributes. Links only point to higher-ranked records, so they form trees, each with at
    most one identified record, at its root.
    """

    def build_block_key(
        rule_id: int, attributes: tuple[str, ...], *terms: Column
    ) -> Column:
        all_present = " AND ".join(f"{name} IS NOT NULL" for name in attributes)
        return when(expr(all_present), xxhash64(lit(rule_id), *attributes, *terms))

    def build_term_keys(
        rule_id: int, attributes: tuple[str, ...], terms: str
    ) -> Column:
        keys = transform(
            expr(terms), lambda term: build_block_key(rule_id, attributes, term)
        )
        return when(isnotnull("title"), array_compact(keys)).otherwise(array())

    shingles = (
        "transform(slice(words, 2, size(words)), (word, n) -> xxhash64(words[n], word))"
    )
    rules = [(attributes, shingles) for attributes in SHINGLE_BLOCKING_KEYS]
    rules.append((END_WORD_BLOCKING_KEY, "array(words[0], element_at(words, -1))"))
    term_keys = concat(
        *(build_term_keys(n, *rule) for n, rule in enumerate(rules, len(BLOCKING_KEYS)))
    )
    return (
        works.groupBy(*works.drop("item_key", LIBRARY).columns)
        .agg(F.min("item_key").alias("record_key"))
        .selectExpr(
            "*",
            "size(identifiers) = 0 AS unidentified",
            "get(surnames, 0) AS lead",
            "IF(lead IS NULL, NULL, sort_array(surnames)) AS team",
            "split(title, ' ') AS words",
            "size(words) AS title_words",
            "IF(title_words >= 4, title, NULL) AS long_title",
            "IF(length(date) > 5 AND year IS NOT NULL, date, NULL) AS long_date",
        )
        .withColumn(
            "blocks",
            array_compact(
                array(*(build_block_key(*b) for b in enumerate(BLOCKING_KEYS)))
            ),
        )
        .withColumn(
            "standing", expr("(unidentified, title IS NULL, -size(blocks), record_key)")
        )
        .withColumn("blocks", array_union("blocks", term_keys))
        .drop("surnames", "words", "long_title", "long_date")
    )


def _find_matches(records: DataFrame) -> DataFrame:
    """Score each unidentified record against itself and higher-ranked records in its blocks.

    Only pairs that reach ``MIN_MATCH_SCORE`` are returned.
    """
    members = records.select("standing", explode("blocks").alias("block"))
    aggs = count("*").alias("size"), bool_or("standing.unidentified").alias("open")
    eligible = materialize(
        with_group_aggregates(members, ["block"], *aggs).where("size > 1 AND open")
    )
    candidates = (
        group_pairs(eligible, ["block"], col("standing"), "size")
        .where("second.unidentified")
        .selectExpr("second.record_key", "first.record_key AS matched_key")
        .distinct()
        .union(records.where("unidentified").select("record_key", "record_key"))
    )
    fuzzy_exprs = {
        f"{name}_alike": _FUZZY_MATCH_TEMPLATE.format(name, _NUMBERING_PATTERN)
        for name in ("title", "main")
    }
    weights = {
        f"{name}_weight": zeroifnull(expr(rule.format(**fuzzy_exprs)))
        for name, rule in _MATCH_SCORE_EXPRESSIONS.items()
    }
    matched_on = ", ".join(
        f"IF({name}_weight > 0, '{name}', NULL)" for name in _MATCH_SCORE_EXPRESSIONS
    )
    sources = records.drop("blocks", "digest")
    targets = sources.selectExpr("record_key AS matched_key", "struct(*) AS best")
    return (
        skew_join(skew_join(candidates, targets, "matched_key"), sources, "record_key")
        .withColumns(weights)
        .selectExpr(
            "record_key",
            "matched_key",
            f"{' + '.join(weights)} AS evidence",
            f"array_compact(array({matched_on})) AS matched_on",
            "best.standing",
            "best.identifiers",
        )
        .where(col("evidence") >= MIN_MATCH_SCORE)
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select each record's best match, unless it ties with one that has conflicting identifiers."""
    order = ["standing.unidentified", desc("evidence"), "standing"]
    best = top_n_per_group(matches, ["record_key"], order, 1, "rank")
    alternatives = matches.selectExpr("record_key", "evidence", "identifiers AS rival")
    has_conflict = """
        NOT arrays_overlap(identifiers, rival) AND exists(identifiers, ours -> exists(
            rival, theirs -> substring_index(ours, ':', 1) = substring_index(theirs, ':', 1)
        ))
    """
    tied = skew_join(alternatives, best, ["record_key", "evidence"]).where(has_conflict)
    unambiguous = best.join(tied.select("record_key"), "record_key", "left_anti")
    return unambiguous.select("record_key", "matched_key", "evidence", "matched_on")
