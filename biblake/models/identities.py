"""Disambiguate creator names: merge variants of one person's name and separate namesakes.

* A rare full name resolves to one person, ignoring case and accents.
* A name that is statistically likely or known to be shared, or is abbreviated to initials, is split
  into connected components of mentions linked by a shared publication, venue or co-author.
* A person is merged into one whose name expands theirs, if that candidate shares the most context
  or is the only one. Ambiguous cases are left unmerged.

All names of a person are therefore short forms of a single name and never conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    struct,
    transform,
)

from biblake.functions.items import is_work
from biblake.functions.names import normalize_text, given_names, short_forms, surname
from biblake.functions.text import distinct_non_empty_values
from biblake.models.features import hash_features
from biblake.operators.changes import keep_keys
from biblake.operators.graphs import with_component
from biblake.operators.joins import row_count, skew_join, with_group_aggregates
from biblake.operators.pairs import explode_product
from biblake.operators.sieves import BitmapFilter
from biblake.operators.windows import top_n_per_group
from biblake.sources.scratch import materialize

# A full name is common if the expected number of other people sharing it reaches this threshold.
COMMON_NAME_THRESHOLD = 0.1

_NAME_COLUMNS = ["surname", "given"]

# In caseless scripts, a single character is a complete name rather than an initial.
_IS_ABBREVIATED = r"given RLIKE r'^\p{Ll}( |$)'"

# Sentinel feature shared by everyone, so it identifies a person only if they are the sole candidate
# for a short form.
_NO_CONTEXT = 0


def resolve_creator_identities(items: DataFrame) -> DataFrame:
    """Return one row per work and creator, with the resolved person.

    ``person_id`` is the person's first mention as ``<item key>#<position>``, ``person_name`` their
    most frequent unabbreviated spelling, and ``person_mentions`` their row count. ``decided_by``
    names the rule that resolved the mention.
    """
    # Duplicate works add no information and are resolved together.
    works = items.where(is_work()).select(
        "item_key",
        distinct_non_empty_values("creators").alias("creators"),
        array(normalize_text("title"), normalize_text("publication_title")).alias(
            "sources"
        ),
    )
    works = materialize(
        with_group_aggregates(
            works, ["creators", "sources"], F.min("item_key").alias("byline")
        )
    )
    bylines = works.where("item_key = byline")
    mentions = materialize(_extract_mentions(bylines))
    features = materialize(_extract_context_features(bylines, mentions))

    ambiguous = materialize(_find_ambiguous_names(mentions))
    edges = _build_shared_context_edges(features, ambiguous)
    components = with_component(
        skew_join(mentions, ambiguous, _NAME_COLUMNS, "left"), "mention", edges
    )
    people = components.selectExpr(
        *mentions.columns,
        "IF(doubtful, component, concat(surname, ',', given)) AS person",
        f"IF({_IS_ABBREVIATED}, 'unresolved', IF(doubtful, 'context', 'rare_name')) AS decided_by",
    )
    people = _merge_abbreviated_names(
        people, features, _find_middle_name_expansions(people)
    )
    people = _merge_abbreviated_names(
        people,
        features,
        _find_name_expansions(people.where(f"NOT {_IS_ABBREVIATED}")).where(
            _IS_ABBREVIATED
        ),
    )
    return _with_person_attributes(
        skew_join(works.select("item_key", "byline"), people, "byline")
    )


def _extract_mentions(bylines: DataFrame) -> DataFrame:
    return bylines.selectExpr(
        "byline", "posexplode(creators) AS (place, creator)"
    ).select(
        "byline",
        "creator",
        expr("concat(byline, '#', place + 1) AS mention"),
        coalesce(surname("creator"), "creator").alias("surname"),
        given_names("creator").alias("given"),
    )


def _extract_context_features(bylines: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return one row per mention and hashed feature: title, venue and each co-author's surname."""
    arrays = bylines.select(
        expr(
            "transform(creators, (_, place) -> concat(byline, '#', place + 1)) AS mentions"
        ),
        hash_features(transform("creators", surname), "sources").alias("clues"),
    )
    pairs = explode_product(materialize(arrays), "mentions", "clues").toDF(
        "mention", "clue"
    )
    features = pairs.join(mentions.select("mention", *_NAME_COLUMNS), "mention")
    return features.where(~array_contains(hash_features(array("surname")), col("clue")))


def _find_ambiguous_names(mentions: DataFrame) -> DataFrame:
    """Find names that are abbreviated, have conflicting middle initials or are likely common."""
    variants = mentions.where("given <> ''").select(*_NAME_COLUMNS).distinct()
    variants = variants.selectExpr("*", "substring_index(given, ' ', 1) AS first")
    middle_count = expr(
        "count(DISTINCT left(get(split(given, ' '), 1), 1)) AS middle_initials"
    )
    stats = names = (
        variants.where(f"NOT {_IS_ABBREVIATED}")
        .groupBy("surname", "first")
        .agg(middle_count)
    )
    for part in ("surname", "first"):
        part_counts = names.groupBy(part).agg((count("*") - 1).alias(f"same_{part}"))
        stats = skew_join(stats, part_counts, part)
    expected_namesakes = col("same_surname") / row_count(names) * col("same_first")
    common = stats.where(
        (expected_namesakes >= COMMON_NAME_THRESHOLD) | (col("middle_initials") > 1)
    )
    common_variants = variants.join(common, ["surname", "first"], "left_semi")
    ambiguous = common_variants.unionByName(variants.where(_IS_ABBREVIATED))
    return ambiguous.selectExpr(*_NAME_COLUMNS, "true AS doubtful")


def _build_shared_context_edges(features: DataFrame, names: DataFrame) -> DataFrame:
    """Build edges from each mention of ``names`` to the first with the same name and feature."""
    join_keys = [*_NAME_COLUMNS, "clue"]
    groups = BitmapFilter(names, _NAME_COLUMNS).candidates(features).groupBy(*join_keys)
    targets = groups.agg(F.min("mention").alias("target"), count("*").alias("mentions"))
    shared = materialize(
        keep_keys(targets.where("mentions > 1").drop("mentions"), names, _NAME_COLUMNS)
    )
    edges = skew_join(
        BitmapFilter(shared, join_keys).candidates(features), shared, join_keys
    )
    return materialize(
        edges.where("mention <> target")
        .selectExpr("mention AS source", "target")
        .distinct()
    )


def _find_name_expansions(people: DataFrame) -> DataFrame:
    """Pair each name (``fuller``) with each of its short forms (``given``)."""
    names = people.selectExpr("surname", "given AS fuller").distinct()
    short_form = explode(short_forms("fuller")).alias("given")
    return names.select("*", short_form, lit(True).alias("sure"))


def _find_middle_name_expansions(people: DataFrame) -> DataFrame:
    """Find expansions that add only middle names and cannot be expanded further in that way.

    Initials may still match an unabbreviated name, so their expansions are not marked ``sure``:
    being the only candidate at this stage is not conclusive.
    """
    expansions = _find_name_expansions(people).where(
        "substring_index(given, ' ', 1) = substring_index(fuller, ' ', 1)"
    )
    maximal_expansions = expansions.join(
        expansions.selectExpr("surname", "given AS fuller"),
        ["surname", "fuller"],
        "left_anti",
    )
    return maximal_expansions.withColumn("sure", ~expr(_IS_ABBREVIATED))


def _with_context_features(mentions: DataFrame, features: DataFrame) -> DataFrame:
    """Replace ``mention`` with one row per context feature (``clue``), plus ``_NO_CONTEXT``."""
    mentions = materialize(mentions)
    prefiltered = BitmapFilter(mentions, ["mention"]).candidates(
        features.select("mention", "clue")
    )
    sentinel_rows = mentions.withColumn("clue", lit(_NO_CONTEXT))
    return (
        mentions.join(prefiltered, "mention").unionByName(sentinel_rows).drop("mention")
    )


def _merge_abbreviated_names(
    people: DataFrame, features: DataFrame, expansions: DataFrame
) -> DataFrame:
    """Merge each person into the candidate with a ``fuller`` name and the most votes, unless tied.

    A context feature shared with exactly one candidate counts as a vote. Only short forms present
    in the data, and only the features of people with those names, can contribute votes.
    """
    mentions = people.select("mention", "person", *_NAME_COLUMNS)
    expansions = materialize(
        keep_keys(expansions, mentions.select(*_NAME_COLUMNS).distinct(), _NAME_COLUMNS)
    )
    abbreviated = keep_keys(
        BitmapFilter(expansions, _NAME_COLUMNS).candidates(mentions),
        expansions,
        _NAME_COLUMNS,
    )
    abbreviated_features = materialize(
        _with_context_features(abbreviated, features).distinct()
    )
    join_keys = ["surname", "fuller"]
    expanded = BitmapFilter(expansions, join_keys).candidates(
        mentions.withColumnRenamed("given", "fuller")
    )
    candidate_features = _with_context_features(
        skew_join(expanded, expansions, join_keys), features
    )
    candidate = struct("person", "fuller")
    unique_candidates = (
        BitmapFilter(abbreviated_features, [*_NAME_COLUMNS, "clue"])
        .candidates(candidate_features)
        .where(f"sure OR clue <> {_NO_CONTEXT}")
        .groupBy(*_NAME_COLUMNS, "clue")
        .agg(F.min(candidate).alias("candidate"), F.max(candidate).alias("last"))
        .where("candidate = last")
    )
    votes = (
        skew_join(abbreviated_features, unique_candidates, [*_NAME_COLUMNS, "clue"])
        .groupBy("person", "candidate")
        .agg(
            count("*").alias("votes"), expr(f"any(clue = {_NO_CONTEXT}) AS unrivalled")
        )
    )
    best_candidates = (
        top_n_per_group(votes, ["person"], [desc("votes"), "candidate"], 2, "rank")
        .groupBy("person")
        .agg(
            min_by("candidate", "rank").alias("leader"),
            expr("IF(any(unrivalled), 'only_candidate', 'context') AS reason"),
            expr("count(*) = 1 OR max(votes) > min(votes) AS clear"),
        )
    )
    updates = {
        "person": "leader.person",
        "given": "leader.fuller",
        "decided_by": "reason",
    }
    joined = skew_join(
        people, best_candidates.where("clear"), "person", "left"
    ).withColumns({name: coalesce(update, name) for name, update in updates.items()})
    return materialize(joined.select(*people.columns))


def _with_person_attributes(mentions: DataFrame) -> DataFrame:
    people = (
        mentions.groupBy("person", "creator")
        .agg(count("*").alias("uses"), F.min("mention").alias("first_mention"))
        .withColumn("given", given_names("creator"))
        .groupBy("person")
        .agg(
            F.min("first_mention").alias("person_id"),
            expr(
                f"min(struct({_IS_ABBREVIATED}, -uses, creator)).creator AS person_name"
            ),
            F.sum("uses").alias("person_mentions"),
        )
    )
    return skew_join(mentions, people, "person").select(
        "item_key", "creator", *people.columns[1:], "decided_by"
    )
