"""Tests for record linkage of works and creators. All names and titles here are synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import expr

from biblake.models import queries
from biblake.models.identities import resolve_creator_identities
from biblake.models.linkage import link_unidentified
from biblake.reports.publications import filter_works_with_doi
from biblake.sources.tables import read_imported_works, read_items
from biblake.statements import expand_sql
from tests.comparison import assert_matches_sql, to_sorted_tuples
from tests.folders import sample_dir
from tests.scenario import Scenario

HOLDOUT_PREDICATE = "item_key RLIKE '[0-9]$'"


def test_links_variants_but_not_similar_distinct_works(spark, tmp_path):
    original = {
        "title": "Tidal effects on the migration of émus, part 1",
        "creators": ["Okafor, Ada", "Lindqvist, Bo"],
        "date": "2019-05-02",
        "publication_title": "Shore Letters",
    }
    variants = {
        "CASE": {"title": " TIDAL EFFECTS ON THE MIGRATION OF E\u0301MUS: PART 1."},
        "INITIALS": {"creators": ["Okafor, A.", "Lindqvist, B."], "date": "May 2019"},
        "TYPO": {"title": "Tidal efects on the migration of emus, part 1"},
        "UNTITLED": {"title": None},
        "BARE": {"creators": None, "date": None, "publication_title": None},
    }
    non_matches = {
        "SEQUEL": {"title": "Tidal effects on the migration of emus, part 2"},
        "EDITION": {"date": "2023"},
        "RIVAL": {"creators": ["Varga, Cy"]},
        "BLANK1": dict.fromkeys(original),
        "BLANK2": dict.fromkeys(original),
    }
    tables = Scenario()
    tables.item(1, "ORIGINAL", **original, doi="10.1/EMU")
    for key, overrides in (
        variants | non_matches | {"RIVAL2": non_matches["RIVAL"]}
    ).items():
        tables.item(2, key, **original | overrides)

    links_df = queries.link_unidentified_works(spark, tables.write(tmp_path))

    expected = [(key, "ORIGINAL", ["doi:10.1/emu"]) for key in variants]
    expected += [(key, key, []) for key in non_matches] + [("RIVAL2", "RIVAL", [])]
    assert to_sorted_tuples(
        links_df, "item_key", "publication_key", "identifiers"
    ) == sorted(expected)


def test_links_title_typo_despite_same_author_paper_and_leaves_ties_unmatched(
    spark, tmp_path
):
    shared_fields = {
        "creators": ["Okafor, Ada", "Lindqvist, Bo"],
        "date": "2019",
        "publication_title": "S",
    }
    short_title = "Introduction to the special issue"
    long_title = "A word from the editors on this special issue"
    tables = Scenario()
    tables.item(
        1,
        "ASISTER",
        **shared_fields,
        title="Wading birds of the northern coast",
        doi="10.1/a",
    )
    tables.item(
        1,
        "ORIGINAL",
        **shared_fields,
        title="Tidal effects on the migration of emus",
        doi="10.1/b",
    )
    tables.item(
        2, "TYPO", **shared_fields, title="Tidal efects on the migration of emus"
    )
    for key, title in (("SHORT", short_title), ("LONG", long_title)):
        tables.item(2, key, title=title)
        tables.item(1, f"{key}1", title=title, creators=["Abara"], doi=f"10.1/{key}")
    tables.item(1, "LONG2", title=long_title, creators=["Brandt"], doi="10.2/other")

    links_df = queries.link_unidentified_works(spark, tables.write(tmp_path))

    actual = dict(to_sorted_tuples(links_df, "item_key", "publication_key"))
    assert actual == {"TYPO": "ORIGINAL", "SHORT": "SHORT", "LONG": "LONG"}


def test_links_title_typo_without_creators(spark, tmp_path):
    cases = {
        "VENUE": ("Tidal effects on the migration of emus", "2019", "Shore Letters"),
        "DATE": ("Lunar effects on wading birds", "2020-03-04", None),
        "SHORT": ("Seasonal effects revisited", "2021-05-06", "Shore Letters"),
    }
    tables = Scenario()
    for key, (title, date, venue) in cases.items():
        shared_fields = {"date": date, "publication_title": venue}
        tables.item(
            1,
            f"{key}1",
            title=title,
            creators=["Abara"],
            doi=f"10.1/{key}",
            **shared_fields,
        )
        tables.item(2, key, title=title.replace("effects", "efects"), **shared_fields)
    tables.item(
        2,
        "OTHER",
        title="Tidal effects",
        date="2019",
        publication_title="Shore Letters",
    )

    links_df = queries.link_unidentified_works(spark, tables.write(tmp_path))

    actual = dict(to_sorted_tuples(links_df, "item_key", "publication_key"))
    assert actual == {key: f"{key}1" for key in cases} | {"OTHER": "OTHER"}


@pytest.mark.parametrize(
    ("read", "hidden", "recall"),
    [
        (read_items, HOLDOUT_PREDICATE, 0.95),
        (read_imported_works, "item_key % 4 = 0", 0.9),
    ],
)
def test_recovers_masked_dois(spark, read, hidden, recall):
    works_df = filter_works_with_doi(read(spark, sample_dir("sf0.1")))
    true_dois = dict(to_sorted_tuples(works_df, "item_key", "clean_doi"))
    unmasked_dois = {
        doi for (doi,) in to_sorted_tuples(works_df.where(f"NOT {hidden}"), "clean_doi")
    }
    masked_df = works_df.withColumns(
        {c: expr(f"IF({hidden}, NULL, {c})") for c in ("doi", "extra")}
    )

    links = link_unidentified(masked_df).collect()

    is_correct = [
        true_dois[row.item_key] == true_dois[row.publication_key]
        for row in links
        if row.matched_key
    ]
    is_recovered = [
        bool(row.identifiers)
        for row in links
        if true_dois[row.item_key] in unmasked_dois
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
    assert sum(is_recovered) >= recall * len(is_recovered) > 0


def test_disambiguates_creators_by_context(spark, tmp_path):
    creators_by_key = {
        "RARE1": ["Quéneau, Odile"],
        "RARE2": ["QUENEAU, Odile M."],
        "RARE3": ["Queneau, O."],
        "JO1": ["Smith, Jo", "Abara"],
        "JO2": ["Abara", "Smith, Jo", "Brandt"],
        "JO3": ["Brandt", "Smith, J."],
        "NAMESAKE": ["Smith, Jo", "Castillo"],
        "JAY1": ["Smith, Jay", "Dubois"],
        "JAY2": ["Smith, J.", "Dubois"],
        "UNSURE": ["Smith, J."],
        "MIDDLEA": ["Quist, John A.", "First", "Second", "Evans", "Last"],
        "MIDDLEB": ["Quist, John B."],
        "MIDDLEQ": ["Quist, J. Q."],
        "FAROFF": ["Quist, John", "Other", "Evans", "Another"],
    }
    tables = Scenario()
    for key, creators in creators_by_key.items():
        tables.item(1, key, title=key, creators=creators)
    tables.item(1, "CROWD", creators=["Lee, Jo", "Kim, Jo", "Park, Jo"])

    item_keys_by_person = defaultdict(set)
    for row in queries.creator_identities(spark, tables.write(tmp_path)).collect():
        if row.creator.startswith(("Smith", "Q")):
            item_keys_by_person[row.person_id].add(row.item_key)

    assert sorted(map(sorted, item_keys_by_person.values())) == [
        ["FAROFF", "MIDDLEA"],
        ["JAY1", "JAY2"],
        ["JO1", "JO2", "JO3"],
        ["MIDDLEB"],
        ["MIDDLEQ"],
        ["NAMESAKE"],
        ["RARE1", "RARE2", "RARE3"],
        ["UNSURE"],
    ]


def test_resolves_initials_to_full_names(spark):
    items_df = read_items(spark, sample_dir("sf0.1"))
    initials_expr = (
        r"transform(creators, name -> regexp_replace(name, '(, [A-Z])[a-z]+$', '$1.'))"
    )
    names_df = items_df.where(HOLDOUT_PREDICATE).selectExpr(
        "item_key", f"inline(arrays_zip(creators, {initials_expr}))"
    )
    true_names = {
        (key, short): full for key, full, short in names_df.collect() if short != full
    }

    masked_df = items_df.withColumn(
        "creators", expr(f"IF({HOLDOUT_PREDICATE}, {initials_expr}, creators)")
    )
    identities_df = resolve_creator_identities(masked_df)

    masked_rows = [
        row
        for row in identities_df.collect()
        if (row.item_key, row.creator) in true_names
    ]
    resolved_rows = [row for row in masked_rows if row.decided_by != "unresolved"]
    num_correct = sum(
        row.person_name == true_names[row.item_key, row.creator]
        for row in resolved_rows
    )
    assert (
        num_correct >= 0.98 * len(resolved_rows)
        and len(resolved_rows) >= 0.8 * len(masked_rows) > 0
    )


def test_messy_data_yields_one_result_per_input_row(spark, messy_dir):
    identities_df = (
        queries.creator_identities(spark, messy_dir)
        .dropna()
        .select("item_key", "creator")
    )
    assert_matches_sql(
        identities_df,
        expand_sql("SELECT item_key, creator FROM ({{credits}})"),
        messy_dir,
    )
    links_df = queries.link_unidentified_works(spark, messy_dir).select("item_key")
    unidentified_sql = (
        "FROM ({{identified_works}}) WHERE coalesce(clean_doi, pmid, pmcid) IS NULL"
    )
    assert_matches_sql(
        links_df, expand_sql(f"SELECT item_key {unidentified_sql}"), messy_dir
    )
