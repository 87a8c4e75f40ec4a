"""Edge-case tests for column expressions. The malformed JSON inputs are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, explode, lit, parse_json

from biblake.functions import identifiers, items, names, payloads, text, times
from biblake.schemas import column_name


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column function maps each dict key to its value."""

    def assert_mapping(column_fn, expected):
        input_df = spark.range(1).select(explode(lit(list(expected))).alias("value"))
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_is_readable_requires_single_valid_json_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": "}"}']
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{}',
        '{"a":1}]}',
        '{"a":1,}',
    ]
    valid += ['{"a":' * 1200 + "1" + "}" * 1200, '{"a":' + "9" * 2000 + "}"]
    # Synthetic injection attempts that try to close the JSON wrapper around the payload.
    malformed += [
        '{"title":"a"},null]} junk',
        '{"title":"b"},{}],"x":[1',
        '{},"":null}} x',
        '{}},"members":{"":{}',
    ]
    nonstandard = ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":"\t"}']
    non_objects = [None, "", "null", "1", '""', "[]", "[{}]", "<html>"]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        malformed + nonstandard + non_objects, False
    )
    check(payloads.is_readable, expected)


def test_readable_payload_raises_when_schema_parsing_fails(spark):
    records_df = spark.createDataFrame(
        [('{"a": {"twice": 1, "twice": 2}}',)], ["payload"]
    )
    with pytest.raises(SparkRuntimeException, match="cannot be parsed"):
        payloads.parse_valid_records(records_df, "struct<a: variant>").collect()


BLANKS = dict.fromkeys(["null", '""', "false", "0", "0.0", "-0"])
FILLED = {
    '"0"': "0",
    '"false"': "false",
    '"\\u0030"': "0",
    '" "': " ",
    "7": "7",
    "true": "true",
}


def test_truthiness_depends_on_json_type(check):
    check(
        lambda value: payloads.truthy_text_or_null(parse_json(value)), BLANKS | FILLED
    )


def test_fields_parsed_as_strings_keep_json_truthiness(spark):
    expected = BLANKS | FILLED
    rows = [(value, f'{{"other": {{"a": "0"}}, "a": {value}}}') for value in expected]
    rows += [(value, f'{{"a": {value}}}') for value in expected]
    records_df = spark.createDataFrame(rows, ["value", "payload"])
    parsed_df = payloads.parse_valid_records(records_df, "struct<a: string>")
    pruned_df = parsed_df.withColumn("payload", payloads.payload_if_ambiguous())
    actual = pruned_df.select(
        "value", payloads.filled_member(lit("a"), col("body.a"))
    ).collect()
    assert set(actual) == set(expected.items())


def test_variant_to_long_accepts_only_integers(check):
    expected = {"7": 7, "-3": -3, "5000000000": 5_000_000_000}
    expected |= dict.fromkeys(["1.5", '"7"', "true"])
    check(lambda value: payloads.variant_to_long(parse_json(value)), expected)


def test_tags_are_split_by_type_and_sorted_keeping_duplicates(check):
    tags = (
        '[{"tag":"b"}, {"tag":"a","type":1}, {"type":0}, {"tag":"c","type":"1"}, {"tag":"b"},'
        ' {"tag":""}, {"tag":"😀","type":1}, {"tag":"\\uffff","type":1}]'
    )

    def make_tag_extractor(automatic):
        return lambda value: items.extract_tag_texts(
            items.parse_tags(parse_json(value)), automatic
        )

    check(
        make_tag_extractor(False),
        {tags: ["", "b", "b", "c", None], "false": [], None: []},
    )
    check(make_tag_extractor(True), {tags: ["a", "\uffff", "😀"]})


def test_creator_names_preserve_order_and_drop_blank_parts(check):
    creators = '[{"name":"N"}, {"firstName":"F","lastName":"L"}, {"firstName":"","lastName":"M"}, {}]'
    expected = {creators: ["N", "L, F", "M", ""], "null": []}
    check(lambda value: items.extract_creator_names(parse_json(value)), expected)


def test_identifier_is_extracted_from_last_matching_line(check):
    matches = {
        "PMID: 1\r\nnote\npmid:  22 x": "22",
        "PMID:\u00a05": "5",
        "PMID: 4\nPMID:": "4",
    }
    non_matches = dict.fromkeys(
        ["PMID:7", " PMID: 3", "PMCID: PMC9", "PMID:\n6", "x\rPMID: 8", None]
    )
    check(
        lambda extra: identifiers.extract_labelled_identifier(extra, "PMID"),
        matches | non_matches,
    )


@pytest.mark.parametrize(
    ("url", "doi", "extra", "expected"),
    [
        ("own", "10.1/x", "PMCID: P1", "own"),
        (
            None,
            "10.1/x",
            "PMID: 2\nPMCID: P1",
            "https://www.ncbi.nlm.nih.gov/pmc/articles/P1/",
        ),
        (None, "10.1/x", "PMID: 2", "https://doi.org/10.1/x"),
        (None, None, "PMID: 2", "https://www.ncbi.nlm.nih.gov/pubmed/2"),
        (None, "http://example.org/1", "", "http://example.org/1"),
        (None, "HTTP://x", "", "https://doi.org/HTTP://x"),
        (None, None, "", None),
    ],
)
def test_resolve_url_follows_fallback_order(check, url, doi, extra, expected):
    url, doi = (lit(value).cast("string") for value in (url, doi))

    def build_url(extra_col):
        return identifiers.resolve_url(url, identifiers.identifiers(doi, extra_col))

    check(build_url, {extra: expected})


def test_clean_doi(check):
    expected = {
        "https://doi.org/10.1/AÉ (x)": "10.1/aÉ",
        "10.": "10.",
        "101": None,
        None: None,
    }
    check(identifiers.clean_doi, expected)


def test_publication_year(check):
    expected = {
        "c1998": 1998,
        "1998-1999": 1998,
        "0999 2099": 2099,
        "19980412": None,
        "2100": None,
    }
    check(text.publication_year, expected)


def test_version_headers(check):
    invalid = dict.fromkeys(["", "7\n", " 7", "-1", "1234567890", "٧", None])
    check(text.version_number, {"007": 7, "999999999": 999_999_999} | invalid)


def test_tokenization_strips_markup_but_keeps_text_after_unclosed_bracket(check):
    expected = {
        "A<b x>c</b>-É9": ["a", "c", "é9"],
        "a < b": ["a", "b"],
        "<" * 200_000 + "z": ["z"],
    }
    check(lambda value: text.tokenize_words(text.strip_markup(value)), expected)


def test_timestamps_ignore_session_time_zone(check):
    dst_gap_time = "2025-03-09T02:30:00Z"
    invalid = dict.fromkeys(
        ["2025-02-30T00:00:00Z", "2025-03-09T02:30:00", dst_gap_time + "\n"]
    )
    check(times.api_time, {dst_gap_time: datetime(2025, 3, 9, 2, 30)} | invalid)
    check(
        lambda v: times.hour_start(times.api_time(v)),
        {dst_gap_time: datetime(2025, 3, 9, 2)},
    )
    check(
        lambda v: times.epoch_micros(times.api_time(v)),
        {dst_gap_time: 1_741_487_400_000_000},
    )


def test_name_matching_ignores_case_accents_and_unicode_form(check):
    check(
        names.surname, {"MÜLLER, A.": "muller", "Mu\u0308ller": "muller", "?, A": None}
    )
    check(
        names.given_names,
        {"X, Éva M.": "eva m", "X, J.R.": "j r", "X, JRR": "j r r", "Lab": ""},
    )
    check(
        names.short_forms,
        {"eva mae": ["eva", "e", "e m", "eva m"], "j r": ["j"], "": []},
    )


@pytest.mark.parametrize(
    ("field", "column"),
    [
        ("publicationTitle", "publication_title"),
        ("DOI", "doi"),
        ("aBC", "a_bc"),
        ("a1B", "a1b"),
    ],
)
def test_column_names(field, column):
    assert column_name(field) == column


def test_delimiters():
    assert list(map(text.delimiter_text, ["Comma", "lf", "CRlfCR"])) == [
        ", ",
        "\n",
        "\r\n\r",
    ]
    for setting in ("", "tab", "crl", "lf ", "commalf"):
        with pytest.raises(ValueError, match="delimiter"):
            text.delimiter_text(setting)
