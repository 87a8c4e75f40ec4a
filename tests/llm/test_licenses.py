"""Tests for diagonal-voting license detection against a naive search and on edited notices."""

from __future__ import annotations

import random

import pytest

from biblake.llm import queries
from biblake.llm.license_texts import BASE_PHRASES, LICENSE_NOTICES, LicenseTemplate
from biblake.llm.licenses import scan_licenses
from tests.comparison import physical_plan
from tests.llm import corpora

NOTICE_WORDS = {
    label: corpora.alphanumeric_words(text) for label, text in LICENSE_NOTICES
}


def matches(spark, texts):
    results = (
        scan_licenses(corpora.make_documents(spark, texts), LICENSE_NOTICES)
        .sort("doc_id")
        .collect()
    )
    return [
        [(m.label, m.start, m.end, round(m.score, 3)) for m in row.licenses]
        for row in results
    ]


def test_base_phrases_match_naive_search(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "MIT",
        "License",
        "license.",
        "Apache",
        "general public",
        "General_Public",
        "mité",
        "the",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(150)]
    texts += [None, "", "mit license " * 50, *(text for _, text in LICENSE_NOTICES)]
    corpora.make_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = queries.license_labels(spark, str(tmp_path))
    for text, row in zip(texts, report.sort("doc_id").collect(), strict=True):
        words = corpora.alphanumeric_words(text)
        hits = [
            (pos, label)
            for pos in range(len(words))
            for label, phrase in BASE_PHRASES
            if words[pos : pos + len(phrase.split())] == phrase.lower().split()
        ]
        starts = [pos for pos, _ in hits] or [None]
        labels = sorted({label for _, label in hits})
        assert row[1:6] == (
            len(words),
            len(hits),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and row.score == bool(
            row.labels
        )
    assert not any(
        name in physical_plan(report) for name in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_edited_notices_are_merged_across_diagonals(spark):
    mit = NOTICE_WORDS["mit"]
    size = len(NOTICE_WORDS["mit"])
    edited = [*mit[:6], "entirely", "so", *mit[6:14], *mit[15:20], "changed", *mit[21:]]
    shuffled = [*mit[18:], *mit[9:18], *mit[:9]]
    texts = [["intro", *edited, "outro"], mit + mit, mit[: size // 2], shuffled]
    assert matches(spark, [" ".join(words) for words in texts]) == [
        [("mit", 1, size + 2, round(1 - 4 / size, 3))],
        [("mit", 0, size, 1.0), ("mit", size, 2 * size, 1.0)],
        [],
        [],
    ]


def test_score_includes_words_outside_hits(spark):
    # A notice shortened for this test.
    text = "This is free and unencumbered software released into public domain"
    assert matches(spark, [text]) == [[("unlicense", 0, 10, 0.909)]]


def edit_distances(template, words, anywhere):
    """Return the edit distance to each prefix of `words`; `anywhere` allows any start offset."""
    row = [0 if anywhere else i for i in range(len(words) + 1)]
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row


@pytest.mark.parametrize(
    "notice", [NOTICE_WORDS["mit"], NOTICE_WORDS["unlicense"], NOTICE_WORDS["bsd"][:5]]
)
def test_edited_notice_scores_match_full_alignment(spark, notice):
    # Generate test inputs by randomly corrupting the notice.
    rng, texts = random.Random(5), []
    for _ in range(300):
        words = list(notice)
        for _ in range(rng.randint(1, len(notice) // 5 + 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["extra", words[pos]]])
        texts.append(
            ["intro"] * rng.randrange(4) + words + ["outro"] * rng.randrange(4)
        )
    docs = corpora.make_documents(spark, [" ".join(words) for words in texts])
    results = (
        scan_licenses(docs, [LicenseTemplate("notice", " ".join(notice))])
        .sort("doc_id")
        .collect()
    )
    for words, row in zip(texts, results, strict=True):
        min_distance = min(edit_distances(notice, words, anywhere=True))
        expected = (
            [1 - min_distance / len(notice)] if min_distance <= len(notice) // 5 else []
        )
        assert [match.score for match in row.licenses] == pytest.approx(expected)
        for match in row.licenses:
            assert (
                edit_distances(notice, words[match.start : match.end], False)[-1]
                == min_distance
            )


def test_detects_notice_with_adjacent_fragments(spark):
    mit = NOTICE_WORDS["mit"]
    size = len(NOTICE_WORDS["mit"])
    edited = [*mit[:12], "also", *mit[12:]]
    texts = [[*mit[:5], *notice, *mit[-5:]] for notice in (mit, edited)]
    assert matches(spark, [" ".join(words) for words in texts]) == [
        [("mit", 5, 5 + size, 1.0)],
        [("mit", 5, 6 + size, round(1 - 1 / size, 3))],
    ]


def test_detects_each_copy_of_repetitive_notice(spark):
    # A synthetic notice whose repeated phrase adds votes to the diagonals between its copies.
    notice = " ".join(
        f"you may not {verb}" for verb in "sell rent lend copy alter hide".split()
    )
    docs = corpora.make_documents(spark, [f"{notice} {notice} {notice}"])
    (row,) = scan_licenses(docs, [LicenseTemplate("strict", notice)]).collect()
    assert [(match.start, match.score) for match in row.licenses] == [
        (0, 1),
        (24, 1),
        (48, 1),
    ]


def test_selects_best_match_among_similar_notices(spark):
    results = matches(
        spark, [" ".join(NOTICE_WORDS[label]) for label in ("gpl", "lgpl")]
    )
    assert [[match[0] for match in row] for row in results] == [["gpl"], ["lgpl"]]


def test_edge_cases(spark):
    long_text = corpora.random_text(random.Random(3), 300_000)
    rows = [
        (None, "CC BY-NC 4.0"),
        (1, "BSD license"),
        (1, "BSD license"),
        (1, "x"),
        (2, None),
    ]
    docs = corpora.with_clashing_columns(
        corpora.table(spark, [*rows, (3, f"{long_text} MIT License")]), "words"
    )
    results = scan_licenses(docs).sort("doc_id", "text").collect()
    labels = [[(match.label, match.start) for match in row.licenses] for row in results]
    assert labels == [
        [("cc-by-nc", 0)],
        [("bsd", 0)],
        [("bsd", 0)],
        [],
        [],
        [("mit", 300_000)],
    ]
    corpora.assert_clashing_columns_kept(results)
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="too large"):
        scan_licenses(docs, [LicenseTemplate("long", long_text)])
