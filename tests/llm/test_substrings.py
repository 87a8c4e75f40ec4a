"""Tests for FM-index passage deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest

from biblake.llm import queries, stretches
from biblake.llm.substrings import remove_duplicate_passages
from tests.folders import sample_dir
from tests.llm import corpora


def brute_force(texts, window_size):
    seen = set()
    for words in map(corpora.spaced_words, texts):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        starts = [i for i, window in enumerate(windows) if window in seen]
        removed = {start + offset for start in starts for offset in range(window_size)}
        seen.update(windows)
        yield corpora.positions_to_spans(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize(("length", "crowded"), [(13, 25_000), (3, 25_000), (13, 2)])
def test_removal_matches_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(stretches, "CROWDED_STRETCHES", crowded)
    monkeypatch.setattr(stretches, "SHARD_STRETCHES", 50)
    texts = corpora.repetitive_texts()
    results = (
        remove_duplicate_passages(corpora.make_documents(spark, texts), length)
        .sort("doc_id")
        .collect()
    )
    actual = [(row.removed, corpora.spaced_words(row.text)) for row in results]
    assert actual == list(brute_force(texts, length))
    assert all(row.text == text for row, text in zip(results, texts) if not row.removed)


def test_removal_preserves_remaining_whitespace(spark):
    texts = ["a b c", " Title\n\nfirst a  b\tc last\n", "end: a b c\n"]
    results = (
        remove_duplicate_passages(corpora.make_documents(spark, texts), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in results] == ["a b c", " Title\n\nfirst last\n", "end: "]


def test_edge_cases(spark):
    rng = random.Random(3)
    text, other_text, long_text = (
        corpora.random_text(rng, n_words) for n_words in (50, 50, 300_000)
    )
    rows = [
        (1, text),
        (None, text),
        (2, other_text),
        (2, other_text),
        (2, None),
        (3, long_text),
        (4, f"{long_text} !"),
    ]
    docs = corpora.with_clashing_columns(corpora.table(spark, rows), "removed")
    results = remove_duplicate_passages(docs).orderBy("doc_id", "text").collect()
    assert [row.text for row in results] == [
        text,
        "",
        None,
        other_text,
        other_text,
        long_text,
        "!",
    ]
    corpora.assert_clashing_columns_kept(results)
    assert remove_duplicate_passages(docs.limit(0)).collect() == []


def test_report_matches_reference_sql(spark, tmp_path):
    for data_dir in (sample_dir("sf0.001"), corpora.write_edge_case_corpus(tmp_path)):
        report = queries.seen_passages(spark, data_dir)
        corpora.assert_matches_statement(report, "seen_passages", data_dir)
