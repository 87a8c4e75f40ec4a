"""Tests for suffix-array substring deduplication against a brute-force sliding-window search."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from biblake.llm import queries, stretches
from biblake.llm.repeats import remove_repeats, find_repeat_groups
from tests.folders import sample_dir
from tests.llm import corpora


def brute_force(texts, window_size):
    seen = set()
    for text in texts:
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed.update(range(start, start + window_size))
            seen.add(data[start : start + window_size])
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        yield corpora.positions_to_spans(removed), remaining_bytes


@pytest.mark.parametrize(("length", "crowded"), [(100, 25_000), (17, 25_000), (100, 2)])
def test_removal_matches_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(stretches, "CROWDED_STRETCHES", crowded)
    monkeypatch.setattr(stretches, "SHARD_STRETCHES", 20)
    texts = corpora.repetitive_texts()
    results = (
        remove_repeats(corpora.make_documents(spark, texts), length)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept) for row in results] == list(
        brute_force(texts, length)
    )


@pytest.mark.parametrize("crowded", [25_000, 2])
def test_groups_all_occurrences_of_a_passage(spark, monkeypatch, crowded):
    monkeypatch.setattr(stretches, "CROWDED_STRETCHES", crowded)
    rng = random.Random(2)
    long_text = corpora.random_text(rng, 300)
    short_text = corpora.random_text(rng, 30)
    long_size = len(long_text.encode())
    short_size = len(short_text.encode())
    texts = [
        f"1{long_text}2",
        f"33{long_text}4{long_text}",
        long_text,
        f"{short_text}5",
        f"6{short_text}",
        corpora.random_text(rng, 99),
    ]
    groups = defaultdict(list)
    for row in (
        find_repeat_groups(corpora.make_documents(spark, texts))
        .orderBy("doc_id", "start")
        .collect()
    ):
        groups[row.group_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert {key[1:]: positions for key, positions in groups.items()} == {
        (long_size, 4): [(0, 1), (1, 2), (1, long_size + 3), (2, 0)],
        (short_size, 2): [(3, 0), (4, 1)],
    }


def test_groups_are_complete_and_cover_every_repeated_window(spark):
    texts = corpora.repetitive_texts()
    encoded = [(text or "").encode() for text in texts]
    groups = defaultdict(set)
    windows = defaultdict(set)
    for row in find_repeat_groups(corpora.make_documents(spark, texts)).collect():
        groups[row.group_id, row.length].add((row.doc_id, row.start))
    for doc_id, text in enumerate(encoded):
        for start in range(len(text) - 99):
            windows[text[start : start + 100]].add((doc_id, start))

    covered = set()
    for (_, length), positions in groups.items():
        (repeat,) = {
            encoded[doc_id][start : start + length] for doc_id, start in positions
        }
        assert positions == {
            (doc_id, pos)
            for doc_id, pos in windows[repeat[:100]]
            if encoded[doc_id].startswith(repeat, pos)
        }
        covered |= {
            (doc_id, start + i)
            for doc_id, start in positions
            for i in range(length - 99)
        }
    assert covered == {
        pos for positions in windows.values() if len(positions) > 1 for pos in positions
    }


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
        (4, f"{long_text}!"),
    ]
    docs = corpora.with_clashing_columns(corpora.table(spark, rows), "KEPT")
    results = remove_repeats(docs).orderBy("doc_id", "text").collect()
    assert [row.kept.decode() for row in results] == [
        text,
        "",
        "",
        other_text,
        other_text,
        long_text,
        "!",
    ]
    corpora.assert_clashing_columns_kept(results)
    assert (
        remove_repeats(docs.limit(0)).count()
        == find_repeat_groups(docs.limit(0)).count()
        == 0
    )


def test_report_matches_reference_sql(spark, tmp_path):
    for data_dir in (sample_dir("sf0.001"), corpora.write_edge_case_corpus(tmp_path)):
        report = queries.repeated_bytes(spark, data_dir)
        corpora.assert_matches_statement(report, "repeated_bytes", data_dir)
