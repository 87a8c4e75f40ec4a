"""Test winnowing-based decontamination against a brute-force index of all benchmark n-grams."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from biblake.llm import decontamination, queries
from biblake.llm.decontamination import drop_contaminated, mark_contamination
from tests.folders import sample_dir
from tests.llm import corpora

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(texts, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in enumerate(map(corpora.alphanumeric_words, items)):
        for pos in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[pos : pos + window])].add(item_id)
    for words in map(corpora.alphanumeric_words, texts):
        matched_positions, matched_item_ids = set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + window, len(words)) + 1):
                if tuple(words[start:end]) in item_ids_by_ngram:
                    matched_positions.update(range(start, end))
                    matched_item_ids |= item_ids_by_ngram[tuple(words[start:end])]
        yield corpora.positions_to_spans(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(("window", "sieve_bits"), [(10, 27), (6, 6)])
def test_hits_match_brute_force(spark, monkeypatch, window, sieve_bits):
    monkeypatch.setattr(decontamination, "SIEVE_BITS", sieve_bits)
    rng = random.Random(6)
    items = [
        corpora.random_text(rng, num_words) for num_words in [*range(1, 13), 40, 40, 60]
    ]
    items += [items[-1], "c " * 15, " ".join(rng.choices("yz", k=30)), None, "", "?!"]
    texts = corpora.repetitive_texts() + items
    for _ in range(120):
        words = rng.choice(items[:15]).split()
        start = rng.randrange(len(words)) * rng.randint(0, 1)
        excerpt = rng.choice([" ", ", ", "_"]).join(
            words[start : start + rng.randint(5, 14)]
        )
        texts.append(
            f"{corpora.random_text(rng, rng.randint(0, 9))} {excerpt}.{corpora.random_text(rng, 3)}"
        )
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    result = mark_contamination(
        corpora.make_documents(spark, texts), benchmark, window
    ).sort("doc_id")
    actual = [(row.hits, row.item_ids) for row in result.collect()]
    assert actual == list(brute_force(texts, items, window))


def test_handles_edge_case_rows(spark):
    long_text = corpora.random_text(random.Random(3), 300_000)
    rows = [(None, "Two words"), (1, "no id"), (1, "no id"), (1, "clean"), (2, None)]
    docs = corpora.with_clashing_columns(
        corpora.table(spark, [*rows, (3, f"{long_text} two words")])
    )
    benchmark = spark.createDataFrame(
        [(7, "two words")] * 2 + [(None, "no id"), (8, None)], ITEMS_SCHEMA
    )
    result = mark_contamination(
        docs, corpora.with_clashing_columns(benchmark, "window")
    )
    result = result.sort("doc_id", "text").collect()
    assert [(row.hits, row.item_ids) for row in result] == [
        ([(0, 2)], [7]),
        ([], []),
        ([(0, 2)], []),
        ([(0, 2)], []),
        ([], []),
        ([(300_000, 300_002)], [7]),
    ]
    clean_rows = drop_contaminated(docs, benchmark).sort("doc_id").collect()
    assert [row.text for row in clean_rows] == ["clean", None]
    corpora.assert_clashing_columns_kept(result + clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6
    assert mark_contamination(docs.limit(0), benchmark).collect() == []


def test_overlap_report_matches_reference_sql(spark, tmp_path):
    for data_dir in (sample_dir("sf0.01"), corpora.write_edge_case_corpus(tmp_path)):
        report = queries.benchmark_overlap(spark, data_dir)
        corpora.assert_matches_statement(report, "benchmark_overlap", data_dir)
