"""Tests for the corpus pipeline with injected duplicates, repeated passages and benchmark leaks."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from biblake.llm.corpus import read_table
from biblake.sources.scratch import materialize
from tests.llm import corpora

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the expected output text by doc_id."""
    rng = random.Random(11)
    clean = [
        corpora.random_text(rng, n_words) for n_words in (2000, 80, 80, 80, 100_000)
    ]
    passage = corpora.random_text(rng, 60)
    benchmark_text = corpora.random_text(rng, 20)
    texts = [*clean[:2], f"{clean[2]} {passage}", f"{passage}\n{clean[3]}", clean[4]]
    texts += [
        clean[1],
        f"{clean[0]} more",
        " ".join(passage.split()[:30]),
        None,
        "",
        "12 34",
    ]
    texts += [f"{corpora.random_text(rng, 50)} {benchmark_text}"]
    rows = [
        (i or None, text, "xx" if i else None, None, len(text or ""))
        for i, text in enumerate(texts)
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    docs = corpora.with_clashing_columns(
        spark.createDataFrame(rows * 2, DOCUMENTS_SCHEMA), "score", "removed"
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark = spark.createDataFrame([(1, benchmark_text)], ["item_id", "text"])
    benchmark.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir), {
        None: clean[0],
        1: clean[1],
        2: texts[2],
        3: clean[3],
        4: clean[4],
    }


def test_removes_injected_cases_and_keeps_clean_documents(spark, planted):
    data_dir, expected = planted
    output_df = corpus_pipeline.run(spark, data_dir)
    assert output_df.dtypes[:-2] == read_table(spark, data_dir, "documents").dtypes
    results = output_df.sort("doc_id").collect()
    assert [(row.doc_id, row.text) for row in results] == list(expected.items())
    assert all(
        row.n_chars == len(row.text) and row.round_trips and row.token_ids
        for row in results
    )
    assert all(row.score == row.removed == "mine" for row in results)
    corpora.assert_clashing_columns_kept(results)


@pytest.mark.parametrize(("number", "kept"), list(enumerate([18, 9, 20, 22, 24])))
def test_each_stage_handles_raw_and_empty_input(spark, planted, number, kept):
    data_dir, _ = planted
    docs, (_, stage) = (
        read_table(spark, data_dir, "documents"),
        corpus_pipeline.STAGES[number],
    )
    assert materialize(stage(spark, docs, data_dir)).count() == kept
    assert stage(spark, materialize(docs.limit(0)), data_dir).collect() == []
