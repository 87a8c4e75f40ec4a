"""Test language identification, including accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from biblake.llm import language, queries
from biblake.llm.corpus import read_table
from biblake.llm.vocabulary import load_vocabulary
from tests.folders import sample_dir
from tests.llm import corpora

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the weather is nice and the children are playing with their friends"
GERMAN = "das Wetter ist schön und die Kinder spielen mit ihren Freunden"


def test_held_out_accuracy(spark):
    docs = read_table(spark, sample_dir("sf0.01"), "documents")
    predictions = (
        queries.predicted_languages(spark, sample_dir("sf0.01"))
        .join(docs, "doc_id")
        .collect()
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in predictions
        if row.held_out and row.lang_pred != "und"
    ]
    assert (
        len(predictions) == 1000
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_capped_training_sample_ignores_duplicates_and_row_order(spark):
    rows = [(f"{ENGLISH} {i}", "en") for i in range(20)]
    models = [
        language.train_language_model(
            spark.createDataFrame(training_rows, LABELLED_SCHEMA),
            load_vocabulary(),
            5,
            passes=1,
        )
        for training_rows in (rows, rows[::-1] * 3)
    ]
    assert np.allclose(*(model.log_probabilities for model in models))


def test_unseen_language_gets_low_confidence(spark):
    model = language.train_language_model(
        read_table(spark, sample_dir("sf0.001"), "documents"), load_vocabulary()
    )
    texts = ["дети играют со своими друзьями", "子供たちは友達と遊んでいます"]
    predictions = language.identify_language(
        corpora.make_documents(spark, texts), model
    ).collect()
    assert all(
        row.lang_pred in model.languages and row.score < 0.01 for row in predictions
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (GERMAN, "at"),
        (None, "fr"),
        ("1", "es"),
        ("x", None),
    ]
    labelled = corpora.with_clashing_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "draw"
    )
    model = language.train_language_model(labelled, load_vocabulary())
    texts = [
        None,
        "",
        "12 ?",
        "die Kinder",
        "die Kinder",
        GERMAN + " the children" * 200_000,
    ]
    docs = corpora.with_clashing_columns(
        corpora.table(spark, [(None, text) for text in texts]), "score"
    )
    predictions = language.identify_language(docs, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "at",
        "at",
        "en",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0, 0, 0.5, 0.5, 1], abs=0.05
    )
    corpora.assert_clashing_columns_kept(predictions)
    assert language.identify_language(docs.limit(0), model).collect() == []

    untrained = language.train_language_model(labelled.limit(0), load_vocabulary())
    assert {
        row.lang_pred for row in language.identify_language(docs, untrained).collect()
    } == {"und"}
