"""Test that models outperform their baselines on holdout data, without data leakage."""

from __future__ import annotations

from copy import deepcopy
from datetime import timedelta

import pytest
from pyspark.sql.functions import concat, explode, expr, lit

from biblake.cli import get_batch_jobs
from biblake.models import queries
from biblake.models.forecast import forecast_syncs
from biblake.schemas import LIBRARY
from biblake.sources.tables import read_state
from tests.comparison import to_sorted_tuples
from tests.folders import Tables, sample_dir
from tests.quality import measure
from tests.scenario import NOON, Scenario, prefix

MODEL_JOBS = [
    name for name, job in get_batch_jobs().items() if job.__module__ == queries.__name__
]


def test_item_type_prediction_beats_baseline(spark):
    errors, baseline_errors = measure(spark, sample_dir("sf0.01"), "predict_item_type")
    assert errors <= baseline_errors / 2


@pytest.mark.parametrize(
    ("name", "gain"),
    [("suggest_tags", 1.1), ("suggest_collections", 1.05), ("recommend_works", 2)],
)
def test_suggestions_beat_baseline(spark, name, gain):
    hits, baseline_hits = measure(spark, sample_dir("sf0.1"), name)
    assert hits >= gain * baseline_hits > 0


def test_tag_suggestions_beat_baseline_with_near_duplicates(spark, tmp_path):
    items_df = read_state(spark, sample_dir("sf0.01")).items
    duplicates_df = items_df.withColumn("copy", explode(expr("sequence(10, 41)")))
    prefixed_cols = {
        name: concat("copy", lit(" "), name) for name in ("item_key", "title", LIBRARY)
    }
    data_dir = Tables().write(tmp_path)
    duplicates_df.withColumns(prefixed_cols).drop("copy").write.parquet(
        f"{data_dir}/stored_items.parquet", "append"
    )
    hits, baseline_hits = measure(spark, data_dir, "suggest_tags")
    assert hits >= 1.1 * baseline_hits > 0


def test_library_similarity_counts_all_other_libraries_sharing_a_doi(spark, tmp_path):
    tables = Scenario()
    for group_id in range(120):
        tables.item(group_id, f"K{group_id}A", doi="10.1/common")
    # Works in an unrelated library dilute global popularity, so similarity dominates the score.
    tables.item(0, "RARE", doi="10.1/rare")
    for index in range(1500):
        tables.item(500, f"F{index}A", doi=f"10.1/filler{index}")
    top_ranked_df = queries.recommend_works(spark, tables.write(tmp_path)).where(
        "recommendation_rank = 1"
    )
    scores = [
        score
        for (score,) in to_sorted_tuples(
            top_ranked_df.where("clean_doi = '10.1/rare'"), "score"
        )
    ]
    assert scores == pytest.approx([1 / 119 / 12 / 2] * 119, rel=0.01)


def test_topics_are_balanced_and_correlate_with_venues(spark):
    num_topics, largest_share, lift = measure(
        spark, sample_dir("sf0.01"), "topic_groups"
    )
    assert num_topics >= 10 and largest_share <= 0.5 and lift >= 2


def test_forecast_beats_mean_baseline(spark):
    mae, baseline_mae = measure(spark, sample_dir("sf0.1"), "forecast_sync_load")
    assert mae <= 0.8 * baseline_mae


def test_forecast_captures_trend_and_weekly_seasonality(spark, tmp_path):
    def get_sync_count(day: int) -> int:
        return (40 + day) // (4 if (NOON + timedelta(days=day)).weekday() >= 5 else 1)

    tables = Tables()
    for day in range(140):
        for group_id in range(get_sync_count(day)):
            tables.add(
                "stored_history", prefix(group_id), synced=NOON + timedelta(days=day)
            )
    forecast_df = forecast_syncs(read_state(spark, tables.write(tmp_path)).history)
    predictions = [
        row.forecast_syncs for row in forecast_df.orderBy("sync_day").collect()
    ]
    assert predictions == pytest.approx(
        [get_sync_count(day) for day in range(140, 168)], rel=0.1
    )


def test_old_history_affects_forecast(spark):
    history_df = read_state(spark, sample_dir("sf0.1")).history
    filtered_df = history_df.where("to_date(synced) <> '2023-06-14'")
    assert to_sorted_tuples(forecast_syncs(history_df)) != to_sorted_tuples(
        forecast_syncs(filtered_df)
    )


@pytest.mark.parametrize(
    ("name", "secret"),
    [
        ("predict_item_type", {"item_type": "secret"}),
        ("suggest_tags", {"tags": ["secret"]}),
        ("suggest_collections", {"collections": ["C1"]}),
        ("recommend_works", {"doi": "10.1/secret", "title": "secret"}),
    ],
)
def test_holdout_labels_do_not_leak(
    spark, messy_tables, messy_dir, tmp_path, name, secret
):
    modified_tables = deepcopy(messy_tables)
    for row in modified_tables["stored_items"]:
        if row["item_key"][-1].isdigit() and row["item_type"] in ("book", "case"):
            row.update(secret)
    before_df, after_df = (
        get_batch_jobs()[name](spark, data_dir)
        for data_dir in (messy_dir, modified_tables.write(tmp_path))
    )
    assert (
        to_sorted_tuples(before_df.drop("item_type"))
        == to_sorted_tuples(after_df.drop("item_type"))
        != []
    )
    measure(spark, messy_dir, name)


def test_identical_texts_share_a_topic_even_without_tokens(spark, tmp_path):
    tables = Scenario()
    for index, title in enumerate(
        ["?", "?", "cats and dogs", "cats and dogs", "stars"]
    ):
        tables.item(1, f"K{index}", title=title)
    topics = [
        row[-1]
        for row in to_sorted_tuples(queries.topic_groups(spark, tables.write(tmp_path)))
    ]
    assert len(topics) == 5 and topics[0] == topics[1] and topics[2] == topics[3]


def test_prediction_is_null_without_training_data(spark, tmp_path):
    tables = Scenario()
    tables.item(1, "K1")
    predictions_df = queries.predict_item_type(spark, tables.write(tmp_path))
    assert to_sorted_tuples(predictions_df) == [("K1", True, "book", None, None)]


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert get_batch_jobs()[name](spark, Tables().write(tmp_path)).collect() == []
