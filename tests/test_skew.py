"""Test that adaptive query execution (AQE) optimizes skewed joins without being forced to."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from biblake.cli import get_batch_jobs
from biblake.schemas import LIBRARY
from biblake.sources.store import Store
from tests.comparison import physical_plan
from tests.scenario import Scenario, prefix


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write a dataset skewed towards one parent, one collection and three tags."""
    data_dir = tmp_path_factory.mktemp("hot")
    for part in range(4):
        scenario = Scenario()
        scenario.library(part, cursor=1)
        for n in range(part * 1000, (part + 1) * 1000):
            hierarchy_fields = {
                "collection_key": f"C{n}",
                "parent_collection": "C0" if n else None,
            }
            scenario.add(
                "stored_collections", prefix(0), collection_name="c", **hierarchy_fields
            )
            array_fields = {
                "collections": ["C0", f"C{n + 1}"],
                "automatic_tags": [*"abc", str(n)],
            }
            scenario.item(0, f"W{n}", deleted=n == 0, **array_fields)
            scenario.item(n, f"N{n}", "note", parent_item="W0")
        scenario.write(data_dir)
    return str(data_dir)


def get_skew_join_keys(df) -> set[str]:
    df.collect()
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"skew=true\) \[(.*?)]", physical_plan(df)))
        )
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("propagate_trash", "parent_item"),
        ("constraint_violations", "parent_item"),
        ("collection_paths", "parent"),
        ("unreachable_collections", "parent"),
        ("collection_subtree_counts", "node"),
        ("unfiled_works", "collection_key"),
        ("collection_reading_lists", "collection_key"),
        ("tag_rules", "second"),
    ],
)
def test_job_uses_skew_join_for_hot_key(
    spark, hot_dir, tiny_skew_limits, monkeypatch, name, key
):
    skew_join_keys = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        skew_join_keys.update(get_skew_join_keys(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert (
        key
        in get_skew_join_keys(get_batch_jobs()[name](spark, hot_dir)) | skew_join_keys
    )


def test_patched_table_read_uses_skew_join_for_skewed_library(
    spark, tmp_path, tiny_skew_limits
):
    df = spark.range(20_000).selectExpr(
        f"string(greatest(id % 30, 20)) AS {LIBRARY}", "id"
    )
    draft = Store(spark, str(tmp_path)).begin()
    draft.overwrite("view", df)
    draft.upsert("view", df.where("id = 21"), [LIBRARY])
    assert LIBRARY in get_skew_join_keys(draft.read("view"))
