"""Test store commits, patches and scratch tables."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from biblake import __version__
from biblake.sources import store as store_module
from biblake.sources.scratch import (
    materialize,
    materialize_step,
    scratch_scope,
    get_shared_folder,
)
from biblake.sources.store import MissingTableError, NewerStoreError, Store, StoreError
from tests.comparison import physical_plan, to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def create_key_value_df(spark, keys, value):
    return spark.sql(f"SELECT explode(array{tuple(keys)}) AS key, {value} AS value")


def test_commit_is_atomic_and_old_snapshots_stay_readable(spark, store):
    store.publish("a", create_key_value_df(spark, [1, 2], 0))
    draft = store.begin()
    draft.overwrite("a", create_key_value_df(spark, [1, 2], 1))
    draft.overwrite("b", create_key_value_df(spark, [3, 4], 1))

    assert to_sorted_tuples(store.snapshot().read("a")) == [(1, 0), (2, 0)]
    with pytest.raises(MissingTableError):
        store.snapshot().read("b")
    assert len(store.unused_folders()) == 2

    draft.commit()
    assert to_sorted_tuples(store.snapshot().read("a")) == [(1, 1), (2, 1)]
    assert to_sorted_tuples(store.snapshot(1).read("a")) == [(1, 0), (2, 0)]
    assert store.unused_folders() == store.snapshot(1).tables["a"].folders


def test_second_concurrent_commit_fails(spark, store):
    first_draft = store.begin()
    second_draft = store.begin()
    first_draft.overwrite("a", create_key_value_df(spark, [1, 2], 1))
    second_draft.overwrite("a", create_key_value_df(spark, [1, 2], 2))
    first_draft.commit()
    with pytest.raises(FileExistsError):
        second_draft.commit()
    assert to_sorted_tuples(store.snapshot().read("a")) == [(1, 1), (2, 1)]


def test_rejects_store_written_by_newer_version(store):
    assert store.begin().commit().version == __version__
    draft = store.begin()
    draft.version = "1.10.0"
    draft.commit()
    with pytest.raises(NewerStoreError, match="1.10.0"):
        store.begin()


def test_rejects_outdated_store_layout(store):
    draft = store.begin()
    draft.version = "1.0.0"
    draft.commit()
    with pytest.raises(StoreError, match="outdated"):
        store.snapshot()


@pytest.mark.parametrize("bucket_by", [None, "key"])
def test_patches_match_in_place_updates_across_compactions(
    spark, store, monkeypatch, bucket_by
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    monkeypatch.setattr(store_module, "BUCKETS", 2)
    draft = store.begin()
    draft.declare("t", "key int, value int", bucket_by)
    draft.append("t", create_key_value_df(spark, range(10), 0))
    base_folders = draft.commit().tables["t"].folders
    expected, rng = [(key, 0) for key in range(10)], random.Random(3)
    for step in range(1, 8):
        added_keys, deleted_keys = rng.sample(range(10), 3), rng.sample(range(10), 3)
        draft = store.begin()
        updates_df = create_key_value_df(spark, added_keys, step)
        if step % 3 == 0:
            draft.patch(
                "t",
                updates_df,
                create_key_value_df(spark, deleted_keys, 0).select("key"),
            )
        elif step % 3 == 1:
            draft.append("t", updates_df)
            deleted_keys = []
        else:
            draft.upsert("t", updates_df, ["key"])
            deleted_keys = added_keys
        expected = [row for row in expected if row[0] not in deleted_keys] + [
            (k, step) for k in added_keys
        ]
        assert to_sorted_tuples(draft.commit().read("t").where("key < 10")) == sorted(
            expected
        )

    assert store.snapshot().tables["t"].folders != base_folders
    bucket_rows = to_sorted_tuples(
        store.snapshot().read_near("t", create_key_value_df(spark, [1, 1], 0))
    )
    assert {row for row in expected if row[0] == 1} <= set(bucket_rows) <= set(expected)
    assert (len(bucket_rows) < len(expected)) == bool(bucket_by)


def test_repeated_patches_keep_read_plan_size_and_write_options(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 15)
    store.publish("t", create_key_value_df(spark, [1, 2], 0), compression="gzip")
    node_counts = []
    for step in range(16):
        draft = store.begin()
        draft.upsert("t", create_key_value_df(spark, [2, 3], step), ["key"])
        df = draft.commit().read("t")
        node_counts.append(
            tuple(physical_plan(df).count(node) for node in ("FileScan", "Join "))
        )
        assert all(file.endswith(".gz.parquet") for file in df.inputFiles())
    assert node_counts == [(2, 1)] * 15 + [(1, 0)]


def test_frequently_updated_bucket_is_compacted_independently(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    monkeypatch.setattr(store_module, "BUCKETS", 4)
    draft = store.begin()
    draft.declare("t", "key int, value int", "key")
    draft.append("t", create_key_value_df(spark, range(40), 0))
    base_folders = set(draft.tables["t"].folders)
    for step, keys in enumerate([[7, 8], range(40), [7, 7]], 1):
        draft.upsert("t", create_key_value_df(spark, keys, step), ["key"])
    assert len(base_folders & set(draft.commit().tables["t"].folders)) == 3

    draft = store.begin()
    draft.upsert("t", create_key_value_df(spark, range(40), 4), ["key"])
    assert sorted(to_sorted_tuples(draft.read("t"))) == [(key, 4) for key in range(40)]


def test_append_only_table_is_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 1)
    store.publish("t", spark.range(50_000).selectExpr("int(id) AS key", "0 AS value"))
    draft = store.begin()
    for _ in range(3):
        draft.append("t", create_key_value_df(spark, [1, 1], 1))
    assert len(draft.tables["t"].patches) == 1
    assert draft.read("t").count() == 50_006


def test_patch_can_add_columns(spark, store):
    store.publish("t", create_key_value_df(spark, [1, 2], 0))
    draft = store.begin()
    draft.upsert(
        "t",
        create_key_value_df(spark, [2, 3], 1).selectExpr("*", "'x' AS added"),
        ["key"],
    )
    assert to_sorted_tuples(draft.commit().read("t")) == [
        (1, 0, None),
        (2, 1, "x"),
        (3, 1, "x"),
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_materialize_step_keeps_result_and_removes_intermediate_tables(spark):
    scratch_files = []

    def run_step(row_count):
        df = materialize(spark.range(row_count))
        scratch_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
        return df

    assert materialize_step(spark, run_step, 3).count() == 3
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:/work/"}
    )
    assert get_shared_folder(session) == "hdfs:/work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
