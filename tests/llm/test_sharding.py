"""Tests for minimax sharding against a dynamic programming reference."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from biblake.llm import queries, sharding
from tests.folders import sample_dir
from tests.llm import corpora


def min_shard_capacity(sizes, n_shards):
    capacities = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        capacities = [
            min(
                max(capacities[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return capacities[-1]


@pytest.mark.parametrize(
    ("shards", "hot_copies", "look"), [(8, 0, 1), (5, 300, 2), (1, 0, 64)]
)
def test_minimizes_max_shard_size(spark, monkeypatch, shards, hot_copies, look):
    monkeypatch.setattr(sharding, "GROUPS_PER_LOOK", look)
    rng = random.Random(9)
    texts = ["é" * int(rng.paretovariate(1) * 40) for _ in range(400)] + [
        "hot" * 60
    ] * hot_copies
    rng.shuffle(texts)
    manifest = sharding.build_shard_manifest(
        corpora.make_documents(spark, texts), shards
    )
    results = manifest.sort("shard", "slot").collect()
    assert [row.doc_id for row in results] == sorted(
        range(len(texts)), key=lambda doc_id: texts.index(texts[doc_id])
    )

    group_sizes = Counter()
    shard_sizes = Counter()
    row_counts = Counter()
    for row in results:
        assert row.slot == row_counts[row.shard] and 0 <= row.shard < shards
        row_counts[row.shard] += 1
        shard_sizes[row.shard] += row.size
        group_sizes[texts[row.doc_id]] += len(texts[row.doc_id].encode()) + 1
    assert len({(texts[row.doc_id], row.shard) for row in results}) == len(group_sizes)
    assert max(shard_sizes.values()) == min_shard_capacity(group_sizes.values(), shards)


@pytest.mark.parametrize("before", [0, 300, 700])
def test_oversized_group_does_not_skew_other_shards(spark, before):
    texts = [f"text {i:03}" for i in range(700)]
    texts[before:before] = ["the same"] * 350
    manifest = sharding.build_shard_manifest(corpora.make_documents(spark, texts), 8)
    row_counts = dict(manifest.groupBy("shard").count().collect())
    assert row_counts == dict.fromkeys(range(8), 100) | {before // 100: 350}


def test_edge_cases(spark):
    rows = [(None, "é"), (1, None), (2, "ab"), (2, "ab"), (3, ""), (4, "x" * 3_000_000)]
    docs = corpora.with_clashing_columns(
        corpora.table(spark, rows), "size", "shard", "digest"
    )
    results = sharding.build_shard_manifest(docs).sort("shard", "slot").collect()
    assert [(row.doc_id, row.size, row.shard, row.slot) for row in results] == [
        (None, 3, 0, 0),
        (1, 1, 1, 0),
        (3, 1, 1, 1),
        (2, 3, 2, 0),
        (2, 3, 2, 1),
        (4, 3_000_001, 3, 0),
    ]
    assert [row.text_crc32 for row in results[:2]] == [zlib.crc32("é".encode()), 0]
    assert sharding.build_shard_manifest(docs.limit(0)).collect() == []


def test_write_shards_preserves_text_order(spark, tmp_path):
    texts = [f"text {i:03}" for i in range(90)]
    sharding.write_shards(
        corpora.make_documents(spark, texts), str(tmp_path / "out"), 3
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        written = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert written == texts[30 * shard : 30 * shard + 30]


def test_sample_shards_are_balanced(spark):
    report = queries.balanced_shards(spark, sample_dir("sf0.01"))
    sizes = dict(report.groupBy("shard").sum("size").collect())
    assert (
        sorted(sizes) == list(range(8))
        and max(sizes.values()) < 1.02 * sum(sizes.values()) / 8
    )
