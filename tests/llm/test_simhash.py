"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest
import xxhash

from biblake.llm import queries, simhash
from biblake.llm.corpus import read_table
from tests.folders import sample_dir
from tests.llm import corpora


def reference_fingerprint(text):
    words = corpora.spaced_words(corpora.ascii_lower(text))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force(texts, radius):
    fingerprints, group_ids = [reference_fingerprint(text) for text in texts], list(
        range(len(texts))
    )
    for i, left in enumerate(fingerprints):
        for j, right in enumerate(fingerprints[:i]):
            if (left ^ right).bit_count() <= radius:
                min_id, max_id = sorted([group_ids[i], group_ids[j]])
                group_ids = [
                    min_id if group_id == max_id else group_id for group_id in group_ids
                ]
    return list(zip(fingerprints, group_ids))


@pytest.mark.parametrize(("radius", "bucket", "tile"), [(4, 8192, 2048), (7, 2, 2)])
def test_groups_match_brute_force(spark, monkeypatch, radius, bucket, tile):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket)
    monkeypatch.setattr(simhash, "TILE_SIZE", tile)
    rng = random.Random(4)
    texts = corpora.repetitive_texts() + [corpora.random_text(rng, 300)]
    for _ in range(80):
        texts.append(corpora.apply_random_edits(rng, texts[-1], 1))
    groups = simhash.group_near_duplicates(
        corpora.make_documents(spark, texts), radius=radius
    )
    actual = [
        (row.fingerprint % 2**64, row.component_id)
        for row in groups.sort("doc_id").collect()
    ]
    assert actual == brute_force(texts, radius)


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**8, 10**11, 10**14])
@pytest.mark.parametrize("radius", [0, 4, 9])
def test_fingerprints_within_radius_share_a_bucket(fingerprints, radius):
    rng = random.Random(5)
    masks = simhash.build_bucket_masks(fingerprints, radius)
    used_bits = [bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)]
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(used_bits, radius))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_edge_cases(spark):
    long_text = corpora.random_text(random.Random(3), 300_000)
    rows = [
        (1, "a b"),
        (None, "A  b"),
        (2, "c"),
        (2, "c"),
        (3, None),
        (4, " "),
        (5, long_text),
    ]
    docs = corpora.with_clashing_columns(
        corpora.table(spark, [*rows, (6, f"{long_text} !")])
    )
    groups = simhash.group_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.component_id for row in groups] == [None, None, 2, 2, 3, 3, 5, 5]
    deduplicated = simhash.drop_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.doc_id for row in deduplicated] == [None, 2, 3, 5]
    corpora.assert_clashing_columns_kept(groups + deduplicated)
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_sample_report_matches_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    texts = [
        row.text
        for row in read_table(spark, data_dir, "documents").sort("doc_id").collect()
    ]
    results = queries.simhash_groups(spark, data_dir).sort("doc_id").collect()
    assert [row[1:] for row in results] == [
        (f"{fingerprint:016x}", group_id)
        for fingerprint, group_id in brute_force(texts, 4)
    ]
