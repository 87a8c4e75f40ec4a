"""Test that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from biblake.cli import get_batch_jobs
from tests import quality
from tests.folders import Tables, sample_dir
from tests.scenario import NOON, Scenario, book, prefix

APPROX_JOBS = [name for name in get_batch_jobs() if name.startswith("approx_")]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write data that exceeds the sketches' exact capacity, with clusters of similar libraries."""
    rng, tables = random.Random(4), Scenario()
    for work_id in range(3000):
        tags = [f"t{int(rng.paretovariate(0.1))}" for _ in range(20)]
        tables.item(
            work_id % 3,
            f"K{work_id}",
            tags=tags,
            creators=[f"c{work_id}-{i}" for i in range(10)],
        )
    for group_id in range(10, 130):
        cluster_id, sample_rate = group_id % 10, rng.choice([1, 1, 0.9, 0.7, 0.2])
        subjects = [
            f"s{cluster_id}-{i}" for i in range(40) if rng.random() < sample_rate
        ]
        tables.item(group_id, f"S{group_id}", automatic_tags=["everywhere", *subjects])
    for day in range(0, 80, 2):
        keys = [f"K{rng.randrange(50_000)}" for _ in range(2000)]
        synced_at = NOON + timedelta(days=day)
        tables.add(
            "stored_history",
            prefix(day % 3),
            synced=synced_at,
            modified=keys,
            deleted={},
        )
    edit_times = (NOON - timedelta(seconds=rng.randrange(10**7)) for _ in range(12_000))
    edits = {
        f"K{i}": book(dateModified=f"{ts.isoformat()}Z")
        for i, ts in enumerate(edit_times)
    }
    tables.pull(1, 0, 1, edits)
    return tables.write(tmp_path_factory.mktemp("crowded"))


@pytest.mark.parametrize("name", APPROX_JOBS)
def test_error_bounds(spark, messy_dir, crowded_dir, tmp_path, name):
    for data_dir in (
        sample_dir("sf0.01"),
        messy_dir,
        crowded_dir,
        Tables().write(tmp_path),
    ):
        quality.measure(spark, data_dir, name)
