"""Test that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from biblake.cli import get_batch_jobs
from biblake.schemas import RECORD_SCHEMAS
from biblake.sources.memory import filter_to_batch_range
from biblake.sources.scratch import materialize
from biblake.sources.store import Draft, Snapshot
from biblake.statements import statement
from biblake.streaming import state
from biblake.streaming.activity import EditSessions
from biblake.streaming.monitors import VersionGuard
from biblake.streaming.state import CollectionReplace, TagCounts
from tests.comparison import assert_matches_sql, count_scanned_rows, to_sorted_tuples
from tests.folders import Tables
from tests.scenario import Scenario, book

STREAMING_JOBS = [name for name in get_batch_jobs() if name.startswith("stream_")]
STREAMED_TABLES = (*RECORD_SCHEMAS, "stored_history")


def split_into_batches(tables: Tables, num_batches: int) -> list[Tables]:
    """Split the randomly ordered stream rows round-robin; static tables go in the first batch."""
    batches = [
        Tables({name: tables[name][n::num_batches] for name in STREAMED_TABLES})
        for n in range(num_batches)
    ]
    return [Tables(tables | batches[0]), *batches[1:]]


def write_landing_pulls(data_dir, groups, versions) -> str:
    """Write a pull with one item and one collection for each group and starting version."""
    scenario = Scenario(first_id=1000 * versions[0] + 1)
    for version in versions:
        modified_at = f"202{version % 2 * 4}-01-01T0{version}:00:00Z"
        item = book(
            str(version), tags=[{"tag": f"t{version}"}], dateModified=modified_at
        )
        for group in groups:
            scenario.pull(
                group, version, version + 1, {f"K{group}": item}, {"C": {"name": "c"}}
            )
    return scenario.write(data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_processes_records_exactly_once_across_restarts(
    spark, messy_tables, tmp_path, monkeypatch, name
):
    first_batch, second_batch, third_batch = split_into_batches(messy_tables, 3)
    data_dir = first_batch.write(tmp_path / "data")
    original_commit = Draft.commit

    def run():
        return get_batch_jobs()[name](spark, data_dir, str(tmp_path / "store"))

    def run_and_crash(after_commit: bool) -> None:
        def crash_on_commit(draft):
            if after_commit:
                original_commit(draft)
            raise OSError("power cut")

        with monkeypatch.context() as patcher:
            patcher.setattr(Draft, "commit", crash_on_commit)
            with pytest.raises(StreamingQueryException, match="power cut"):
                run()

    run()
    second_batch.write(tmp_path / "data")
    run_and_crash(after_commit=False)
    run_and_crash(after_commit=True)
    third_batch.write(tmp_path / "data")
    assert_matches_sql(run(), statement(name), data_dir)


@pytest.mark.parametrize("column", ["id", "day"])
def test_filter_to_batch_range_skips_older_files(spark, configure, column):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id", "date_from_unix_date(id) AS day"
    )
    filtered_df = filter_to_batch_range(materialize(df), df.where("id >= 7990"), column)
    assert filtered_df.count() == 10 and count_scanned_rows(filtered_df) <= 1000


@pytest.mark.parametrize(
    "kind", [CollectionReplace, TagCounts, VersionGuard, EditSessions]
)
def test_small_batch_scans_small_fraction_of_state(
    spark, tmp_path, monkeypatch, configure, kind
):
    job = kind(
        spark,
        write_landing_pulls(tmp_path / "data", range(100), [0, 1]),
        str(tmp_path / "store"),
    )
    job.catch_up()
    reads, original_read_near = [], Draft.read_near

    def spy_read_near(draft, name, keys):
        reads.append(
            (original_read_near(draft, name, keys), Snapshot.read(draft, name))
        )
        return reads[-1][0]

    monkeypatch.setattr(Draft, "read_near", spy_read_near)
    monkeypatch.setattr(Draft, "read", lambda *_: pytest.fail("a whole table was read"))
    configure({"spark.sql.adaptive.enabled": "false"})
    for version in (2, 3):
        write_landing_pulls(tmp_path / "data", [version], [version])
        job.catch_up()
    assert reads and all(
        0 < count_scanned_rows(pruned_df) < count_scanned_rows(full_df) / 8
        for pruned_df, full_df in reads[-3:]
    )


def test_item_merge_compares_batch_with_recent_events_only(
    spark, tmp_path, monkeypatch, configure
):
    compared_dfs = []
    original_superseding = state.superseding
    monkeypatch.setattr(
        state,
        "superseding",
        lambda *args: compared_dfs.append(args[1]) or original_superseding(*args),
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    for version, groups in [(0, range(100)), (1, range(100)), (3, [0]), (2, [0])]:
        data_dir = write_landing_pulls(tmp_path / "data", groups, [version])
        items_df = state.ItemMerge(spark, data_dir, str(tmp_path / "store")).catch_up()
    assert [count_scanned_rows(df) for df in compared_dfs] == [0, 0, 1]
    assert to_sorted_tuples(items_df.where("item_key = 'K0'"), "title") == [("3",)]


def test_late_edit_merges_two_sessions_in_running_stream(spark, tmp_path):
    def write_edits(**edit_times: str) -> str:
        scenario = Scenario()
        edits = {
            key: book(dateModified=f"2025-01-01T{time}Z")
            for key, time in edit_times.items()
        }
        scenario.pull(1, 0, 1, edits)
        return scenario.write(tmp_path / "data")

    def collect_sessions() -> list[tuple]:
        query.processAllAvailable()
        return to_sorted_tuples(
            job.store.snapshot().read(job.table), "session_start", "edits"
        )

    data_dir = write_edits(A="09:00:00", B="10:00:00", C="10:30:01")
    job = EditSessions(spark, data_dir, str(tmp_path / "store"), files_per_batch=1)
    query = job.start(interval="1 second")
    try:
        assert len(collect_sessions()) == 3
        write_edits(A="09:30:00")
        assert sorted(collect_sessions()) == [
            (datetime(2025, 1, 1, 9), 3),
            (datetime(2025, 1, 1, 10, 30, 1), 1),
        ]
    finally:
        query.stop()
