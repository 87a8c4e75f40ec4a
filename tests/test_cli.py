"""End-to-end CLI tests, from ingesting landed JSON files to querying the SQL views."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from biblake.cli import get_batch_jobs, main
from biblake.schemas import LANDED_SCHEMAS
from biblake.sources.json_files import QUARANTINE_TABLE, ingest
from biblake.sources.store import Store
from tests.comparison import to_sorted_tuples
from tests.scenario import Scenario, book, note


def land_as_json(tables: Scenario, landing_dir: Path) -> str:
    for name in LANDED_SCHEMAS:
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        for index, row in enumerate(tables.get(name, [])):
            line = json.dumps(row, default=datetime.isoformat)
            (landing_dir / name / f"{index}.json").write_text(line)
    return str(landing_dir)


def test_ingest_sync_and_query(spark, tmp_path, capsys):
    tables = Scenario()
    tables.library(1)
    tables.library(2)
    work = book("Emus", tags=[{"tag": "birds"}], collections=["SUB"], extra="PMID: 1")
    collections = {
        "TOP": {"name": "Top"},
        "SUB": {"name": "Sub", "parentCollection": "TOP"},
    }
    tables.pull(
        1,
        0,
        4,
        {"WORK": work, "B": note("WORK", "2"), "A": note("WORK", "1")},
        collections,
    )
    tables.pull(2, 0, 4, {"STRAY": note("NOWHERE")})
    # Add a duplicate record and some synthetic invalid records.
    record = tables["api_items"][0]
    tables["api_items"] += [
        record,
        record | {"record_id": 901, "payload": '{"cut'},
        record | {"record_id": 902, "payload": ""},
        record | {"record_id": 903, "payload": "{}", "pull_id": 999},
    ]
    landing_dir = land_as_json(tables, tmp_path / "landing")
    Path(landing_dir, "api_items", "torn.json").write_text('{"record_id": 9')
    ingested_dir, synced_dir, result_dir = (
        str(tmp_path / name) for name in ("landed", "synced", "answer")
    )

    assert main(["ingest", "--input", landing_dir, "--output", ingested_dir]) == 0
    snapshot = Store(spark, ingested_dir).snapshot()
    assert snapshot.read("api_items").count() == 4
    assert to_sorted_tuples(snapshot.read(QUARANTINE_TABLE), "reason", "payload") == [
        ("damaged_line", '{"record_id": 9'),
        ("empty", ""),
        ("unknown_pull", "{}"),
        ("unreadable", '{"cut'),
    ]

    assert main(["sync", "--input", ingested_dir, "--output", synced_dir]) == 0
    assert "NOWHERE" in capsys.readouterr().out

    select_clause = "SELECT parent_collections, tag, notes, extra, (SELECT count(*) FROM history) AS n"
    assert (
        main(
            [
                "sql",
                "--input",
                synced_dir,
                "--output",
                result_dir,
                f"{select_clause} FROM items",
            ]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(result_dir)) == [
        ("New 1, Top, Sub", "birds", "1\n2", "", 3)
    ]

    assert main(["report", "library_freshness", "--input", synced_dir]) == 0
    assert "/groups/2" in capsys.readouterr().out


def test_ingest_reads_only_new_files_and_retries_unknown_pull_records(spark, tmp_path):
    tables = Scenario()
    store = Store(spark, str(tmp_path / "store"))

    def ingest_and_get_statuses() -> list[tuple]:
        status_df = ingest(spark, land_as_json(tables, tmp_path / "a landing"), store)
        return to_sorted_tuples(
            status_df.where("source = 'api_items'"), "record_id", "status"
        )

    tables.pull(1, 0, 1, {"A": book()})
    tables.pull(1, 1, 2, {"B": book()})
    late_pull = tables["api_pulls"].pop()
    assert ingest_and_get_statuses() == [(4, "ok"), (9, "unknown_pull")]
    tables["api_pulls"].append(late_pull)
    assert ingest_and_get_statuses() == [(9, "ok")]
    tables["api_items"].append(tables["api_items"][0])
    assert ingest_and_get_statuses() == [(4, "ok")]
    assert to_sorted_tuples(store.snapshot().read("api_items"), "item_key") == [
        ("A",),
        ("B",),
    ]
    assert store.snapshot().read(QUARANTINE_TABLE).isEmpty()


def test_long_note_is_not_truncated(spark, tmp_path):
    tables, note_length = Scenario(), 21_000_000
    tables.library(1)
    tables.pull(1, 0, 1, {"WORK": book(), "NOTE": note("WORK", "x" * note_length)})
    data_dir = tables.write(tmp_path / "data")
    store = Store(spark, str(tmp_path / "store"))
    ingest(spark, land_as_json(tables, tmp_path / "landing"), store)

    input_dirs = {
        "normalize_items": store.root,
        "incremental_sync": store.root,
        "stream_item_merge": data_dir,
    }
    for job_name, input_dir in input_dirs.items():
        notes_df = get_batch_jobs()[job_name](spark, input_dir).where(
            "item_key = 'NOTE'"
        )
        assert to_sorted_tuples(notes_df.selectExpr("length(abstract_note)")) == [
            (note_length,)
        ]


def test_stream_command(spark, messy_dir, tmp_path):
    assert (
        main(["stream", "activity", "--input", messy_dir, "--output", str(tmp_path)])
        == 0
    )
    assert not Store(spark, str(tmp_path)).snapshot().read("activity").isEmpty()


@pytest.mark.parametrize("setting", ["--limit=-1", "--limit=x", "--delimiter=tab"])
def test_invalid_settings_fail_before_writing_output(tmp_path, setting):
    with pytest.raises(SystemExit) as exc_info:
        main(["sync", "--input", "anywhere", "--output", str(tmp_path), setting])
    assert exc_info.value.code == 2
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "command", [["sync"], ["stream", "activity"], ["sql", "TABLE items"]]
)
def test_missing_input_path_fails_before_writing_output(spark, tmp_path, command):
    path_args = [
        "--input",
        str(tmp_path / "mistyped"),
        "--output",
        str(tmp_path / "output"),
    ]
    assert main([*command, *path_args]) == 1
    assert not any(tmp_path.iterdir())


def test_sync_fails_on_newer_store_version(spark, messy_dir, tmp_path):
    transaction = Store(spark, str(tmp_path)).begin()
    transaction.version = "99.0.0"
    transaction.commit()
    assert main(["sync", "--input", messy_dir, "--output", str(tmp_path)]) == 1


def test_list_command_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines if line.endswith(".")] == list(
        get_batch_jobs()
    )
