"""Read and write JSON Lines directories, the format of landed API responses and of exports."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, length, lit, when
from pyspark.sql.types import StructType

from biblake.concurrency import run_concurrently
from biblake.functions.payloads import UNLIMITED_JSON_OPTIONS, is_readable
from biblake.operators.changes import union_all
from biblake.operators.joins import skew_join
from biblake.schemas import LANDED_SCHEMAS, LIBRARY, RECORD_SCHEMAS
from biblake.sources.files import Location
from biblake.sources.scratch import materialize
from biblake.sources.store import Draft, Store, schema_of
from biblake.sources.memory import find_new_rows

QUARANTINE_TABLE = "quarantine"

# Track the record files already ingested, and the records whose pull has not landed yet.
FILES_TABLE = "ingested_files"
PENDING_TABLE = "waiting_records"

# Spark's default format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_CORRUPT_RECORD_COLUMN = "damaged_line"
_IDENTITY_COLUMNS = ("source", "record_id", "pull_id", LIBRARY, "fetched_at")


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to ``path``, which must not exist yet, and read it back."""
    df.write.options(**_WRITE_OPTIONS).json(path)
    return _build_json_reader(df.sparkSession, df.schema).json(path, mode="FAILFAST")


def ingest(spark: SparkSession, landing_dir: str, store: Store) -> DataFrame:
    """Load each landed table that has a ``<landing_dir>/<table>/`` directory into ``store``.

    Valid pull records are deduplicated and appended to the table named after their source; the
    rest are quarantined with the reason and raw payload. Previously ingested record files are
    skipped, while pending records whose pull had not landed are retried. Returns the status of
    every record processed in this run.
    """
    draft = store.begin()
    for name, schema in LANDED_SCHEMAS.items():
        path = f"{landing_dir}/{name}"
        if name not in RECORD_SCHEMAS and Location(spark, path).exists():
            draft.overwrite(
                name, _build_json_reader(spark, schema).json(path, mode="FAILFAST")
            )
    pulls = draft.read("api_pulls")
    new_files = _stage_new_files(draft, landing_dir)

    def load_source(source: str) -> DataFrame:
        reader = _build_json_reader(
            spark, f"{RECORD_SCHEMAS[source]}, {_CORRUPT_RECORD_COLUMN} string"
        )
        raw_df = reader.json(
            new_files[source], columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
        )
        if PENDING_TABLE in draft:
            pending_df = draft.read(PENDING_TABLE).where(col("source") == source)
            raw_df = raw_df.union(pending_df.select(*raw_df.columns))
        records = materialize(classify_records(raw_df, pulls))
        valid_df = (
            records.where("status = 'ok'")
            .select(*raw_df.columns)
            .drop(_CORRUPT_RECORD_COLUMN)
        )
        draft.declare(source, RECORD_SCHEMAS[source])
        if not draft.is_unwritten(source):
            new_ids = find_new_rows(
                draft, source, valid_df.select("record_id"), "record_id"
            )
            valid_df = valid_df.join(new_ids, "record_id", "left_semi")
        draft.append(source, valid_df)
        return records.withColumn("source", lit(source))

    records = union_all(
        run_concurrently(
            spark, *(partial(load_source, source) for source in RECORD_SCHEMAS)
        )
    )
    rejected_df = records.where("status <> 'ok'").selectExpr(
        *_IDENTITY_COLUMNS,
        "status AS reason",
        f"coalesce({_CORRUPT_RECORD_COLUMN}, payload) AS payload",
    )
    draft.declare(QUARANTINE_TABLE, schema_of(rejected_df))
    run_concurrently(
        spark,
        lambda: draft.patch(
            QUARANTINE_TABLE, rejected_df, records.select("source", "record_id")
        ),
        lambda: draft.overwrite(
            PENDING_TABLE, records.where("status = 'unknown_pull'")
        ),
    )
    draft.commit()
    return records.select(*_IDENTITY_COLUMNS, "status", "payload_length", "copies")


def classify_records(raw_df: DataFrame, pulls: DataFrame) -> DataFrame:
    """Deduplicate landed records, adding a ``copies`` count and a validation ``status``."""
    status = (
        when(isnotnull(_CORRUPT_RECORD_COLUMN), _CORRUPT_RECORD_COLUMN)
        .when(expr("coalesce(payload, '') = ''"), "empty")
        .when(~is_readable("payload"), "unreadable")
        .when(isnull("pull_known"), "unknown_pull")
        .otherwise("ok")
    )
    joined_df = skew_join(
        raw_df, pulls.selectExpr("pull_id", "true AS pull_known"), "pull_id", "left"
    )
    records = joined_df.groupBy(*joined_df.columns).agg(count("*").alias("copies"))
    return records.withColumns({"status": status, "payload_length": length("payload")})


def _build_json_reader(
    spark: SparkSession, schema: StructType | str
) -> DataFrameReader:
    return spark.read.schema(schema).options(**UNLIMITED_JSON_OPTIONS)


def _stage_new_files(draft: Draft, landing_dir: str) -> dict[str, list[str]]:
    """Mark record files that are new or have grown as ingested; return their paths by source."""
    reader = draft.spark.read.format("binaryFile")
    landed_files = union_all(
        reader.load(f"{landing_dir}/{source}").select(
            lit(source).alias("source"), "path", "length"
        )
        for source in RECORD_SCHEMAS
    )
    draft.declare(FILES_TABLE, schema_of(landed_files))
    paths_by_source = {source: [] for source in RECORD_SCHEMAS}
    for file in draft.append(
        FILES_TABLE, landed_files.subtract(draft.read(FILES_TABLE))
    ).collect():
        # Spark treats each path as a glob pattern, so escape its metacharacters.
        paths_by_source[file.source].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path)
        )
    return paths_by_source
