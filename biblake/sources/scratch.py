"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the lineage of iterative jobs. Unlike an
RDD checkpoint, it is also columnar and gives the optimizer an accurate size for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from biblake.sources.files import TemporaryFolder

# Parquet writer options for text-heavy or persistent tables.
ZSTD_OPTIONS = {"compression": "zstd"}

_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset.

    It then gets a temporary folder, which goes when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_application_folder(spark, tempfile.gettempdir())


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a unique path in the shared checkpoint directory."""
    return str(output or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Outside a scope, tables are kept until the application ends, as lazy results may still read them.
    """
    temp_dir = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(temp_dir.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Eagerly cache ``rows`` on the executors and unpersist them on exit."""
    try:
        rows.persist().count()
        yield
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table with the given writer ``options`` and read them back."""
    return _write(rows, _new_table_path(rows.sparkSession), **options)


def materialize_step(
    spark: SparkSession, step: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    path = _new_table_path(spark)
    with scratch_scope(spark):
        return _write(step(*args), path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def _new_table_path(spark: SparkSession) -> str:
    scratch_dir = _scope_folder.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def _write(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession, parent_dir: str) -> str:
    cache_key = spark.sparkContext.applicationId, parent_dir
    if cache_key not in _application_folders:
        _application_folders.setdefault(
            cache_key, TemporaryFolder(spark, parent_dir).path
        )
    return _application_folders[cache_key]
