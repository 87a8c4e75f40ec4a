"""Helpers to inspect Spark results and compare them with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from biblake.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns match in order and rows in any order, with ``rel_tol=1e-9`` for floats."""
    assert actual.columns == expected.column_names
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    actual_counts, expected_counts = (
        Counter(row_key for row_key, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )
    for (row_key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        is_close = (
            math.isclose(*pair, rel_tol=1e-9)
            for pair in zip(actual_floats, expected_floats)
        )
        assert all(is_close), f"{row_key}: {actual_floats} instead of {expected_floats}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) of a small DataFrame as tuples in deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` is collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Collect ``df`` and count the rows read by its scans. AQE must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Collect ``df`` and sum ``metric`` across its shuffle exchanges. AQE must be disabled."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))
    return total


def _sorted_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    rows = (list(row.values()) for row in table.to_pylist())
    return sorted(
        (
            repr([... if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        )
        for row in rows
    )
