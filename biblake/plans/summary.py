"""Row counts reported at the end of a sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, zeroifnull

from biblake.operators.changes import union_all
from biblake.plans.views import ACTIVITY_VIEW, BUNDLED_VIEW, ITEM_VIEW, VIEWS
from biblake.schemas import LIBRARY, STATE_SCHEMAS
from biblake.sources.store import Snapshot

ALL_LIBRARIES = "all"


def count_rows_by_library(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per library in one shuffle, using the keywords as column names."""
    rows = union_all(
        table.selectExpr(LIBRARY, f"{index} AS source")
        for index, table in enumerate(tables.values())
    )
    count_exprs = (
        f"count_if(source = {index}) AS {name}" for index, name in enumerate(tables)
    )
    return rows.groupBy(LIBRARY).agg(*map(expr, count_exprs))


def with_row_counts(libraries: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a row count column per table to ``libraries``, using 0 for a library with no rows."""
    return libraries.join(count_rows_by_library(**tables), LIBRARY, "left").fillna(
        0, list(tables)
    )


def count_snapshot_rows(snapshot: Snapshot) -> DataFrame:
    """Count rows per library in the snapshot's item table and views, plus an ``all`` total row."""
    metrics_by_table = {
        "stored_items": {
            "total_items": lit(1),
            "non_deleted_items": expr("int(NOT deleted)"),
        },
        ITEM_VIEW: {"item_view_rows": lit(1)},
        BUNDLED_VIEW: {"bundled_view_rows": lit(1)},
        ACTIVITY_VIEW: {"activity_rows": lit(1)},
    }
    rows = union_all(
        snapshot.read(name, sifted=name in VIEWS)
        .withColumns(columns)
        .select(LIBRARY, *columns)
        for name, columns in (
            dict.fromkeys(STATE_SCHEMAS, {}) | metrics_by_table
        ).items()
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in rows.columns[1:]]
    total_label = lit(ALL_LIBRARIES).alias(LIBRARY)
    counts = rows.groupBy(LIBRARY).agg(*sum_exprs)
    rollup_rows = counts.withColumn(LIBRARY, explode(array(LIBRARY, total_label)))
    default_total_row = snapshot.spark.range(1, numPartitions=1).select(total_label)
    return union_all([rollup_rows, default_total_row]).groupBy(LIBRARY).agg(*sum_exprs)
