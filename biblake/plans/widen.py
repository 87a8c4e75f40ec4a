"""Evolve the item table schema to include new API fields without a reset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from biblake.functions.items import get_field_columns
from biblake.operators.changes import get_latest_rows, union_all
from biblake.plans.normalize import parse_items, build_item_rows
from biblake.sources.fields import Field, resolve_fields
from biblake.sources.store import Draft


def stage_widened_items(
    draft: Draft, records: DataFrame, api_fields: list[Field]
) -> None:
    """Upsert each item's latest record with all API fields; new columns are null in other rows."""
    fields = resolve_fields(
        get_field_columns(draft.read("stored_items")), api_fields, widen=True
    )
    order_by = ["pull_id", "item_version", "record_id"]
    latest_records = get_latest_rows(
        parse_items(records, fields), ["item_key"], order_by
    )
    draft.upsert("stored_items", build_item_rows(latest_records, fields), ["item_key"])


def compute_column_usage(
    items: DataFrame, api_fields: list[Field], old_columns: Sequence[str]
) -> DataFrame:
    """Return each API field's column name, position, non-null count and whether it is new."""
    usage_structs = [
        struct(
            lit(field.name).alias("base_field"),
            lit(field.column).alias("column_name"),
            lit(position).alias("column_order"),
            lit(field.column not in old_columns).alias("is_new"),
            count(field.column).alias("filled_rows"),
            count("*").alias("total_rows"),
        )
        for position, field in enumerate(api_fields, start=1)
    ]
    return items.agg(array(*usage_structs).alias("usages")).select(inline("usages"))


def profile_fields(
    tables: Mapping[str, DataFrame], api_fields: list[Field]
) -> DataFrame:
    """Compute row, non-null and distinct counts and total value length per table and API field."""
    field_values = array(*(field.column for field in api_fields)).cast("array<string>")
    spark = next(iter(tables.values())).sparkSession
    # Add a zero-weight row of nulls to each table so empty tables still appear in the result.
    placeholder_row = spark.range(1, numPartitions=1).select(
        expr(f"array_repeat(string(NULL), {len(api_fields)}) AS cells"),
        lit(0).alias("rows"),
    )
    unpivoted = union_all(
        table.select(field_values.alias("cells"), lit(1).alias("rows"))
        .union(placeholder_row)
        .select(
            lit(name).alias("table_name"),
            "rows",
            posexplode("cells").alias("place", "value"),
        )
        for name, table in tables.items()
    )

    def get_name_by_position(names: list[str]) -> Column:
        return lit(names).cast("array<string>")[col("place")]

    return (
        unpivoted.groupBy("table_name", "place", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy(
            "table_name",
            get_name_by_position([field.name for field in api_fields]).alias(
                "base_field"
            ),
            get_name_by_position([field.column for field in api_fields]).alias(
                "column_name"
            ),
        )
        .agg(
            F.sum("rows").alias("total_rows"),
            expr("sum(IF(value IS NULL, 0, rows)) AS filled_rows"),
            count("value").alias("distinct_values"),
            expr("zeroifnull(sum(rows * length(value))) AS total_length"),
        )
    )
