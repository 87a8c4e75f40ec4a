"""Deterministic aggregates that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    sort_array,
    struct,
    when,
)


def argmax(value: str, by: str) -> Column:
    """Return the ``value`` with the largest non-null numeric ``by``; on ties, the smallest value."""
    return F.min(when(isnotnull(by), struct(-col(by), value)))[value]


def collect_sorted_list(value: Column | str, where: str = "true") -> Column:
    """Collect and sort the non-null values of rows matching the SQL predicate ``where``."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(when(expr(where), value)))
