"""Distributed integrity constraint checks for the state tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, sort_array

from biblake.operators.changes import delete_keys, union_all
from biblake.schemas import (
    CHILD_TYPES,
    LIBRARY,
    MAX_KEY_LENGTH,
    MAX_PREFIX_LENGTH,
    MAX_TYPE_LENGTH,
)
from biblake.sources.tables import State

REQUIRED_COLUMNS = {
    "stored_libraries": (LIBRARY, "library_name", "cursor_version"),
    "stored_items": ("item_key", LIBRARY, "deleted"),
    "stored_collections": ("collection_key", LIBRARY),
    "stored_history": (LIBRARY, "version_from", "version_to", "modified", "deleted"),
}

UNIQUE_COLUMNS = {"stored_libraries": LIBRARY, "stored_items": "item_key"}

# Row-level rules. Each SQL predicate is true when a row violates the rule.
_COMMON_RULES = {"prefix_too_long": f"length({LIBRARY}) > {MAX_PREFIX_LENGTH}"}
_ROW_RULES = {
    "stored_items": {
        "key_too_long": f"length(item_key) > {MAX_KEY_LENGTH}",
        "parent_too_long": f"length(parent_item) > {MAX_KEY_LENGTH}",
        "type_too_long": f"length(item_type) > {MAX_TYPE_LENGTH}",
        "parent_not_allowed": f"parent_item IS NOT NULL AND item_type NOT IN {CHILD_TYPES}",
    },
    "stored_collections": {
        "key_too_long": f"length(collection_key) > {MAX_KEY_LENGTH}",
        "parent_too_long": f"length(parent_collection) > {MAX_KEY_LENGTH}",
    },
}

_OBJECT_KEYS = {"stored_items": "item_key", "stored_collections": "collection_key"}


class CorruptStateError(ValueError):
    """Raised when a null in a required column or a duplicate key makes the state unusable."""


def validate_integrity(state: State) -> None:
    """Raise ``CorruptStateError`` on a null in a required column, or a duplicate item or cursor."""
    violations = []
    for name, table in state.by_name().items():
        required_cols = REQUIRED_COLUMNS[name]
        null_rules = {
            f"null in {name}.{column}": f"{column} IS NULL" for column in required_cols
        }
        violations.append(
            table.where(" OR ".join(null_rules.values())).select(
                _explode_violated_rules(null_rules)
            )
        )
        if column := UNIQUE_COLUMNS.get(name):
            uniqueness_rules = {f"repeated {name}.{column}": "count > 1"}
            violations.append(
                table.groupBy(column)
                .count()
                .select(_explode_violated_rules(uniqueness_rules))
            )
    violated_rules = (
        union_all(violations).agg(sort_array(collect_set("rule_name"))).first()[0]
    )
    if violated_rules:
        raise CorruptStateError("; ".join(violated_rules))


def find_violations(state: State) -> DataFrame:
    """Count the rows that violate each rule, by table, library and key."""
    violations = []
    for name, table in state.by_name().items():
        object_key = col(_OBJECT_KEYS[name]) if name in _OBJECT_KEYS else lit("")
        id_cols = [
            lit(name).alias("table_name"),
            LIBRARY,
            object_key.alias("object_key"),
        ]
        violations.append(
            table.select(
                *id_cols,
                _explode_violated_rules(_COMMON_RULES | _ROW_RULES.get(name, {})),
            )
        )
        orphans_by_rule = {
            "unknown_library": delete_keys(table, state.libraries, [LIBRARY])
        }
        if name == "stored_items":
            children = table.where("parent_item IS NOT NULL")
            parents = table.selectExpr("item_key AS parent_item")
            orphans_by_rule["missing_parent"] = delete_keys(
                children, parents, ["parent_item"]
            )
        for rule, orphans in orphans_by_rule.items():
            violations.append(orphans.select(*id_cols, lit(rule).alias("rule_name")))
    all_violations = union_all(violations)
    return all_violations.groupBy(*all_violations.columns).agg(
        count("*").alias("bad_rows")
    )


def find_rollback_reasons(items: DataFrame) -> DataFrame:
    """Return the libraries whose own items cannot be committed, with their ``failures`` by rule.

    Each item is unpivoted into its own key and its parent reference, so one pass checks all rules.
    Each failure reports the number of violating keys and the smallest of them.
    """
    row_rules = _ROW_RULES["stored_items"]
    rules = {
        "key_too_long": f"present AND {row_rules['key_too_long']}",
        "missing_parent": "NOT present",
        "type_too_long": "long_type",
    }
    item_row = f"item_key, true, {row_rules['type_too_long']}"
    parent_row = "parent_item, false, false"
    failures = (
        f"struct('{rule}' AS rule_name, count_if({condition}) AS bad_keys,"
        f" min(item_key) FILTER (WHERE {condition}) AS first_key)"
        for rule, condition in rules.items()
    )
    return (
        items.selectExpr(
            LIBRARY,
            f"stack(2, {item_row}, {parent_row}) AS (item_key, present, long_type)",
        )
        .where("item_key IS NOT NULL")
        .groupBy(LIBRARY, "item_key")
        .agg(F.max("present").alias("present"), F.max("long_type").alias("long_type"))
        .where(" OR ".join(rules.values()))
        .groupBy(LIBRARY)
        .agg(
            expr(
                f"filter(array({', '.join(failures)}), rule -> rule.bad_keys > 0) AS failures"
            )
        )
    )


def _explode_violated_rules(rules: Mapping[str, str]) -> Column:
    rule_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return expr(f"explode(array_compact(array({rule_exprs}))) AS rule_name")
