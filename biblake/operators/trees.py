"""Traverse parent-child hierarchies of any depth.

The operators take a table with ``node`` and ``parent`` columns. Ancestor traversals use pointer
jumping: each iteration joins every incomplete path to the path that starts where it ends, so a
depth of 1,000 takes ten iterations. Only incomplete paths are materialized again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    count,
    expr,
    get,
    isnotnull,
    least,
    lit,
    size,
)

from biblake.operators.changes import union_all
from biblake.operators.joins import skew_join
from biblake.operators.sieves import BitmapFilter
from biblake.sources.scratch import materialize, materialize_with_metric


def build_root_paths(nodes: DataFrame, label_col: str, separator: str) -> DataFrame:
    """Return one row per root-to-node path, with ``root``, ``depth`` and ``path``.

    ``path`` concatenates ``label_col`` from the root down, prefixing each label with the separator,
    and is null if any label is null. If a key has several rows, each extends the path, but no path
    visits a key twice. Nodes unreachable from a root are dropped. Other columns are preserved.
    """
    paths = nodes.withColumns(
        {"visited": array("node"), "path": concat(lit(separator), label_col)}
    ).drop(label_col)
    root_paths = _traverse_ancestors(
        paths,
        scope=(),
        joined={
            "parent": "upper.parent",
            "visited": "concat(upper.visited, lower.visited)",
            "path": "concat(upper.path, lower.path)",
        },
        condition="NOT arrays_overlap(lower.visited, upper.visited)",
    )
    root_and_depth = {"root": get("visited", 0), "depth": size("visited")}
    return root_paths.withColumns(root_and_depth).drop("parent", "visited")


def collect_ancestors(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each node's ``lineage``: itself and its distinct ancestors within ``scope``."""
    paths = _drop_orphans(nodes, scope).selectExpr(
        *scope,
        "node",
        "IF(parent_found, parent, NULL) AS parent",
        "array(node) AS lineage",
    )
    lineage = "array_union(lower.lineage, upper.lineage)"
    parent = f"IF(array_contains({lineage}, upper.parent), NULL, upper.parent)"
    return _traverse_ancestors(
        paths, scope, {"parent": parent, "lineage": lineage}
    ).drop("parent")


def find_top_ancestors(nodes: DataFrame) -> DataFrame:
    """Return each node's ``top``: its first ancestor with no row. The input must be acyclic."""
    paths = _drop_orphans(nodes, ()).selectExpr(
        "node", "parent AS top", "IF(parent_found, parent, NULL) AS parent"
    )
    return _traverse_ancestors(
        paths, (), {"parent": "upper.parent", "top": "upper.top"}
    ).drop("parent")


def find_unrooted_nodes(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the nodes that have no path to a root within ``scope``.

    ``missing`` is the key of the missing ancestor, and ``depth`` is the number of hops to it.
    Both are null for nodes in a cycle and their descendants.
    """
    # Roots are filtered out, so the inner join eventually drops all of their descendants.
    paths = (
        _drop_orphans(nodes, scope)
        .where("parent IS NOT NULL")
        .selectExpr(
            *scope,
            "node",
            "parent AS own_parent",
            "IF(parent_found, NULL, parent) AS missing",
            "IF(parent_found, parent, NULL) AS parent",
            "1 AS depth",
        )
    )
    merge_exprs = {
        "parent": "upper.parent",
        "missing": "upper.missing",
        "depth": "try_add(lower.depth, upper.depth)",
    }
    unrooted = _traverse_ancestors(paths, scope, merge_exprs, until_stalled=True)
    depth = "IF(missing IS NULL, NULL, depth) AS depth"
    return unrooted.selectExpr(*scope, "node", "own_parent AS parent", "missing", depth)


def find_cycles(nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each node's ``in_cycle`` flag and its ``cycle``, identified by its smallest key.

    Every input node must lead to a cycle. Pointer jumping tracks the minimum key along each path.
    Once the set of jump targets stops shrinking, it contains exactly the cycle nodes. Iteration
    ends when their minimum keys have also converged.
    """
    paths = nodes.selectExpr(
        *scope, "node", "parent", "node AS smallest", "true AS in_cycle"
    )
    changed = True
    while changed:
        jump_targets = paths.selectExpr(
            *scope, "parent AS node", "true AS landed_on"
        ).distinct()
        extended = _join_to_parents(paths, paths, scope).selectExpr(
            *(f"lower.{column}" for column in (*scope, "node")),
            "upper.parent",
            "upper.smallest AS cycle",
            "lower.smallest AS smallest_before",
            "lower.in_cycle AS in_cycle_before",
        )
        updates = {
            "smallest": least("smallest_before", "cycle"),
            "in_cycle": isnotnull("landed_on"),
        }
        paths, changed = materialize_with_metric(
            extended.join(jump_targets, [*scope, "node"], "left").withColumns(updates),
            expr("count_if(IF(in_cycle, smallest < smallest_before, in_cycle_before))"),
        )
    return paths.select(*scope, "node", "in_cycle", "cycle")


def propagate_flag(
    df: DataFrame,
    key_col: str,
    parent_col: str,
    flag_col: str,
    max_depth: int,
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Return unflagged rows at most ``max_depth`` below a flagged row, with the ``distance`` to it.

    ``source_keys`` optionally limits which keys propagate their flag. A bitmap filter keeps most
    unaffected rows out of the shuffle.
    """
    flagged = df.where(flag_col).selectExpr(
        f"{key_col} AS {parent_col}", "1 AS distance"
    )
    if source_keys is not None:
        flagged = flagged.join(
            source_keys.toDF(parent_col).distinct(), parent_col, "left_semi"
        )
    children = df.where(f"NOT {flag_col} AND {parent_col} IS NOT NULL")

    def find_children(parents: DataFrame) -> DataFrame:
        return skew_join(
            BitmapFilter(parents, [parent_col]).candidates(children),
            parents,
            parent_col,
        )

    flagged = materialize(flagged)
    descendants = find_children(flagged)
    for _ in range(max_depth - 1):
        propagated = descendants.selectExpr(
            f"{key_col} AS {parent_col}", "distance + 1 AS distance"
        )
        descendants = find_children(materialize(flagged.unionByName(propagated)))
    return descendants


def _drop_orphans(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    parent_keys = nodes.selectExpr(*scope, "node AS parent", "true AS parent_found")
    children = skew_join(
        nodes.where("parent IS NOT NULL"), parent_keys, [*scope, "parent"], "left"
    )
    return union_all([children, nodes.where("parent IS NULL")])


def _join_to_parents(
    lower: DataFrame, upper: DataFrame, scope: Sequence[str]
) -> DataFrame:
    conditions = [
        "lower.parent = upper.node",
        *(f"lower.{name} = upper.{name}" for name in scope),
    ]
    # As in ``skew_join``, also joining on the hash lets AQE split a skewed parent key.
    conditions.append("hash(lower.parent) = hash(upper.node)")
    return lower.alias("lower").join(
        upper.alias("upper"), expr(" AND ".join(conditions))
    )


def _traverse_ancestors(
    paths: DataFrame,
    scope: Sequence[str],
    joined: Mapping[str, str],
    condition: str = "true",
    until_stalled: bool = False,
) -> DataFrame:
    """Extend paths until their ``parent`` is null, dropping those that cannot be extended.

    ``joined`` maps column names to the SQL expressions that merge a ``lower`` (descendant) path
    with an ``upper`` (ancestor) path when the pair satisfies ``condition``. With ``until_stalled``,
    cyclic paths are returned incomplete.
    """
    columns = [
        f"{joined.get(name, f'lower.{name}')} AS {name}" for name in paths.columns
    ]

    def extend(lower: DataFrame, upper: DataFrame) -> DataFrame:
        return (
            _join_to_parents(lower, upper, scope).where(condition).selectExpr(*columns)
        )

    first_pass = paths.where("parent IS NULL").unionByName(extend(paths, paths))
    paths, pending_count = materialize_with_metric(first_pass, count("parent"))
    completed: list[DataFrame] = []
    while pending_count:
        previous_count = pending_count
        all_paths = union_all([*completed, paths])
        completed.append(paths.where("parent IS NULL"))
        paths, pending_count = materialize_with_metric(
            extend(paths, all_paths), count("parent")
        )
        if until_stalled and pending_count == previous_count:
            break
    return union_all([*completed, paths])
