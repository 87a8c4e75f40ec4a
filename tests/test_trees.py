"""Tests comparing the tree operators with naive node-by-node traversals."""

from __future__ import annotations

import random

import pytest

from biblake.operators import trees
from tests.comparison import to_sorted_tuples


def get_ancestor_path(parents: dict, node: str) -> list[str]:
    """Return the node and its ancestors, ending at a root, missing key or first repeated node."""
    path = [node]
    while parents.get(path[-1]) is not None and path[-1] not in path[:-1]:
        path.append(parents[path[-1]])
    return path


@pytest.fixture(scope="module")
def parents():
    """Build a node-to-parent mapping.

    Includes random edges, a long chain ending at a missing parent, a long chain leading into
    a long cycle, and a self-loop.
    """
    rng = random.Random(1)
    edges = {
        f"n{i}": rng.choice([None, *[f"n{rng.randrange(160)}"] * 9]) for i in range(150)
    }
    edges |= {f"chain{i}": f"chain{i + 1}" for i in range(70)}
    edges |= {f"ring{i}": f"ring{(i + 5) % 37}" for i in range(37)}
    edges |= {f"a{i:02}": f"a{i + 1:02}" for i in range(40)} | {
        "a40": "ring9",
        "self": "self",
    }
    return edges


@pytest.fixture(scope="module")
def nodes(spark, parents):
    return spark.createDataFrame(list(parents.items()), "node string, parent string")


def test_collect_ancestors_matches_naive_traversal(nodes, parents):
    actual = {
        node: sorted(ancestors)
        for node, ancestors in trees.collect_ancestors(nodes).collect()
    }
    assert actual == {
        node: sorted(parents.keys() & get_ancestor_path(parents, node))
        for node in parents
    }


def test_detects_unrooted_nodes_and_cycles(nodes, parents):
    expected_orphans, expected_cycles = {}, {}
    for node in parents:
        *path, last = get_ancestor_path(parents, node)
        if last not in parents:
            expected_orphans[node] = (last, len(path))
        elif last in path:
            expected_cycles[node] = (last == node, min(path[path.index(last) :]))

    unrooted_df = trees.find_unrooted_nodes(nodes)
    actual = {row.node: (row.missing, row.depth) for row in unrooted_df.collect()}
    assert actual == expected_orphans | dict.fromkeys(expected_cycles, (None, None))
    cycles = trees.find_cycles(unrooted_df.where("missing IS NULL")).collect()
    assert {row.node: (row.in_cycle, row.cycle) for row in cycles} == expected_cycles


def test_root_paths_handle_malformed_trees(spark):
    rows = [
        ("A", None, "a"),
        ("B", "A", "b"),
        ("B", None, "b2"),
        ("C", "B", "c"),
        ("A", "C", "loop"),
        ("N", None, None),
        ("M", "N", "m"),
        ("X", "missing", "x"),
        ("Y", "Y", "y"),
    ]
    paths_df = trees.build_root_paths(
        spark.createDataFrame(rows, ["node", "parent", "name"]), "name", "/"
    )
    assert to_sorted_tuples(paths_df, "node", "root", "depth", "path") == [
        ("A", "A", 1, "/a"),
        ("A", "B", 3, "/b2/c/loop"),
        ("B", "A", 2, "/a/b"),
        ("B", "B", 1, "/b2"),
        ("C", "A", 3, "/a/b/c"),
        ("C", "B", 2, "/b2/c"),
        ("M", "N", 2, None),
        ("N", "N", 1, None),
    ]


def test_traversal_has_no_depth_limit(spark):
    chain_df = spark.range(1500).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "'x' AS name"
    )
    paths_df = trees.build_root_paths(chain_df, "name", "")
    assert (
        paths_df.where("root = 0 AND depth = node + 1 AND length(path) = depth").count()
        == 1500
    )
    assert (
        trees.find_top_ancestors(chain_df.where("node > 0")).where("top = 0").count()
        == 1499
    )


@pytest.mark.parametrize(("levels", "reached"), [(1, "a"), (2, "ab"), (3, "abc")])
def test_flag_propagates_to_specified_depth(spark, levels, reached):
    rows = [
        ("top", None, True),
        ("a", "top", False),
        ("b", "a", False),
        ("c", "b", False),
    ]
    rows += [("lost", "missing", False), ("own", "top", True)]
    df = spark.createDataFrame(rows, ["key", "parent", "flag"])
    flagged_df = trees.propagate_flag(df, "key", "parent", "flag", levels)
    assert to_sorted_tuples(flagged_df, "key", "distance") == [
        (key, i + 1) for i, key in enumerate(reached)
    ]
