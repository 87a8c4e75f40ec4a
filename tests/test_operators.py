"""Test join, window, pair and graph operators against brute force, at sizes that force splits."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    shiftright,
)

from biblake.operators import changes, graphs, joins, pairs, windows
from tests.comparison import physical_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def hot(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 6000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 500) AS key",
        "hash(id) AS version",
        "id % 7 - 3 AS value",
    )


def test_skew_join_applies_between_two_aggregations(hot, tiny_skew_limits):
    totals_df = joins.with_group_aggregates(hot, ["key"], F.count("*").alias("rows"))
    result_df = totals_df.groupBy("key").agg(F.max("rows"), F.sum("version"))
    assert {row[0]: row[1] for row in result_df.collect()} == Counter(
        row.key for row in hot.collect()
    )
    assert "skew=true" in physical_plan(result_df)


def test_membership_join_returns_matches_or_single_null_row(spark):
    memberships = [
        (1, ["A", "gone", "A", None]),
        (2, ["gone"]),
        (3, None),
        (4, []),
        (5, ["B"]),
    ]
    df = spark.createDataFrame(memberships, "id int, members array<string>")
    lookup_df = spark.createDataFrame(
        [("A", "a"), ("B", "b1"), ("B", "b2")], ["key", "name"]
    )
    joined_df = joins.membership_join(df, "id", "members", lookup_df, "key")
    unmatched = [(2, None), (3, None), (4, None)]
    assert to_sorted_tuples(joined_df, "id", "name") == [
        (1, "a"),
        *unmatched,
        (5, "b1"),
        (5, "b2"),
    ]


def test_replace_keys_deletes_keys_without_new_rows_and_is_idempotent(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (3, "d")], ["key", "value"]
    )
    keys_df = target_df.where("key < 3")
    updates_df = spark.createDataFrame([(1, "new")], target_df.schema)
    result_df = changes.replace_keys(target_df, keys_df, updates_df, ["key"])
    rerun_df = changes.replace_keys(result_df, keys_df, updates_df, ["key"])
    assert (
        to_sorted_tuples(result_df)
        == to_sorted_tuples(rerun_df)
        == [(1, "new"), (3, "d")]
    )


def test_diff_by_key_distinguishes_null_from_empty_array(spark):
    schema = "key int, tags array<string>"
    old_df = spark.createDataFrame(
        [(1, None), (2, None), (3, ["a", None]), (4, None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, None), (2, []), (3, ["a", None]), (5, None)], schema
    )
    assert to_sorted_tuples(changes.diff_by_key(old_df, new_df, ["key"]), "key") == [
        (2,),
        (4,),
        (5,),
    ]


def test_get_latest_rows_applies_partial_limit_before_shuffle(hot):
    latest_df = changes.get_latest_rows(hot, ["key"], ["id"])
    assert to_sorted_tuples(latest_df, "key", "id") == to_sorted_tuples(
        hot.groupBy("key").max("id")
    )
    assert "row_number(), 1, Partial" in physical_plan(latest_df)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_matches_row_number(hot, count):
    order_by = [desc("value"), "id"]
    ranked_df = hot.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    top_df = windows.top_n_per_group(hot, ["key"], order_by, count, "rank")
    assert to_sorted_tuples(top_df) == to_sorted_tuples(
        ranked_df.where(col("rank") <= count)
    )


@pytest.mark.parametrize(("kind", "start"), [("sum", 0), ("max", None), ("min", None)])
def test_preceding_aggregate_accumulates_across_blocks(hot, kind, start):
    block = shiftright("version", 28)
    result_df = windows.with_preceding_aggregate(
        hot, ["key"], ["version"], block, kind, col("value"), "before"
    )
    window_spec = "PARTITION BY key ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_col = coalesce(expr(f"{kind}(value) OVER ({window_spec})"), lit(start))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        hot.withColumn("before", expected_col)
    )


def test_tiling_generates_each_pair_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 4)
    groups = {size: list(range(size)) for size in (0, 1, 4, 5, 11)}
    groups_df = spark.createDataFrame(
        [*groups.items(), (-1, None)], "size int, members array<int>"
    )
    expected = [
        (size, *pair)
        for size, group in groups.items()
        for pair in combinations(group, 2)
    ]
    assert (
        sorted(to_sorted_tuples(pairs.explode_pairs(groups_df, "members"))) == expected
    )

    members_df = groups_df.selectExpr("size", "explode(members) AS member")
    assert (
        sorted(
            to_sorted_tuples(
                pairs.group_pairs(members_df, ["size"], col("member"), "size")
            )
        )
        == expected
    )

    product_df = pairs.explode_product(
        groups_df.withColumn("six", lit(list(range(6)))), "members", "six"
    )
    expected = [
        (size, *pair) for size in groups for pair in product(groups[size], range(6))
    ]
    assert sorted(to_sorted_tuples(product_df)) == expected


def test_explode_sequence_generates_full_range_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 2)
    sequence_df = pairs.explode_sequence(spark.range(1, 11), col("id"), "number")
    assert sorted(to_sorted_tuples(sequence_df)) == [
        (n, i) for n in range(1, 11) for i in range(1, n + 1)
    ]


@pytest.fixture(scope="module")
def edges():
    """Return the edges of a sparse random graph, a long path and a star."""
    rng = random.Random(2)
    edge_set = {tuple(sorted(rng.sample(range(200), 2))) for _ in range(110)}
    edge_set |= {(i, i + 1) for i in range(1000, 1300)} | {
        (2000, i) for i in range(2001, 2200)
    }
    return [(f"n{source}", f"n{target}") for source, target in sorted(edge_set)]


def test_connected_components_match_brute_force(spark, edges):
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node |= dict.fromkeys(merged, merged)

    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, ["source", "target"])
    )
    actual = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert all(component in nodes for component, nodes in actual)


def test_page_rank_matches_brute_force_when_high_degree_node_is_split(
    spark, monkeypatch, edges
):
    monkeypatch.setattr(graphs, "EDGES_PER_SLICE", 16)
    directed_edges = edges + [(target, source) for source, target in edges]
    degrees = Counter(node for node, _ in directed_edges)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(degrees, 0.15 / len(degrees))
        for node, neighbour in directed_edges:
            scores[neighbour] += 0.85 * previous_scores[node] / degrees[node]

    ranks = graphs.page_rank(
        spark.createDataFrame(edges, ["source", "target"]), 7, 0.85
    ).collect()
    assert {row.node: row.score for row in ranks} == pytest.approx(scores, rel=1e-9)
    assert {row.node: row.degree for row in ranks} == degrees
