"""Connected components and PageRank over undirected edges with ``source`` and ``target``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from biblake.operators.joins import skew_join
from biblake.sources.scratch import materialize, materialize_with_metric

# Nodes above this degree have their edges salted across several join keys.
EDGES_PER_SLICE = 500_000

# PageRank checkpoint interval, which bounds plan size and recovery time.
_ITERATIONS_PER_TABLE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member
    of its neighbourhood with the smallest hash. The graph shrinks geometrically regardless of its
    diameter, and adjacency lists are never collected.
    """
    mappings: list[DataFrame] = []
    edges_remaining = True
    while edges_remaining:
        mappings.append(materialize(_choose_representatives(edges, draw=len(mappings))))
        contracted = (
            _relabel(_relabel(edges, "source", mappings[-1]), "target", mappings[-1])
            .where("source <> target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
        )
        edges, edges_remaining = materialize_with_metric(
            contracted.distinct(), count("*")
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def with_component(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    singletons = df.withColumn("component", col(node))
    return materialize(_relabel(singletons, "component", connected_components(edges)))


def build_star_edges(df: DataFrame, array_col: str) -> DataFrame:
    """Build edges from each array's first element to the rest, avoiding an all-pairs expansion."""
    targets = F.slice(array_col, 2, size(array_col))
    return df.select(
        get(array_col, 0).alias("source"), explode(targets).alias("target")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` per ``node``. List each edge exactly once."""
    edges = materialize(edges.select("source", "target"))
    links = edges.toDF("node", "neighbour").unionByName(edges.toDF("neighbour", "node"))
    degree = count("*").alias("degree")
    degrees, num_nodes = materialize_with_metric(
        links.groupBy("node").agg(degree), count("*")
    )
    uniform_score = 1 / max(num_nodes, 1)

    num_salts = ceil(coalesce("degree", lit(1)) / EDGES_PER_SLICE)
    hubs = degrees.where(col("degree") > EDGES_PER_SLICE)
    salted_links = materialize(
        links.join(hubs, "node", "left").select(
            "node", "neighbour", pmod(xxhash64("neighbour"), num_salts).alias("slice")
        )
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("slice")
    score = ((1 - damping) * uniform_score + damping * F.sum("share")).alias("score")

    ranks = degrees.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_TABLE == 0:
            ranks = materialize(ranks)
        contributions = ranks.select("node", all_salts, expr("score / degree AS share"))
        incoming = salted_links.join(contributions, ["node", "slice"])
        ranks = incoming.groupBy(col("neighbour").alias("node")).agg(degree, score)
    return ranks


def _choose_representatives(edges: DataFrame, draw: int) -> DataFrame:
    """Map nodes to lowest-hash representatives, then pointer-jump once. ``draw`` seeds the hash."""

    def hash_node(node: str) -> Column:
        return xxhash64(lit(draw), node)

    min_endpoint = when(
        hash_node("source") < hash_node("target"), col("source")
    ).otherwise(col("target"))
    representatives = (
        edges.select(
            explode(array("source", "target")).alias("node"),
            min_endpoint.alias("leader"),
        )
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("component"))
    )
    return _relabel(representatives, "component", representatives)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = skew_join(df, lookup, column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
