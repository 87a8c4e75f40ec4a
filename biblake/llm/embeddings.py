"""Group near-duplicate embeddings using the links found by NN-descent (see ``descent``).

Identical vectors are deduplicated before the search. In components dense enough to saturate a
neighbour list, links are counted exactly, tile by tile, without materializing the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from biblake.llm.corpus import freeing_shuffles, unpack_document
from biblake.llm.descent import NNDescentSettings, NeighbourGraph, run_nn_descent
from biblake.llm.kernels.vectors import normalize_vectors
from biblake.llm.tiles import pack_tiles, join_tiles
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import repartition_for_compute
from biblake.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_step,
)

TILE_SIZE = 1024


def group_near_duplicate_vectors(
    df: DataFrame, settings: NNDescentSettings = NNDescentSettings()
) -> DataFrame:
    """Group rows by linking embeddings whose cosine similarity meets the threshold.

    ``df`` must have ``vec_id`` and ``embedding``. Adds or replaces ``n_links`` (the number of other
    rows linked directly), ``component_id`` (the smallest id in the connected component), ``kept``
    (whether the row has that id) and ``recall`` (as measured by the audit). Other columns pass
    through, and an empty input gives an empty result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different lengths never link. Duplicate rows link with each other like any identical
    vectors. ``component_id`` is null only if the component has no non-null id.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    # Identify each vector by two hashes. Salt invalid vectors with their id to avoid hot keys.
    hashes = (
        xxhash64(lit(seed), "embedding", when(~is_valid, col("vec_id")))
        for seed in (1, 2)
    )
    digest = struct(is_valid.alias("usable"), array(*hashes).alias("hashes")).alias(
        "digest"
    )

    vectors = df.where(is_valid).select(
        digest, col("embedding").alias("vector"), "vec_id"
    )
    with freeing_shuffles(df.sparkSession):
        summary = materialize_step(
            df.sparkSession, _summarize_distinct_vectors, vectors, settings
        )
    (recall,) = summary.select("recall").first() or (1.0,)
    joined = skew_join(
        df.select(digest, struct("*").alias("doc")), summary, "digest", "left"
    )
    component_id = coalesce("leader", "doc.vec_id")
    return unpack_document(
        joined,
        n_links=zeroifnull("links") + zeroifnull(col("copies") - 1),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("doc.vec_id")),
        recall=lit(recall),
    )


def _summarize_distinct_vectors(
    vectors: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Return one row per ``digest``.

    Each has its row count (``copies``), its number of ``links`` to other vectors' rows, and the
    smallest id in its component (``leader``).
    """
    aggregates = F.min("vec_id").alias("first"), count("*").alias("copies")
    distinct_vectors = vectors.groupBy("digest", "vector").agg(*aggregates)
    indexed_vectors = distinct_vectors.withColumn("node", monotonically_increasing_id())
    points, num_points = materialize_with_metric(indexed_vectors, count("*"))
    graph = run_nn_descent(points, num_points, settings)
    points = points.join(graph.components, "node")
    return (
        with_group_aggregates(points, ["component"], F.min("first").alias("leader"))
        .join(_count_links(points, graph, settings), "node", "left")
        .select(
            "digest", "copies", "links", "leader", lit(graph.recall).alias("recall")
        )
    )


def _count_links(
    points: DataFrame, graph: NeighbourGraph, settings: NNDescentSettings
) -> DataFrame:
    """Count ``links`` per ``node``, weighting each neighbour by the number of rows it represents."""
    edges = graph.links.select("node", "neighbour")
    symmetric_edges = edges.unionByName(edges.toDF("neighbour", "node")).distinct()
    sparse_points = points.where("NOT dense").selectExpr(
        "node AS neighbour", "copies AS links"
    )
    counts = symmetric_edges.join(sparse_points, "neighbour").select("node", "links")
    if not graph.components.where("dense").isEmpty():
        counts = counts.unionByName(
            _count_exact_links(points.where("dense"), settings.threshold)
        )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _count_exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts of each member's links within its component, to be summed by node.

    Points within half the threshold angle of the component's centroid form its core. By the
    triangle inequality they all link with one another, so only pairs that include a non-core point
    need to be compared.
    """
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def is_in_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return pa.array(
            (normalize_vectors(vectors) * normalize_vectors(centroids)).sum(axis=1)
            > core_threshold
        )

    def count_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for right_name, *tiles in zip(
                batch["right"], batch["left_tile"], batch["right_tile"]
            ):
                left, right = (tile.values for tile in tiles)
                left_vectors, right_vectors = (
                    normalize_vectors(side.field("vector")) for side in (left, right)
                )
                is_link = left_vectors @ right_vectors.T >= threshold
                is_link &= (
                    left.field("node").to_numpy()[:, None]
                    != right.field("node").to_numpy()
                )
                directions = [(left, right, is_link), (right, left, is_link.T)]
                for source, target, adjacency in (
                    directions if right_name["core"].as_py() else directions[:1]
                ):
                    link_counts = adjacency @ target.field("copies").to_numpy()
                    yield pa.record_batch(
                        {"node": source.field("node"), "links": link_counts}
                    )

    centroids = (
        members.select("component", posexplode("vector"))
        .groupBy("component", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
    )
    is_core = arrow_udf(is_in_core, "boolean")("vector", "centre").alias("core")
    member_cols = ["node", "copies", "vector"]
    members = materialize(
        skew_join(members, centroids, "component").select(
            "component", is_core, *member_cols
        )
    )
    core_members = with_group_aggregates(
        members.where("core"), ["component"], F.sum("copies").alias("total")
    )

    tiles = pack_tiles(members, ["component", "core"], struct(*member_cols), TILE_SIZE)
    non_core_tiles = tiles.where("NOT name.core").select(
        "name.component", col("name").alias("left")
    )
    name_pairs = non_core_tiles.join(
        tiles.select("name.component", col("name").alias("right")), "component"
    )
    tile_pairs = repartition_for_compute(join_tiles(name_pairs, tiles), "left", "right")
    partial_counts = tile_pairs.mapInArrow(count_tile_links, "node long, links long")
    return core_members.selectExpr("node", "total - copies AS links").unionByName(
        partial_counts
    )
