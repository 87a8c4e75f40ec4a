"""Find vector pairs above a cosine threshold with NN-descent (Dong, Charikar and Li, 2011).

Each point keeps a short list of its nearest neighbours found so far, initialized from the leaves of
random-projection trees. Each pass runs a local join over every point's neighbours and reverse
neighbours, and keeps the candidates that improve a list. A list doubles in capacity when it fills
with links (pairs that meet the threshold). A brute-force recall audit decides whether to stop or to
continue with more trees.

Vectors are quantized to int8 before being shuffled to their groups, which is precise enough to
classify most pairs. Pairs within the quantization error of the threshold are compared again at
full precision.

A group too large for one block is also compared exhaustively, tile by tile. A tile pair is skipped
only if the tiles are too far apart to link, or belong to the same *dense* component: one in which a
maximum-size neighbour list is full of links. Dense components have too many links to enumerate, so
the caller counts them instead.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    rint,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from biblake.llm.kernels.arrays import component_roots, spanning_edges
from biblake.llm.kernels.batches import column_to_numpy, rebatch_by_key
from biblake.llm.kernels.vectors import (
    bounding_cone,
    cosine_blocks,
    quantization_error_angles,
    find_borderline_pairs,
    normalize_vectors,
)
from biblake.llm.tiles import pack_tiles, join_tiles
from biblake.operators.changes import union_all
from biblake.operators.graphs import with_component
from biblake.operators.joins import skew_join, with_group_aggregates
from biblake.operators.pairs import repartition_for_compute
from biblake.operators.windows import top_n_per_group
from biblake.sources.scratch import materialize, materialize_with_metric

# Use enough trees that seeding misses at most this fraction of the pairs exactly at the threshold.
_SEED_MISSES = 0.005

# The search converges when a pass adds less than this fraction of links outside dense components.
_CONVERGENCE_THRESHOLD = 0.01

# Each tree shuffles every vector once, so cap the number of trees per pass.
_TREES_PER_PASS = 10

# Comparison result kinds: a neighbour list entry, a spanning edge for merging components, or a
# node with a borderline pair in its block.
_ENTRY, _BRIDGE, _DOUBT = range(3)

# Partition id for the members of an oversized group that are not in a dense component.
_SPARSE_PARTITION_ID = -1

_COMPARISON_SCHEMA = "kind byte, node long, neighbour long, cosine double"
_CODE_BITS = 62
_GROUP_ROWS_PER_TASK = 10_000
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class NNDescentSettings:
    """Configuration for an NN-descent search.

    Neighbour lists start with ``neighbours`` entries and can grow to ``max_neighbours``. Points are
    compared in blocks of at most twice ``leaf_size``. Recall is measured by comparing
    ``audit_queries`` points, sampled by hash, against all other points.
    """

    threshold: float = 0.95
    neighbours: int = 6
    max_neighbours: int = 48
    leaf_size: int = 256
    audit_queries: int = 2000
    min_recall: float = 0.95
    max_passes: int = 30


@dataclass(frozen=True)
class NeighbourGraph:
    """The result of an NN-descent search.

    ``links`` holds the ``node`` and ``neighbour`` of each list entry that meets the threshold.
    ``components`` maps every ``node`` to its ``component`` and a ``dense`` flag. Any pair found to
    meet the threshold shares a component, even if it did not fit in a neighbour list.
    """

    links: DataFrame
    components: DataFrame
    recall: float


def run_nn_descent(
    points: DataFrame, num_points: int, settings: NNDescentSettings
) -> NeighbourGraph:
    """Build the neighbour graph of ``num_points`` points.

    Each point must have a unique ``node`` >= 0 and a finite, non-zero ``vector``. The recall target
    applies separately to the points inside and outside dense components.
    """
    depth = max(math.ceil(math.log2(max(num_points, 1) / settings.leaf_size)), 0)
    collision_prob = (1 - math.acos(settings.threshold) / math.pi) ** depth
    num_trees = (
        math.ceil(math.log(_SEED_MISSES) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    is_link = col("cosine") >= settings.threshold
    block_size = 2 * settings.leaf_size

    components = points.selectExpr("node", "node AS component", "false AS dense")
    pending_trees = range(num_trees)
    neighbour_lists = None
    for pass_num in range(1, settings.max_passes + 1):
        groups = (
            [_leaves(points, pending_trees[:_TREES_PER_PASS], depth)]
            if pending_trees
            else []
        )
        if neighbour_lists is not None:
            groups.append(_build_neighbourhoods(neighbour_lists, components, settings))
            neighbour_lists = neighbour_lists.withColumn("fresh", lit(False))
        members, num_large_group_rows = materialize_with_metric(
            _filter_active_groups(union_all(groups), components),
            count_if(col("size") > block_size),
        )
        # All trees in a pass contribute to the same list, so split the candidate budget among them.
        candidates_per_tree = math.ceil(
            settings.neighbours / max(len(pending_trees[:_TREES_PER_PASS]), 1)
        )
        results = _compare_groups(
            members, points, neighbour_lists, settings, candidates_per_tree
        )
        neighbour_lists, components = _apply_comparison_results(
            results, neighbour_lists, components, settings
        )
        if num_large_group_rows:
            large_groups = members.where(col("size") > block_size)
            results = _compare_large_groups(large_groups, points, components, settings)
            neighbour_lists, components = _apply_comparison_results(
                results, neighbour_lists, components, settings
            )

        pending_trees = pending_trees[_TREES_PER_PASS:]
        converged = (
            pass_num > 1
            and not pending_trees
            and _has_converged(neighbour_lists.where(is_link), components)
        )
        if converged or pass_num == settings.max_passes:
            recall, worst_recall = _estimate_recall(
                points, neighbour_lists.where(is_link), components, settings
            )
            if worst_recall >= settings.min_recall:
                break
            pending_trees = range(pass_num * num_trees, (pass_num + 1) * num_trees)
    else:
        warnings.warn(
            f"recall is only {worst_recall:.3f} after {pass_num} passes", stacklevel=2
        )
    return NeighbourGraph(
        neighbour_lists.where(is_link).select("node", "neighbour"), components, recall
    )


def _leaves(points: DataFrame, tree_ids: range, depth: int) -> DataFrame:
    """Assign each ``node`` a leaf ``group`` per tree, and a ``rank`` from extra hyperplanes."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_vectors(batch["vector"])
            dims = batch["vector"].value_lengths().cast(pa.int64())
            for tree_id in tree_ids:
                planes = np.random.default_rng(tree_id).standard_normal(
                    (unit_vectors.shape[1], _CODE_BITS)
                )
                hash_codes = (unit_vectors @ planes > 0) @ (1 << np.arange(_CODE_BITS))
                tree_column = np.full(len(hash_codes), tree_id)
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "size": dims,
                        "tree": tree_column,
                        "rank": hash_codes,
                    }
                )

    hashed = points.select("node", "vector").mapInArrow(
        hash_vectors, "node long, size long, tree long, rank long"
    )
    leaf_id = xxhash64("size", "tree", shiftright("rank", _CODE_BITS - depth))
    return hashed.select(
        leaf_id.alias("group"), "node", "rank", lit(True).alias("fresh")
    )


def _build_neighbourhoods(
    neighbour_lists: DataFrame, components: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Build one ``group`` per point from the point, its neighbours and its reverse neighbours.

    Lists in dense components, whose links are counted exactly, are truncated to their initial size.
    """
    membership_expr = (
        "stack(3, node, node, node, neighbour, neighbour, node) AS (pivot, member)"
    )
    return (
        neighbour_lists.join(components, "node")
        .where(~col("dense") | (col("rank") < settings.neighbours))
        .selectExpr(membership_expr, "fresh")
        .groupBy(col("pivot").alias("group"), col("member").alias("node"))
        .agg(bool_or("fresh").alias("fresh"))
        .withColumn("rank", lit(0))
    )


def _component_partition() -> Column:
    return (
        when(col("dense"), col("component"))
        .otherwise(_SPARSE_PARTITION_ID)
        .alias("part")
    )


def _filter_active_groups(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Keep groups that have a ``fresh`` member and can still yield a link, adding their ``size``."""
    members = skew_join(
        groups, components.select("node", _component_partition()), "node"
    )
    can_add_links = (F.min("part") < F.max("part")) | (
        F.min("part") == _SPARSE_PARTITION_ID
    )
    active_size = when(bool_or("fresh") & can_add_links, F.count("*")).alias("size")
    active_members = with_group_aggregates(members, ["group"], active_size).where(
        "size IS NOT NULL"
    )
    return active_members.select("group", "node", "rank", "size")


def _compare_groups(
    groups: DataFrame,
    points: DataFrame,
    neighbour_lists: DataFrame | None,
    settings: NNDescentSettings,
    offers: int,
) -> DataFrame:
    """Compare the members of each group block by block, returning results tagged by ``kind``.

    A member's candidates are its links, plus any of its ``offers`` nearest neighbours that improve
    its list. An entry's ``cosine`` may be approximate, but is always on the correct side of the
    threshold.
    """
    exact = points.selectExpr(
        "node", "CAST(vector AS array<double>) AS vector", "-1D AS floor"
    )
    quantized = exact.withColumn("vector", _quantize_vector(col("vector")))
    if neighbour_lists is not None:
        kth_neighbours = neighbour_lists.where(
            col("rank") == settings.neighbours - 1
        ).select("node", "cosine")
        min_cosine = coalesce("cosine", "floor").alias("floor")
        quantized = quantized.join(kth_neighbours, "node", "left").select(
            "node", "vector", min_cosine
        )
    salt = pmod(xxhash64("group", "node"), ceil(col("size") / _GROUP_ROWS_PER_TASK))
    members = groups.select(xxhash64("group", salt).alias("group"), "node", "rank")
    is_borderline = col("kind") == _DOUBT
    results, num_borderline = materialize_with_metric(
        _compare_members(members, quantized, settings, offers), count_if(is_borderline)
    )
    if not num_borderline:
        return results
    borderline_members = results.where(is_borderline).selectExpr(
        "neighbour AS group", "node", "0 AS rank"
    )
    return results.unionByName(
        materialize(_compare_members(borderline_members, exact, settings, offers))
    )


def _quantize_vector(vector: Column) -> Column:
    """Quantize a vector to int8, scaling its largest absolute value to 127."""
    max_abs = array_repeat(
        greatest(array_max(vector), -array_min(vector)), size(vector)
    )
    return zip_with(
        vector, max_abs, lambda value, scale: rint(value / scale * 127).cast("byte")
    )


def _compare_members(
    members: DataFrame, vectors: DataFrame, settings: NNDescentSettings, offers: int
) -> DataFrame:
    partitioned = repartition_for_compute(skew_join(members, vectors, "node"), "group")
    return partitioned.sortWithinPartitions(
        "group", "rank", xxhash64("group", "node")
    ).mapInArrow(partial(_propose_neighbours, settings, offers), _COMPARISON_SCHEMA)


def _propose_neighbours(
    settings: NNDescentSettings, offers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield comparison results for batches sorted by group.

    In borderline (``_DOUBT``) rows, ``neighbour`` holds a block id instead of a node id.
    """
    for batch in rebatch_by_key(batches, ["group"], _ROWS_PER_BATCH):
        nodes, min_cosines, groups = (
            column_to_numpy(batch, name) for name in ("node", "floor", "group")
        )
        unit_vectors = normalize_vectors(batch["vector"])
        error_angles = quantization_error_angles(batch["vector"])
        results, edges = [], [np.empty((2, 0), int)]
        for rows, candidates, cosines in cosine_blocks(
            unit_vectors, groups, 2 * settings.leaf_size
        ):
            row, column = find_borderline_pairs(
                rows, candidates, cosines, error_angles, settings.threshold
            )
            cosines[row, column] = -np.inf
            row = np.unique(row)
            results.append(
                _build_comparison_batch(
                    _DOUBT, nodes[rows[row]], (groups ^ nodes)[candidates[row, 0]]
                )
            )

            row, column = np.nonzero(cosines >= settings.threshold)
            edges.append(np.stack([rows[row], candidates[row, column]]))

            nearest = np.argsort(-cosines, axis=1)[:, : settings.max_neighbours]
            top_cosines = np.take_along_axis(cosines, nearest, axis=1)
            improves_list = top_cosines > min_cosines[rows, None]
            improves_list[:, offers:] = False
            row, rank = np.nonzero(improves_list | (top_cosines >= settings.threshold))
            neighbours = candidates[row, nearest[row, rank]]
            results.append(
                _build_comparison_batch(
                    _ENTRY, nodes[rows[row]], nodes[neighbours], top_cosines[row, rank]
                )
            )

        roots = component_roots(len(nodes), *np.concatenate(edges, axis=1))
        yield pa.concat_batches(
            [
                *results,
                _build_comparison_batch(_BRIDGE, *spanning_edges(nodes[roots], nodes)),
            ]
        )


def _compare_large_groups(
    groups: DataFrame,
    points: DataFrame,
    components: DataFrame,
    settings: NNDescentSettings,
) -> DataFrame:
    """Find links and spanning edges across each group, skipping pairs in one dense component."""
    vectors = points.join(components, "node").select(
        "node", "vector", _component_partition()
    )
    members = materialize(skew_join(groups.select("group", "node"), vectors, "node"))
    member_struct = struct("node", "vector")
    tiles = pack_tiles(
        members, ["group", "part"], member_struct, 2 * settings.leaf_size
    )
    tile_pairs = repartition_for_compute(
        join_tiles(_find_candidate_tile_pairs(tiles, settings.threshold), tiles),
        "left",
        "right",
    )
    return materialize(
        tile_pairs.mapInArrow(partial(_link_tiles, settings), _COMPARISON_SCHEMA)
    )


def _find_candidate_tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the tile name pairs (``left`` <= ``right``) in each group that may yield a new link."""

    def compute_bounding_cones(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres, radii = zip(
                *(bounding_cone(tile.values.field("vector")) for tile in batch["tile"])
            )
            yield pa.record_batch(
                {"name": batch["name"], "centre": centres, "radius": radii}
            )

    name_type = tiles.schema["name"].dataType.simpleString()
    schema = f"name {name_type}, centre array<double>, radius double"
    cones = materialize(tiles.mapInArrow(compute_bounding_cones, schema))
    left = cones.selectExpr(
        "name.group", "name AS left", "centre AS ours", "radius AS reach"
    )
    right = cones.selectExpr(
        "name.group", "name.part", "name AS right", "centre", "radius"
    )
    # Join at the partition level first to avoid pairing the many tiles within a dense component.
    candidate_partitions = skew_join(
        left, right.select("group", "part").distinct(), "group"
    ).where(
        (col("left.part") < col("part")) | (col("left.part") == _SPARSE_PARTITION_ID)
    )
    cosine = expr(
        "aggregate(zip_with(ours, centre, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    max_angle = col("reach") + col("radius") + math.acos(threshold)
    return (
        skew_join(candidate_partitions, right, ["group", "part"])
        .where(col("left") <= col("right"))
        .where((max_angle >= math.pi) | (cosine >= cos(max_angle)))
    )


def _link_tiles(
    settings: NNDescentSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges spanning each tile pair's links, and up to ``max_neighbours`` links per node."""
    for batch in batches:
        for tiles in zip(batch["left_tile"], batch["right_tile"]):
            left, right = (tile.values.field("node").to_numpy() for tile in tiles)
            left_vectors, right_vectors = (
                normalize_vectors(tile.values.field("vector")) for tile in tiles
            )
            cosines = left_vectors @ right_vectors.T
            cosines[left[:, None] == right] = -np.inf

            nodes = np.append(left, right)
            row, column = np.nonzero(cosines >= settings.threshold)
            roots = component_roots(len(nodes), row, len(left) + column)
            results = [
                _build_comparison_batch(_BRIDGE, *spanning_edges(nodes[roots], nodes))
            ]
            for source, target, matrix in (
                (left, right, cosines),
                (right, left, cosines.T),
            ):
                rows = np.flatnonzero(matrix.max(axis=1) >= settings.threshold)
                nearest = np.argsort(-matrix[rows], axis=1)[
                    :, : settings.max_neighbours
                ]
                top_cosines = matrix[rows[:, None], nearest]
                row, rank = np.nonzero(top_cosines >= settings.threshold)
                neighbours = target[nearest[row, rank]]
                results.append(
                    _build_comparison_batch(
                        _ENTRY, source[rows[row]], neighbours, top_cosines[row, rank]
                    )
                )
            yield pa.concat_batches(results)


def _build_comparison_batch(
    kind: int, node: np.ndarray, neighbour: np.ndarray, cosine: np.ndarray | None = None
) -> pa.RecordBatch:
    cosine = pa.nulls(len(node), pa.float64()) if cosine is None else cosine
    kinds = np.full(len(node), kind, np.int8)
    return pa.record_batch(
        {"kind": kinds, "node": node, "neighbour": neighbour, "cosine": cosine}
    )


def _apply_comparison_results(
    results: DataFrame,
    neighbour_lists: DataFrame | None,
    components: DataFrame,
    settings: NNDescentSettings,
) -> tuple[DataFrame, DataFrame]:
    """Add new entries to the neighbour lists and merge components connected by spanning edges."""
    entries = results.where(col("kind") == _ENTRY).drop("kind")
    if neighbour_lists is not None and entries.isEmpty():
        return neighbour_lists, components
    neighbour_lists = materialize(
        _update_neighbour_lists(neighbour_lists, entries, settings)
    )

    edges = results.where(col("kind") == _BRIDGE)
    for endpoint_col, label_col in (("node", "source"), ("neighbour", "target")):
        labels = components.selectExpr(
            f"node AS {endpoint_col}", f"component AS {label_col}"
        )
        edges = skew_join(edges, labels, endpoint_col)
    edges = edges.where("source <> target").select("source", "target").distinct()
    edges, num_edges = materialize_with_metric(edges, F.count("*"))
    labels = components.drop("dense")
    if num_edges:
        labels = with_component(labels, "component", edges)

    last_entries = neighbour_lists.where(col("rank") == settings.max_neighbours - 1)
    saturated_nodes = labels.join(
        last_entries.where(col("cosine") >= settings.threshold), "node", "semi"
    )
    dense_components = saturated_nodes.selectExpr(
        "component", "true AS dense"
    ).distinct()
    return neighbour_lists, materialize(
        skew_join(labels, dense_components, "component", "left").fillna(False, "dense")
    )


def _update_neighbour_lists(
    neighbour_lists: DataFrame | None,
    candidates: DataFrame,
    settings: NNDescentSettings,
) -> DataFrame:
    """Merge candidates into the neighbour lists, keeping each node's top entries by ``rank``.

    A list's capacity doubles until it exceeds the node's link count, up to ``max_neighbours``.
    """
    entries = candidates.withColumn("fresh", lit(True))
    if neighbour_lists is not None:
        entries = entries.unionByName(neighbour_lists.drop("rank"))
    deduplicated = entries.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), bool_and("fresh").alias("fresh")
    )
    order_by = [desc("cosine"), desc("neighbour")]
    top_entries = top_n_per_group(
        deduplicated, ["node"], order_by, settings.max_neighbours, "rank"
    )

    num_links = count_if(col("cosine") >= settings.threshold)
    doublings = ceil(log2(floor(num_links / settings.neighbours) + 1))
    capacity = (settings.neighbours * F.pow(lit(2), doublings)).cast("int")
    sorted_entries = sort_array(
        collect_list(struct("cosine", "neighbour", "fresh")), asc=False
    )
    truncated = top_entries.groupBy("node").agg(
        F.slice(sorted_entries, 1, capacity).alias("entries")
    )
    exploded = truncated.select("node", posexplode("entries").alias("rank", "entry"))
    return exploded.select("node", "rank", "entry.*")


def _has_converged(links: DataFrame, components: DataFrame) -> bool:
    """Check whether ``fresh`` links outside dense components are within the convergence limit."""
    sparse_links = links.join(components.where("dense"), "node", "anti")
    num_added, num_links = sparse_links.agg(count_if("fresh"), F.count("*")).first()
    return num_added <= (num_links - num_added) * _CONVERGENCE_THRESHOLD


def _count_ground_truth_links(
    points: DataFrame, settings: NNDescentSettings
) -> DataFrame:
    """Count the links of each sampled ``node`` by brute force.

    Returns the total ``n`` and the count ``inside`` its component. Nodes without links are omitted.
    """
    vectors = points.select("node", "vector", "component")
    sample = vectors.orderBy(xxhash64("vector")).limit(settings.audit_queries).toArrow()

    def count_batch_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_nodes, query_vectors, query_components = (
                column.combine_chunks() for column in sample.columns
            )
            queries = normalize_vectors(query_vectors)
            query_dims = query_vectors.value_lengths().to_numpy()
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                block = batch.slice(start, _ROWS_PER_BATCH)
                unit_vectors = normalize_vectors(block["vector"])[:, : queries.shape[1]]
                is_link = (
                    queries[:, : unit_vectors.shape[1]] @ unit_vectors.T
                    >= settings.threshold
                )
                is_link &= (
                    query_dims[:, None] == block["vector"].value_lengths().to_numpy()
                )
                is_link &= query_nodes.to_numpy()[:, None] != column_to_numpy(
                    block, "node"
                )
                link_counts = is_link.sum(axis=1)
                is_link &= query_components.to_numpy()[:, None] == column_to_numpy(
                    block, "component"
                )
                counts = {
                    "node": query_nodes,
                    "n": link_counts,
                    "inside": is_link.sum(axis=1),
                }
                yield pa.record_batch(counts).filter(link_counts > 0)

    partial_counts = vectors.mapInArrow(
        count_batch_links, "node long, n long, inside long"
    )
    return partial_counts.groupBy("node").agg(
        F.sum("n").alias("n"), F.sum("inside").alias("inside")
    )


def _estimate_recall(
    points: DataFrame,
    links: DataFrame,
    components: DataFrame,
    settings: NNDescentSettings,
) -> tuple[float, float]:
    """Return the mean recall of the sampled points, and the lower of the dense and sparse means.

    Every link within a dense component counts as found.
    """
    ground_truth = _count_ground_truth_links(
        points.join(components, "node"), settings
    ).join(components, "node")
    found_counts = links.groupBy("node").agg(F.count("*").alias("listed"))
    stats_by_density = (
        ground_truth.join(found_counts, "node", "left")
        .groupBy("dense")
        .agg(expr("sum(IF(dense, inside, zeroifnull(listed)) / n)"), F.count("*"))
        .collect()
    )
    if not stats_by_density:
        return 1.0, 1.0
    _, recall_sums, counts = zip(*stats_by_density)
    return sum(recall_sums) / sum(counts), min(
        recall_sum / count for _, recall_sum, count in stats_by_density
    )
