"""Find near-duplicate embeddings with an exact dual-tree cosine similarity search on cover trees.

The upper tree levels are DataFrames. Spark partitions each label's vectors around centres until
every cell fits in a task, retaining only the cell pairs that covering radii cannot resolve. Pairs
that are too far apart are pruned. Pairs close enough that all their vectors must match are linked
in bulk, which avoids pairwise comparisons within large groups of near-duplicates. Each remaining
pair is searched by a single task using in-memory cover trees.

Pruning depends on structure in the data. For uniformly distributed high-dimensional vectors, no
exact method can prune much, and the number of cell pairs grows quadratically with the number of
vectors per label. Memory usage is still bounded.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement, count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exists,
    explode,
    forall,
    hypot,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lendloom.llm.components import EdgeBuffer, with_component_id
from lendloom.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_similar_pairs,
    split_into_blocks,
)
from lendloom.llm.staging import group_by_struct_key, staged, stage_with_aggregate

_MAX_CHILDREN = 16


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, max_cell: int = 4096
) -> DataFrame:
    """Cluster rows per ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id, n_links, component_id, kept`` for each row. ``n_links`` counts the other rows
    it matches, ``component_id`` is the smallest ``vec_id`` in its connected component, and ``kept``
    is true if that is the row's own id. Similarities use double precision and no match is missed.
    ``max_cell`` only limits memory usage per task.

    A row has no matches if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different dimensions never match. Identical vectors are
    deduplicated for the search, but duplicate rows and ids count as separate vectors. Rows with
    null ids are included, and ``component_id`` is null only if the component has no non-null id.
    Empty input produces empty output. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or max_cell < 1:
        raise ValueError("threshold must be a cosine, and a cell must hold a vector.")
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    input_df = embeddings.select("vec_id", "label", "embedding")
    input_df = input_df.withColumn("usable", is_valid.eqNullSafe(True))

    distinct_vectors = (
        input_df.filter("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("smallest_id"), F.count("*").alias("weight"))
    )
    nodes = staged(distinct_vectors.withColumn("node", monotonically_increasing_id()))
    root_cell = concat_ws("/", F.hex(col("label").cast("string")), size("embedding"))
    points = nodes.select("node", "weight", "embedding", root_cell.alias("cell"))
    edges = staged(
        reduce(DataFrame.union, _generate_edges_by_depth(points, threshold, max_cell))
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_others"))
    n_links = coalesce("n_others", lit(0)) + col("weight") - 1
    components = with_component_id(
        nodes.select("node", "smallest_id"), edges.filter("parent != node")
    )
    results = staged(
        nodes.join(components, "node")
        .join(degrees, "node", "left")
        .select("label", "embedding", n_links.alias("n_links"), "component_id")
    )
    valid_df = input_df.filter("usable").join(results, ["label", "embedding"])
    invalid_df = input_df.filter("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    combined_df = valid_df.select(*invalid_df.columns).union(invalid_df)
    return combined_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _generate_edges_by_depth(
    points: DataFrame, threshold: float, max_cell: int
) -> Iterator[DataFrame]:
    """Split cells until none exceeds ``max_cell``, yielding edges in the schema of ``_search``.

    The yielded DataFrames are partial results whose match counts must be summed per node.
    """
    max_distance = float(cosine_to_distance(threshold))
    is_oversized = col("size") > max_cell
    in_core = col("gap") <= max_distance / 3
    points = points.withColumns({"parent": col("cell"), "gap": lit(2.0)})
    cells, n_oversized = stage_with_aggregate(
        _compute_cell_stats(points, in_core), count_if(is_oversized)
    )
    pairs = cells.selectExpr("cell AS left", "cell AS right")
    for depth in count():
        if not n_oversized:
            break
        points = staged(
            _split(points, cells.filter(is_oversized), in_core, max_cell, depth)
        )
        cells, n_oversized = stage_with_aggregate(
            _compute_cell_stats(points, in_core), count_if(is_oversized)
        )
        pairs, n_fully_connected = stage_with_aggregate(
            _find_candidate_child_pairs(pairs, cells, max_distance), count_if("sure")
        )
        if n_fully_connected:
            yield _link_fully_connected_cells(points, cells, pairs.filter("sure"))
        pairs = pairs.filter("NOT sure").drop("sure")
    yield _search(points, pairs, threshold)


def _compute_cell_stats(points: DataFrame, in_core: Column) -> DataFrame:
    """Compute each cell's sizes, smallest node id, centre and covering radius.

    ``gap`` is the distance from a point to its cell's seed vector. Tie-breaking may assign the seed
    to another cell, so the nearest point is used as the centre and its ``gap`` added to the radius.
    """
    return points.groupBy("cell", "parent").agg(
        F.count("*").alias("size"),
        count_if(in_core).alias("core_size"),
        F.sum("weight").alias("n_rows"),
        F.min("node").alias("head"),
        _l2_normalize(min_by("embedding", "gap")).alias("center"),
        (F.min("gap") + F.max("gap")).alias("radius"),
    )


def _find_candidate_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Find child cell pairs that may contain a match, setting ``sure`` if all points must match."""
    distance = _euclidean_distance(col("ours.center"), col("theirs.center"))
    radius_sum = col("ours.radius") + col("theirs.radius") + DISTANCE_TOLERANCE
    return (
        pairs.join(cells.alias("ours"), col("left") == col("ours.parent"))
        .join(cells.alias("theirs"), col("right") == col("theirs.parent"))
        .filter("left != right OR ours.cell <= theirs.cell")
        .filter(distance - radius_sum <= max_distance)
        .withColumn("sure", distance + radius_sum <= max_distance)
        .selectExpr("ours.cell AS left", "theirs.cell AS right", "sure")
    )


def _link_fully_connected_cells(
    points: DataFrame, cells: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Count matches in fully connected cell pairs and link them via each cell's smallest node."""
    symmetric_pairs = pairs.selectExpr("left AS cell", "right AS other").union(
        pairs.filter("left != right").select("right", "left")
    )
    other_cells = cells.selectExpr("cell AS other", "head AS other_head", "n_rows")
    neighbors = symmetric_pairs.join(other_cells, "other")
    neighbor_stats = neighbors.groupBy("cell").agg(
        F.min("other_head").alias("other_head"),
        F.sum("n_rows").alias("n_rows"),
        count_if(col("cell") == col("other")).alias("with_itself"),
    )
    member_edges = points.join(staged(neighbor_stats), "cell").selectExpr(
        "node", "other_head AS parent", "n_rows - with_itself * weight AS n_links"
    )
    representative_edges = neighbors.join(cells.select("cell", "head"), "cell")
    return member_edges.union(
        representative_edges.selectExpr("head", "other_head", "0L")
    )


def _split(
    points: DataFrame,
    oversized_cells: DataFrame,
    in_core: Column,
    max_cell: int,
    depth: int,
) -> DataFrame:
    """Split oversized cells by assigning each point to the nearest of a few hash-sampled centres.

    A large core of points near the centre is split separately so that its cells have small radii.
    """
    has_large_core = col("core_size") > max_cell / 2
    group_size = when(in_core, col("core_size")).otherwise(
        col("size") - col("core_size")
    )
    grouped_points = points.join(
        oversized_cells.select("cell", "size", "core_size"), "cell", "left"
    ).withColumns(
        {
            "part": concat_ws("/", "cell", when(has_large_core & in_core, "core")),
            "size": when(has_large_core, group_size).otherwise(col("size")),
        }
    )
    node_hash = xxhash64("node", lit(depth))
    n_children = least(ceil(1.5 * col("size") / max_cell), lit(_MAX_CHILDREN))
    centers = staged(
        group_by_struct_key(
            grouped_points.filter("core_size IS NOT NULL"),
            "part",
            pmod(node_hash, n_children),
        )
        .agg(_l2_normalize(min_by("embedding", node_hash)).alias("center"))
        .groupBy("key.part")
        .agg(sort_array(collect_list("center")).alias("centers"))
    )

    def score_center(center: Column, child_idx: Column) -> Column:
        # Break ties by hash so that parallel vectors are also spread across cells.
        distance = _euclidean_distance(col("unit"), center)
        tiebreaker = xxhash64(node_hash, child_idx)
        return struct(
            distance.alias("gap"), tiebreaker.alias("tie"), child_idx.alias("child")
        )

    return (
        grouped_points.join(centers, "part", "left")
        .withColumn("unit", explode(array(_l2_normalize(col("embedding")))))
        .withColumn("nearest", array_min(transform("centers", score_center)))
        .select(
            "node",
            "weight",
            "embedding",
            concat_ws("/", "part", "nearest.child").alias("cell"),
            col("cell").alias("parent"),
            coalesce("nearest.gap", "gap").alias("gap"),
        )
    )


def _search(points: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Search each cell pair, returning a matching row count and spanning edge per matched node."""
    pair_cells = pairs.withColumn(
        "cell", explode(array_distinct(array("left", "right")))
    )
    members = pair_cells.join(points, "cell").selectExpr(
        "left", "right", "cell = left AS on_left", "node", "weight", "embedding"
    )
    return members.groupBy("left", "right").applyInArrow(
        lambda table: _find_cell_edges(table, threshold),
        "node bigint, parent bigint, n_links bigint",
    )


def _find_cell_edges(members: pa.Table, threshold: float) -> pa.Table:
    nodes, weights, on_left = (
        members[name].to_numpy() for name in ("node", "weight", "on_left")
    )
    flat_values = members["embedding"].combine_chunks().flatten().cast(pa.float64())
    vectors = flat_values.to_numpy().reshape(len(nodes), -1)
    min_radius = max(cosine_to_distance(threshold), 2.0**-10)
    left_trees, right_trees = (
        [
            (block, CoverTree(vectors[block], min_radius))
            for block in split_into_blocks(vectors, point_ids)
        ]
        for point_ids in (np.flatnonzero(on_left), np.flatnonzero(~on_left))
    )
    tree_pairs = (
        product(left_trees, right_trees)
        if right_trees
        else combinations_with_replacement(left_trees, 2)
    )

    n_links = np.zeros(len(nodes), np.int64)
    edge_buffer = EdgeBuffer()
    for (left_block, left_tree), (right_block, right_tree) in tree_pairs:
        left_idx, right_idx = find_similar_pairs(left_tree, right_tree, threshold)
        if left_tree is right_tree:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        left_idx = left_block[left_idx]
        right_idx = right_block[right_idx]
        np.add.at(n_links, left_idx, weights[right_idx])
        np.add.at(n_links, right_idx, weights[left_idx])
        edge_buffer.add(left_idx, right_idx)
    parents = nodes.copy()
    children, roots = edge_buffer.spanning()
    parents[children] = nodes[roots]
    return pa.table({"node": nodes, "parent": parents, "n_links": n_links}).filter(
        n_links > 0
    )


def _l2_normalize(vector: Column) -> Column:
    values = vector.cast("array<double>")
    return aggregate(
        values, lit(0.0), hypot, lambda norm: transform(values, lambda x: x / norm)
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    diffs = zip_with(left, right, lambda a, b: a - b)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x))
