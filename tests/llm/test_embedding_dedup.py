"""Test cover trees and embedding clustering against the full cosine similarity matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from lendloom.llm import embedding_dedup, queries
from lendloom.llm.cover_tree import MAX_TREE_POINTS, CoverTree, find_similar_pairs
from lendloom.llm.embedding_dedup import cluster_embeddings
from tests.llm import brute_force
from tests.llm.made_up import to_multiset, with_conflicting_columns
from tests.support import INF, NAN

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_unit_vectors(seed: int, count: int, width: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, width))
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def compute_expected_groups(rows):
    components = brute_force.find_cosine_components(rows, 0.98)
    return to_multiset(
        (vec_id, degree, root, vec_id == root)
        for vec_id, (degree, root) in components.items()
    )


@pytest.fixture
def searched(monkeypatch) -> dict:
    """Record each cell pair passed to ``_search`` and its number of candidate vector pairs."""
    pair_counts = {}
    original_search = embedding_dedup._search

    def search_spy(points_df, pairs_df, threshold):
        cell_sizes = dict(points_df.groupBy("cell").count().collect())
        pair_counts.update(
            {
                pair: cell_sizes[pair.left] * cell_sizes[pair.right]
                for pair in pairs_df.collect()
            }
        )
        return original_search(points_df, pairs_df, threshold)

    monkeypatch.setattr(embedding_dedup, "_search", search_spy)
    return pair_counts


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_unit_vectors(0, 400, 3)
    *levels, leaves = CoverTree(points, finest=0.1).levels
    assert len(levels) == 4
    for depth, (level, child_level) in enumerate(zip(levels, [*levels[1:], leaves])):
        assert set(level.centers) <= set(child_level.centers)
        assert level.radii.max() <= 2.0**-depth
        distances = np.linalg.norm(
            points[level.centers, None] - points[level.centers], axis=2
        )
        siblings = (level.parents[:, None] == level.parents) & ~np.eye(
            len(distances), dtype=bool
        )
        assert distances[siblings].min() > 2.0**-depth


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, 0.9999), (3, 0.98), (8, 0.7), (64, -0.1)]
)
def test_dual_tree_traversal_matches_brute_force(width, threshold):
    left = generate_unit_vectors(1, 300, width)
    right = generate_unit_vectors(2, 200, width)
    actual = find_similar_pairs(
        CoverTree(7 * left, 0.05), CoverTree(right, 0.05), threshold
    )
    assert sorted(zip(*actual)) == sorted(zip(*np.nonzero(left @ right.T >= threshold)))


@pytest.mark.parametrize("n_left", [MAX_TREE_POINTS + 1, 4 * MAX_TREE_POINTS])
def test_cells_spanning_multiple_trees_count_each_edge_once(n_left):
    vectors = generate_unit_vectors(7, 4 * MAX_TREE_POINTS, 4)
    nodes = np.arange(4 * MAX_TREE_POINTS)
    on_left, weights = nodes < n_left, 1 + nodes % 3
    members = {
        "node": nodes,
        "weight": weights,
        "on_left": on_left,
        "embedding": vectors.tolist(),
    }
    actual = embedding_dedup._find_cell_edges(pa.table(members), 0.98)
    candidate_mask = (
        nodes[:, None] != nodes if on_left.all() else on_left[:, None] != on_left
    )
    degrees = (candidate_mask & (vectors @ vectors.T >= 0.98)) @ weights
    assert actual["node"].to_pylist() == nodes[degrees > 0].tolist()
    assert actual["n_links"].to_pylist() == degrees[degrees > 0].tolist()


def test_finds_cross_cell_edges_and_prunes_distant_cells(table, searched):
    vectors = generate_unit_vectors(3, 240, 3).tolist()
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(vectors + [vectors[9]] * 120)
    ]
    assert to_multiset(
        cluster_embeddings(table(rows, EMBEDDING_SCHEMA), max_cell=24)
    ) == compute_expected_groups(rows)
    n_cells = len({pair.left for pair in searched})
    assert n_cells >= 10
    assert len(searched) < 0.7 * n_cells**2 / 2


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(table, searched):
    base_vectors = generate_unit_vectors(4, 40, 8)
    near_duplicates = base_vectors[0] + 0.005 * generate_unit_vectors(5, 600, 8)
    borderline_vectors = base_vectors[0] + 0.2 * generate_unit_vectors(6, 10, 8)
    vectors = np.vstack(
        [base_vectors, near_duplicates, near_duplicates[:20], borderline_vectors]
    ).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    assert to_multiset(
        cluster_embeddings(table(rows, EMBEDDING_SCHEMA), max_cell=20)
    ) == compute_expected_groups(rows)
    assert sum(searched.values()) < len(near_duplicates) ** 2 / 4


def test_cell_radius_covers_all_points_when_original_center_is_missing(table):
    center_distance = float(np.hypot(0.2, 0.6))
    points_df = table(
        [
            (1, 1, [0.8, 0.6], "a", "a", center_distance),
            (2, 1, [0.8, -0.6], "a", "a", center_distance),
        ],
        "node long, weight long, embedding array<double>, cell string, parent string, gap double",
    )
    assert (
        embedding_dedup._compute_cell_stats(points_df, lit(False)).first().radius >= 1.2
    )


def test_handles_edge_case_rows(table):
    invalid_vectors = [None, [], [0, 0, 0], [1, None, 0], [1, NAN, 0], [INF, 0, 0]]
    singletons = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    singletons += [
        (40, [7, 1, 0], None),
        (41, [7, 1, 0], None),
        (42, [7, 1], 1),
        (43, [7, 1, 0], 2),
    ]
    # The first two vectors have a cosine similarity of exactly 0.98.
    connected = [
        (1, [7, 1, 0], 1),
        (2, [7, 0, 1], 1),
        (2, [7, 0, 1], 1),
        (None, [7, -0.1, 1.1], 1),
    ]
    scaled = [(5, [0, 1e300, 0], 1), (6, [0, 1e-300, 0], 1)]
    actual_df = cluster_embeddings(
        with_conflicting_columns(
            table(singletons + connected + scaled, EMBEDDING_SCHEMA)
        )
    )
    assert to_multiset(actual_df) == to_multiset(
        [(1, 2, 1, True), (2, 3, 1, False), (2, 3, 1, False), (None, 2, 1, False)]
        + [(5, 1, 5, True), (6, 1, 5, False)]
        + [(row[0], 0, row[0], True) for row in singletons]
    )


def test_empty_input_returns_no_rows(table):
    assert cluster_embeddings(table([], EMBEDDING_SCHEMA)).collect() == []


def test_query_matches_brute_force_on_sample_embeddings(spark, tiny_folder):
    records = pq.read_table(f"{tiny_folder}/embeddings.parquet").to_pylist()
    rows = [tuple(record.values()) for record in records]
    assert to_multiset(
        queries.embedding_near_dedup(spark, tiny_folder)
    ) == compute_expected_groups(rows)
