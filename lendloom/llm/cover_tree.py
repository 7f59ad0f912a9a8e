"""Cover trees on the unit sphere, with a dual-tree traversal to find all similar pairs.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013). The metric is chord distance, which ranks pairs the
same way as cosine similarity and satisfies the triangle inequality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Added to every bound so that rounding error in near-zero distances cannot prune a true match.
DISTANCE_TOLERANCE = 1e-6

# Limits tree size so that the traversal's matrix of node pairs fits in the CPU cache.
MAX_TREE_POINTS = 512


@dataclass(frozen=True)
class TreeLevel:
    """One tree level: each node's centre point, parent node and distance to its farthest point."""

    centers: np.ndarray
    parents: np.ndarray
    radii: np.ndarray


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """A tree of nested levels with covering radii of 1, 1/2, 1/4 and so on.

    A centre remains a centre at all lower levels, and siblings are separated by more than their
    level's radius. Once the radius drops below ``finest``, a leaf level holds one node per point.
    """

    def __init__(self, vectors: np.ndarray, finest: float) -> None:
        self.vectors = _rescale_vectors(vectors)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.levels: list[TreeLevel] = []

        point_ids = np.arange(len(vectors))
        unit_vectors = self.vectors / np.sqrt(self.squares)[:, None]
        node_ids = np.zeros(len(point_ids), np.int64)
        radius = 1.0
        while radius >= finest:
            assignments = _assign_cover_centers(unit_vectors, node_ids, radius)
            centers, child_ids = np.unique(assignments, return_inverse=True)
            radii = np.zeros(len(centers))
            np.maximum.at(
                radii,
                child_ids,
                np.linalg.norm(unit_vectors - unit_vectors[assignments], axis=1),
            )
            self.levels.append(TreeLevel(centers, node_ids[centers], radii))
            node_ids, radius = child_ids, radius / 2
        self.levels.append(TreeLevel(point_ids, node_ids, np.zeros(len(point_ids))))

    def cosines(
        self, point_ids: np.ndarray, other: "CoverTree", other_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity matrix between selected points of two trees."""
        norm_products = np.sqrt(
            np.outer(self.squares[point_ids], other.squares[other_ids])
        )
        return self.vectors[point_ids] @ other.vectors[other_ids].T / norm_products


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, ...]:
    """Find all (left, right) point pairs with a cosine similarity of at least ``threshold``.

    Both trees are traversed level by level. A node pair is pruned, along with its descendants, when
    the distance between its centres minus both covering radii is too large to allow a match.
    """
    left_nodes = right_nodes = np.zeros(1, np.int64)
    is_candidate = np.ones((1, 1), bool)
    for left_level, right_level in zip(left.levels, right.levels, strict=True):
        left_nodes, parent_rows = _get_children(
            left_level, left_nodes, is_candidate.any(axis=1)
        )
        right_nodes, parent_cols = _get_children(
            right_level, right_nodes, is_candidate.any(axis=0)
        )
        cosines = left.cosines(
            left_level.centers[left_nodes], right, right_level.centers[right_nodes]
        )
        max_distance = (
            left_level.radii[left_nodes]
            + cosine_to_distance(threshold)
            + DISTANCE_TOLERANCE
        )[:, None] + right_level.radii[right_nodes]
        is_candidate = is_candidate[parent_rows][:, parent_cols] & (
            cosines >= 1 - max_distance**2 / 2
        )
    left_idx, right_idx = np.nonzero(is_candidate & (cosines >= threshold))
    return left_nodes[left_idx], right_nodes[right_idx]


def split_into_blocks(
    vectors: np.ndarray, point_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Bisect ``point_ids`` along an approximate diameter until each block fits in one tree."""
    if len(point_ids) > MAX_TREE_POINTS:
        unit_vectors = _rescale_vectors(vectors[point_ids])
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1)[:, None]
        pivot = unit_vectors[np.argmin(unit_vectors @ unit_vectors[0])]
        split_axis = pivot - unit_vectors[np.argmin(unit_vectors @ pivot)]
        for half in np.array_split(point_ids[np.argsort(unit_vectors @ split_axis)], 2):
            yield from split_into_blocks(vectors, half)
    elif len(point_ids):
        yield point_ids


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _assign_cover_centers(
    unit_vectors: np.ndarray, node_ids: np.ndarray, radius: float
) -> np.ndarray:
    """Greedily cover each node's points with balls of ``radius`` and return each point's centre."""
    assignments = np.arange(len(unit_vectors))
    for node in np.flatnonzero(np.bincount(node_ids) > 1):
        members = np.flatnonzero(node_ids == node)
        within_radius = (
            unit_vectors[members] @ unit_vectors[members].T >= 1 - radius**2 / 2
        )
        uncovered = within_radius.sum(axis=1) > 1
        for center in np.flatnonzero(uncovered):
            if uncovered[center]:
                assignments[members[within_radius[center] & uncovered]] = members[
                    center
                ]
                uncovered &= ~within_radius[center]
    return assignments


def _get_children(
    level: TreeLevel, parents: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the children of ``parents[mask]`` and each child's parent index in ``parents``.

    ``parents`` must be sorted.
    """
    children = np.flatnonzero(np.isin(level.parents, parents[mask]))
    return children, np.searchsorted(parents, level.parents[children])
