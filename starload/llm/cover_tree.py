"""Task-local cover trees over unit vectors, with a dual-tree traversal that finds all pairs within a distance.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). A node's children cover its
points at half its scale (covering), the centres of its internal children are further apart than that (separation),
and one child keeps the node's centre (nesting).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from starload.llm.links import Pairs

# Distances are computed from inner products, so those near zero can have a rounding error of about 1e-8.
ROUNDING_TOLERANCE = 1e-6

_DIAMETER = 2.0
# Expanding a node costs more than comparing a few points, so smaller groups are attached to the parent as leaves.
_MIN_GROUP_SIZE = 6


class CoverTree:
    """A cover tree with integer node ids: one leaf per point, followed by the internal nodes.

    ``radii`` holds the distance from each node's centre to its farthest point. Scales are halved down to
    ``finest``, below which a node's children are its points.
    """

    def __init__(self, points: np.ndarray, finest: float) -> None:
        self.points, self.root = points, len(points)
        self.children: dict[int, np.ndarray] = {}
        centres = [*range(len(points)), 0]
        radii = [0.0] * len(points) + [_DIAMETER]
        stack = [(self.root, np.arange(len(points)), _DIAMETER)]
        while stack:
            node, members, scale = stack.pop()
            radii[node] = cosine_to_distance(
                (points[members] @ points[members[0]]).min()
            )
            while scale >= radii[node] and scale >= finest:
                scale /= 2
            leaves, groups = (
                self._cover(members, scale) if scale >= finest else (members, [])
            )
            internal_nodes = np.arange(len(groups)) + len(centres)
            self.children[node] = np.concatenate([leaves, internal_nodes])
            centres += [group[0] for group in groups]
            radii += [scale] * len(groups)
            stack += [
                (child, group, scale)
                for child, group in zip(internal_nodes, groups, strict=True)
            ]
        self.centres = points[centres]
        self.radii = np.array(radii)

    def _cover(
        self, members: np.ndarray, scale: float
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Cover ``members`` greedily and return the leaf points and the child groups, each with its centre first."""
        points = self.points[members]
        adjacency = points @ points.T >= distance_to_cosine(scale)
        np.fill_diagonal(adjacency, False)
        uncovered = np.ones(len(members), bool)
        groups = []
        for centre in np.flatnonzero(
            adjacency.sum(axis=1, dtype=np.int32) + 1 >= _MIN_GROUP_SIZE
        ):
            if (
                uncovered[centre]
                and len(covered := np.flatnonzero(adjacency[centre] & uncovered)) + 1
                >= _MIN_GROUP_SIZE
            ):
                group = np.append(centre, covered)
                uncovered[group] = False
                groups.append(members[group])
        return members[uncovered], groups


def cosine_to_distance(cosine: float) -> float:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return float(np.sqrt(max(2 - 2 * cosine, 0)))


def distance_to_cosine(distance: float | np.ndarray) -> float | np.ndarray:
    return 1 - distance * distance / 2


def find_pairs_within_distance(
    left: CoverTree, right: CoverTree, distance: float
) -> Iterator[Pairs]:
    """Yield each (left, right) pair of points within ``distance`` plus the rounding tolerance exactly once.

    A pair of nodes is pruned when their centres are further apart than that threshold plus both covering radii.
    """
    stack = [(np.array([left.root]), np.array([right.root]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        cosines = left.centres[left_nodes] @ right.centres[right_nodes].T
        search_radii = distance + ROUNDING_TOLERANCE + left.radii[left_nodes, None]
        in_range = cosines >= distance_to_cosine(search_radii)
        left_internal = np.flatnonzero(left_nodes >= left.root)
        right_internal = np.flatnonzero(right_nodes >= right.root)
        in_range[:, right_internal] = cosines[:, right_internal] >= distance_to_cosine(
            search_radii + right.radii[right_nodes[right_internal]]
        )
        for row in left_internal[in_range[left_internal].any(axis=1)]:
            stack.append((left.children[left_nodes[row]], right_nodes[in_range[row]]))
        in_range[left_internal] = False
        for column in right_internal[in_range[:, right_internal].any(axis=0)]:
            stack.append(
                (left_nodes[in_range[:, column]], right.children[right_nodes[column]])
            )
        in_range[:, right_internal] = False
        rows, columns = np.divmod(np.flatnonzero(in_range), len(right_nodes))
        if len(rows):
            yield left_nodes[rows], right_nodes[columns]
