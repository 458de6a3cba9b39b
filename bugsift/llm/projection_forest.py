"""A random-projection forest over one task's vectors, searched with a single priority queue."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bugsift.llm.support.vectors import normalize_rows

# A margin below this fraction of a point's norm is rounding error, so the point counts as on the hyperplane.
HYPERPLANE_TOLERANCE = 1e-12


class LeafVisit(NamedTuple):
    """A visited leaf: its index within its tree, its point indices, and whether it may contain the query."""

    leaf: int
    members: np.ndarray
    may_hold_query: bool


class ProjectionForest:
    """Balanced trees in which each node splits its points at their median projection onto a random direction.

    The direction is the difference of two of the node's points, so it tends to follow the data's variance.
    Nodes use 1-based binary heap indexing, and a tree's leaves are equal slices of its ``order``.
    """

    def __init__(self, points: np.ndarray, trees: int, leaf_rows: int, seed: int):
        n_points, dimensions = points.shape
        self.points = points
        self.leaves = 1 << max(0, math.ceil(math.log2(n_points / max(leaf_rows, 2))))
        self.bounds = (np.arange(self.leaves + 1) * n_points // self.leaves).tolist()
        self.order = np.tile(np.arange(n_points), (trees, 1))
        self.planes = np.zeros((trees, self.leaves, dimensions + 1))
        rng = np.random.default_rng(seed)
        for tree in range(trees):
            for node in range(1, self.leaves):
                self._split(tree, node, rng)

    def _split(self, tree: int, node: int, rng: np.random.Generator) -> None:
        span = self.leaves >> (node.bit_length() - 1)
        start, middle, end = (
            self.bounds[node * span - self.leaves + offset]
            for offset in (0, span // 2, span)
        )
        members = self.order[tree, start:end]
        points = self.points[members]
        point_a, point_b = points[rng.integers(len(members), size=2)]
        direction = normalize_rows(
            (
                point_a - point_b
                if (point_a != point_b).any()
                else rng.normal(size=len(point_a))
            )[None]
        )[0]
        projections = points @ direction
        split_order = np.argpartition(projections, [middle - start - 1, middle - start])
        self.planes[tree, node] = (
            *direction,
            -projections[split_order[middle - start - 1 : middle - start + 1]].mean(),
        )
        members[:] = members[split_order]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf index in the first tree. The points need not be in the forest."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.leaves.bit_length() - 1):
            planes = self.planes[0, nodes]
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", planes[:, :-1], points) + planes[:, -1] > 0
            )
        return nodes - self.leaves

    def _leaves_by_promise(self, query: np.ndarray) -> Iterator[LeafVisit]:
        """Yield the leaves of all trees best-first, by the sum of squared margins crossed to reach them."""
        augmented_query = np.append(query, 1.0)
        cost_tolerance = HYPERPLANE_TOLERANCE**2 * query.dot(query)
        queue = [(0.0, tree, 1) for tree in range(len(self.order))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            planes = self.planes[tree]
            while node < self.leaves:
                margin = float(planes[node].dot(augmented_query))
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - self.leaves
            yield LeafVisit(
                leaf,
                self.order[tree, self.bounds[leaf] : self.bounds[leaf + 1]],
                cost <= cost_tolerance,
            )

    def leaves_near(self, query: np.ndarray, leaves: int) -> list[int]:
        """Return the indices of the lowest-cost ``leaves``, plus any others that may hold a duplicate of the query."""
        leaf_indices = []
        for visit in self._leaves_by_promise(query):
            if len(leaf_indices) >= leaves and not visit.may_hold_query:
                break
            leaf_indices.append(visit.leaf)
        return leaf_indices

    def candidates(self, query: np.ndarray, leaves: int, least: int) -> np.ndarray:
        """Return the indices of the points in the lowest-cost ``leaves``, in ascending order.

        The search continues until it has ``least`` points and has visited every leaf that may hold a
        duplicate of the query.
        """
        seen = np.zeros(len(self.points), bool)
        for n_visited, visit in enumerate(self._leaves_by_promise(query)):
            if (
                n_visited >= leaves
                and not visit.may_hold_query
                and np.count_nonzero(seen) >= least
            ):
                break
            seen[visit.members] = True
        return np.flatnonzero(seen)

    def leaves_until_found(self, query: np.ndarray, targets: np.ndarray) -> list[int]:
        """Return the number of leaves probed to find each target point, in the order they are found."""
        missing = np.zeros(len(self.points), bool)
        probe_counts = []
        missing[targets] = True
        for n_visited, visit in enumerate(self._leaves_by_promise(query), 1):
            probe_counts += [n_visited] * np.count_nonzero(missing[visit.members])
            missing[visit.members] = False
            if len(probe_counts) == len(targets):
                break
        return probe_counts
