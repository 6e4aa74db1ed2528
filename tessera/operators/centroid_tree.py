"""Finding the nearest of many centroids for a batch of points, inside a task.

Few centroids are simply compared with every point. Many are kept in a k-d tree: each node
halves its centroids at the median of their wider side and knows their bounding box. All
points of a batch go down together, each into its nearer half first, and leave out every
node whose box is farther away than the best centroid they have found.
"""

from __future__ import annotations

import numpy as np

#: Most centroids in a leaf of the tree; as many or fewer in all need no tree.
LEAF = 64
#: Points compared with a leaf at once.
BATCH = 1 << 16


class CentroidTree:
    """Centroids in ascending order of their ids; of equally near ones the first is found."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.xy = np.stack([x, y], axis=1)
        self.root = self._node(np.arange(len(x)))

    def _node(self, members: np.ndarray) -> tuple:
        inside = self.xy[members]
        low, high = inside.min(axis=0), inside.max(axis=0)
        if len(members) <= LEAF or (low == high).all():
            return low, high, members, None
        axis = int(np.argmax(high - low))
        # Ascending members keep their order in both halves.
        order = np.argpartition(inside[:, axis], len(members) // 2)
        halves = [np.sort(members[half]) for half in (order[:len(members) // 2], order[len(members) // 2:])]
        return low, high, None, [self._node(half) for half in halves]

    @staticmethod
    def _length(gap: np.ndarray) -> np.ndarray:
        return np.sqrt(gap[..., 0] * gap[..., 0] + gap[..., 1] * gap[..., 1])

    def _away(self, node: tuple, points: np.ndarray) -> np.ndarray:
        return self._length(np.maximum(np.maximum(node[0] - points, points - node[1]), 0.0))

    def nearest(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(centroid, distance)`` of every point, the centroid by its place in the given order."""
        points = np.stack([x, y], axis=1)
        best, found = np.full(len(x), np.inf), np.full(len(x), len(self.xy))

        def visit(node: tuple, rows: np.ndarray) -> None:
            rows = rows[self._away(node, points[rows]) <= best[rows]]
            if len(rows) == 0:
                return
            _, _, members, halves = node
            if halves:
                left, right = halves
                first = self._away(left, points[rows]) <= self._away(right, points[rows])
                for half, wanted in ((left, first), (right, ~first), (right, first), (left, ~first)):
                    visit(half, rows[wanted])
                return
            if len(members) > LEAF:  # Centroids at one place, of which only the first is ever found.
                members = members[:1]
            for start in range(0, len(rows), BATCH):
                some = rows[start:start + BATCH]
                away = self._length(points[some, None] - self.xy[members])
                at = away.argmin(axis=1)
                away, centroid = away[np.arange(len(some)), at], members[at]
                better = (away < best[some]) | ((away == best[some]) & (centroid < found[some]))
                best[some[better]], found[some[better]] = away[better], centroid[better]

        visit(self.root, np.arange(len(x)))
        return found, best
