"""A ball tree over sparse vectors of integers, for the rows with the largest inner products."""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np

LEAF = 64
#: How often a cut through a ball is adjusted.
TURNS = 4


class Rows:
    """Sparse rows: row i has ``values[cut[i]:cut[i + 1]]`` in the columns ``columns[cut[i]:cut[i + 1]]``, and an id."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.ids, self.cut = ids, np.concatenate([[0], np.cumsum(sizes)])
        self.columns, self.values = columns, values

    def __len__(self) -> int:
        return len(self.ids)

    def taken(self, order: np.ndarray) -> Rows:
        sizes = np.diff(self.cut)[order]
        at = np.repeat(self.cut[order] - np.concatenate([[0], np.cumsum(sizes)])[:-1], sizes) + np.arange(sizes.sum())
        return Rows(self.ids[order], sizes, self.columns[at], self.values[at])

    def dot(self, weights: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
        """Inner products of the rows from ``start`` to ``end`` with a full vector; exact if both are integers."""
        end = len(self) if end is None else end
        first, last = self.cut[start], self.cut[end]
        sums = np.concatenate([np.zeros(1, weights.dtype), np.cumsum(self.values[first:last] * weights[self.columns[first:last]])])
        return sums[self.cut[start + 1 : end + 1] - first] - sums[self.cut[start:end] - first]


class BallTree:
    """Balls around rows that lie together. Node i has the rows from ``start[i]`` to ``end[i]``, and two halves or none."""

    def __init__(self, rows: Rows, width: int):
        self.start, self.end, self.halves, centres, radii = [], [], [], [], []
        norms = rows.taken(np.arange(len(rows)))
        norms.values = norms.values.astype(float) ** 2
        norms = norms.dot(np.ones(width))
        order, todo = np.arange(len(rows)), [(0, len(rows), None, 0)]
        while todo:
            start, end, above, side = todo.pop()
            node, held = len(self.start), rows.taken(order[start:end])
            if above is not None:
                self.halves[above][side] = node
            centre = np.bincount(held.columns, held.values, width) / len(held)
            size = norms[order[start:end]] + centre @ centre
            # Rounding may make a distance too small; the margin is far above any such error.
            away = np.sqrt(np.maximum(size - 2 * held.dot(centre), 0) + 1e-9 * size)
            self.start.append(start), self.end.append(end), self.halves.append([None, None]), centres.append(centre), radii.append(away.max())
            if end - start > LEAF:
                # Equal halves along a line, which then turns to where the halves differ most.
                middle, axis = (end - start) // 2, np.zeros(width)
                far = held.taken(np.array([np.argmax(away)]))
                axis[far.columns] = far.values
                for _ in range(TURNS):
                    halves = np.argsort(held.dot(axis), kind="stable")
                    low = held.taken(halves[:middle])
                    low = np.bincount(low.columns, low.values, width)
                    axis = (centre * len(held) - low) / (len(held) - middle) - low / middle
                order[start:end] = order[start:end][halves]
                middle += start
                todo += [(start, middle, node, 0), (middle, end, node, 1)]
        self.rows, self.centres, self.radii = rows.taken(order), np.array(centres), np.array(radii)

    def search(self, columns: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Add the rows with the largest inner products to ``best``, a heap of at most ``k`` pairs of score and negated id.

        A ball is left out only if its bound is below the k-th score, so of equal scores the smallest ids stay.
        """
        bounds = self.centres[:, columns] @ weights.astype(float) + np.linalg.norm(weights.astype(float)) * self.radii
        bounds = bounds * (1 + 1e-9) + 1
        full = np.zeros(self.centres.shape[1], np.int64)
        full[columns] = weights
        todo = [(-bounds[0], 0)]
        while todo:
            bound, node = heappop(todo)
            least = best[0][0] if len(best) == k else 1
            if -bound < least:
                return
            if self.halves[node][0] is not None:
                for half in self.halves[node]:
                    if bounds[half] >= least:
                        heappush(todo, (-bounds[half], half))
                continue
            scores = self.rows.dot(full, self.start[node], self.end[node])
            for i in np.flatnonzero(scores >= least):
                found = int(scores[i]), -int(self.rows.ids[self.start[node] + i])
                if len(best) < k:
                    heappush(best, found)
                elif found > best[0]:
                    heapreplace(best, found)
