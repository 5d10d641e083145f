"""Task-local union-find, used to emit spanning edges instead of all matching pairs."""

import numpy as np


class UnionFind:
    """A disjoint-set forest where ``root`` always maps each node to the smallest in its set."""

    def __init__(self, n_nodes: int):
        self.root = np.arange(n_nodes)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (disjoint := self.root[left] != self.root[right]).any():
            left = self.root[left[disjoint]]
            right = self.root[right[disjoint]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(self.root, grandparents := self.root[self.root]):
                self.root = grandparents
