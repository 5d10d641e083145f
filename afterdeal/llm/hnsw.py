"""A hierarchical navigable small-world (HNSW) index over the unit vectors of one shard.

Follows Malkov and Yashunin (2016). Inserts and searches run in batches so that they can be
vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

# Number of queries per batch. Each query uses two bytes per node to track visited nodes.
SEARCH_BATCH = 512

# A beam entry is packed into one integer, from high to low bits: distance, node id, expanded flag.
_NO_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Hnsw:
    """An HNSW index. Each layer holds adjacency lists, padded with -1, for a prefix of the nodes.

    Nodes arrive in random order, so the upper layers are random subsets. The last column of the
    base layer links all nodes in a ring, which guarantees full recall with a wide enough beam.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 16, beam: int = 48) -> "Hnsw":
        """Build an index with up to ``degree`` edges per node, or twice that in the base layer."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        max_degrees = [2 * degree] + [degree] * (len(sizes) - 1)
        layers = [
            np.full(shape, -1, np.int32)
            for shape in zip(sizes, max_degrees, strict=True)
        ]
        graph, start = cls(vectors, layers), 1
        for level in reversed(range(len(sizes))):
            while start < sizes[level]:
                end = min(sizes[level], start + SEARCH_BATCH, 2 * start + degree)
                graph._insert(np.arange(start, end), level, degree, beam)
                start = end
        ring = np.roll(np.arange(len(vectors), dtype=np.int32), -1)
        return cls(vectors, [np.column_stack([layers[0], ring]), *layers[1:]])

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per query, padded with -1, and their cosines."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for level in range(len(self.layers) - 1, 0, -1):
            entry_points, _ = self._search_layer(level, queries, entry_points, 1)
        return self._search_layer(0, queries, entry_points, beam)

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search until the ``beam_width`` nearest nodes have all been expanded."""
        layer = self.layers[level]
        n_expand = min(max(1, beam_width // 8), 16)
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        visited = np.zeros((len(queries), len(layer) + 1), np.int16)
        visited[:, -1] = -1
        active = np.arange(len(queries))
        nodes = entry_points
        while len(active):
            row, slot = np.nonzero(visited[active[:, None], nodes] == 0)
            query, node = active[row], nodes[row, slot]
            # A node can be reached twice in one step. Deduplicate by keeping the write that wins.
            visited[query, node] = slot + 1
            mask = visited[query, node] == slot + 1
            row = row[mask]
            slot = slot[mask]
            query = query[mask]
            node = node[mask]
            distance = np.maximum(
                1 - paired_dots(queries, query, self.vectors, node), 0
            )
            candidates = np.full(nodes.shape, _NO_ENTRY)
            candidates[row, slot] = (
                distance.view(np.int32).astype(np.int64) << 32 | node << 1
            )
            beam = np.sort(np.hstack([beams[active], candidates]), axis=1)[
                :, :beam_width
            ]

            unexpanded = beam & 1 == 0
            rank = np.cumsum(unexpanded, axis=1)
            row, slot = np.nonzero(unexpanded & (rank <= n_expand))
            beam[row, slot] |= 1
            beams[active] = beam
            nodes = np.full((len(active), n_expand, layer.shape[1]), -1, np.int32)
            nodes[row, rank[row, slot] - 1] = layer[
                beam[row, slot].astype(np.int32) >> 1
            ]
            unfinished = rank[:, -1] > 0
            active, nodes = (
                active[unfinished],
                nodes.reshape(len(active), -1)[unfinished],
            )
        nodes = beams.astype(np.int32) >> 1
        distances = (beams >> 32).astype(np.int32).view(np.float32)
        return nodes, np.where(nodes >= 0, 1 - distances, -np.inf)

    def _insert(
        self, new_nodes: np.ndarray, max_level: int, degree: int, beam: int
    ) -> None:
        """Insert nodes up to ``max_level``, linking them to existing nodes and to each other."""
        queries = self.vectors[new_nodes]
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        pairwise = queries @ queries.T
        np.fill_diagonal(pairwise, -np.inf)
        for level in reversed(range(len(self.layers))):
            beam_width = 1 if level > max_level else beam
            entry_points, cosines = self._search_layer(
                level, queries, entry_points, beam_width
            )
            if level <= max_level:
                candidates = np.hstack(
                    [entry_points, np.tile(new_nodes, (len(new_nodes), 1))]
                )
                selected = self._diverse(
                    candidates, np.hstack([cosines, pairwise]), beam, degree
                )
                self.layers[level][new_nodes, : selected.shape[1]] = selected
                self._link_back(self.layers[level], new_nodes, selected)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, pruning adjacency lists over the maximum degree."""
        row, slot = np.nonzero(neighbours >= 0)
        source = new_nodes[row]
        target = neighbours[row, slot]
        is_new_edge = (layer[target] != source[:, None]).all(axis=1)
        order = np.argsort(target[is_new_edge], kind="stable")
        source = source[is_new_edge][order]
        target = target[is_new_edge][order]
        targets, start, row = np.unique(target, return_index=True, return_inverse=True)
        degree = layer.shape[1]
        slot = (layer[targets] >= 0).sum(axis=1)[row] + np.arange(len(row)) - start[row]
        adj = np.full(
            (len(targets), max(degree, slot.max(initial=0)) + 1), -1, np.int32
        )
        adj[:, :degree] = layer[targets]
        adj[row, slot] = source
        layer[targets] = adj[:, :degree]

        needs_pruning = adj[:, degree] >= 0
        targets = targets[needs_pruning]
        adj = adj[needs_pruning]
        row, slot = np.nonzero(adj >= 0)
        cosines = np.full(adj.shape, -np.inf, np.float32)
        cosines[row, slot] = paired_dots(
            self.vectors, targets[row], self.vectors, adj[row, slot]
        )
        for start in range(0, len(targets), SEARCH_BATCH):
            chunk = slice(start, start + SEARCH_BATCH)
            layer[targets[chunk]] = self._diverse(
                adj[chunk], cosines[chunk], degree + degree // 2, degree
            )

    def _diverse(
        self,
        candidates: np.ndarray,
        cosines: np.ndarray,
        max_candidates: int,
        max_neighbours: int,
    ) -> np.ndarray:
        """Select, nearest first, candidates closer to the node than to any selected neighbour."""
        order = np.argsort(-cosines, axis=1)[:, :max_candidates]
        candidates, cosines = (
            np.take_along_axis(a, order, axis=1) for a in (candidates, cosines)
        )
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.swapaxes(1, 2) > cosines[:, None, :]
        selected = np.isfinite(cosines)
        for i in range(selected.shape[1] - 1):
            selected[:, i + 1 :] &= ~(dominates[:, i, i + 1 :] & selected[:, i, None])
        order = np.argsort(~selected, axis=1, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(np.where(selected, candidates, -1), order, axis=1)


def paired_dots(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute ``left[i[k]] @ right[j[k]]`` for each ``k``, in chunks that fit in the CPU cache."""
    dots = np.empty(len(i), left.dtype)
    chunk_size = max(1, 2**16 // left.shape[1])
    for start in range(0, len(i), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.vecdot(
            left.take(i[chunk], axis=0), right.take(j[chunk], axis=0), out=dots[chunk]
        )
    return dots
