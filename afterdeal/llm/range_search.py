"""Cosine similarity range search over a shard, with the beam width tuned to a recall target."""

from collections.abc import Iterator

import numpy as np

from afterdeal.llm.forest import UnionFind
from afterdeal.llm.hnsw import SEARCH_BATCH, Hnsw, paired_dots
from afterdeal.llm.ragged import Ragged

# The search still expands nodes whose similarity is at most this far below the threshold.
_MARGIN = 0.05

_INITIAL_BEAM_WIDTH = 16
_AUDIT_QUERIES = 256
_PAIRS_PER_BLOCK = 2**20


class RangeSearch:
    """Range search over an HNSW graph. ``exact_vectors`` holds its unit vectors as float64.

    A large group of near-duplicates cannot fit in the beam. Nodes connected by high-similarity edges
    are therefore clustered, and a query that nearly matches one member is compared with all of them.
    """

    def __init__(self, graph: Hnsw, exact_vectors: np.ndarray, threshold: float):
        self._graph = graph
        self._exact = exact_vectors
        self._threshold = threshold
        node, slot = np.nonzero(graph.layers[0] >= 0)
        neighbour = graph.layers[0][node, slot]
        is_similar = (
            paired_dots(graph.vectors, node, graph.vectors, neighbour)
            >= threshold - _MARGIN
        )
        union_find = UnionFind(len(exact_vectors))
        union_find.join(node[is_similar], neighbour[is_similar])
        self._clump_of = union_find.root
        members = np.argsort(union_find.root, kind="stable")
        self._clumps = Ragged.of_owners(
            members, union_find.root[members], len(exact_vectors)
        )

    def links(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of distinct ``(query, node)`` pairs whose exact cosine meets the threshold."""
        for start in range(0, len(queries), SEARCH_BATCH):
            batch = queries[start : start + SEARCH_BATCH]
            nodes, cosines = self._graph.nearest(batch.astype(np.float32), beam_width)
            query, slot = np.nonzero(cosines >= self._threshold - _MARGIN)
            candidate_keys = np.unique(
                self._clump_of[nodes[query, slot]] << 32 | query + start
            )
            clusters, cluster_starts = np.unique(
                candidate_keys >> 32, return_index=True
            )
            matches, n_matches = [], 0
            for cluster, query_indices in zip(
                clusters, np.split(candidate_keys & 0xFFFFFFFF, cluster_starts[1:])
            ):
                for pairs in self._verify(
                    queries, query_indices, self._clumps[cluster]
                ):
                    matches = [*matches, pairs]
                    n_matches = n_matches + pairs.shape[1]
                    if n_matches >= _PAIRS_PER_BLOCK:
                        yield tuple(np.hstack(matches))
                        matches, n_matches = [], 0
            if n_matches:
                yield tuple(np.hstack(matches))

    def audited_beam(
        self, queries: np.ndarray, target_recall: float
    ) -> tuple[int, float]:
        """Double the beam width until recall against brute force reaches ``target_recall``.

        Returns the beam width and its recall. Most real queries have no matches, so the audit adds
        synthetic queries just above the threshold, where matches are hardest to find. Recall is
        macro-averaged over queries.
        """
        rng = np.random.default_rng(0)
        sample = queries[rng.permutation(len(queries))[:_AUDIT_QUERIES]]
        audit_queries = np.vstack([sample, self._probes(rng)])
        true_counts = sum(
            (
                audit_queries @ self._exact[start : start + 2048].T >= self._threshold
            ).sum(axis=1)
            for start in range(0, len(self._exact), 2048)
        )
        audit_queries, true_counts, beam_width = (
            audit_queries[true_counts > 0],
            true_counts[true_counts > 0],
            _INITIAL_BEAM_WIDTH,
        )
        while True:
            match_counts = sum(
                np.bincount(q, minlength=len(audit_queries))
                for q, _ in self.links(audit_queries, beam_width)
            )
            recall = (
                float(np.mean(match_counts / true_counts))
                if len(audit_queries)
                else 1.0
            )
            if recall >= target_recall or beam_width >= len(self._exact):
                return beam_width, recall
            beam_width *= 2

    def _verify(
        self, queries: np.ndarray, query_indices: np.ndarray, nodes: np.ndarray
    ) -> Iterator[np.ndarray]:
        chunk_size = _PAIRS_PER_BLOCK // len(query_indices)
        for start in range(0, len(nodes), chunk_size):
            chunk = nodes[start : start + chunk_size]
            row, column = np.nonzero(
                queries[query_indices] @ self._exact[chunk].T >= self._threshold
            )
            yield np.stack([query_indices[row], chunk[column]])

    def _probes(self, rng: np.random.Generator) -> np.ndarray:
        sources = self._exact[rng.integers(len(self._exact), size=_AUDIT_QUERIES)]
        orthogonal = rng.normal(size=sources.shape)
        orthogonal -= np.vecdot(orthogonal, sources)[:, None] * sources
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-30
        )
        cosine = min(1, self._threshold + 1e-6)
        return cosine * sources + np.sqrt(1 - cosine**2) * orthogonal
