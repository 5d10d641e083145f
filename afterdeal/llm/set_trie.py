"""A trie of ordered sets for similarity joins against many probe sets in a single traversal.

Each node is visited once, with all probes that may still match a set in its subtree. Their
overlaps with the current prefix are reused across the subtree. A probe is pruned as soon as its
overlap, plus the upper bound given by the remaining lengths, cannot reach the threshold.
"""

from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from afterdeal.llm.forest import UnionFind
from afterdeal.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Long edges are traversed in doubling steps so that non-matching probes are pruned early.
_INITIAL_STEP = 16


@dataclass(frozen=True)
class WeightedSets:
    """Rows of ascending ``tokens`` with their ``weights``. ``sizes`` include unshared elements."""

    tokens: Ragged
    weights: np.ndarray
    sizes: np.ndarray


@dataclass
class _Node:
    """A trie node. ``members`` share a ``depth``-token prefix; ``ended`` sets terminate here."""

    members: np.ndarray
    depth: int
    ended: np.ndarray | None = None
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A path-compressed trie of the ``stored`` rows of ``sets``."""

    def __init__(self, sets: WeightedSets, stored: np.ndarray, threshold: Fraction):
        distinct, ranks = np.unique(sets.tokens.values, return_inverse=True)
        self._tokens = Ragged(ranks, sets.tokens.offsets)
        self._n_tokens = len(distinct)
        self._weights = sets.weights
        self._sizes = sets.sizes
        self._threshold = threshold
        self._keys = self._tokens.owners << 32 | ranks
        self._weight_before = sizes_to_offsets(sets.weights)
        self._weight_to_end = self._weight_before[self._tokens.offsets[1:]]
        self._root = self._grow(stored)

    def link(self, probes: np.ndarray, union_find: UnionFind) -> None:
        """Merge each probe in ``union_find`` with every stored set meeting the Jaccard threshold.

        A probe skips any subtree whose sets are all already in its component, which avoids
        quadratic cost on large groups of near-duplicates.
        """
        indices = concat_ranges(
            self._tokens.offsets[probes], self._tokens.sizes[probes]
        )
        indices = indices[np.argsort(self._tokens.values[indices], kind="stable")]
        postings = Ragged.of_owners(
            indices, self._tokens.values[indices], self._n_tokens
        )
        stack = [(self._root, 0, probes, np.zeros(len(probes)))]
        while stack:
            node, depth, active, overlap = stack.pop()
            roots = union_find.root[node.members]
            if (roots == roots[0]).all():
                is_unlinked = union_find.root[active] != roots[0]
                active, overlap = active[is_unlinked], overlap[is_unlinked]
            step = _INITIAL_STEP
            while len(active) and depth < node.depth:
                edge = self._tokens[node.members[0]][
                    depth : min(depth + step, node.depth)
                ]
                hits = postings.take(edge).values
                gains = np.bincount(
                    self._keys[hits] >> 32, self._weights[hits], len(self._sizes)
                )
                overlap, depth, step = (
                    overlap + gains[active],
                    depth + len(edge),
                    2 * step,
                )
                is_candidate = self._may_match(node, depth, edge[-1], active, overlap)
                active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active):
                self._link_ended(node.ended, active, overlap, union_find)
                stack += [(child, depth, active, overlap) for child in node.children]

    def _grow(self, stored: np.ndarray) -> _Node:
        """Build the trie and return its root.

        Sets are sorted lexicographically, so the common prefix of a range of sets is that of its
        first and last set.
        """
        tokens, lengths = self._tokens, self._tokens.sizes
        root = _Node(
            np.array(sorted(stored, key=lambda s: tokens[s].astype(">u4").tobytes())), 0
        )
        stack = [root]
        while stack:
            node = stack.pop()
            first = tokens[node.members[0]]
            last = tokens[node.members[-1]]
            min_len = min(len(first), len(last))
            node.depth = int(
                np.append(first[:min_len] != last[:min_len], True).argmax()
            )
            has_suffix = lengths[node.members] > node.depth
            node.ended, longer = node.members[~has_suffix], node.members[has_suffix]
            if len(longer):
                splits = np.flatnonzero(
                    np.diff(tokens.values[tokens.offsets[longer] + node.depth])
                )
                node.children = [
                    _Node(members, 0) for members in np.split(longer, splits + 1)
                ]
                stack += node.children
        return root

    def _may_match(
        self,
        node: _Node,
        depth: int,
        last_token: int,
        active: np.ndarray,
        overlap: np.ndarray,
    ) -> np.ndarray:
        members = node.members
        max_remaining = self._remaining(
            members, self._tokens.offsets[members] + depth
        ).max()
        suffix_starts = np.searchsorted(
            self._keys, active << 32 | last_token, side="right"
        )
        max_overlap = overlap + np.minimum(
            self._remaining(active, suffix_starts), max_remaining
        )
        return self._is_enough(
            max_overlap, self._sizes[active] + self._sizes[members].min()
        )

    def _remaining(self, set_ids: np.ndarray, suffix_starts: np.ndarray) -> np.ndarray:
        return self._weight_to_end[set_ids] - self._weight_before[suffix_starts]

    def _is_enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union = size_sums - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _link_ended(
        self,
        ended: np.ndarray,
        active: np.ndarray,
        overlap: np.ndarray,
        union_find: UnionFind,
    ) -> None:
        for size in np.unique(self._sizes[ended]):
            matched = active[self._is_enough(overlap, self._sizes[active] + size)]
            if len(matched):
                group = np.append(matched, ended[self._sizes[ended] == size])
                union_find.join(group, np.full_like(group, group.min()))
