"""A double-array trie over sequences of word hashes, walked from many text positions at once."""

from __future__ import annotations

import numpy as np

DIGIT = 4  # Bits per step: a node has at most 16 children, so nodes pack tightly.


class Trie:
    """Numbers equally long sequences of words, given as rows of 64-bit word hashes.

    Every word of the trie has a rank, whose digits are the steps of a walk. The
    child of a node in slot ``s`` for digit ``d`` is slot ``base[s] + d`` if
    ``owner`` names ``s`` there. A walk ends at the slot whose ``number`` is the row.
    """

    def __init__(self, rows: np.ndarray):
        self.words = np.unique(rows)
        ranks = np.searchsorted(self.words, rows)
        self.shifts = range(max(1, -(-len(self.words).bit_length() // DIGIT)) * DIGIT - DIGIT, -1, -DIGIT)
        # The plain trie first: one edge (parent, digit) for every node but the root.
        node, nodes = np.zeros(len(rows), np.int64), 1
        parents, digits = [], []
        for word in ranks.T:
            for shift in self.shifts:
                edges, met = np.unique((node << DIGIT) + (word >> shift & 15), return_inverse=True)
                parents.append(edges >> DIGIT)
                digits.append(edges & 15)
                node, nodes = nodes + met, nodes + len(edges)
        parent, digit = np.concatenate(parents), np.concatenate(digits)
        bases = _placed(parent, digit, nodes)
        slot = np.append(0, bases[parent] + digit)
        size = int(slot.max()) + 17
        self.base, self.owner, self.number = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[slot] = bases
        self.owner[slot[1:]] = slot[parent]
        self.number[slot[node]] = np.arange(len(rows))

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """The rank of every word, -1 for words that the trie doesn't hold."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == words, at, -1)

    def walk(self, slots: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The slot that each position reaches from its slot by one more word; -1 where there is none."""
        at = np.flatnonzero((slots >= 0) & (ranks >= 0))
        slot, rank = slots[at], ranks[at]
        for shift in self.shifts:
            reached = self.base[slot] + (rank >> shift & 15)
            held = self.owner[reached] == slot
            at, slot, rank = at[held], reached[held], rank[held]
        out = np.full(len(slots), -1, np.int64)
        out[at] = slot
        return out


def _placed(parent: np.ndarray, digit: np.ndarray, nodes: int) -> np.ndarray:
    """A base for every node so that no two edges share a slot; edges are sorted by parent."""
    inner, first, count = np.unique(parent, return_index=True, return_counts=True)
    bases = np.zeros(nodes, np.int64)
    size = 2 * len(parent) + 16
    taken = np.zeros(size + 16, bool)
    taken[0] = True  # The root's own slot.
    claim = np.empty(size + 16, np.int64)
    draw = np.random.default_rng(1)
    for children in range(16, 0, -1):  # Large nodes while there is room.
        waiting = np.flatnonzero(count == children)
        while len(waiting):
            tried = draw.integers(0, size, len(waiting))
            slots = tried[:, None] + digit[first[waiting][:, None] + np.arange(children)]
            claim[slots] = np.arange(len(waiting))[:, None]
            good = (~taken[slots] & (claim[slots] == np.arange(len(waiting))[:, None])).all(1)
            taken[slots[good]] = True
            bases[inner[waiting[good]]] = tried[good]
            waiting = waiting[~good]
    return bases
