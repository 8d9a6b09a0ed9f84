"""A small causal self-attention model over classes of subwords, in numpy.

Every token attends to the tokens before it and to itself. The value of a token
is a distribution of what follows it, so the attended mixture is a distribution
too, and the probability of the next token needs no sum over all classes. That
keeps scoring cheap enough for a whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

CLASSES, WIDTH = 1024, 16
#: A window holds twice as many tokens as it scores; the first half is context only.
SCORED = 16
SPAN = 2 * SCORED
END = 0
#: What follows a class counts as if this many more had followed it as they do overall.
PRIOR = 20
#: Stands before the first token of a text; nothing attends to it.
NOTHING = CLASSES


def count_following(sequences: list[np.ndarray]) -> np.ndarray:
    """How often a class stands right after another, and how often further on within a window: two flat tables."""
    gap = np.full(SPAN, NOTHING)
    stream = np.concatenate([part for s in sequences for part in ([END], s, [END], gap)]).astype(np.int64)
    side = CLASSES + 1
    counts = np.zeros((2, side * side), np.int64)
    for ahead in range(1, SPAN):
        counts[int(ahead > 1)] += np.bincount(stream[:-ahead] * side + stream[ahead:], minlength=side * side)
    return counts.reshape(2, side, side)[:, :CLASSES, :CLASSES].reshape(2, -1)


class AttentionModel:
    """``following[0]`` is the distribution right after a class, ``following[1]`` that of the further text."""

    def __init__(self, counts: np.ndarray, seed: int = 11):
        """``counts`` are those of ``count_following`` over the whole corpus."""
        rng = np.random.default_rng(seed)
        self.query, self.key = (rng.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(2))
        self.distance = np.zeros(SPAN, np.float32)
        self.itself = np.full(CLASSES, 2.0, np.float32)
        counts = counts.reshape(2, CLASSES, CLASSES)
        overall = counts[0].sum(0) + 0.5
        overall /= overall.sum()
        self.following = ((counts + PRIOR * overall) / (counts.sum(2, keepdims=True) + PRIOR)).astype(np.float32)

    def learn(self, groups: Iterable[list[np.ndarray]], steps: int = 500, batch: int = 64, rate: float = 0.02, seed: int = 11) -> tuple[np.ndarray, int]:
        """Learn by Adam where to attend: the weights as one flat array, for ``attend``, and the number of tokens predicted.

        Every token of every group of texts is predicted; those of the first group
        several times if they are too few for ``steps``.
        """
        rng = np.random.default_rng(seed)
        weights = [w.copy() for w in self._weights()]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        near = np.arange(SPAN)[SCORED:, None] - np.arange(SPAN)[None]
        own = near == 0
        step = learned = 0
        for sequences in groups:
            stream = np.concatenate([np.full(SCORED, END)] + [part for s in sequences for part in ([END], s)] + [np.full(SPAN, END)]).astype(np.int64)
            learned += sum(len(s) + 1 for s in sequences)
            starts = np.arange(0, len(stream) - SPAN, SCORED)
            times = 1 if step else -(-steps * batch // len(starts))
            order = np.concatenate([rng.permutation(starts) for _ in range(times)])
            for first in range(0, len(order), batch):
                step += 1
                rows = stream[order[first : first + batch, None] + np.arange(SPAN + 1)]
                self._descend(rows, weights, moments, near, own, step, rate)
        return np.concatenate([w.ravel() for w in weights]), learned

    def _descend(self, rows: np.ndarray, weights: list, moments: list, near: np.ndarray, own: np.ndarray, step: int, rate: float) -> None:
        """One step of Adam on windows of tokens."""
        query, key, distance, itself = weights
        x, asked, y = rows[:, :-1], rows[:, SCORED:-1], rows[:, SCORED + 1 :]
        scores = query[asked] @ key[x].transpose(0, 2, 1) + distance[np.abs(near)]
        scores[:, own] = itself[asked]
        scores[:, near < 0] = -1e9
        shares = np.exp(scores - scores.max(2, keepdims=True))
        shares /= shares.sum(2, keepdims=True)
        chance = self.following[own.astype(int)[None] ^ 1, x[:, None], y[:, :, None]]
        found = (shares * chance).sum(2, keepdims=True)
        error = shares * (1 - chance / found) / y.size
        grads = [np.zeros_like(w) for w in weights]
        np.add.at(grads[3], asked.ravel(), error[:, own].ravel())
        error[:, own] = 0
        np.add.at(grads[0], asked.ravel(), (error @ key[x]).reshape(-1, WIDTH))
        np.add.at(grads[1], x.ravel(), (error.transpose(0, 2, 1) @ query[asked]).reshape(-1, WIDTH))
        grads[2] += np.bincount(np.abs(near).ravel(), error.sum(0).ravel(), SPAN).astype(np.float32)
        for w, g, (m, s) in zip(weights, grads, moments):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)

    def _weights(self) -> list[np.ndarray]:
        return [self.query, self.key, self.distance, self.itself]

    def attend(self, flat: np.ndarray) -> None:
        """Take over learned weights."""
        ends = np.cumsum([w.size for w in self._weights()])[:-1]
        self.query, self.key, self.distance, self.itself = (
            part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(flat, ends), self._weights()))

    def tables(self) -> tuple[np.ndarray, ...]:
        """For scoring: attention by class pair (none to NOTHING) and by distance, and the two distributions, as flat tables."""
        pairs = np.zeros((CLASSES, CLASSES + 1), np.float32)
        np.exp(np.clip(self.query @ self.key.T, -30, 30), out=pairs[:, :CLASSES])
        near = np.arange(SPAN)[SCORED:, None] - np.arange(SPAN)[None]
        place = np.where(near > 0, np.exp(self.distance[np.abs(near)]), 0).astype(np.float32)
        further = np.zeros((CLASSES, CLASSES + 1), np.float32)
        further[:, :CLASSES] = self.following[1].T  # By what follows, so that a row serves one target.
        return pairs.ravel(), place, np.exp(self.itself), self.following[0].ravel(), further.ravel()

    @staticmethod
    def log_probabilities(sequences: list[np.ndarray], tables: tuple[np.ndarray, ...], windows: int = 256) -> np.ndarray:
        """The log10 probability of each class sequence, its end included; each token is scored in one window."""
        pairs, place, itself, next_after, further = tables
        lengths = np.array([len(s) + 1 for s in sequences])
        blocks = -(-lengths // SCORED)
        # Texts lie one after the other, each behind a half window of nothing.
        starts = np.concatenate([[0], np.cumsum((blocks + 1) * SCORED)])
        x = np.full(starts[-1], NOTHING, np.int32)
        y = np.full(starts[-1], END, np.int32)
        real = np.zeros(starts[-1], bool)
        for s, n, at in zip(sequences, lengths.tolist(), (starts[:-1] + SCORED).tolist()):
            x[at], x[at + 1 : at + n] = END, s
            y[at : at + n - 1] = s
            real[at : at + n] = True
        halves = x.reshape(-1, SCORED)
        scored = np.flatnonzero(halves[:, 0] != NOTHING)
        sums = np.empty(len(scored))
        for i in range(0, len(scored), windows):
            rows = scored[i : i + windows]
            seen = np.hstack([halves[rows - 1], halves[rows]])[:, None]
            goal = y.reshape(-1, SCORED)[rows]
            asked = np.minimum(halves[rows], CLASSES - 1)
            weight = pairs.take(asked[:, :, None] * (CLASSES + 1) + seen)
            weight *= place
            alone = itself.take(asked)
            total = weight.sum(2) + alone
            weight *= further.take(goal[:, :, None] * (CLASSES + 1) + seen)
            found = (weight.sum(2) + alone * next_after.take(asked * CLASSES + goal)) / total
            sums[i : i + windows] = np.where(real.reshape(-1, SCORED)[rows], np.log10(found), 0).sum(1)
        return np.bincount(np.repeat(np.arange(len(sequences)), blocks), sums, len(sequences))
