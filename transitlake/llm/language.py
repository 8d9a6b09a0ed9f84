"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, each keeps its
largest response, and a softmax turns those into language probabilities. The
first layer reads one-hot bytes, so a filter is a sum of table rows; the rows
of two neighbouring bytes are added up once, before any text is read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .samples import fitting_rows
from .texts import map_texts

WINDOW = 256
FILTERS = 16
WIDTHS = (2, 4)
UNKNOWN = "und"
# Upper-case ASCII letters read as lower-case, digits as one digit.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[48:58] = 48


def windows(text: str) -> np.ndarray:
    """The bytes of a whole text in rows of ``WINDOW``; the last row starts earlier so that it is full.

    A text shorter than a window is repeated up to its length.
    """
    data = _FOLD[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    if len(data) <= WINDOW:
        return np.resize(np.append(data, 32), WINDOW)[None]
    full = len(data) // WINDOW * WINDOW
    rows = data[:full].reshape(-1, WINDOW)
    return rows if full == len(data) else np.vstack([rows, data[-WINDOW:][None]])


class ByteConvNet:
    """Weights: one (width, 256, filters) table per width, then a softmax layer."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = np.zeros((FILTERS * len(WIDTHS), len(labels)), np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 7) -> None:
        """Minimise cross-entropy by Adam; only the winning position of each filter gets a gradient."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.out, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                x, y = rows[order[at : at + batch]], labels[order[at : at + batch]]
                pooled, best = [], []
                for t in self.tables:
                    r = self._responses(x, t)
                    best.append(r.argmax(1))
                    pooled.append(r.max(1))
                h = np.hstack(pooled)
                active = np.tanh(h)
                error = _softmax(active @ self.out + self.bias)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (1 - active**2)
                grads = []
                for k, t in enumerate(self.tables):
                    g = np.zeros_like(t)
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(t)):
                        np.add.at(g[j], (np.take_along_axis(x, best[k] + j, 1), np.arange(FILTERS)[None]), part)
                    grads.append(g)
                grads += [active.T @ error, error.sum(0)]
                step += 1
                for w, g, (m, v) in zip(weights, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    @staticmethod
    def _responses(x: np.ndarray, table: np.ndarray) -> np.ndarray:
        n = x.shape[1] - len(table) + 1
        return sum(table[j][x[:, j : j + n]] for j in range(len(table)))

    def pairs(self) -> list[np.ndarray]:
        """For every two bytes of a filter, the summed rows of all 65,536 byte pairs."""
        return [(t[j][:, None] + t[j + 1][None]).reshape(-1, FILTERS) for t in self.tables for j in range(0, len(t), 2)]

    def log_probabilities(self, x: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        codes = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        pooled, at = [], 0
        for t in self.tables:
            n = x.shape[1] - len(t) + 1
            r = pairs[at].take(codes[:, :n], 0)
            for j in range(1, len(t) // 2):
                r += pairs[at + j].take(codes[:, 2 * j : 2 * j + n], 0)
            at += len(t) // 2
            pooled.append(r.max(1))
        p = _softmax(np.tanh(np.hstack(pooled)) @ self.out + self.bias)
        return np.log(p + 1e-9)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_language_model(labelled: DataFrame, rows: int = 4000, longest: int = 8000, windows_per_text: int = 6) -> ByteConvNet | None:
    """Fit on at most ``rows`` texts with a known ``lang``; None if there are none.

    Each gives up to ``windows_per_text`` windows, spread from its start to its end.
    """
    sample = fitting_rows(labelled.where("lang is not null and text is not null"), rows, longest, ["text", "lang"])
    if not sample:
        return None
    labels = sorted({r["lang"] for r in sample})
    x, y = [], []
    for r in sample:
        w = windows(r["text"])
        w = w[np.unique(np.linspace(0, len(w) - 1, windows_per_text).astype(int))]
        x.append(w)
        y += [labels.index(r["lang"])] * len(w)
    net = ByteConvNet(labels)
    net.fit(np.vstack(x), np.array(y))
    return net


def identify_language(docs: DataFrame, net: ByteConvNet | None, keep: list[str]) -> DataFrame:
    """``keep`` columns, the likeliest language ``lang_pred`` of each whole text and its probability ``score``.

    The windows of a text vote with their mean log-probabilities. A null text,
    one without a letter, and every text when there is no model, get ``und``
    with score 0.
    """

    def make():
        tables = net.pairs() if net else None

        def predict(text):
            if not net or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0
            x = windows(text)
            total = sum(net.log_probabilities(x[i : i + 64], tables).sum(0) for i in range(0, len(x), 64))
            p = _softmax(total[None] / len(x))[0]
            return net.labels[int(p.argmax())], float(p.max())

        def run(texts):
            found = [predict(t) for t in texts]
            return {"lang_pred": [a for a, _ in found], "score": [b for _, b in found]}

        return run

    return map_texts(docs, make, "lang_pred string, score double", keep)
