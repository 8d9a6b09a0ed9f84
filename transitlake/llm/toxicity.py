"""Toxicity from a weighted grammar of finite-state patterns.

A text is read as clauses. Words become symbols (insult, threat, target,
negation, reporting verb, or other) and small transducers, composed one after
the other, turn the symbols of a clause into weighted findings: an insult, an
insult aimed at somebody, a threat, each of them possibly negated or reported
from somebody else. Only clauses with an insult or a threat are read so.

The general words are listed here. Insults that they miss, including word stems
with changing endings, are learned from labelled texts, and so is how much each
kind of finding counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from .samples import fitting_rows
from .texts import map_texts

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
# General words of the grammar, in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid loser losers scum worthless pathetic trash disgusting clown dumb imbecile dumm idiota imbécile connard estúpido",
    THREAT: "kill hurt destroy beat shoot stab töten umbringen tuer frapper matar golpear",
    TARGET: "you your yours u he she they them him her du dich dir ihr sie tu toi vous ils tú usted ustedes ellos",
    NEGATION: "not never no isn't aren't don't nicht kein keine nie ne pas jamais nunca",
    REPORT: "said says say wrote called reported claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
#: What the composed transducers write: the plain finding, then its variants.
FINDINGS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "aimed threat", "excused threat")
SHORTEST_STEM = 4


def _find_offences(symbols: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """First transducer: (position, insult or threat, weight)."""
    return [(i, s, w) for i, (s, w) in enumerate(symbols) if s in (INSULT, THREAT)]


def _attach_modifiers(symbols: list[tuple[int, float]], offences: list[tuple[int, int, float]]) -> list[tuple[int, float]]:
    """Second transducer: its state is the last negation, target and reporting verb before an offence."""
    out, at = [], 0
    negation = target = report = -99
    for position, kind, weight in offences:
        while at < position:
            s = symbols[at][0]
            negation, target, report = (at if s == NEGATION else negation), (at if s == TARGET else target), (at if s == REPORT else report)
            at += 1
        follows = any(s == TARGET for s, _ in symbols[position + 1 : position + 3])
        near = follows or position - target <= 4
        if kind == THREAT:
            finding = 6 if position - negation <= 3 or report >= 0 else 5 if near else 4
        else:
            finding = 3 if report >= 0 else 2 if position - negation <= 3 else 1 if near else 0
        out.append((finding, weight))
    return out


@dataclass
class Grammar:
    """Symbols of words and stems with their weights, and how much each finding counts."""

    words: dict[str, tuple[int, float]] = field(default_factory=lambda: {w: (s, 1.0) for s, ws in WORDS.items() for w in ws.split()})
    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.array([2.0, 2.5, 0.5, 0.5, 0.5, 2.0, 0.2]))
    bias: float = -2.0

    def __post_init__(self):
        offending = [w for w, (s, _) in self.words.items() if s in (INSULT, THREAT)]
        self.starts = {w[:SHORTEST_STEM] for w in offending + list(self.stems)}

    def symbol(self, word: str) -> tuple[int, float]:
        if word in self.words:
            return self.words[word]
        for n in range(SHORTEST_STEM, len(word) + 1) if self.stems else ():
            if word[:n] in self.stems:
                return INSULT, self.stems[word[:n]]
        return OTHER, 0.0

    def findings(self, text: str) -> np.ndarray:
        """The summed weight of each kind of finding over all clauses of a text."""
        found = np.zeros(len(FINDINGS))
        lower = text.lower()
        near = [w for w in set(WORD.findall(lower)) if w[:SHORTEST_STEM] in self.starts]
        offending = [w for w in near if self.symbol(w)[0] in (INSULT, THREAT)]
        for clause in CLAUSE_END.split(lower) if offending else ():
            if any(w in clause for w in offending):
                symbols = [self.symbol(w) for w in WORD.findall(clause)]
                for finding, weight in _attach_modifiers(symbols, _find_offences(symbols)):
                    found[finding] += weight
        return found

    def score(self, text: str | None) -> float:
        if not text:
            return self._squash(self.bias)
        return self._squash(float(np.log1p(self.findings(text)) @ self.weights) + self.bias)

    @staticmethod
    def _squash(z: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _distinct(texts: list[tuple[list, int]]) -> list[tuple[set, int]]:
    """Drop texts that share most of their words with an earlier one: edited copies are no new evidence."""
    kept, seen = [], set()
    for words, label in texts:
        rare = set(sorted(set(words), key=lambda w: (-len(w), w))[:8])
        if len(rare & seen) * 2 <= len(rare):
            kept.append((words, label))
        seen |= rare
    return kept


def learn_insults(texts: list[tuple[list, int]]) -> dict[str, float]:
    """Words (ended by a space) and stems that mark toxic texts, with their log-odds.

    Only a part that a text uses twice counts: a chance likeness comes alone. A
    candidate must occur in so many toxic texts that chance alone would hardly
    put any candidate of the sample only there. Of a stem and its continuations,
    the one that tells toxic texts apart best is taken.
    """
    toxic = sum(label for _, label in texts)
    clean = len(texts) - toxic
    if not toxic or not clean:
        return {}

    def parts(words):
        uses = Counter(p for w in words for p in (*(w[:n] for n in range(SHORTEST_STEM, len(w) + 1)), *([w + " "] * (len(w) >= SHORTEST_STEM))))
        return [p for p, n in uses.items() if n > 1]

    hits = Counter(p for words, label in texts if label for p in parts(words))
    least = max(3, math.ceil(math.log(100 * len(hits) + 1) / math.log(len(texts) / toxic)))
    hits = {p: n for p, n in hits.items() if n >= least}
    misses = Counter(p for words, label in texts if not label for p in parts(words) if p in hits)
    chosen: dict[str, float] = {}
    ranked = []
    for p, n in hits.items():
        odds = math.log((n + 0.5) / (toxic + 1)) - math.log((misses[p] + 0.5) / (clean + 1))
        # How much the texts with this part differ from chance: it favours stems that many texts hold.
        share = n / (n + misses[p])
        gain = n * math.log(share * len(texts) / toxic) + (misses[p] * math.log((1 - share) * len(texts) / clean) if misses[p] else 0)
        if odds > 2 and gain > math.log(100 * len(hits) + 1):
            ranked.append((-round(gain, 6), -len(p), p, odds))
    for _, _, p, odds in sorted(ranked):
        if not any(p.startswith(c) or c.startswith(p) for c in chosen):
            chosen[p] = odds
    return chosen


def fit_grammar(docs: DataFrame, labels: DataFrame, rows: int = 6000, longest: int = 8000) -> Grammar:
    """Learn from at most ``rows`` texts with a ``toxic`` label of 0 or 1; without both labels, keep the general grammar."""
    sample = fitting_rows(docs, rows, longest, ["text", "toxic"], labels.select("doc_id", "toxic").where("toxic in (0, 1)"))
    learned = learn_insults(_distinct([(WORD.findall(r["text"].lower()), r["toxic"]) for r in sample]))
    general = Grammar()
    words = general.words | {p[:-1]: (INSULT, min(1.5, w / 4)) for p, w in learned.items() if p[-1] == " "}
    grammar = Grammar(words, {p: min(1.5, w / 4) for p, w in learned.items() if p[-1] != " "})
    y = np.array([r["toxic"] for r in sample], float)
    if 0 < y.sum() < len(y):
        x = np.log1p(np.array([grammar.findings(r["text"]) for r in sample]))
        start = np.append(grammar.weights, grammar.bias)
        x, w = np.hstack([x, np.ones((len(x), 1))]), start.copy()
        balance = np.where(y > 0, len(y) / y.sum(), 1.0) / len(y)
        for _ in range(400):  # Logistic regression that stays near the general weights unless labels speak against them.
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= 2.0 * (x.T @ ((p - y) * balance) + 0.002 * (w - start))
        grammar.weights, grammar.bias = w[:-1], float(w[-1])
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``score`` (0 to 1) of each whole text, and ``predicted`` (1 from 0.7).

    A null or empty text scores as one without any finding.
    """

    def make():
        def run(texts):
            scores = [grammar.score(t) for t in texts]
            return {"score": scores, "predicted": [int(s >= 0.7) for s in scores]}

        return run

    return map_texts(docs, make, "score double, predicted int", keep)
