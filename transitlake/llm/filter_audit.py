"""How filters interact: what each would remove in every order in which they could be applied.

A filter's cost depends on its place: an early filter also removes what a later
one would have caught. Every document gets a mask of the filters that it fails.
Masks are counted per part of the corpus, and a part's few counts become a
decision diagram: one level per filter, a node's two children hold the documents
that pass and that fail it, and every node knows how many documents lie below.
Following the passing children from the root replays the filters in the order of
the levels. Swapping two adjacent levels gives the next order, so the diagram is
built once and all orders follow by one swap each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts, stored

FILTERS = "ABCDE"
#: Filters judged from a text alone, in the order of ``FILTERS``; the last filter compares texts.
ALONE = FILTERS[:-1]
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 100, 80, 10
SYMBOLS = b"[#$%&*|]"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failures(text: str | None) -> int:
    """Bit i is set if the text fails filter i of ``ALONE``; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text or ""),
        len(data.translate(None, SYMBOLS[1:-1])) < len(data),
    )
    return sum(bit << i for i, bit in enumerate(failed))


class Node(NamedTuple):
    """Documents (all, good, toxic) below a node, and its children: those that pass and those that fail the level's filter."""

    counts: tuple[int, int, int]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """A decision diagram over failure masks whose equal nodes are shared."""

    def __init__(self, counts: dict[int, tuple[int, int, int]], filters: str = FILTERS):
        self.order = list(filters)
        self._known: dict = {}
        level = [Node(tuple(counts.get(mask, (0, 0, 0)))) for mask in range(1 << len(filters))]
        for _ in filters:  # The last filter is the highest bit, so it pairs the halves first and ends at the bottom.
            half = len(level) // 2
            level = [self._node(level[i], level[i + half]) for i in range(half)]
        self.root = level[0]

    def _node(self, passed: Node, failed: Node) -> Node:
        key = id(passed), id(failed)
        if key not in self._known:
            counts = tuple(a + b for a, b in zip(passed.counts, failed.counts))
            self._known[key] = Node(counts, passed, failed)
        return self._known[key]

    def swap(self, level: int) -> None:
        """Exchange a level with the next one; the rest of the diagram is kept."""

        def swapped(node: Node, depth: int) -> Node:
            if depth:
                return self._node(swapped(node.passed, depth - 1), swapped(node.failed, depth - 1))
            (pp, pf), (fp, ff) = node.passed[1:], node.failed[1:]
            return self._node(self._node(pp, fp), self._node(pf, ff))

        self.root = swapped(self.root, level)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple, tuple]]:
        """(filter, counts kept, counts removed) of each filter, applied in the order of the levels."""
        node = self.root
        for name in self.order:
            yield name, node.passed.counts, node.failed.counts
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next, one after another, to pass through every order of ``n`` levels once."""
    if n < 2:
        return
    inner, down = adjacent_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + down  # The travelling filter stands at one end; the others keep their own order.
        down = not down


def audit(part: str, counts: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """Rows of ``STEPS`` for one part: every order of the filters, step by step."""
    fails = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, (0, 0, 0))[0] for i, f in enumerate(filters)}
    diagram = Diagram(counts, filters)
    orders = [("".join(diagram.order), list(diagram.steps()))]
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        orders.append(("".join(diagram.order), list(diagram.steps())))
    shapley = dict.fromkeys(filters, 0)
    for _, steps in orders:
        for name, _, removed in steps:
            shapley[name] += removed[0]
    return [
        (part, order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], shapley[name])
        for order, steps in orders
        for step, (name, kept, removed) in enumerate(steps, 1)
    ]


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents by language and by the filters that they fail.

    A null text counts as empty, a null language as the empty string. Of equal
    texts the one with the smallest doc_id passes the last filter, null ids
    coming last; of rows that also share the doc_id, one passes. A document is
    good or toxic if any of its labels says so; labels with a null id count for none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("digest"))
    measured = map_texts(keyed, lambda: lambda texts: {"mask": [failures(t) for t in texts]}, "mask int", ["doc_id", "part", "digest"])
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["part", "mask", "good", "toxic"]
    # A few bytes per document instead of its text; both counts below read them.
    seen = stored(measured.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "audit")
    first = seen.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kinds)).alias("first"))
    fresh = first.groupBy(*[F.col(f"first.{c}").alias(c) for c in kinds]).agg(F.count("*").alias("n"))
    repeat = F.lit(1 << len(ALONE))
    # Copies are all documents less the first of each text.
    signed = seen.groupBy(*kinds).agg(F.count("*").alias("n")).withColumn("mask", F.col("mask") + repeat)
    signed = signed.union(fresh).union(fresh.withColumn("mask", F.col("mask") + repeat).withColumn("n", -F.col("n")))
    return signed.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with zeros (see ``STEPS``).

    ``kept`` and ``removed`` count a part's documents after and at the step;
    ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail no
    other filter. ``good_lost`` and ``toxic_lost`` are removed here; ``shapley`` is
    what the filter removes over all orders. Without documents there are no rows.
    """

    def audited(key, rows):
        import pandas as pd

        counts = {mask: (n, good, toxic) for mask, n, good, toxic in rows[["mask", "n", "good", "toxic"]].astype(np.int64).itertuples(index=False, name=None)}
        return pd.DataFrame(audit(key[0], counts), columns=[c.split()[0] for c in STEPS.split(", ")])

    # At most one row per mask reaches each group, whatever the number of documents.
    return mask_counts(docs, labels).groupBy("part").applyInPandas(audited, STEPS)
