"""Packing: an exact round trip, the least cost by brute force, and little padding."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from transitlake.llm import packing
from transitlake.llm.bpe import encoder
from transitlake.llm.queries import word_tokenizer


def sentences(seed, n):
    r = random.Random(seed)
    return " ".join(" ".join(r.choice(["tree", "house", "river", "stone"]) for _ in range(r.randint(3, 30))) + "." for _ in range(n))


def test_pieces_hold_every_token_once(spark):
    texts = [None, "", ".", "word " * 20000, "One sentence. " * 3000, *(sentences(i, i) for i in range(60))]
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start long, __length string").repartition(3)
    pieces = packing.pack_documents(docs, word_tokenizer(), ["doc_id"]).collect()
    ids = {i: np.append(encoder(word_tokenizer()).encode(t or ""), 2).astype("<u4") for i, t in enumerate(texts)}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes())
        assert p["doc_tokens"] == len(ids[p["doc_id"]]) and p["length"] > 0
        by_doc[p["doc_id"]].append((p["start"], p["length"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts, total in [(by_doc[i], len(ids[i])) for i in ids] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert total is None or at == total
    lengths = [sum(n for _, n in s) for s in by_sequence.values()]
    padding = sum(packing.WINDOW - n for n in lengths if n & (n - 1))
    assert max(lengths) <= packing.WINDOW and padding < 0.01 * sum(lengths)


@pytest.mark.parametrize("seed", range(30))
def test_cuts_cost_least(seed):
    r = random.Random(seed)
    window, gaps = 8, [r.randint(1, 8) for _ in range(9)]
    places = [0, *itertools.accumulate(gaps)]
    costs = [0] + [r.choice([0, 1, 5]) for _ in gaps]
    cuts = packing.best_cuts(places, costs, window, last=True)

    def cost(chosen):
        """Padding and cuts up to the last chosen place, then the cheapest tail."""
        ends = [0, *chosen]
        if any(b - a > window for a, b in zip(ends, ends[1:])) or places[-1] - ends[-1] > window:
            return float("inf")
        before = sum(window - (b - a) + costs[places.index(b)] for a, b in zip(ends, ends[1:]))
        return before + packing.tail_cost(packing.tail(places[-1] - ends[-1], window), window)

    best = min(cost(chosen) for n in range(len(places)) for chosen in itertools.combinations(places[1:], n))
    assert cuts[-1] == places[-1] and all(0 < b - a <= window for a, b in zip([0, *cuts], cuts))
    assert min(cost(cuts[:n]) for n in range(len(cuts) + 1) if set(cuts[:n]) <= set(places)) == best


def test_no_documents_give_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer(), ["doc_id"]).count() == 0
