"""Collocations against a plain count of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from transitlake.llm import phrases
from transitlake.llm.tries import Trie


def expected(docs, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        best = []
        for p, a in chosen.items():
            inside = (q for q in chosen if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * chosen[q] >= 80 * a for q in inside):
                continue
            score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def made_up_texts():
    r = random.Random(1)
    words = ["New", "york", "new", "city", "é", "\x1cx", "日本", "a-b", "of", "the", "THE", "rare" * 40]
    texts = ["".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "!"]) for _ in range(r.randint(0, 200))) for _ in range(60)]
    return [(t, r.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), ("the " * 500, "fr"), ("once", "nl")]


@pytest.mark.parametrize("rows_per_trie", [1 << 18, 5])
def test_collocations_equal_a_plain_count(spark, monkeypatch, rows_per_trie):
    monkeypatch.setattr(phrases, "TRIE_ROWS", rows_per_trie)
    docs = made_up_texts()
    table = spark.createDataFrame([(t, lang, "clash", 0) for t, lang in docs], "text string, lang string, phrase string, f int").repartition(4)
    found = phrases.find_collocations(table, top=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(docs, 25)


def test_no_texts_give_no_phrases(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("words, length", [(1, 1), (40, 2), (5000, 3)])
def test_trie_finds_its_rows_only(words, length):
    r = np.random.default_rng(words)
    hashes = r.integers(0, 1 << 63, words).astype(np.uint64)
    rows = np.unique(hashes[r.integers(0, words, (3 * words, length))], axis=0)
    trie = Trie(rows)
    asked = np.concatenate([rows, hashes[r.integers(0, words, (500, length))], rows + np.uint64(1)])
    slots = np.zeros(len(asked), np.int64)
    for column in asked.T:
        slots = trie.walk(slots, trie.ranks(column))
    known = {row.tobytes(): i for i, row in enumerate(rows)}
    assert [int(trie.number[s]) if s >= 0 else None for s in slots] == [known.get(row.tobytes()) for row in asked]
