"""The filter audit against filters that are applied one after another."""

import itertools
import random

from transitlake.llm import filter_audit
from transitlake.llm.filter_audit import FILTERS, adjacent_swaps, audit_filters


def fails(doc, docs):
    """The filters that a document fails, by their plain definitions."""
    text = doc[1] or ""
    words = text.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    same = [d[0] for d in docs if (d[1] or "") == text]
    return {
        f
        for f, failed in zip(
            FILTERS,
            (
                len(words) < 100,
                100 * len(set(words)) < 80 * len(words),
                100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                any(c in text for c in "#$%&*|"),
                min(same) < doc[0],
            ),
        )
        if failed
    }


def made_up_texts(n):
    r = random.Random(3)
    texts = [None, "", "é" * 5]
    for i in range(n):
        pool = [f"w{k}" for k in range(r.choice([40, 400]))]
        words = [r.choice(pool) for _ in range(r.choice([99, 100, 101, 140]))]
        text = " ".join(w.upper() if r.random() < r.choice([0, 0.5]) else w for w in words)
        texts.append(text + r.choice(["", "", " 5%", "\n[x]"]))
    return texts + r.choices(texts, k=n)


def test_every_order_equals_filtering_step_by_step(spark):
    docs = [(i, t, random.Random(i).choice(["en", "de", None])) for i, t in enumerate(made_up_texts(60))]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, len(docs), 3)] + [(None, 1, 1), (10**6, 1, 1)]
    marks = {i: (q, t) for i, q, t in labels}
    found = audit_filters(
        spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, lang string, part string, mask int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    rows = {(r["part"], r["filter_order"], r["step"]): r for r in found.collect()}
    assert len(rows) == found.count() == 3 * 120 * 5
    failed = {d[0]: fails(d, docs) for d in docs}
    for part in ("en", "de", ""):
        here = [d[0] for d in docs if (d[2] or "") == part]
        removed_by = dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = here
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                removed_by[f] += len(gone)
                r = rows[part, "".join(order), step]
                good, toxic = (sum(marks.get(i, (0, 0))[k] for i in gone) for k in (0, 1))
                every = sum(f in failed[i] for i in here)
                assert (r["kept"], r["removed"], r["redundant"], r["good_lost"], r["toxic_lost"]) == (len(left), len(gone), every - len(gone), good, toxic)
                assert r["unique_fails"] == sum(failed[i] == {f} for i in here)
        assert all(r["shapley"] == removed_by[r["filter_order"][r["step"] - 1]] for (p, _, _), r in rows.items() if p == part)


def test_adjacent_swaps_pass_through_every_order_once():
    order, seen = list(range(5)), set()
    seen.add(tuple(order))
    for level in adjacent_swaps(5):
        order[level : level + 2] = order[level + 1], order[level]
        seen.add(tuple(order))
    assert len(seen) == 120 == 1 + len(list(adjacent_swaps(5)))


def test_repeated_rows_and_null_ids_have_one_first_text(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    copies = 1 << len(filter_audit.ALONE)
    counts = {r["mask"] & copies: r["n"] for r in filter_audit.mask_counts(docs, labels).collect() if r["n"]}
    assert counts == {0: 2, copies: 2}
    assert audit_filters(docs.limit(0), labels).count() == 0
