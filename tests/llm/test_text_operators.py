"""Text operators on small made-up rows, against brute force, exact round trips and held-out texts."""

import base64
import hashlib
import itertools
import os
import random
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from transitlake.llm import attention, bpe, decontamination, language, language_model, licenses, near_duplicates, passages, quality, queries, samples, toxicity, warc
from transitlake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, key int"
ODD_TEXTS = [None, "", " \n ", "a", "İstanbul ΣΑΣ's 12ab <|endoftext|> x\x1cy é 日本🙂", "word " * 3000]


def words(seed, n):
    """Made-up words; no two seeds share a run of five."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 7))) for _ in range(n)]


def table(spark, texts, ids=None):
    rows = [(i, t, "en" if i != 2 else None, None if i == 3 else "s", 0, "clash", i) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, DOCS)


def test_encoding_equals_the_tokenizers_library(spark):
    path = queries.word_tokenizer()
    whole = Tokenizer.from_file(path)
    docs = table(spark, ODD_TEXTS + ["It's DON'T heed, the Thing.  x", "ó Å"])
    for r in bpe.encode_documents(docs, path, ["doc_id", "row", "text"]).collect():
        expected = whole.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == expected
        assert r["decoded"] == whole.decode(expected, skip_special_tokens=False)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\n", "<p>é</p>"), (3, None, None), (4, "http://c/", ""), (None, "http://d/", "x" * 200_000)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    found = {r["page_id"]: r for r in warc.read_records(index, str(tmp_path)).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = found[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r["payload"] is None if r["record_type"] == "revisit" else bytes(r["payload"]) == payload
    assert {i: r["refers_to"] for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, None: None}
    assert warc.read_records(index.where("page_id = 2"), str(tmp_path)).count() == 1


def test_neighbouring_ranges_are_read_together():
    assert warc.spans([("a", 0, 10), ("a", 10, 5), ("a", 10**7, 5), ("b", 15, 5)]) == [("a", 0, 15, 2), ("a", 10**7, 5, 1), ("b", 15, 5, 1)]


def test_licenses(spark):
    texts = ["Under the MIT License; Apache License, Version 2.0", "GNU Lesser General Public License v2.1", "CC-BY-NC under the mit\nlicense", None, "no terms"]
    r = licenses.scan_licenses(table(spark, texts), ["doc_id"]).orderBy("doc_id").collect()
    assert [(x["n_words"], x["n_base"], x["first_word"], x["last_word"]) for x in r] == [(9, 2, 0, 4), (7, 0, None, None), (7, 2, 0, 3), (0, 0, None, None), (2, 0, None, None)]
    assert r[0]["labels"] == "apache-2,mit" and r[1]["labels"] == "lgpl-2.1" and r[3]["labels"] == "" and r[4]["score"] == 0


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: Apache-2.0", "apache-2"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3"), ("Licensed under GPLv3.", "gpl-3"), ("LGPLv2.1", "lgpl-2.1"), ("LGPLv2.1 or AGPL v3", "agpl-3,lgpl-2.1"),
    ("Licensed under Apache 2.0", "apache-2"), ("distributed under the BSD license", "bsd"), ("released under the terms of the MIT license", "mit"),
    ("An Apache flew under the bridge to MIT", ""), ("GNU Lesser General Public License", "lgpl"), ("licensed under the Foo license", "other"),
])
def test_licenses_as_people_write_them(text, labels):
    words = b" " + b" ".join(text.encode().translate(licenses._TO_WORDS).split()) + b" "
    assert ",".join(sorted({label for _, _, label, _ in licenses.detect(words, licenses.build_rules())})) == labels


def test_license_scan_of_a_long_text_full_of_licenses(spark):
    text = "Under the MIT License, or CC BY NC. " * 50_000
    start = time.monotonic()
    r = licenses.scan_licenses(table(spark, [text]), ["doc_id"]).first()
    assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["labels"]) == (400_000, 100_000, 0, 399_997, "cc-by-nc,mit")
    assert time.monotonic() - start < 60


@pytest.mark.parametrize("seed", range(20))
def test_repeated_words_match_brute_force(seed):
    r = random.Random(seed)
    w = [r.choice([b"a", b"b", b"c"]) for _ in range(r.randint(0, 40))]
    runs = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    assert quality.repeated_words(w) == len({i + k for i, g in enumerate(runs) if runs.count(g) > 1 for k in range(5)})


def test_quality_keeps_clean_texts_and_all_columns(spark):
    texts = [" ".join(words(i, 60)) for i in range(30)] + [" ".join(w + "%%%" for w in words(99, 60)), "same " * 50, None, ""]
    docs = table(spark, texts)
    kept = quality.keep_passing(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(30))


def test_quality_limits_follow_the_source(spark):
    def text(seed, capitals):
        return " ".join(w.upper() if i < capitals else w for i, w in enumerate(words(seed, 60)))

    rows = [(i, text(i, 2 if i < 250 else 15), "en", "calm" if i < 250 else "loud") for i in range(500)] + [(500, text(500, 15), "en", "calm")]
    kept = quality.keep_passing(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(500))


def edited(text_words, every, seed):
    return [w if i % every else words(seed * 1000 + i, 1)[0] for i, w in enumerate(text_words, 1)]


def test_near_duplicates_form_classes(spark):
    base = words(1, 300)
    texts = [" ".join(base), " ".join(base), " ".join(edited(base, 90, 2)), " ".join(words(3, 300)), " ".join(base[150:] + words(4, 150)), "a b", "a b", None, None, ""]
    docs = table(spark, texts)
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9]


def test_all_similar_texts_of_a_bucket_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "sketch", lambda text, *sizes: [7])  # All texts share one bucket and no other.
    texts = [" ".join(edited(words(i // 2, 200), 90, 20 + i)) for i in range(10)]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}
    assert classes == {i: i // 2 * 2 for i in range(10)}


def test_all_similar_texts_of_a_large_bucket_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "sketch", lambda text, *sizes: [7])
    texts = [" ".join(edited(words(i // 2, 200), 90, 20 + i)) for i in range(60)]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}
    assert classes == {i: i // 2 * 2 for i in range(60)}


def test_one_text_of_each_class_stays_however_large_the_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "sketch", lambda text, *sizes: [7])
    texts = [" ".join(edited(words(i // 3, 200), 90, 20 + i)) for i in range(60)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, table(spark, texts), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 60, 3))


def test_matching_pairs_include_every_similar_pair(spark):
    vocabulary = words(12, 400)
    texts = []
    for i in range(60):  # Texts on both sides of the limit, with runs that repeat within a text.
        r = random.Random(i)
        changed = set(r.sample(range(120), r.randint(0, 8)))
        texts.append(" ".join(r.choice(vocabulary) if k in changed else w for k, w in enumerate(vocabulary[:60] * 2)))
    rows = [(bytes([i]), bytes([i]), t) for i, t in enumerate(texts)]
    pairs = near_duplicates._matching_pairs(spark.createDataFrame(rows, "node binary, root binary, text string"))
    found = {(r["a"][0], r["b"][0]) for r in pairs.collect()}
    every = list(itertools.combinations(range(len(texts)), 2))
    similar = {(i, j) for i, j in every if near_duplicates.similarity(texts[i], texts[j]) >= near_duplicates.SIMILAR}
    assert similar and similar <= found and len(found) < len(every)


def test_alignment_depends_on_order():
    w = words(5, 200)
    assert near_duplicates.similarity(" ".join(w), " ".join(w)) == 1
    assert near_duplicates.similarity(" ".join(w), " ".join(w[100:] + w[:100])) < near_duplicates.SIMILAR


def test_repeated_lines_align_with_any_occurrence():
    line = words(6, 12)
    parts = [words(100 + i, 38) for i in range(20)]
    whole = [w for part in parts for w in part + line]
    without_first = parts[0] + whole[50:]
    assert near_duplicates.similarity(" ".join(whole), " ".join(without_first)) > 0.95


@pytest.mark.parametrize("seed", range(20))
def test_longest_alignment_matches_brute_force(seed, monkeypatch):
    r = random.Random(seed)
    a, b = ([r.randrange(2 + 3 * seed) for _ in range(r.randint(0, 60))] for _ in range(2))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert near_duplicates.longest_alignment(a, b) == best[-1][-1]
    monkeypatch.setattr(near_duplicates, "TILE", 7)
    for needed in range(min(len(a), len(b)) + 1):
        found = near_duplicates.longest_alignment(a, b, needed)
        assert found == best[-1][-1] if best[-1][-1] >= needed else found < needed


def test_long_repeating_texts_align_in_bounded_memory():
    line = words(9, 50)
    long = line * 4000  # Two texts of over 1 MB.
    tracemalloc.start()
    assert near_duplicates.similarity(" ".join(long), " ".join(long[:-5000])) > 0.95
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_copies_of_one_original_are_found_like_by_brute_force(spark):
    original = words(11, 200)
    texts = [" ".join(original)]
    for i in range(150):  # Each copy changes other words, so most copies differ more from each other than from the original.
        r = random.Random(i)
        changed = set(r.sample(range(200), r.randint(1, 9)))
        texts.append(" ".join(words(5000 + 200 * i + k, 1)[0] if k in changed else w for k, w in enumerate(original)))
    parent = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if parent[i] != parent[j] and near_duplicates.similarity(texts[i], texts[j]) >= near_duplicates.SIMILAR:
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}
    linked = [i for i, p in enumerate(parent) if p != i]
    assert sum(found[i] == parent[i] for i in linked) >= 0.98 * len(linked) and all(found[i] in (i, parent[i]) for i in found)


def test_components(spark):
    edges = [(b"a", b"b"), (b"b", b"c"), (b"d", b"c"), (b"x", b"y"), (b"e", b"d"), (b"y", b"y")]
    found = connected_components(spark.createDataFrame(edges, "a binary, b binary"))
    assert {bytes(r["node"]): bytes(r["root"]) for r in found.collect()} == {b"b": b"a", b"c": b"a", b"d": b"a", b"e": b"a", b"y": b"x"}


def test_repeated_passages_are_cut_once(spark):
    shared = " ".join(words(7, 80))
    texts = [f"{' '.join(words(10 + i, 40))} {shared}\n{' '.join(words(50 + i, 40))}" for i in range(4)] + [" ".join(words(90, 100)), None, "", "short"]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs).collect()}
    middle = " ".join(words(7, 80)[25:55])
    assert sum(middle in found[i]["text"] for i in range(4)) == 1
    for i in range(4):  # What belongs to one text only stays.
        assert " ".join(words(10 + i, 40)) in found[i]["text"] and " ".join(words(50 + i, 40)) in found[i]["text"]
    assert [found[i]["text"] for i in range(4, 8)] == texts[4:]


def test_passages_keep_columns_of_any_name(spark):
    shared = " ".join(words(7, 80))
    docs = table(spark, [shared, shared, None]).withColumnsRenamed({"row": "again", "key": "text_"})
    found = passages.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "removed_words"] and {r["again"] for r in found.collect()} == {"clash"}


def test_samples_take_the_commonest_label_of_equal_texts(spark):
    docs = table(spark, ["a", "a", "a", "b", "b", None, "", "c" * 9])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (3, 1), (4, 0), (5, 1), (7, 1)], "doc_id long, toxic int")
    assert {tuple(r) for r in samples.fitting_rows(docs, 10, 8, ["text", "toxic"], labels)} == {("a", 1), ("b", 0)}
    assert len(samples.fitting_rows(docs, 1, 8, ["text"])) == 1


def test_chunks_that_stood_apart_are_no_passage(spark):
    data, places, *_ = passages.chunks(" ".join(words(8, 400)) + " ")
    parts = [data[a:b].decode() for a, b in places]
    # The same chunks in another order each time: every one occurred before, but not next to the same others.
    docs = table(spark, ["".join(random.Random(i).sample(parts, len(parts))) for i in range(4)])
    assert all(r["removed_words"] == 0 for r in passages.remove_repeated_passages(docs).collect())


def test_leaks_with_other_numbers(spark):
    question = "A farmer sells 12 apples and buys 30 pears from Anna before the market closes at 12 in the evening of that day"
    changed = question.replace("12", "17").replace("30", "45").replace("Anna", "Peter")
    broken = question.replace("12 apples", "17 apples")
    filler = " ".join(words(20, 50))
    docs = table(spark, [f"{filler}. {question} {filler}", f"{filler} {changed}", f"{filler} {broken}", filler, None, ""])
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {(0, 1), (1, 1)}
    kept = decontamination.drop_leaking(docs, items)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 4, 5}


def test_items_of_names_and_numbers_are_found_when_copied(spark):
    names = "Is 12 Anna Maria Smith 45 km 30 Peter Jones 7 Berlin 1999 Rome"
    items = {1: names, 2: "Who wrote the Iliad first?", 3: "a b c d", 4: "12 13 14 15 16"}
    filler = " ".join(words(21, 40))
    texts = [f"{filler} {t} {filler}" for t in items.values()] + [names.replace("Anna", "Eva").replace("30", "31"), "who wrote, the iliad FIRST", "who wrote the iliad", "12 13 14 15 17"]
    found = decontamination.find_leaks(table(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in found.collect()} == {(0, 1, 1.0), (1, 2, 1.0), (3, 4, 1.0), (5, 2, 1.0)}


def test_every_item_is_found_when_copied_word_for_word(spark):
    items = spark.read.parquet(f"{_dir('sf0.01')}/benchmark.parquet").where("size(split(trim(text), '[ \\\\s]+')) >= 5")
    copies = items.selectExpr("item_id AS doc_id", f"concat('{' '.join(words(22, 9))} . ', text, ' . {' '.join(words(23, 9))}') AS text")
    found = decontamination.find_leaks(copies, items).where("doc_id = item_id AND share > 0.8")
    assert found.count() == items.count() > 0


def test_grammar_scores_clauses_not_words():
    g = toxicity.Grammar()
    plain, aimed, reported = (g.findings(t) for t in ("What an idiot.", "You are an idiot.", "He said idiot."))
    assert plain.argmax() == 0 and aimed.argmax() == 1 and reported.argmax() == 3
    assert g.score("You idiot. You are a pathetic loser.") > 0.7 > g.score("A fine day.") == g.score(None)


def _dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_held_out_toxicity_and_language(spark):
    folder = _dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.score_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r["predicted"] and r["toxic"] for r in scored)
    assert hits > 0.85 * sum(r["toxic"] for r in scored) and hits > 0.85 * sum(r["predicted"] for r in scored)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    named = queries.identify_language(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in named) > 0.97 * len(named)


def test_language_of_odd_texts(spark):
    net = language.fit_language_model(table(spark, ["the cat sat"] * 3))
    assert [r["lang_pred"] for r in language.identify_language(table(spark, [None, "", "12 !"]), net, ["doc_id"]).collect()] == ["und"] * 3
    assert language.fit_language_model(table(spark, [None, ""])) is None


def test_base_score_matches_brute_force(spark):
    folder = _dir("sf0.001")
    texts = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    scored = queries.score_language_model(spark, folder).collect()
    counts, ends = {}, 0
    for r in scored:
        if not r["held_out"]:
            ends += 1
            for w in (texts[r["doc_id"]]["text"] or "").encode().lower().split():
                counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()) + ends, len(counts) + 1
    for r in scored:
        read = [counts.get(w, 0) for w in (texts[r["doc_id"]]["text"] or "").encode().lower().split()] + [ends]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(read), sum(c > 0 for c in read), total)
        assert np.isclose(r["base_score"], np.log10((np.array(read) + 0.1) / (total + 0.1 * (distinct + 1))).sum())
        assert r["score"] < 0


def test_the_model_predicts_unseen_text_better_than_word_counts(spark):
    r = queries.score_language_model(spark, _dir("sf0.1")).where("held_out").selectExpr("sum(score) AS model", "sum(base_score) AS base").first()
    assert r["model"] > r["base"]


def test_class_pairs_match_brute_force():
    r = random.Random(3)
    texts = [np.array([r.randrange(4) for _ in range(n)], np.int64) for n in (0, 1, 5, 60)]
    expected = np.zeros((2, attention.CLASSES, attention.CLASSES), np.int64)
    for t in texts:
        read = [attention.END, *t.tolist(), attention.END]
        for i, a in enumerate(read):
            for ahead, b in enumerate(read[i + 1 : i + attention.SPAN]):
                expected[int(ahead > 0), a, b] += 1
    assert (attention.count_following(texts) == expected.reshape(2, -1)).all()


def test_attention_is_learned_from_every_subword(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = table(spark, ODD_TEXTS + ["to be or not to be " * 1000])  # Long texts count too.
    subwords = language_model.count_subwords(language_model.count_words(docs), tokenizer)
    model = attention.AttentionModel(language_model.count_class_pairs(docs, subwords, tokenizer))
    before = model.query.copy()
    reader = language_model.Subwords(subwords, tokenizer)
    expected = sum(len(reader.read(language_model.words_of(r["text"]))[0]) + 1 for r in docs.collect())
    assert language_model.fit_attention(docs, model, subwords, tokenizer) == expected
    assert np.isfinite(model.query).all() and (model.query != before).any()


def test_language_model_of_odd_texts(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = table(spark, ODD_TEXTS)
    for training in (F.lit(True), F.lit(False)):
        rows = language_model.score_texts(docs, training, tokenizer, ["doc_id"]).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(len(ODD_TEXTS))) and all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    assert language_model.score_texts(docs.limit(0), F.lit(True), tokenizer, ["doc_id"]).count() == 0
