"""Near-duplicate documents by Order MinHash.

A sketch samples the smallest hashes among a text's runs of five words, each
labelled with how often it occurred before, and keeps the sampled runs in text
order. Texts that share all sketches of a band become candidates. Unlike plain
MinHash, a text with the same words in another order gives other sketches.

Candidates are verified by a banded alignment: the share of their runs that can
be aligned must reach 0.8.

In a large group of copies most texts share buckets with most others. Each bucket
therefore compares its texts with one hub only, the text that meets most others:
usually the original of the copies. Texts that still share a bucket with texts
they aren't connected to are then matched exactly: similar texts share one of the
rarest runs of both, so these runs lead to every pair that can reach 0.8.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .texts import map_texts, stored

WORDS = 5
SIMILAR = 0.8
#: Runs sampled per sketch, sketches per band, and bands.
SAMPLED, ROWS, BANDS = 2, 3, 20
#: Places aligned at a time: bounds the memory that two long texts take.
TILE = 4096
_SHIFT = np.uint64(31)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> _SHIFT)


@lru_cache(maxsize=2)
def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(n).integers(1, 1 << 32, (n, 1), dtype=np.uint32) | np.uint32(1)


def labelled_runs(text: str) -> np.ndarray:
    """A hash of each run of five words and of how often it occurred before; all differ."""
    words = np.fromiter(map(zlib.crc32, text.encode().split()), np.uint64)
    n = len(words) - WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(WORDS):
        runs = _mixed(runs ^ words[k : k + n])
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    fresh = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    nth = np.empty(n, np.uint64)
    nth[order] = np.arange(n) - np.repeat(fresh, np.diff(np.append(fresh, n)))
    return _mixed(runs + nth)


def sketch(text: str, per_band: int = ROWS, bands: int = BANDS) -> list[int] | None:
    """One key per band, or None for a text of fewer than five words."""
    runs = labelled_runs(text)
    n = len(runs)
    if n < 1:
        return None
    short = (runs >> np.uint64(32)).astype(np.uint32)  # Half as wide, several times as fast to hash again.
    keys = []
    step = max(1, (1 << 17) // n)
    for at in range(0, per_band * bands, step):
        odd = _multipliers(per_band * bands)[at : at + step]
        hashes = short[None] * odd
        hashes ^= hashes >> np.uint32(15)
        hashes *= odd
        rows = np.arange(len(odd))
        picked = []
        for _ in range(min(SAMPLED, n)):
            picked.append(hashes.argmin(1))
            hashes[rows, picked[-1]] = np.uint32(0xFFFFFFFF)
        key = np.zeros(len(odd), np.uint64)
        for place in np.sort(np.stack(picked), 0):
            key = _mixed(key ^ runs[place])
        keys.append(key)
    keys = np.concatenate(keys).reshape(bands, per_band)
    band = np.arange(bands, dtype=np.uint64)
    for r in range(per_band):
        band = _mixed(band ^ keys[:, r])
    return band.view(np.int64).tolist()


@lru_cache(maxsize=16)
def _runs(text: str) -> tuple[list[str], list[int], Counter]:
    """The words of a text, its runs as hashes, and how often it has each; kept for the next pairs of the same text."""
    words = text.split()
    runs = list(map(hash, zip(*(words[i:] for i in range(WORDS)))))
    return words, runs, Counter(runs)


def similarity(left: str, right: str) -> float:
    """Aligned five-word runs as a share of all runs of both texts; 0 if that is clearly under ``SIMILAR``.

    The alignment is the longest common subsequence of runs, so a repeated run
    can be paired with any of its occurrences.
    """
    words, runs, counts = zip(_runs(left), _runs(right))
    if min(map(len, words)) < WORDS:
        return float(words[0] == words[1])
    total = len(runs[0]) + len(runs[1])
    common = sum(min(n, counts[1][run]) for run, n in counts[0].items() if run in counts[1])
    if common < SIMILAR * (total - common):
        return 0.0
    needed = int(SIMILAR * total / (1 + SIMILAR))
    aligned = longest_alignment(*([run for run in runs[k] if run in counts[1 - k]] for k in (0, 1)), needed)
    return aligned / (total - aligned)


def longest_alignment(left: list, right: list, needed: int = 0) -> int:
    """The length of the longest common subsequence, if it is at least ``needed``; otherwise a length under that.

    Only places inside a band are paired: an alignment of ``needed`` places can't
    skip more than the others.
    """
    ahead, behind = len(left) - needed, len(right) - needed
    if min(ahead, behind) < 0:
        return 0
    places: dict = {}
    for i, x in enumerate(left):
        places.setdefault(x, []).append(i)
    if sum(len(places.get(x, ())) for x in right) <= 4 * len(right):
        chain: list[int] = []  # The earliest end of a common subsequence of each length.
        for j, x in enumerate(right):
            for i in reversed(places.get(x, ())):
                if not -behind <= i - j <= ahead:
                    continue
                if not chain or i > chain[-1]:
                    chain.append(i)
                else:
                    chain[bisect_left(chain, i)] = i
        return len(chain)
    # Many repeats make many pairs; one bit per place on the left then handles all pairs of a run at once.
    carried = bytearray(len(right))
    aligned = 0
    for at in range(0, len(left), TILE):
        masks: dict = {}
        for i, x in enumerate(left[at : at + TILE]):
            masks[x] = masks.get(x, 0) | 1 << i
        size = min(TILE, len(left) - at)
        free = every = (1 << size) - 1
        last = at + size + behind
        for j in range(max(0, at - ahead), len(right)):
            met = free & masks.get(right[j], 0) if j < last else 0
            if met or carried[j]:
                moved = free + met + carried[j]
                free = (moved | (free - met)) & every
                carried[j] = moved >> size
        aligned += size - free.bit_count()
    return aligned


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) with ``similar``."""
    # Few bytes, but much work each: dealt out over all cores whatever their size.
    pairs = pairs.repartition(4 * pairs.sparkSession.sparkContext.defaultParallelism, "a", "b")
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")

    @F.pandas_udf("boolean")
    def similar(left, right):
        import pandas as pd

        return pd.Series([similarity(x, y) >= SIMILAR for x, y in zip(left, right)], dtype=bool)

    return both.select("a", "b", similar("left", "right").alias("similar"))


def _sketched(texts: DataFrame) -> DataFrame:
    """(node, key): one row for every bucket that a text shares with another one."""

    def make():
        return lambda found: {"keys": [sketch(t) for t in found]}

    keys = stored(map_texts(texts, make, "keys array<long>", ["node"]).where("keys is not null"), "sketches").dropDuplicates(["node"])
    return stored(_shared(keys.select("node", F.explode("keys").alias("key"))), "sketches")


def _hub_pairs(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's hub with the other texts of the bucket.

    The hub is the text that meets most others over all its buckets.
    """
    sizes = entries.groupBy("key").count()
    meets = entries.join(sizes, "key").groupBy("node").agg(F.sum("count").alias("meets"))
    hubs = entries.join(meets, "node").groupBy("key").agg(F.max(F.struct("meets", "node"))["node"].alias("hub"))
    met = entries.join(hubs, "key").where("node <> hub")
    return met.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()


def _unconnected(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, root) of the texts in buckets whose texts have several roots."""
    placed = stored(entries.join(roots, "node", "left").select("node", "key", F.coalesce("root", "node").alias("root")), "sketches")
    several = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    return placed.join(several.select("key"), "key", "left_semi").select("node", "root").distinct()


def _matching_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``texts`` (node, root, text) with different roots, among them every similar pair.

    Each text lists its runs that occur under several roots, rarest first. All runs
    that two texts share follow the first one they share, so enough must follow it
    in both lists.
    """

    def make():
        return lambda found: {"runs": [labelled_runs(t).view(np.int64).tolist() for t in found]}

    runs = stored(map_texts(texts, make, "runs array<long>", ["node", "root"]), "sketches")
    each = runs.select("node", "root", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    spread = each.groupBy("run").agg(F.count("*").alias("texts"), F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    listed = each.join(spread.select("run", "texts"), "run").groupBy("node", "root", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "run"))).alias("runs"))
    placed = listed.where(F.size("runs") >= SIMILAR * F.col("n") - 1e-6).select("node", "root", "n", F.size("runs").alias("size"), F.posexplode("runs").alias("at", "r"))
    left = placed.select(F.col("r.run").alias("run"), "node", "root", "n", (F.col("size") - F.col("at")).alias("left"))
    left = stored(left.where(F.col("left") >= SIMILAR * F.col("n") - 1e-6), "sketches")
    # Most texts with a run may have one root; they needn't meet each other.
    main = left.groupBy("run", "root").count().groupBy("run").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
    one = left.join(main, "run").where("root <> main").drop("main")
    two = left.select("run", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "n", "left")])
    enough = F.least("left", "other_left") >= SIMILAR / (1 + SIMILAR) * (F.col("n") + F.col("other_n")) - 1e-6
    pairs = one.join(two, (one["run"] == two["run"]) & (F.col("root") != F.col("other_root")) & enough)
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def similar_pairs(docs: DataFrame) -> DataFrame:
    """Verified pairs (a, b) of distinct texts, by the MD5 of the text: enough to connect the groups of similar texts."""
    texts = docs.select(node("text"), F.col("text").cast("string").alias("text")).where("text <> ''")
    entries = _sketched(texts)
    wanted = stored(texts.join(entries.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "sketches")
    met = stored(_hub_pairs(entries), "sketches")
    found = stored(_verified(met, wanted).where("similar").select("a", "b"), "sketches")
    roots = stored(connected_components(found), "sketches")
    apart = wanted.join(_unconnected(entries, roots), "node")
    others = stored(_matching_pairs(apart).join(met, ["a", "b"], "left_anti"), "sketches")
    return found.union(stored(_verified(others, wanted).where("similar").select("a", "b"), "sketches"))


def _shared(entries: DataFrame) -> DataFrame:
    """Entries whose bucket holds another text."""
    many = entries.groupBy("key").count().where("count > 1").select("key")
    return entries.join(many, "key", "left_semi")


def node(text: str):
    return F.unhex(F.md5(F.col(text).cast("string").cast("binary"))).alias("node")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, class_size): documents of one class are linked by exact or near copies.

    ``class_id`` is the smallest doc_id of the class. Texts of fewer than five
    words are only grouped with exact copies. Null and empty texts are alone.
    """
    roots = stored(connected_components(similar_pairs(docs)), "sketches")
    rows = docs.select("doc_id", F.when(F.col("text") != "", node("text")).alias("node"))
    classed = rows.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    sizes = stored(classed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")), "sketches")
    joined = classed.join(sizes, "root", "left")
    return joined.select("doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per class of near duplicates, that of the smallest doc_id; null and empty texts all stay."""
    keyed = docs.withColumn("__node", node("text"))
    texts = keyed.where("text <> ''")
    ids = texts.groupBy("__node").agg(F.min("doc_id").alias("id"))
    roots = stored(connected_components(similar_pairs(docs)), "sketches")
    members = roots.union(roots.select("root", "root").distinct()).toDF("__node", "root").join(ids, "__node")
    best = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "__node"))["__node"].alias("best"))
    others = stored(members.join(best, "root").where("__node <> best").select("__node"), "sketches")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    single = texts.join(others, "__node", "left_anti").groupBy("__node").agg(F.min_by(whole, F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row"))
    return single.select("row.*").union(keyed.where("text is null or text = ''").drop("__node"))
