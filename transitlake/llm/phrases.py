"""Phrases whose words stand together more often than their parts would suggest.

Counting every run of words is out of the question, but a phrase can only be
frequent if its first and its last words are. So phrases are found by length: the
frequent ones of one length are sent to all tasks as a trie, every position of
every text walks through it at once, and where a walk ends at a known phrase, the
next word makes a candidate. Tasks count the candidates of a block of text and
Spark adds up their counts.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import stored
from .tries import Trie

FREQUENT, LONGEST, TOP = 30, 4, 2000
#: A phrase goes if a longer one has at least this share (percent) of its places.
COVERED_PERCENT = 80
#: Phrases per trie: a bound on what is broadcast. More phrases take more tries, each with its own pass.
TRIE_ROWS = 1 << 18
#: Bytes of text, and distinct words, that a task counts before it passes the counts on.
BLOCK, DISTINCT = 8 << 20, 1 << 18
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_TABLE = bytes(10 if b in BREAKS else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit integers whose every bit depends on all bits of the given ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = scrambled(np.arange(1, 257, dtype=np.uint64))


def plain(text: str | None) -> bytes:
    """A text in lower-case A-Z, its words apart by spaces and its pieces by line feeds."""
    return (text or "").encode().translate(_TABLE)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to blocks, each text a piece of its own."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            held[lang].append(plain(text.as_py()))
            size += len(held[lang][-1]) + 1
            if size >= BLOCK:
                yield from ((k, b"\n".join(v)) for k, v in held.items())
                held, size = defaultdict(list), 0
    yield from ((k, b"\n".join(v)) for k, v in held.items())


def hashed_words(lang: str, block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, which depends on the language, and the number of its piece."""
    data = np.frombuffer(block, np.uint8)
    breaks = data == 10
    edges = np.flatnonzero(np.diff((data != 32) & ~breaks, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # In steps, since every byte takes eight while it is hashed.
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + (1 << 20))))
        lengths = ends[at:upto] - starts[at:upto]
        first = np.cumsum(lengths) - lengths
        letter = np.arange(lengths.sum())
        within = letter - np.repeat(first, lengths)
        values = _LETTERS[data[within + np.repeat(starts[at:upto], lengths)]]
        values *= scrambled(np.arange(1, lengths.max() + 1, dtype=np.uint64))[within] | np.uint64(1)
        hashes[at:upto] = np.add.reduceat(values, first)
        at = upto
    salt = np.uint64((zlib.crc32(lang.encode()) + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return scrambled(hashes + salt), np.searchsorted(np.flatnonzero(breaks), starts)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, last, f) of single words; a null phrase stands for all words of the language."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def flushed():
        for lang, found in counts.items():
            words = [w for w in found if w]
            hashes = hashed_words(lang, b" ".join(words))[0].view(np.int64)
            total = sum(found.values())
            texts = pa.array([w.decode() for w in words] + [None], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(texts)), texts, pa.array(np.append(hashes, 0)), pa.array([found[w] for w in words] + [total], pa.int64())],
                names=["lang", "phrase", "last", "f"],
            )
        counts.clear()

    for lang, block in blocks(batches):
        counts[lang].update(block.split())
        if sum(map(len, counts.values())) >= DISTINCT:
            yield from flushed()
    yield from flushed()


def candidates(lang: str, block: bytes, trie: Trie, ids: np.ndarray, length: int, complete: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id of a known phrase of ``length`` words, hash of the word after it, count), each pair once.

    If the trie is ``complete``, phrases whose last words aren't known are left out.
    """
    words, piece = hashed_words(lang, block)
    distinct, word = np.unique(words, return_inverse=True)
    ranks = trie.ranks(distinct)[word]
    slots = np.zeros(len(words), np.int64)
    for k in range(length):
        slots = trie.walk(slots[: len(words) - k], ranks[k:])
    slots, after = slots[: max(0, len(words) - length)], slots[1:]
    known = (slots >= 0) & (piece[: len(slots)] == piece[length:])
    if complete:
        known &= after[: len(slots)] >= 0
    at = np.flatnonzero(known)
    pairs, counts = np.unique((trie.number[slots[at]].astype(np.int64) << 32) + word[at + length], return_counts=True)
    return ids[pairs >> 32], distinct[pairs & 0xFFFFFFFF].view(np.int64), counts


def _longer(texts: DataFrame, known: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """Frequent phrases of one word more than the ``known`` ones."""
    spark = texts.sparkSession
    path = [f"w{k}" for k in range(length)]
    shards = -(-known.count() // TRIE_ROWS)
    counted, sent = [], []
    for shard in range(shards):
        part = known.where(F.pmod("id", F.lit(shards)) == shard).select("id", *path).toArrow()
        columns = [part.column(c).to_numpy().view(np.uint64) for c in path]
        sent.append(spark.sparkContext.broadcast((Trie(np.stack(columns, 1)), part.column("id").to_numpy())))

        def run(batches, shared=sent[-1]):
            trie, ids = shared.value
            for lang, block in blocks(batches):
                found = candidates(lang, block, trie, ids, length, shards == 1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["id", "last", "f"])

        counted.append(texts.mapInArrow(run, "id long, last long, f long"))
    if not counted:
        return None
    every = counted[0]
    for more in counted[1:]:
        every = every.union(more)
    frequent = every.groupBy("id", "last").agg(F.sum("f").alias("f")).where(F.col("f") >= FREQUENT)
    begin = known.select("id", "lang", "phrase", *path)
    end = words.select(F.col("w0").alias("last"), F.col("phrase").alias("word"))
    phrase = F.concat_ws(" ", "phrase", "word")
    longer = frequent.join(begin, "id").join(end, "last").select("lang", phrase.alias("phrase"), "f", F.xxhash64("lang", phrase).alias("id"), *path, F.col("last").alias(f"w{length}"))
    longer = stored(longer, "phrases")
    for shared in sent:
        shared.unpersist()
    return longer


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """(lang, phrase, f) of all runs of 1 to ``LONGEST`` words with at least ``FREQUENT`` places.

    A row with a null phrase gives the number of all words of its language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = texts.mapInArrow(_word_counts, "lang string, phrase string, last long, f long").groupBy("lang", "phrase", "last").agg(F.sum("f").alias("f"))
    words = stored(words.where(F.col("f") >= FREQUENT).select("lang", "phrase", "f", F.col("last").alias("id"), F.col("last").alias("w0")), "phrases")
    found = words.select("lang", "phrase", "f")
    words = known = words.where("phrase is not null")
    for length in range(1, LONGEST):
        known = _longer(texts, known, words, length)
        if known is None:
            break
        found = found.union(known.select("lang", "phrase", "f"))
    return found


def _runs(phrase: str, shortest: int):
    """All shorter runs of a phrase's words, of ``shortest`` words at least."""
    words = F.split(phrase, " ")
    lengths = F.sequence(F.lit(shortest), F.size(words) - 1)
    starts = lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.when(F.size(words) > shortest, F.array_distinct(F.flatten(F.transform(lengths, starts))))


def find_collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words per language, by how firmly their words hold together.

    ``a`` counts a phrase's places. Cut in two, its parts have ``l`` and ``r``
    places, and the cut scores 2,000,000 * a / (l + r), rounded down. The lowest
    cut is the phrase's score. Phrases that mostly stand inside a longer one are
    dropped. ``n`` counts all words of the language; a null language is ``und``,
    a null text has no words, and repeated rows count each time.
    """
    found = frequent_phrases(docs)
    counts = found.where("phrase is not null")
    phrases = counts.where("instr(phrase, ' ') > 0").withColumnRenamed("f", "a")
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"), F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")  # The product may exceed 64 bits.
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.select("lang", F.explode(_runs("phrase", 2)).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    covered = F.expr(f"cast(within as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {COVERED_PERCENT}")
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    totals = found.where("phrase is null").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
