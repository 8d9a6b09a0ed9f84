"""Score texts by how likely a language finds them.

Two scores come from one corpus. The base is a smoothed word frequency. The
model is causal self-attention over subwords: it predicts the class of the next
subword, and the corpus tells how often a class is which subword.

All counts, and what the model learns, cover every training text. Words that make up a fixed share of the
corpus are so few that every worker knows them; rarer ones are looked up by a
join, where none is frequent enough to burden one task.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .attention import CLASSES, AttentionModel, count_following
from .texts import map_texts, stored

#: A word is common from this share of all tokens; there can be no more common words than its inverse.
COMMON = 1 / 200_000
ALPHA = 0.1
REMEMBERED = 400_000
#: How byte-level rank files split a text before they encode it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A to Z) words between ASCII white space."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; each task adds up its own words first."""

    def run(batches):
        def flush():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for text in batch.column(0).slice(at, 256).to_pylist():
                    counts.update(words_of(text))
                if len(counts) > REMEMBERED:
                    yield flush()
                    counts.clear()
        yield flush()

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, StructType.fromDDL("word binary, n long"))
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def subword_encoder(path: str):
    """A tiktoken encoding from a file of base64 tokens and ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_subwords(words: DataFrame, tokenizer: str) -> dict[int, int]:
    """How often each subword occurs in counted words; at most one entry per token of the vocabulary."""

    def run(batches):
        encode = subword_encoder(tokenizer).encode_ordinary
        counts: Counter = Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for token in encode(" " + word.decode()):
                    counts[token] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["token", "n"])

    parts = words.mapInArrow(run, StructType.fromDDL("token long, n long"))
    return {r["token"]: r["n"] for r in parts.groupBy("token").agg(F.sum("n").alias("n")).collect()}


class Subwords:
    """Classes of a text's subwords, and the log10 probability of these subwords within their classes."""

    def __init__(self, counts: dict[int, int], tokenizer: str):
        self.encode = subword_encoder(tokenizer).encode_to_numpy
        size = 1 << 16
        n = np.full(size, ALPHA)
        n[list(counts)] += list(counts.values())
        # The most frequent subwords have a class each; the others share the last quarter of the classes.
        single = CLASSES * 3 // 4
        rank = np.empty(size, np.int64)
        rank[np.argsort(-n, kind="stable")] = np.arange(size)
        self.classes = np.where(rank < single - 1, rank + 1, single + rank % (CLASSES - single)).astype(np.int32)
        self.within = np.log10(n / np.bincount(self.classes, n, CLASSES)[self.classes])

    def read(self, words: list[bytes]) -> tuple[np.ndarray, float]:
        tokens = self.encode(" " + b" ".join(words).decode(), disallowed_special=()) if words else np.zeros(0, np.int64)
        return self.classes[tokens], float(self.within[tokens].sum())


def _read_together(batches: Iterator[pa.RecordBatch], reader: Subwords, together: int) -> Iterator[list[np.ndarray]]:
    """The classes of all texts, in groups of about ``together`` subwords."""
    waiting, length = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            for text in batch.column(0).slice(at, 256).to_pylist():
                waiting.append(reader.read(words_of(text))[0])
                length += len(waiting[-1])
                if length > together:
                    yield waiting
                    waiting, length = [], 0
    if waiting:
        yield waiting


def count_class_pairs(docs: DataFrame, subwords: dict[int, int], tokenizer: str, together: int = 2_000_000) -> np.ndarray:
    """``count_following`` over all texts. Each task adds up its own; the driver gets one number per pair of classes."""

    def run(batches):
        total = 0
        for texts in _read_together(batches, Subwords(subwords, tokenizer), together):
            total = total + count_following(texts)
        flat = np.ravel(total)
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(flat[cells], pa.int64())], names=["cell", "n"])

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, StructType.fromDDL("cell int, n long"))
    found = parts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * CLASSES * CLASSES)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def fit_attention(docs: DataFrame, model: AttentionModel, subwords: dict[int, int], tokenizer: str, together: int = 2_000_000) -> int:
    """Learn where to attend from all texts; return the number of subwords and ends learned from.

    Each task learns from its own texts. The model takes the mean of their weights, by the subwords each has read.
    """
    shared = docs.sparkSession.sparkContext.broadcast((subwords, model))

    def run(batches):
        subwords, model = shared.value
        weights, learned = model.learn(_read_together(batches, Subwords(subwords, tokenizer), together))
        if learned:
            columns = [pa.array(np.arange(len(weights)), pa.int32()), pa.array(weights.astype(float) * learned), pa.array(np.full(len(weights), learned), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["cell", "weight", "n"])

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, StructType.fromDDL("cell int, weight double, n long"))
    found = parts.groupBy("cell").agg((F.sum("weight") / F.sum("n")).alias("weight"), F.sum("n").alias("n")).orderBy("cell").toArrow()
    if not found.num_rows:
        return 0
    model.attend(found["weight"].to_numpy())
    return found["n"][0].as_py()


def _log10_share(n: Column, total: float, distinct: int) -> Column:
    return F.log10((n + ALPHA) / (total + ALPHA * (distinct + 1)))


def score_texts(docs: DataFrame, training: Column, tokenizer: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each whole text.

    Both scores are log10 probabilities of a text's words and its end. Both learn
    from all rows where ``training`` holds. A null text counts as empty: one token, its end.
    """
    chosen = docs.where(training)
    counts = stored(count_words(chosen), "words")
    texts = chosen.count()
    found = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, distinct = found["n"] + texts, found["v"] + (texts > 0)
    least = max(1, math.ceil(total * COMMON))
    common = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= least).toLocalIterator()}
    subwords = count_subwords(counts, tokenizer)
    model = AttentionModel(count_class_pairs(chosen, subwords, tokenizer))
    fit_attention(chosen, model, subwords, tokenizer)
    scale = total + ALPHA * (distinct + 1)
    end = math.log10((texts + ALPHA) / scale)
    shared = docs.sparkSession.sparkContext.broadcast((common, subwords, model))

    def make():
        common, subwords, model = shared.value
        reader = Subwords(subwords, tokenizer)
        tables = model.tables()
        logs = {w: math.log10((n + ALPHA) / scale) for w, n in common.items()}

        def run(texts_read):
            out = {"n_tokens": [], "common": [], "common_score": [], "rare": [], "score": []}
            classes, within = [], []
            for text in texts_read:
                words = words_of(text)
                found = list(map(logs.get, words))
                n_rare = found.count(None)
                rare = Counter([w for w, x in zip(words, found) if x is None]) if n_rare else {}
                ids, share = reader.read(words)
                classes.append(ids)
                within.append(share)
                out["n_tokens"].append(len(words) + 1)
                out["common"].append(len(words) - n_rare)
                out["common_score"].append(float(sum(filter(None, found))))
                out["rare"].append([{"word": w, "times": n} for w, n in rare.items()])
            out["score"] = (model.log_probabilities(classes, tables) + within).tolist()
            return out

        return run

    fields = "n_tokens long, common long, common_score double, rare array<struct<word: binary, times: int>>, score double"
    numbered = docs.select(*keep, "text", F.monotonically_increasing_id().alias("__row"))
    read = stored(map_texts(numbered, make, fields, [*keep, "__row"]), "scores")
    rare = read.select("__row", F.explode("rare").alias("r")).select("__row", "r.*").join(counts.where(F.col("n") < least), "word", "left")
    looked_up = rare.groupBy("__row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * _log10_share(F.coalesce("n", F.lit(0)), total, distinct)).alias("rare_score"),
    )
    return read.join(looked_up, "__row", "left").select(
        *keep,
        "n_tokens",
        (F.col("common") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + end).alias("base_score"),
        "score",
    )
