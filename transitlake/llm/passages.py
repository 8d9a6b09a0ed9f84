"""Remove passages that occur more than once, found by content-defined chunks.

A gear hash rolls over the bytes of a text; where the hash after a word has its
top bits clear, a chunk ends. The cut depends on the last 16 bytes alone, so a
passage is cut alike wherever it stands, whatever was inserted before it. From
every chunk on, as many chunks as hold ``LEAST_WORDS`` words share a digest. Where
that digest occurred before, these chunks stood together before and are a
repeated passage; its first occurrence stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .texts import stored

LEAST_WORDS = 20
#: Top bits of the rolling hash that must be clear: a chunk ends after one word in four.
CLEAR_BITS = 2
# One pseudo-random number per byte value.
_GEAR = np.random.default_rng(2024).integers(0, 1 << 16, 256, dtype=np.uint16)
_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
#: Bits of a place that number the chunks of one text; the others are a hash of the row.
INDEX_BITS = 24


def chunk_ends(data: bytes) -> np.ndarray:
    """Where the chunks of a text end; white space in ``data`` must be spaces."""
    codes = np.frombuffer(data, np.uint8)
    rolled = _GEAR[codes]
    for width in (1, 2, 4, 8):  # After these steps each value covers the last 16 bytes.
        rolled[width:] += rolled[:-width] << np.uint16(width)
    # A word ends where a space follows; the chunk takes the space along.
    ends = np.flatnonzero((codes[:-1] != 32) & (codes[1:] == 32))
    ends = ends[rolled[ends] >> np.uint16(16 - CLEAR_BITS) == 0] + 2
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def chunks(text: str, least_words: int = LEAST_WORDS) -> tuple[bytes, list[tuple[int, int]], list[int], list[int]]:
    """The bytes of a text, its chunks as (start, end), and its spans.

    A span starts at each chunk and takes the fewest chunks that hold
    ``least_words``; returned are the digests of the spans and the chunks they end
    before. The last chunks start none if too few words follow.
    """
    import xxhash

    data = text.encode()
    plain = data.translate(_SPACES)
    ends = chunk_ends(plain).tolist() if plain else []
    places = list(zip([0, *ends[:-1]], ends))
    parts = [plain[a:b].strip() for a, b in places]
    words = np.cumsum([0, *(len(x.split()) for x in parts)])
    stops = np.searchsorted(words, words[:-1] + max(1, least_words))
    stops = stops[stops < len(words)].tolist()
    single = b"".join(map(xxhash.xxh3_64_digest, parts))
    return data, places, [xxhash.xxh3_64_intdigest(single[8 * i : 8 * j]) - (1 << 63) for i, j in enumerate(stops)], stops


def _row(docs: DataFrame, key: str):
    """39 bits that tell rows apart; a clash of two rows is harmless, as digests are compared before a cut."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.col("text").cast("string")), 25)


def _span_places(docs: DataFrame, key: str, least_words: int) -> DataFrame:
    """A row per span: its digest and its place (row and number of its first chunk)."""
    rows = docs.select(_row(docs, key).alias("row"), F.col("text").cast("string").alias("text")).where("text is not null")
    schema = StructType.fromDDL("digest long, place long")

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                digests, places = [], []
                for row, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    found = chunks(text, least_words)[2]
                    digests += found
                    places.append((row << INDEX_BITS) + np.arange(len(found), dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), pa.array(np.concatenate(places), pa.int64())], names=["digest", "place"])

    return rows.mapInArrow(run, schema)


def repeated_spans(docs: DataFrame, key: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """A row per text with spans that occurred before: ``row``, and ``again`` with their numbers and digests."""
    places = _span_places(docs, key, least_words)
    first = places.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that the join below deals out both sides anew and can split a frequent digest.
    later = places.join(stored(first, "chunks"), "digest").where("place > first")
    number = F.col("place").bitwiseAND((1 << INDEX_BITS) - 1).cast("int").alias("number")
    return later.groupBy(F.shiftrightunsigned("place", INDEX_BITS).alias("row")).agg(F.collect_list(F.struct(number, "digest")).alias("again"))


def cut_passages(text: str, again: dict[int, int], least_words: int = LEAST_WORDS) -> tuple[str, int]:
    """The text without its repeated passages, and how many words went."""
    data, places, digests, stops = chunks(text, least_words)
    kept, start, gone, i = [], 0, 0, 0
    while i < len(digests):
        if again.get(i) != digests[i]:
            i += 1
            continue
        first, stop = i, stops[i]
        while i < min(stop + 1, len(digests)):  # Spans that overlap or touch are cut as one.
            if again.get(i) == digests[i]:
                stop = stops[i]
            i += 1
        i = max(i, stop)
        kept.append(data[start : places[first][0]])
        start = places[stop - 1][1]
        gone += len(data[places[first][0] : start].split())
    return b"".join([*kept, data[start:]]).decode(), gone


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, repeated passages cut from ``text``, and ``removed_words``.

    Null and empty texts stay as they are. Rows with equal ``key`` and text count
    as one text, so neither loses what they share. Chunks that lie only partly in
    a repeated passage stay, a few words at either end.
    """
    names = docs.columns
    again = repeated_spans(docs, key, least_words)
    joined = docs.withColumn("__row", _row(docs, key)).join(again.toDF("__row", "__again"), "__row", "left")

    @F.pandas_udf("text string, removed_words long")
    def cut(texts, repeats):
        import pandas as pd

        found = [(t, 0) if t is None or r is None else cut_passages(t, {x["number"]: x["digest"] for x in r}, least_words) for t, r in zip(texts, repeats)]
        return pd.DataFrame(found, columns=["text", "removed_words"])

    done = joined.withColumn("__cut", F.when(F.col("__again").isNotNull(), cut(F.col("text").cast("string"), "__again")))
    text = F.when(F.col("__again").isNull(), F.col("text")).otherwise(F.col("__cut.text")).alias("text")
    return done.select(*[text if c == "text" else F.col(f"`{c}`") for c in names], F.coalesce("__cut.removed_words", F.lit(0)).alias("removed_words"))
