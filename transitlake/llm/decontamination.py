"""Find benchmark questions in documents, also with other numbers, names or units.

Words become templates: numbers, names (capitalised words within a sentence) and
units are replaced by typed placeholders, runs of one type by a single one.
Windows of template words are joined by hash. A match counts if its slots are
consistent: one value of the question always stands for one value of the
document. Questions whose templates say too little, being short or made mostly of
names and numbers, are found by their own words instead.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 8
#: Windows with fewer literal words than this say too little, and so do whole questions of fewer words.
LITERAL = 5
# Common units of measure and currencies, as written after a number.
UNITS = set("m cm mm km in ft yd mi mile miles meter meters metre metres g kg mg lb lbs oz ton tons l ml litre litres liter liters gallon gallons s sec min h hr hour hours minute minutes second seconds day days week weeks month months year years kmh mph dollar dollars euro euros pound pounds cent cents usd eur gbp percent degrees".split())
NUMBER, UNIT, NAME = 1, 2, 3
#: Above the word's own code: whether it is capitalised or ends a sentence, then its type.
_CAPITAL, _ENDS, _TYPE = 1 << 40, 1 << 41, 42
_NUMERIC = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*%?")
#: The filter that a document's windows pass before the join has this many cells, whatever the benchmark's size.
CELLS = 1 << 20
REMEMBERED = 200_000


class Templates:
    """Turns texts into template words; remembers how each word reads."""

    def __init__(self):
        self.codes: dict[str, int] = {}
        self.powers = np.full(WINDOW, 0x9E3779B97F4A7C15, np.uint64).cumprod()

    def _code(self, word: str) -> int:
        bare = word.strip(".,;:!?\"'()[]{}«»…-")
        code = zlib.crc32(bare.lower().encode()) + 16
        if _NUMERIC.fullmatch(bare):
            code |= NUMBER << _TYPE
        elif bare.lower() in UNITS:
            code |= UNIT << _TYPE
        elif bare[:1].isupper():
            code |= _CAPITAL
        code |= _ENDS if word[-1] in ".!?:" else 0
        if len(self.codes) > REMEMBERED:
            self.codes.clear()
        self.codes[word] = code
        return code

    def hashes(self, codes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
        """A hash of every window of ``size`` codes."""
        n = max(0, len(codes) - size + 1)
        mixed = codes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(salt)
        mixed ^= mixed >> np.uint64(32)
        found = sum(mixed[k : k + n] * self.powers[k] for k in range(size))
        found ^= found >> np.uint64(29)
        return found.view(np.int64)

    def windows(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words and their codes, where each template word starts (and the end), the template, and its windows' hashes and worth."""
        words = text.split()
        known = self.codes.get
        codes = np.array([known(w) or self._code(w) for w in words], np.int64)
        within = np.ones(len(codes), bool)
        within[:1], within[1:] = False, (codes[:-1] & _ENDS) == 0
        plain, types = codes & (_CAPITAL - 1), codes >> _TYPE
        tokens = np.where(types > 0, types, np.where((codes & _CAPITAL > 0) & within, NAME, plain))
        first = np.ones(len(tokens), bool)
        first[1:] = (tokens[1:] != tokens[:-1]) | (tokens[1:] > NAME)
        starts = np.append(np.flatnonzero(first), len(words))
        template = tokens[first]
        if len(template) < WINDOW:
            return words, plain, starts, template, np.zeros(0, np.int64), np.zeros(0, bool)
        literal = np.concatenate([[0], np.cumsum(template > NAME)])
        return words, plain, starts, template, self.hashes(template, WINDOW), literal[WINDOW:] - literal[:-WINDOW] >= LITERAL


def template_windows(texts: DataFrame, key: str, cells: np.ndarray | None = None, sizes: list[int] | None = None) -> DataFrame:
    """A row per window: ``key``, ``at`` (its position), ``hash``, ``slots`` (values by place), ``total`` windows and ``size``.

    ``size`` is 0 for windows of a template. A text without a telling one has
    windows of its own words, of up to ``WINDOW`` words each; with fewer than
    ``LITERAL`` words, or null, it has none. With ``cells``, only windows whose cell
    is set: those of the template, and those of own words in each of ``sizes``.
    """
    chosen = texts.select(F.col(key), F.col("text").cast("string").alias("text")).where("text is not null")
    schema = StructType([chosen.schema[0], *StructType.fromDDL("at int, hash long, slots array<string>, total int, size int").fields])

    def run(batches):
        reader = Templates()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows, at, hashes, slots, totals, widths = [], [], [], [], [], []
                part = batch.slice(first, 256)
                for row, text in enumerate(part.column(1).to_pylist()):
                    words, plain, starts, template, found, worth = reader.windows(text)
                    hit = worth if cells is None else worth & cells[found & (CELLS - 1)]
                    for i in np.flatnonzero(hit).tolist():
                        places = [i + k for k in np.flatnonzero(template[i : i + WINDOW] <= NAME).tolist()]
                        rows.append(row)
                        at.append(i)
                        hashes.append(int(found[i]))
                        slots.append([" ".join(words[starts[p] : starts[p + 1]]).strip(".,;:!?") for p in places])
                        totals.append(int(worth.sum()))
                        widths.append(0)
                    own = [min(len(words), WINDOW)] if len(words) >= LITERAL and not worth.any() else []
                    for size in own if cells is None else sizes or []:
                        found = reader.hashes(plain, size, size)
                        some = np.arange(len(found)) if cells is None else np.flatnonzero(cells[found & (CELLS - 1)])
                        rows += [row] * len(some)
                        at += some.tolist()
                        hashes += found[some].tolist()
                        slots += [[]] * len(some)
                        totals += [len(found)] * len(some)
                        widths += [size] * len(some)
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(at, pa.int32()), pa.array(hashes, pa.int64()), pa.array(slots, pa.list_(pa.string())), pa.array(totals, pa.int32()), pa.array(widths, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return chosen.mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", share: float = 0.5) -> DataFrame:
    """(``key``, item_id, share) where a document holds at least ``share`` of an item's windows with consistent slots.

    Items of fewer than ``LITERAL`` words are too short to be told from chance and
    never match. Documents with equal keys count as one.
    """
    items = template_windows(benchmark, "item_id")
    # At most CELLS small numbers reach the driver, however large the benchmark is.
    cells = np.zeros(CELLS, bool)
    cells[[r[0] for r in items.select(F.pmod("hash", F.lit(CELLS)).cast("int")).distinct().toLocalIterator()]] = True
    sizes = [r[0] for r in items.where("size > 0").select("size").distinct().collect()]  # From LITERAL to WINDOW.
    theirs = items.select("item_id", F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots"), F.col("total"))
    ours = template_windows(docs, key, cells, sizes).drop("total", "size")
    pairs = ours.join(theirs, "hash").withColumn("shift", F.col("at") - F.col("item_at"))
    values = F.explode_outer(F.arrays_zip("item_slots", "slots")).alias("slot")
    slots: list[Column] = [F.countDistinct("slot").alias("pairings"), F.countDistinct("slot.item_slots").alias("values")]
    aligned = (
        pairs.select(key, "item_id", "shift", "item_at", "total", values)
        .groupBy(key, "item_id", "shift")
        .agg(*slots, F.collect_set("item_at").alias("found"), F.max("total").alias("total"))
        .where("pairings <= values")
    )
    found = aligned.groupBy(key, "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n"), F.max("total").alias("total"))
    return found.select(key, "item_id", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= share)


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark item; null texts stay.

    Rows are told apart by their text, so repeated or missing ids do no harm.
    """
    digest = F.sha2(F.col("text").cast("string"), 256)
    keyed = docs.select(digest.alias("__digest"), "text")
    leaking = find_leaks(keyed, benchmark, "__digest").select("__digest").distinct()
    return docs.join(leaking, digest == F.col("__digest"), "left_anti")
