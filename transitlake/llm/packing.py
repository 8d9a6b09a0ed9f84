"""Pack tokenised documents into training sequences of a fixed length, in order.

The documents of a partition are read as one stream of tokens. Sequences are cut
out of it so that padding plus the cost of breaking texts is least: a cut between
documents is free, one between sentences costs a little, one within a very long
sentence more. The least cost of every possible cut follows from the best
earlier cut within one window, which a queue of falling candidates yields in
constant time.

Sequences are padded to the window, except those whose length is a power of two:
the last tokens of a partition are split into such lengths where that is cheaper.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .bpe import encoder

WINDOW = 4096
#: Cost of a cut, in tokens of padding: between documents, after a sentence, elsewhere.
WHOLE, SENTENCE, BROKEN = 0, 4, 24
#: Sentences of more tokens than this may be cut after every ``STEP`` tokens.
LONG_SENTENCE, STEP = 128, 16
#: Windows packed at a time: bounds a task's memory and the work of choosing cuts.
BLOCK = 64
MARKS = [".", "!", "?", "...", "…", '."', '!"', '?"', ".)", "。", "！", "？", "।", "؟"]
PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: list[int], costs: list[int], window: int, last: bool) -> list[int]:
    """The ends of consecutive sequences, chosen among ``places`` with the costs of cutting there.

    ``places`` rise from 0, with gaps of at most ``window``. If more tokens
    follow, the tokens after the last cut wait for them; otherwise they are cut too.
    """
    spent, before = [0], [0]
    queue = deque([0])  # Places in reach whose padded cost still rises.
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0]] < place - window:
            queue.popleft()
        i = queue[0]
        spent.append(spent[i] + window - (place - places[i]) + costs[j])
        before.append(i)
        reach = spent[j] + place
        while queue and spent[queue[-1]] + places[queue[-1]] >= reach:
            queue.pop()
        queue.append(j)
    total = places[-1]
    ends = [i for i in range(len(places)) if total - places[i] <= window and (i or last or total <= window)]
    rest = {i: tail(total - places[i], window) if last else [] for i in ends}
    end = min(ends, key=lambda i: spent[i] + tail_cost(rest[i], window))
    cuts = list(np.cumsum([places[end], *rest[end]]))[1:]
    while end:
        cuts.append(places[end])
        end = before[end]
    return sorted(map(int, cuts))


def tail(tokens: int, window: int) -> list[int]:
    """The lengths into which the last tokens are cut: one padded sequence or powers of two, whichever costs less."""
    powers = [1 << k for k in reversed(range(tokens.bit_length())) if tokens >> k & 1]
    return min([[tokens] if tokens else [], powers], key=lambda lengths: tail_cost(lengths, window))


def tail_cost(lengths: list[int], window: int) -> int:
    return BROKEN * (len(lengths) - 1) + sum(window - n for n in lengths if n & (n - 1)) if lengths else 0


def sentence_ends(tokenizer: str) -> np.ndarray:
    """For every id, whether its token closes a sentence."""
    bpe = encoder(tokenizer)
    closes = np.zeros(len(bpe.names), bool)
    for ids in map(bpe.encode, MARKS):
        if len(ids) == 1:
            closes[ids] = True
    return closes


class Packer:
    """Takes documents' ids one by one and gives their pieces once their sequences are settled."""

    def __init__(self, first_sequence: int, closes: np.ndarray, window: int = WINDOW):
        self.sequence, self.closes, self.window = first_sequence, closes, window
        self.waiting: deque = deque()  # (document, ids, tokens already packed)
        self.tokens = 0

    def add(self, doc: int, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((doc, ids, 0))
        self.tokens += len(ids)
        if self.tokens >= BLOCK * self.window:
            yield from self.pack(last=False)

    def _places(self) -> tuple[list[int], list[int]]:
        """Where the waiting tokens may be cut, and the cost of each cut."""
        parts = [ids[done:] for _, ids, done in self.waiting]
        ends = np.cumsum([len(part) for part in parts])
        closes = self.closes[np.concatenate(parts)]
        closes[ends - 1] = True
        places = np.flatnonzero(closes) + 1
        costs = np.full(len(places), SENTENCE)
        costs[np.searchsorted(places, ends)] = WHOLE
        begins = np.append(0, places[:-1])
        within = [np.arange(begins[i] + STEP, places[i], STEP) for i in np.flatnonzero(places - begins > LONG_SENTENCE)]
        if within:
            cuts = np.concatenate(within)
            before = np.searchsorted(places, cuts)
            places, costs = np.insert(places, before, cuts), np.insert(costs, before, BROKEN)
        return [0, *places.tolist()], [0, *costs.tolist()]

    def pack(self, last: bool) -> Iterator[tuple]:
        """(document, start, length, CRC-32, tokens of the document, sequence, offset) of every piece that is settled."""
        if not self.waiting:
            return
        begin = 0
        for end in best_cuts(*self._places(), self.window, last):
            offset = 0
            while begin < end:
                doc, ids, start = self.waiting.popleft()
                length = min(len(ids) - start, end - begin)
                yield doc, start, length, zlib.crc32(ids[start : start + length]), len(ids), self.sequence, offset
                if start + length < len(ids):
                    self.waiting.appendleft((doc, ids, start + length))
                begin, offset, self.tokens = begin + length, offset + length, self.tokens - length
            self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer: str, keep: list[str], end_id: int = 2, window: int = WINDOW) -> DataFrame:
    """``keep`` columns of each document, once per piece, with the columns of ``PIECES``.

    Each document's ids are followed by ``end_id``, so a null or empty text is one
    token. Sequences hold documents of one partition in their order; nothing is
    shuffled. A sequence's id starts with its partition's number. ``window`` is at
    least ``LONG_SENTENCE``. Repeated rows are packed once each.
    """
    chosen = docs.select(*[docs[f"`{c}`"] for c in keep], docs["text"].cast("string").alias("__text"))
    added = StructType.fromDDL(PIECES)
    schema = StructType(chosen.schema.fields[:-1] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 33, sentence_ends(tokenizer), window)
        kept: dict[int, pa.RecordBatch] = {}  # Rows whose pieces are not all out yet, by row number.

        def made(pieces) -> Iterator[pa.RecordBatch]:
            pieces = list(pieces)
            if pieces:
                rows, *columns = zip(*pieces)
                begins = sorted(kept)
                table = pa.Table.from_batches([kept[b] for b in begins])
                arrays = [c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in table.take(pa.array(np.array(rows) - begins[0])).columns]
                yield pa.RecordBatch.from_arrays([*arrays, *[pa.array(c, pa.int64()) for c in columns]], names=schema.names)
                first = packer.waiting[0][0] if packer.waiting else rows[-1] + 1
                for b in begins:
                    if b + kept[b].num_rows <= first:
                        del kept[b]

        row = 0
        for batch in batches:
            texts = batch.column(len(keep))
            kept[row] = batch.select(range(len(keep)))
            for text in texts:
                ids = np.append(bpe.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                pieces = list(packer.add(row, ids))
                row += 1
                if pieces:
                    yield from made(pieces)
        yield from made(packer.pack(last=True))

    return chosen.mapInArrow(run, schema)
