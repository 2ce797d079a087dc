"""Pack tokenized documents into training sequences of one fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.storage import keep
from twofold.llm.word_tokens import WordTokens

PIECE = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary(),
}
PIECE_DDL = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
# Partitions whose open windows meet in one task of the next merge.
FAN_IN = 16


class Windows:
    """A fixed number of open sequences that take pieces of documents as they come.

    A piece goes to the open window that it fills best.  If it fits in none and
    all windows are in use, the head of the piece tops up the fullest window,
    which is then finished, and the rest opens a new one.
    """

    def __init__(self, size: int, count: int, first_id: int, shortest: int = 16):
        self.size, self.count, self.next_id, self.shortest = size, count, first_id, shortest
        self.open: list[tuple[int, list[tuple]]] = []  # tokens used, pieces
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.size:
            self._finish([(doc_id, start, ids[: self.size], total)])
            start, ids = start + self.size, ids[self.size :]
        while len(ids):
            fits = [i for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
            if fits:
                at = max(fits, key=lambda i: self.open[i][0])
                head = ids
            elif len(self.open) < self.count:
                at, head = len(self.open), ids
                self.open.append((0, []))
            else:
                at = max(range(self.count), key=lambda i: self.open[i][0])
                gap = self.size - self.open[at][0]
                head = ids[: gap if gap >= self.shortest else 0]
            used, pieces = self.open[at]
            if len(head):
                pieces.append((doc_id, start, head, total))
            self.open[at] = (used + len(head), pieces)
            start, ids = start + len(head), ids[len(head) :]
            if len(ids) or self.open[at][0] == self.size:
                self._finish(self.open.pop(at)[1])

    def _finish(self, pieces: list[tuple], keep_ids: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            raw = ids.astype("<u4").tobytes()
            self.done.append((doc_id, start, len(ids), crc32(raw), total, self.next_id, offset, raw if keep_ids else None))
            offset += len(ids)
        self.next_id += 1

    def close(self, last: bool) -> None:
        """Hand on the open windows with their ids, or finish them if nothing comes after."""
        left, self.open = self.open, []
        if last:
            self.count = 1  # each window is topped up from the next
            for _, pieces in left:
                for piece in pieces:
                    self.add(*piece)
            left, self.open = self.open, []
        for _, pieces in left:
            self._finish(pieces, keep_ids=not last)

    def take(self) -> pa.RecordBatch:
        """The rows finished since the last call."""
        rows, self.done = self.done, []
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(PIECE), PIECE.values())], list(PIECE))


def pack(docs: DataFrame, vocabulary: str | None = None, size: int = 4096, end_id: int = 2, windows: int = 16) -> DataFrame:
    """Cut and pack all documents into sequences of ``size`` tokens.

    A document's tokens are those of its whole text (null counts as empty)
    followed by ``end_id``.  Returns one row per piece: ``doc_id``, ``start``
    (the document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.  Every token lies in exactly one piece.

    ``vocabulary`` is a path that exists on every executor; by default it is
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names there.

    Each partition packs its documents in one pass with ``windows`` open
    sequences.  What is still open at its end goes, with its ids, to a task
    that packs the leftovers of ``FAN_IN`` partitions, and so on; no task ever
    gets more than ``windows * FAN_IN`` of them.
    """

    def texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

        def rows(part: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = np.append(words.encode(text.as_py() or ""), np.uint32(end_id))
                yield doc_id, 0, ids, len(ids)

        yield from packed(parts, rows, level=0, last=False)

    def packed(parts: Iterator[pa.RecordBatch], rows, level: int, last: bool) -> Iterator[pa.RecordBatch]:
        state = Windows(size, windows, (level << 56) + (TaskContext.get().partitionId() << 32))
        for part in parts:
            for row in rows(part):
                state.add(*row)
            yield state.take()
        state.close(last)
        yield state.take()

    def leftovers(level: int, last: bool):
        def rows(part: pa.RecordBatch) -> Iterable[tuple]:
            doc_id, start, total, ids = (part.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))
            return zip(doc_id, start, (np.frombuffer(x, "<u4") for x in ids), total)

        return lambda parts: packed(parts, rows, level, last)

    tables = [keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(texts, PIECE_DDL), "packed")]
    last = False
    while not last:
        left = tables[-1].where("ids is not null")
        tasks = left.select(F.shiftright("sequence_id", 32)).distinct().count()
        tasks, last = -(-tasks // FAN_IN), tasks <= FAN_IN
        merged = left.repartition(max(1, tasks)).mapInArrow(leftovers(len(tables), last), PIECE_DDL)
        tables.append(keep(merged, "packed"))
    return reduce(DataFrame.union, (t.where("ids is null").drop("ids") for t in tables))
