"""Count the tokens of texts of any length with a piece vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"


class PieceCounter:
    """Count tokens as the ``sentencepiece`` library gives them for the whole text.

    A text longer than ``chunk`` characters is encoded in chunks that overlap.
    Two neighbouring encodings are joined in their overlap at a place where
    both end a token and no piece of the vocabulary holds the two characters
    around it side by side: no merge can ever cross such a place, so the tokens
    on either side are those of the whole text.  Words end at such places, and
    so do most characters of scripts written without spaces.  Without one the
    overlap doubles, and at last the chunk itself.  The vocabulary must take
    characters as they are, without normalising them.
    """

    def __init__(self, path: str, chunk: int = 1 << 16, overlap: int = 256):
        self.library = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        found = iter(self.library.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(found)) if len(t) <= self.chunk else self._long(t) for t in texts]

    def _long(self, text: str) -> int:
        total, start, cut = 0, 0, -1  # tokens up to cut are in total
        overlap, stop = self.overlap, self.chunk
        ends = self._ends(text, start, stop)
        while stop < len(text):
            after = max(cut, 0, stop - overlap)
            places = {e for e in ends if after < e < stop and text[e - 1 : e + 1].replace(" ", SPACE) not in self.joined}
            further = self._ends(text, after, stop + self.chunk) if places else []
            at = max(places.intersection(further), default=None)
            if at is not None:
                total += sum(cut < e <= at for e in ends)
                start, cut, ends, stop, overlap = after, at, further, stop + self.chunk, self.overlap
            elif after > max(cut, 0):
                overlap *= 2
            else:  # not one such place since the last cut: take a chunk twice as long
                stop += stop - start
                ends = self._ends(text, start, stop)
        return total + sum(cut < e for e in ends)

    def _ends(self, text: str, start: int, stop: int) -> list[int]:
        """Where the tokens of one chunk end in the text."""
        return [start + end for _, end in self.library.encode(text[start:stop], return_type="offset_mapping")["offsets"]]


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every document.

    Null counts as an empty text: no bytes and no tokens.  ``vocabulary`` is a
    path that exists on every executor; by default it is ``piece_bpe_32k.model``
    in the folder that ``TOKENIZER_DIR`` names there.
    """

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for part in parts:
            found = pa.array(counter.counts([t or "" for t in part.column("text").to_pylist()]), pa.int64())
            yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), found], ["doc_id", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    rows = docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
