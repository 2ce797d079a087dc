"""Lines that recur across documents, reported as per-document keep bitmaps."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.storage import distinct_texts, join_measured, keep, with_version

BLANKS = " \t\n\x0b\x0c\r"
LINE = "hi long, lo long, doc_id long, _version long, line int, n_lines int"


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document that loses lines: ``doc_id``, ``_version``, ``n_lines``, ``n_dropped``, ``bitmap``.

    Two lines are alike when they agree after stripping ASCII white space at
    both ends and lower-casing A-Z.  A line of at least ``min_chars`` such
    characters that ``min_docs`` documents hold stays only in the one with the
    largest ``doc_id`` (there, every copy stays).  ``bitmap`` has one bit per
    line, first line first, 1 for a line to keep; it is compressed with zlib.
    Null and empty texts are one empty line and never lose it.  Rows without an
    id take no part.  Rows with one id count as one document that holds a line;
    each different text among them has a bitmap of its own, told apart by
    ``_version``.

    Line hashes are range-partitioned and sorted by hash, then by document,
    largest first, and position.  One pass over each range sees the keeper
    first and drops the rest.  The ranges also cut by document, so the lines of
    a very common key spread over many tasks; a key that meets the edge of its
    range is settled afterwards from counts over all ranges.
    """

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            digests, ids, versions, numbers, totals = [], [], [], [], []
            for doc_id, version, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                lines = (text.as_py() or "").split("\n")
                for i, line in enumerate(lines):
                    if len(line) >= min_chars and len(line := line.strip(BLANKS)) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower()))
                        ids.append(doc_id)
                        versions.append(version)
                        numbers.append(i)
                        totals.append(len(lines))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [
                    pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64()), pa.array(versions, pa.int64()),
                    pa.array(numbers, pa.int32()), pa.array(totals, pa.int32()),
                ],
                ["hi", "lo", "doc_id", "_version", "line", "n_lines"],
            )

    order = ["hi", "lo", F.desc("doc_id")]
    lines = keep(distinct_texts(docs).mapInArrow(hashed, LINE), "line-hashes")
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order, "line")
    streamed = keep(ranged.mapInArrow(_drop_later(min_docs), LINE + ", edge boolean"), "repeated-lines")

    # Keys at a range's edge: at most two for each range.
    edge = streamed.where("edge")
    settled = (
        edge.groupBy("hi", "lo", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("hi", "lo").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    late = edge.join(F.broadcast(settled), ["hi", "lo"]).where("doc_id <> keeper")
    place = ["doc_id", "_version", "line", "n_lines"]
    dropped = streamed.where("not edge").select(place).union(late.select(place))

    @F.arrow_udf("binary")
    def bitmap(n_lines: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for n, places in zip(n_lines.to_pylist(), gone):
            kept = np.ones(n, bool)
            kept[places.values.to_numpy(zero_copy_only=False)] = False
            out.append(zlib.compress(np.packbits(kept).tobytes()))
        return pa.array(out, pa.binary())

    return (
        dropped.groupBy("doc_id", "_version").agg(F.first("n_lines").alias("n_lines"), F.collect_list("line").alias("gone"))
        .select("doc_id", "_version", "n_lines", F.size("gone").alias("n_dropped"), bitmap("n_lines", "gone").alias("bitmap"))
    )


def _drop_later(min_docs: int):
    """Stream one sorted range and pass on the lines to drop.

    Only the lines of a key's first ``min_docs`` documents are ever held.  The
    lines of the range's first key, and those held for its last, are passed on
    as ``edge``: the key may go on in the neighbouring ranges.
    """

    def stream(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, opening, doc, docs, held = None, False, None, 0, []
        for part in parts:
            out = []
            for row in zip(*(c.to_pylist() for c in part.columns)):
                if row[:2] != key:
                    if docs >= min_docs:
                        out += ((*x, False) for x in held if x[2] != held[0][2])
                    key, opening, doc, docs, held = row[:2], key is None, None, 0, []
                if row[2] != doc:
                    doc, docs = row[2], docs + 1
                if opening:
                    out.append((*row, True))
                elif docs <= min_docs:
                    held.append(row)
                else:
                    out.append((*row, False))
            yield batch(out)
        yield batch([(*x, True) for x in held])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["hi", "lo", "doc_id", "_version", "line", "n_lines", "edge"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    return stream


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that ``bitmaps`` keeps, and ``n_lines``, ``n_dropped``.

    All columns of ``docs`` stay.  A document without a bitmap keeps all lines.
    """
    marks = keep(bitmaps.select(F.col("doc_id").alias("_doc"), "_version", F.col("n_dropped").alias("_dropped"), F.col("bitmap").alias("_bitmap")), "bitmaps")

    @F.arrow_udf("string")
    def kept(texts: pa.Array, packed: pa.Array) -> pa.Array:
        out = []
        for text, bits in zip(texts, packed):
            text = text.as_py() or ""
            if bits.is_valid:
                lines = text.split("\n")
                flags = np.unpackbits(np.frombuffer(zlib.decompress(bits.as_py()), np.uint8), count=len(lines))
                text = "\n".join(compress(lines, flags))
            out.append(text)
        return pa.array(out, pa.string())

    rows = with_version(docs.withColumn("_doc", F.col("doc_id").cast("long")), "_doc")
    joined = join_measured(rows, marks, ["_doc", "_version"], "left", F.length("_bitmap") + 32)
    text = F.coalesce("text", F.lit(""))
    return joined.withColumns({
        "n_lines": F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1,
        "n_dropped": F.coalesce("_dropped", F.lit(0)),
        "text": F.when(F.col("_bitmap").isNull(), F.col("text")).otherwise(kept("text", "_bitmap")),
    }).drop("_doc", "_version", "_dropped", "_bitmap")
