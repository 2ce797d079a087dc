"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm.components import connected_components
from twofold.llm.storage import keep

BITS = 64
# Shingles whose bits are counted at a time, so that a huge text needs little memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; null or a text without words gives 0.

    A-Z are lower-cased and words are split at ASCII white space.  Every run of
    ``shingle_words`` words counts once per occurrence (a shorter text is one
    shingle), and a bit is set when it is set in over half of their hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle_words + 1))
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), BLOCK):
        part = words[first : first + BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every document."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in part.column(1)), np.uint64, part.num_rows)
            yield pa.record_batch([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    document id reachable over such links.  Documents without words share
    fingerprint 0 and are linked like any other.  Columns other than ``doc_id``
    and ``text`` are ignored.  Repeated ids give one row per input row.  Rows
    without an id link others like any row; a group of only such rows has no
    ``component_id``.

    ``max_bits`` must be even.  Every distinct fingerprint is sent to all
    values within half that distance; two fingerprints meet there exactly when
    they are within ``max_bits`` of each other.  All that meet are therefore
    linked, so each is paired with only the first of them.  Work starts from
    one row per distinct fingerprint: a large group of copies costs one row.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    marked = keep(fingerprints(docs, shingle_words), "fingerprints")
    distinct = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")

    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    ball = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks))
    met = distinct.select("fingerprint", F.explode(ball).alias("mask")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("meeting"))
    links = (
        met.select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("meeting")).alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .distinct()
    )
    groups = connected_components(keep(links, "fingerprint-links")).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
