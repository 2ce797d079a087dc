"""Remove long byte strings that already occur earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.storage import distinct_texts, join_measured, keep, with_version
from twofold.llm.suffix_array import common_prefixes, suffix_array

# Bytes of an anchor, by which equal strings find each other; a multiple of 8.
# Longer ones seldom recur by chance, shorter ones cut a text into fewer segments.
GRAM = 24
# Bits of a filter that says which segments a step needs; every executor gets it whole.
FILTER_BITS = 1 << 28
# Text that one task sorts at a time.
SHARD_BYTES = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)
# A random number for each byte value.
CODES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)
SEGMENT = "anchor long, segment long, doc_id long, _version long, start int, stop int"
SPAN = "doc_id long, _version long, start int, stop int"


def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))


def content_hashes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of parts of a text; equal bytes have equal hashes wherever they stand."""
    codes = CODES[np.frombuffer(data, np.uint8)]
    sums = np.append(np.uint64(0), np.cumsum(codes * _powers(len(data) - 1, int(ODD)), dtype=np.uint64))
    return ((sums[stops] - sums[starts]) * _powers(len(data) - 1, pow(int(ODD), -1, 1 << 64))[starts]).view(np.int64)


def segments(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Cut a text into segments so that equal strings of ``length`` bytes fall to equal anchors.

    The anchor of a string is the gram with the smallest hash in it, the first
    of equals.  Strings that start one after the other and have the same anchor
    form one segment.  Returns the segments' anchors, content hashes, starts
    and ends; neighbours overlap by ``length - 1`` bytes.
    """
    n = len(data)
    if n < length:
        return (np.empty(0, np.int64),) * 4
    grams = np.zeros(n - GRAM + 1, np.uint64)
    for at in range(0, GRAM, 8):
        grams = (grams + np.ndarray(grams.shape, "<u8", data, at, (1,))) * ODD
        grams ^= grams >> np.uint64(29)
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    window, size = length - GRAM + 1, 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if window > size:
        least = np.minimum(least[: n - length + 1], least[window - size :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
    stops = np.append(starts[1:], len(anchor)) + length - 1
    return grams[anchor[starts]].view(np.int64), content_hashes(data, starts, stops), starts, stops


def bit_filter(values: DataFrame) -> Broadcast:
    """A bitmap of ``FILTER_BITS`` in which each value of the only column sets one bit, sent to every executor."""
    bit = F.pmod(F.col(values.columns[0]), F.lit(FILTER_BITS)) + 1  # the bitmap functions count from 1
    parts = values.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, found in parts.toLocalIterator():
        found = np.frombuffer(found, np.uint8)[: len(bits)]
        first = (part - 1) * 4096  # bytes in one part
        bits[first : first + len(found)] = found
    return values.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be in the filter: true for all that are, and for some others."""
    bit = values.view(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Bytes under any string of ``length`` bytes that also starts earlier.

    Earlier means in a smaller ``doc_id``, or before it in the same document;
    overlapping occurrences count.  Returns ``doc_id``, ``_version`` and ``spans``, the
    maximal runs ``(start, stop)`` of such bytes in the UTF-8 text, for each
    document that has any.  Strings never cross documents.  Null texts are
    empty; rows without an id take no part.  Rows that agree in id and text are
    one document and lose the same bytes.  Different texts with one id are
    documents of their own, told apart and ordered by ``_version``.

    Each text is cut into short segments by anchors that any two equal strings
    share.  Anchors that occur once in the corpus are dropped.  Of equal
    segments only the first goes on, the others are repeats from end to end, so
    a large group of copies costs one segment.  What remains meets by anchor in
    shards; a suffix array of each shard, with the prefixes its neighbours
    share, shows which strings occur again.  Texts are cut anew for each step and
    bitmaps say which segments it needs, so whole texts are never shuffled; a
    segment let through by chance costs work and changes no result.  An anchor with more different
    segments than fit into a shard, such as a short line that many documents
    share, is split: there every string of ``length`` bytes meets its equals by
    its own hash.
    """
    docs = distinct_texts(docs)

    def cuts(may_recur: Broadcast | None = None) -> DataFrame:
        """The segments of all texts, or those that repeat in their text or whose anchor may recur."""

        def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_id, version, data in _texts(parts):
                anchors, content, starts, stops = segments(data, length)
                again = _occurred(content)
                columns = anchors, content, starts.astype(np.int32), stops.astype(np.int32), again
                if may_recur:
                    chosen = again | may_hold(may_recur.value, anchors)
                    columns = [x[chosen] for x in columns]
                if len(columns[0]):
                    own = (np.full(len(columns[0]), x, np.int64) for x in (doc_id, version))
                    yield pa.record_batch([pa.array(x) for x in (*columns[:2], *own, *columns[2:])], ["anchor", "segment", "doc_id", "_version", "start", "stop", "again"])

        return docs.mapInArrow(_gathered(cut), SEGMENT + ", again boolean")

    # Cutting twice costs less than storing all segments, of which most are dropped.
    common = cuts().where("not again").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    recurring = keep(cuts(bit_filter(keep(common, "anchors"))), "recurring-segments")
    shared = recurring.where("not again")

    # All texts of the first id go on: ``most`` is the most rows that a segment can have then.
    most = F.count_if(F.col("_version") != 0) + 1
    distinct = keep(shared.groupBy("anchor", "segment").agg(F.min("doc_id").alias("first_id"), most.alias("most"), F.count("*").alias("n")), "distinct-segments")
    copies = shared.join(distinct.where("n > 1").select("anchor", "segment", "first_id"), ["anchor", "segment"]).where("doc_id <> first_id")
    varied = keep(distinct.groupBy("anchor").agg(F.sum("most").alias("n")).where("n > 1"), "varied-anchors")
    firsts = distinct.select(F.col("segment").bitwiseXOR(F.col("first_id")))
    pieces = keep(_first_segments(docs, bit_filter(varied.select("anchor")), bit_filter(firsts), length), "first-segments")

    # No segment is longer than twice the length.
    crowded = keep(varied.where(F.col("n") > SHARD_BYTES // (2 * length)).select("anchor"), "crowded-anchors")
    found = keep(_repeats_in_shards(join_measured(pieces, crowded, "anchor", "left_anti", F.lit(16)), length), "shard-repeats")
    split = _repeats_by_hash(join_measured(pieces, crowded, "anchor", "left_semi", F.lit(16)), length)
    span = ["doc_id", "_version", "start", "stop"]
    spans = recurring.where("again").select(span).union(copies.select(span)).union(found).union(split)

    @F.arrow_udf("array<struct<start int, stop int>>")
    def merged(lists: pa.Array) -> pa.Array:
        out = []
        for parts in lists:
            start, stop = (parts.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(stop[order])
            new = np.append(True, start[1:] > reach[:-1])
            ends = reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
            out.append([{"start": a, "stop": b} for a, b in zip(start[new].tolist(), ends.tolist())])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    return spans.groupBy("doc_id", "_version").agg(F.collect_list(F.struct("start", "stop")).alias("parts")).select("doc_id", "_version", merged("parts").alias("spans"))


def _texts(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    for part in parts:
        for doc_id, version, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
            yield doc_id, version, (text.as_py() or "").encode("utf-8", "surrogatepass")


def _occurred(values: np.ndarray) -> np.ndarray:
    """Whether each value also stands earlier in the array."""
    again = np.ones(len(values), bool)
    again[np.unique(values, return_index=True)[1]] = False
    return again


def _gathered(make):
    """Join the many small batches of ``make`` into fewer."""

    def stream(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in make(parts):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 50_000:
                yield pa.concat_batches(held)
                held, rows = [], 0
        if held:
            yield pa.concat_batches(held)

    return stream


def _runs(parts: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, by which they are sorted."""
    held: list[pa.RecordBatch] = []
    for part in parts:
        values = part.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for first, last in zip(edges, edges[1:]):
            if last > first:
                if held and held[-1].column(key)[0] != part.column(key)[first]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(part.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def _first_segments(docs: DataFrame, varied: Broadcast, firsts: Broadcast, length: int) -> DataFrame:
    """The bytes of segments whose anchor also has other segments, from the first document that holds each."""

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, version, data in _texts(parts):
            anchors, content, starts, stops = segments(data, length)
            chosen = may_hold(varied.value, anchors) & may_hold(firsts.value, content ^ np.int64(doc_id)) & ~_occurred(content)
            if chosen.any():
                raw = pa.array([data[a:b] for a, b in zip(starts[chosen].tolist(), stops[chosen].tolist())], pa.binary())
                own = (pa.array(np.full(len(raw), x, np.int64)) for x in (doc_id, version))
                yield pa.record_batch([pa.array(anchors[chosen]), *own, pa.array(starts[chosen].astype(np.int32)), raw], ["anchor", "doc_id", "_version", "start", "bytes"])

    return docs.mapInArrow(_gathered(cut), "anchor long, doc_id long, _version long, start int, bytes binary")


def _repeats_in_shards(pieces: DataFrame, length: int) -> DataFrame:
    """Repeats between the given segments, by a suffix array for each shard of anchors."""
    total = pieces.agg(F.sum(F.octet_length("bytes").cast("long"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_BYTES + 1)).alias("shard")
    # As many tasks as any shuffle has; each works through its shards one by one.
    shards = pieces.select(shard, "doc_id", "_version", "start", "bytes").repartition("shard").sortWithinPartitions("shard", "doc_id", "_version", "start")

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(parts, "shard"):
            raw = rows["bytes"].to_pylist()
            at, first, last = repeats([len(x) for x in raw], b"".join(raw), length)
            start = rows["start"].to_numpy()[at]
            ids = (pa.array(rows[x].to_numpy()[at]) for x in ("doc_id", "_version"))
            yield pa.record_batch(
                [*ids, pa.array((start + first).astype(np.int32)), pa.array((start + last).astype(np.int32))], ["doc_id", "_version", "start", "stop"]
            )

    return shards.mapInArrow(search, SPAN)


def _repeats_by_hash(pieces: DataFrame, length: int) -> DataFrame:
    """Repeats between the given segments, by the hash of every string of ``length`` bytes in them."""

    def hashed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for doc_id, version, start, data in zip(*(part.column(x).to_pylist() for x in ("doc_id", "_version", "start", "bytes"))):
                at = np.arange(len(data) - length + 1)
                ids = (pa.array(np.full(len(at), x, np.int64)) for x in (doc_id, version))
                yield pa.record_batch([pa.array(content_hashes(data, at, at + length)), *ids, pa.array((start + at).astype(np.int32))], ["content", "doc_id", "_version", "start"])

    strings = keep(pieces.mapInArrow(_gathered(hashed), "content long, doc_id long, _version long, start int"), "crowded-strings")
    place = F.struct("doc_id", "_version", "start")
    first = strings.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.join(first, "content").where(place != F.col("first")).select("doc_id", "_version", "start", (F.col("start") + length).alias("stop"))


def repeats(sizes: list[int], data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes under strings that also start earlier, in texts that lie end to end in ``data``.

    Returns runs as the text's number and their start and end in that text.
    """
    size = np.array(sizes)
    ends = np.cumsum(size + 1)  # each text is followed by a 0
    starts = ends - size - 1
    text = np.zeros(ends[-1], np.uint16)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(data, np.uint8).astype(np.uint16) + 1

    order = suffix_array(text)
    shared = common_prefixes(text, order, length + int(size.max()), starts)
    heads = np.flatnonzero(shared[order] < length)
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    again = np.zeros(len(text), bool)
    again[order] = order != earliest
    number = np.repeat(np.arange(len(size)), size + 1)
    at = np.flatnonzero(again & (np.arange(len(text)) + length < ends[number]))
    new = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(number[at]) > 0))) if len(at) else np.empty(0, int)
    last = at[np.append(new[1:], len(at)) - 1] if len(at) else at
    owner = number[at[new]]
    return owner, at[new] - starts[owner], last - starts[owner] + length


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, the bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    ``kept`` is binary: a removed run may end within a character.
    """
    marks = keep(spans.withColumnRenamed("doc_id", "_doc"), "repeated-spans")

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, lists):
            data = text.as_py()
            if spans.is_valid:
                start, stop = (spans.values.field(i).to_pylist() for i in (0, 1))
                data = b"".join(data[a:b] for a, b in zip([0, *stop], [*start, len(data)]))
            out.append(data)
        return pa.array(out, pa.binary())

    rows = with_version(docs.select(F.col("doc_id").cast("long").alias("_doc"), "text"), "_doc")
    data = F.coalesce("text", F.lit("")).cast("binary")
    joined = join_measured(rows.select("_doc", "_version", data.alias("data")), marks, ["_doc", "_version"], "left", 32 * F.size("spans") + 48)
    removed = F.expr("coalesce(aggregate(spans, 0L, (s, x) -> s + x.stop - x.start), 0L)")
    return joined.select(
        F.col("_doc").alias("doc_id"), F.when(F.col("spans").isNull(), F.col("data")).otherwise(cut("data", "spans")).alias("kept"),
        F.octet_length("data").cast("long").alias("n_bytes"), removed.alias("n_removed"), F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
    )
