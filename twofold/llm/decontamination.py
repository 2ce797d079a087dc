"""Find benchmark items whose text, even reordered, appears in documents."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.storage import keep

WORD = re.compile(r"\w+")
# Separates stretches of a document that lie apart; never a word.
GAP = "|"
# Bits of the filter over benchmark seeds that every task gets: 8 MB, however large the benchmark.
FILTER_BITS = 26


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return WORD.findall((text or "").lower())


def seed_hashes(words: list[str], length: int) -> np.ndarray:
    """A rolling Karp-Rabin hash, modulo 2**64, of every ``length`` words in a row."""
    single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    rolled = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + single[i : i + len(rolled)]
    return rolled


def greedy_tiles(text: list[str], item: list[str], shortest: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in text, start in item, length)`` by greedy string tiling.

    The longest match between words that no tile covers yet becomes a tile,
    again and again, while it has at least ``shortest`` words.  Candidates come
    from equal Karp-Rabin hashes and are then compared word by word.
    """
    places = defaultdict(list)
    for j, h in enumerate(seed_hashes(item, shortest).tolist()):
        places[h].append(j)
    matches = []
    for i, h in enumerate(seed_hashes(text, shortest).tolist()):
        for j in places.get(h, ()):
            if i and j and text[i - 1] == item[j - 1]:
                continue  # part of the match that starts before
            n = 0
            while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n]:
                n += 1
            matches.append((-n, i, j))
    heapq.heapify(matches)
    used_text, used_item, tiles = bytearray(len(text)), bytearray(len(item)), []
    while matches and not all(used_item):
        n, i, j = heapq.heappop(matches)
        free = [not (a or b) for a, b in zip(used_text[i : i - n], used_item[j : j - n])]
        if all(free) and -n >= shortest:
            used_text[i : i - n] = used_item[j : j - n] = b"\1" * -n
            tiles.append((i, j, -n))
        else:  # what earlier tiles left of the match
            start = 0
            for k, ok in enumerate([*free, False]):
                if not ok:
                    if k - start >= shortest:
                        heapq.heappush(matches, (start - k, i + start, j + start))
                    start = k + 1
    return tiles


def leaked_items(docs: DataFrame, benchmark: DataFrame, tile_words: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``coverage`` (the share of the item's words
    under tiles), ``n_tiles`` and ``longest_tile`` for every pair with at least
    ``min_coverage``.  Tiles have at least ``tile_words`` words, so items with
    fewer words are never found.  Null texts hold no words.  Items with one text
    count as one item, with the smallest of their ids.

    Documents are read once.  Only word runs that pass a filter over the
    benchmark's seeds leave that pass, with the words around them: no tile can
    hold any other word, so tiling these is tiling the whole document.  The
    filter has a fixed size; what it lets through by chance fails the join on
    seeds that follows.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = keep(items.select(F.md5("text").alias("item"), "item_id", "text"), "benchmark-items")

    def seeds(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for item, text in zip(part.column(0).to_pylist(), part.column(1)):
                words = words_of(text.as_py())
                found, times = np.unique(seed_hashes(words, tile_words).view(np.int64), return_counts=True)
                yield pa.record_batch([pa.array([item] * len(found), pa.string()), pa.array(found), pa.array(times), pa.array(np.full(len(found), len(words)))], ["item", "seed", "times", "words"])

    item_seeds = keep(items.select("item", "text").mapInArrow(seeds, "item string, seed long, times long, words long"), "benchmark-seeds")

    bit = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    cells = item_seeds.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(table)

    hits = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_hits(lambda: shared.value, tile_words), "doc_id long, seeds array<long>, words string"), "benchmark-hits")
    pairs = (
        hits.select("doc_id", F.explode("seeds").alias("seed")).join(item_seeds, "seed")
        .groupBy("doc_id", "item").agg(F.sum("times").alias("times"), F.first("words").alias("n_words"))
        .where(F.col("times") * tile_words >= F.col("n_words") * min_coverage)
        .select("doc_id", "item")
    )

    @F.arrow_udf("struct<coverage double, n_tiles int, longest_tile int>")
    def tiled(texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        out = []
        for text, item in zip(texts.to_pylist(), item_texts.to_pylist()):
            item = words_of(item)
            lengths = [n for _, _, n in greedy_tiles(text.split(" "), item, tile_words)]
            out.append({"coverage": sum(lengths) / len(item), "n_tiles": len(lengths), "longest_tile": max(lengths, default=0)})
        return pa.array(out, pa.struct([("coverage", pa.float64()), ("n_tiles", pa.int32()), ("longest_tile", pa.int32())]))

    return (
        pairs.join(hits.select("doc_id", "words"), "doc_id").join(items, "item")
        .select("doc_id", "item_id", tiled("words", "text").alias("found"))
        .select("doc_id", "item_id", "found.*").where(F.col("coverage") >= min_coverage)
    )


def _hits(cells: Callable[[], np.ndarray], length: int):
    """Per document with seeds in the filter: those seeds and the words under them."""

    def stream(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = cells().view(np.uint64)
        for part in parts:
            ids, seeds, kept = [], [], []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                words = words_of(text.as_py())
                hashes = seed_hashes(words, length)
                at = hashes & np.uint64((1 << FILTER_BITS) - 1)
                hit = np.flatnonzero(table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1))
                if len(hit):
                    under = np.unique(hit[:, None] + np.arange(length))
                    apart = np.flatnonzero(np.diff(under) > 1) + 1
                    ids.append(doc_id)
                    seeds.append(np.unique(hashes[hit].view(np.int64)))
                    kept.append(f" {GAP} ".join(" ".join(words[i] for i in run) for run in np.split(under, apart)))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(seeds, pa.list_(pa.int64())), pa.array(kept, pa.string())], ["doc_id", "seeds", "words"])

    return stream
