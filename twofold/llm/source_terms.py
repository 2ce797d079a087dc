"""How the wording of each source differs from that of the others, language by language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm.storage import join_measured, keep

# Letters A-Z and all characters beyond ASCII make up terms.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Shares are whole numbers out of this.
SCALE = 1_000_000_000
# Sources whose shares one task compares with those of as many others, for so many terms at a time.
TILE, TERMS = 128, 4_096

# Text that is counted together, as one block.
BLOCK_BYTES = 32 << 20
POSTING = "lang string, chunk string, block long, holders int, docs array<int>, sources array<string>, counts array<int>"


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of at most ``BLOCK_BYTES`` of text, or one longer text."""
    for part in parts:
        ends = np.cumsum(pc.binary_length(part.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            most = (ends[first - 1] if first else 0) + BLOCK_BYTES
            last = max(int(np.searchsorted(ends, most, side="right")), first + 1)
            yield part.slice(first, last - first)
            first = last


def _postings(min_docs: int):
    """For each block and language: the white-space chunks of its texts, how many texts hold each, and how often by source.

    The texts that hold a chunk are listed, by their number in the block, only
    if they are fewer than ``min_docs``.
    """

    def heads(*columns: np.ndarray) -> np.ndarray:
        new = np.append(True, np.any([x[1:] != x[:-1] for x in columns], axis=0))
        return np.flatnonzero(new[: len(columns[0])])

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(_blocks(parts)):
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            order = np.lexsort([x.indices.to_numpy() for x in (source, lang)])
            langs, sources = (x.indices.to_numpy()[order] for x in (lang, source))
            place = np.argsort(order)  # a text's number: those of one language and source follow each other

            split = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text")))
            words = split.flatten().dictionary_encode()
            text = np.repeat(place, pc.list_value_length(split).to_numpy(zero_copy_only=False))
            pairs, times = np.unique(words.indices.to_numpy().astype(np.int64) * len(place) + text, return_counts=True)
            word, text = np.divmod(pairs, len(place))

            by_source = heads(word, langs[text], sources[text])
            rows = heads(word[by_source], langs[text[by_source]])
            first = by_source[rows]
            holders = np.diff(np.append(first, len(text)))
            listed = np.where(holders < min_docs, holders, 0)
            lists = pa.array(np.append(rows, len(by_source)).astype(np.int32))
            batch = pa.record_batch(
                [
                    lang.dictionary.take(pa.array(langs[text[first]])), words.dictionary.take(pa.array(word[first])),
                    pa.array(np.full(len(rows), (TaskContext.get().partitionId() << 32) + number)), pa.array(holders.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(listed)).astype(np.int32)), pa.array(text[np.repeat(listed > 0, holders)].astype(np.int32))),
                    pa.ListArray.from_arrays(lists, source.dictionary.take(pa.array(sources[text[by_source]]))),
                    pa.ListArray.from_arrays(lists, pa.array((np.add.reduceat(times, by_source) if len(times) else times).astype(np.int32))),
                ],
                ["lang", "chunk", "block", "holders", "docs", "sources", "counts"],
            )
            yield batch.filter(pc.not_equal(batch["chunk"], ""))

    return counted


def term_counts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``, its occurrences there, for terms that ``min_docs`` documents of the language hold.

    Terms are runs of letters and of characters beyond ASCII; only A-Z are
    lower-cased.  Null texts, languages and sources are empty; every row is a
    document of its own.

    Whole texts are counted by white-space chunks, one block of documents at a
    time, so a common word costs one row for each block.  Every distinct chunk
    of the corpus is split into terms once, and its terms are joined back.

    A document may hold a term in several chunks (``word``, ``word.``).  So a
    term has at least as many documents as its commonest chunk, and at most as
    many as all its chunks together.  Where that does not settle it, all its
    chunks are rare, and the documents that hold them are counted.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    postings = keep(rows.mapInArrow(_postings(min_docs), POSTING), "chunk-postings")

    # One shuffle by chunk serves both groupings.
    chunks = postings.select("chunk", "lang", "holders").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("holders").alias("holders"))
    chunks = chunks.groupBy("chunk").agg(F.collect_list(F.struct("lang", "holders")).alias("langs"))
    split = chunks.select("chunk", "langs", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    terms = keep(split.select("chunk", "term", F.inline("langs")), "chunk-terms")  # a term is there as often as the chunk has it

    most = terms.groupBy("lang", "term").agg(F.sum("holders").alias("most"), (F.max("holders") >= min_docs).alias("sure"))
    possible = keep(most.where(F.col("most") >= min_docs).drop("most"), "possible-terms")
    text_size = lambda *names: sum((F.octet_length(c) for c in names), F.lit(48))
    terms = keep(join_measured(terms.drop("holders"), possible, ["lang", "term"], "inner", text_size("lang", "term")), "possible-chunks")

    unsure = keep(terms.where("not sure").select("lang", "chunk", "term"), "unsure-chunks")
    holding = join_measured(postings.select("lang", "chunk", "block", "docs"), unsure, ["lang", "chunk"], "inner", text_size("lang", "chunk", "term"))
    holding = holding.select("lang", "term", "block", F.explode("docs").alias("doc")).distinct()
    found = holding.groupBy("lang", "term").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")
    found = join_measured(terms.where("not sure"), keep(found, "found-terms"), ["lang", "term"], "left_semi", text_size("lang", "term"))
    kept = keep(terms.where("sure").unionByName(found).drop("sure"), "kept-chunks")

    # The chunks with their terms are the smaller side: hashing them saves sorting all postings.
    joined = postings.select("lang", "chunk", "sources", "counts").join(kept.hint("shuffle_hash"), ["lang", "chunk"])
    each = joined.select("lang", "term", F.inline(F.arrays_zip("sources", "counts")))
    return each.groupBy("lang", F.col("sources").alias("source"), "term").agg(F.sum("counts").alias("n"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the shares of common terms between the sources of each language.

    Each language keeps the terms that at least ``min_docs`` of its documents
    hold.  A source's share of a term is smoothed, ``(n + 2) / (N + 2 * V)`` for
    ``n`` of its ``N`` kept occurrences and ``V`` kept terms, and taken as a
    whole number out of ``SCALE``, plus 1.  Two shares p and q are
    ``(p - q)^2 / (p + q)`` apart, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``,
    from 1 for the largest value, ties by item.  Part ``pair`` has the summed
    distance to each other source of the language; part ``term`` has the
    ``top`` terms that the source uses more than its language does, by
    distance.  Every language and source of ``docs`` is compared, also where it
    has no terms; see :func:`term_counts` for nulls and repeated rows.  An
    empty table gives an empty result.
    """
    groups = keep(docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct(), "sources")
    counts = keep(term_counts(docs, min_docs), "term-counts")
    whole = keep(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")), "language-terms")

    # One small row for each source: its total, and what its language's terms come to.
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs.drop("lang_total"), "lang", "left").fillna(0, ["total", "terms"])
    whole = whole.join(langs, "lang").select("lang", "term", _share("lang_n", "lang_total", "terms").alias("q"))
    groups = keep(groups.withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms")).otherwise(1)), "source-totals")

    shares = counts.join(groups, ["lang", "source"]).join(whole, ["lang", "term"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("p"), "q",
    )
    shares = keep(shares, "term-shares")
    first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    pairs = _pair_distances(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return terms.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top).union(pairs.withColumn("rank", F.row_number().over(first)))


def _share(count: Column | str, total: str, terms: str) -> Column:
    """The smoothed share of ``count`` in ``total``, plus 1; exact for counts of any size."""
    count = (F.col(count) if isinstance(count, str) else count).cast("long") + 2
    whole = F.col(total) + 2 * F.col(terms)
    share = lambda n: F.call_function("div", n * F.lit(SCALE), whole) + 1
    # Integers of 64 bits hold the product for all but huge counts.
    return F.when(count < (1 << 63) // SCALE, share(count)).otherwise(share(count.cast("decimal(20,0)")))


def _pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, summed over its kept terms.

    ``groups`` has the share ``absent`` of a term that a source lacks.  Sources
    are dealt into tiles and terms into buckets; one task compares two tiles on
    one bucket, so its memory depends on neither number.
    """
    most, terms = groups.groupBy("lang").agg(F.count("*").alias("n"), F.max("terms").alias("terms")).agg(F.max("n"), F.max("terms")).first()
    tiles, buckets = -(-(most or 1) // TILE), -(-(terms or 1) // TERMS)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    def in_tiles(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("tile", F.pmod(F.xxhash64("source"), F.lit(tiles))).withColumn("other", every(tiles))
        return rows.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other")

    def compare(sources: pa.Table, rows: pa.Table) -> pa.Table:
        """Sums over the terms of one bucket that any of the sources has."""
        names, tile = sources["source"].to_pylist(), sources["tile"].to_numpy()
        place = {x: i for i, x in enumerate(names)}
        terms = rows["term"].combine_chunks().dictionary_encode()
        terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
        share = np.tile(sources["absent"].to_numpy(), (len(terms.dictionary) + 1, 1))  # the last row is a term that none has
        share[terms.indices.to_numpy(), [place[x] for x in rows["source"].to_pylist()]] = rows["p"].to_numpy()
        lang, one_tile, out = sources["lang"][0].as_py(), sources["low"][0] == sources["high"][0], []
        for i, name in enumerate(names):
            apart = (share - share[:, i : i + 1]) ** 2 // (share + share[:, i : i + 1])
            # Two tiles are compared with each other, not within themselves.
            others = np.flatnonzero(np.arange(len(names)) != i if one_tile else tile != tile[i])
            sums = apart[:-1].sum(axis=0)
            out += ((lang, name, names[j], int(sums[j]), len(apart) - 1, int(apart[-1, j])) for j in others)
        columns = zip(*out) if out else [()] * 6
        kinds = [pa.string()] * 3 + [pa.int64()] * 3
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "item", "value", "seen", "absent"])

    cell = ["lang", "low", "high", "bucket"]
    partial = (
        in_tiles(groups.select("lang", "source", "absent")).withColumn("bucket", every(buckets)).groupBy(*cell)
        .cogroup(in_tiles(shares.select("lang", "source", "term", "p")).withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets))).groupBy(*cell))
        .applyInArrow(compare, "lang string, source string, item string, value long, seen long, absent long")
    )
    sums = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.first("absent").alias("absent"))
    rest = sums.join(F.broadcast(groups.groupBy("lang").agg(F.max("terms").alias("terms"))), "lang")
    return rest.select("lang", "source", "item", (F.col("value") + (F.col("terms") - F.col("seen")) * F.col("absent")).alias("value"))
