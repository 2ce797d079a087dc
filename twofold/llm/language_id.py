"""Identify the language of documents from their text and from what is known about their source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.storage import keep

# Hash buckets of three-byte runs.
BUCKETS = 1 << 14
# All that is no letter reads as a space.
SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
# A text counts as so many runs at most: neighbouring runs are not independent.
TEXT_WEIGHT = 60.0
# Rows that a broader group counts as, in the prior of a narrower one.
SMOOTHING = 20.0
UNKNOWN = "und"


def letter_runs(text: str | None) -> np.ndarray:
    """Buckets of all three-byte runs of the lower-cased letters of a text."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass").translate(SPACED), np.uint8)
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))] if len(data) else data
    if len(data) < 3:
        return np.empty(0, np.int64)
    wide = data.astype(np.uint32)
    runs = (wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]
    return (runs * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def language_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each run in them, from ``text`` and ``lang``.

    Runs are counted over all rows with a language.  The last profile, for text
    in none of them, gives all runs the same probability.
    """

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            for lang, text in zip(part.column(0).to_pylist(), part.column(1)):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(letter_runs(text.as_py()), minlength=BUCKETS)
        for lang, total in totals.items():
            runs = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(total[runs])], ["lang", "run", "n"])

    counts = labelled.where("lang is not null").select("lang", "text").mapInArrow(counted, "lang string, run long, n long")
    table = counts.groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(table["lang"].to_pylist()))
    totals = np.full((len(names) + 1, BUCKETS), 0.5)
    index = {name: i for i, name in enumerate(names)}
    np.add.at(totals, ([index[x] for x in table["lang"].to_pylist()], table["run"].to_numpy()), table["n"].to_numpy())
    totals[-1] = 1
    return [*names, UNKNOWN], np.log(totals / totals.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, evidence: DataFrame, profiles: tuple[list[str], np.ndarray]) -> DataFrame:
    """The likeliest language of every document, given all evidence.

    ``docs`` has ``doc_id`` and ``text``; ``evidence`` has one row at most per
    ``doc_id`` with ``declared`` (the language that the markup states) and
    ``host`` (where the document comes from); both may be null or missing.
    Returns ``doc_id``, ``language``, ``probability`` and ``text_language``, the
    likeliest by text alone.  A text in none of the known languages gives
    ``und``; one without letters also gives ``und``, with probability 1, whatever
    else is stated about it.  A text too short for a run of three bytes, but
    with a letter, is decided by the other evidence alone.

    The text's likelihood is multiplied by how often texts of each language
    declare what this one does, and by the shares of the languages on its host.
    These are smoothed towards the shares under the address suffix, and those
    towards the shares over all documents.
    """
    names, table = profiles
    known, n = names[:-1], len(names)

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text in part.column(1):
                runs = letter_runs(text.as_py())
                if len(runs):
                    rows.append((table[:, runs].mean(axis=1) * min(len(runs), TEXT_WEIGHT)).tolist())
                else:
                    rows.append([0.0] * n if any(map(str.isalpha, text.as_py() or "")) else None)
            best = pa.array([int(np.argmax(r)) if r and any(r) else None for r in rows], pa.int32())
            yield pa.record_batch([part.column(0), pa.array(rows, pa.list_(pa.float64())), best], ["doc_id", "text_score", "best"])

    code = F.lower(F.substring_index(F.trim("declared"), "-", 1))
    stated = F.coalesce(F.array_position(F.lit(known).cast("array<string>"), code), F.lit(0)).cast("int")
    suffix = F.lower(F.substring_index("host", ".", -1))
    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, text_score array<double>, best int")
    rows = keep(texts.join(evidence.select("doc_id", stated.alias("stated"), F.lower("host").alias("host"), suffix.alias("suffix")), "doc_id", "left"), "text-languages")

    per_language = F.array(*(F.count_if(F.col("best") == i) for i in range(n)))
    hosts = rows.groupBy("host", "suffix").agg(per_language.alias("on_host"))
    suffixes = hosts.groupBy("suffix").agg(F.array(*(F.sum(F.col("on_host")[i]) for i in range(n))).alias("under_suffix"))
    overall = np.array(suffixes.agg(F.array(*(F.sum(F.col("under_suffix")[i]) for i in range(n)))).first()[0] or [0] * n, float)
    overall = (overall + 1) / (overall + 1).sum()
    pairs = np.ones((n, n))  # a text's language, what it declares (0: nothing known)
    for best, said, count in rows.where("best is not null and stated is not null").groupBy("best", "stated").count().collect():
        pairs[best, said] += count
    declares = np.log(pairs / pairs.sum(axis=1, keepdims=True)).T.tolist()

    def smoothed(counts: str, broader):
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: (F.get(counts, i) + SMOOTHING * F.get(broader, i)) / (total + SMOOTHING))

    suffix_prior = suffixes.select("suffix", smoothed("under_suffix", F.lit(overall.tolist())).alias("suffix_prior"))
    priors = (
        hosts.alias("h").join(suffix_prior.alias("s"), F.expr("h.suffix <=> s.suffix"))
        .select(F.col("h.host").alias("on"), smoothed("on_host", F.col("suffix_prior")).alias("prior"))
    )
    score = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.get("text_score", i) + F.ln(F.get("prior", i)) + F.coalesce(F.get(F.get(F.lit(declares), F.col("stated")), i), F.lit(0.0)),
    )
    top = F.array_max("score")
    return (
        rows.join(priors, rows.host.eqNullSafe(priors["on"])).withColumn("score", score)
        .select(
            "doc_id",
            F.coalesce(F.get(F.lit(names), F.array_position("score", top).cast("int") - 1), F.lit(UNKNOWN)).alias("language"),
            F.coalesce(1 / F.aggregate("score", F.lit(0.0), lambda s, x: s + F.exp(x - top)), F.lit(1.0)).alias("probability"),
            F.coalesce(F.get(F.lit(names), F.col("best")), F.lit(UNKNOWN)).alias("text_language"),
        )
    )


def page_evidence(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """``declared`` and ``host`` of each ``doc_id``, from the page that publishes it.

    A page's address ends in the number of its document.  Of several pages the
    one with the smallest ``page_id`` counts.  A document without a page has its
    ``source`` for a host and declares nothing; of several rows with one id the
    smallest source counts.
    """
    published = pages.select(
        F.expr("try_cast(nullif(regexp_extract(url, '^[a-z]+://[^/?#]+/(?:[^?#]*/)?([0-9]+)(?:[/.?#].*)?$', 1), '') as long)").alias("doc_id"),
        F.struct(
            "page_id", F.nullif(F.regexp_extract("url", "^[a-z]+://([^/:?#]+)", 1), F.lit("")).alias("host"),
            F.nullif(F.regexp_extract("html", "(?i)<html[^>]*\\slang\\s*=\\s*[\"']?([a-z]+)", 1), F.lit("")).alias("declared"),
        ).alias("page"),
    )
    first = published.where("doc_id is not null").groupBy("doc_id").agg(F.min("page").alias("page"))
    sources = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("source").alias("source"))
    return sources.join(first, "doc_id", "left").select("doc_id", "page.declared", F.coalesce("page.host", "source").alias("host"))
